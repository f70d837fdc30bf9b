"""listingscope: property-listing analytics on Spark.

Raw result pages and listing CSV files become clean listings and a market
report (by neighborhood, overall, price range, top neighborhoods, featured
listings), in batch or as streams, next to streaming text analytics.
Queries live in ``listingscope.plans`` as ``(spark, folder) -> DataFrame``.
"""

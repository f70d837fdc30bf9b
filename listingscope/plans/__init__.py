"""One function per query, ``(spark, folder) -> DataFrame``, with SQL of the expected results."""

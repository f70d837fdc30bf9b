"""Market report queries against their expected-result SQL, plus worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listingscope.operators import report
from listingscope.operators.clean import clean_listings, rejected_listings
from listingscope.plans import market, market_sql as sql
from listingscope.schema import LISTING_TEXT_SCHEMA

from .conftest import assert_rows_close, assert_same, spark_rows

CASES = [
    ("clean", market.clean, sql.CLEAN_LISTINGS_SQL),
    ("rejected", market.rejected_listing_rows, sql.REJECTED_LISTING_ROWS_SQL),
    ("metrics", market.neighborhood_metrics, sql.NEIGHBORHOOD_METRICS_SQL),
    ("overall", market.overall_stats, sql.OVERALL_STATS_SQL),
    ("range", market.price_range, sql.PRICE_RANGE_SQL),
    ("by_count", market.neighborhoods_by_count, sql.NEIGHBORHOODS_BY_COUNT_SQL),
    ("top", market.top_neighborhoods, sql.TOP_NEIGHBORHOODS_SQL),
    ("cheapest", market.cheapest_listing, sql.CHEAPEST_LISTING_SQL),
    ("most_expensive", market.most_expensive_listing, sql.MOST_EXPENSIVE_LISTING_SQL),
    ("featured", market.featured_listings, sql.FEATURED_LISTINGS_SQL),
    ("extreme_rows", market.rows_at_extreme_price, sql.ROWS_AT_EXTREME_PRICE_SQL),
    ("formatted", market.formatted_market_report, sql.FORMATTED_MARKET_REPORT_SQL),
    ("formatted_overall", market.formatted_overall_stats, sql.FORMATTED_OVERALL_STATS_SQL),
    ("printed", market.printed_market_report, sql.PRINTED_MARKET_REPORT_SQL),
    ("pf_metrics", market.per_file_neighborhood_metrics, sql.PER_FILE_NEIGHBORHOOD_METRICS_SQL),
    ("pf_by_count", market.per_file_neighborhoods_by_count,
     sql.PER_FILE_NEIGHBORHOODS_BY_COUNT_SQL),
    ("pf_top", market.per_file_top_neighborhoods, sql.PER_FILE_TOP_NEIGHBORHOODS_SQL),
    ("pf_overall", market.per_file_overall_stats, sql.PER_FILE_OVERALL_STATS_SQL),
    ("pf_range", market.per_file_price_range, sql.PER_FILE_PRICE_RANGE_SQL),
    ("pf_featured", market.per_file_featured_listings, sql.PER_FILE_FEATURED_LISTINGS_SQL),
    ("pf_counts", market.per_file_record_counts, sql.PER_FILE_RECORD_COUNTS_SQL),
    ("record_counts", market.record_counts, sql.RECORD_COUNTS_SQL),
    ("publishers", market.publisher_activity, sql.PUBLISHER_ACTIVITY_SQL),
    ("relisted", market.relisted_price_changes, sql.RELISTED_PRICE_CHANGES_SQL),
    ("bands", market.price_per_m2_bands, sql.PRICE_PER_M2_BANDS_SQL),
]


@pytest.mark.parametrize("name,query,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, query, expected_sql):
    for folder in (small, odd):
        assert_same(query(spark, folder), folder, expected_sql)


def _rows(spark, records):
    return spark.createDataFrame(records, LISTING_TEXT_SCHEMA)


def _row(title, price, neighborhood, area):
    return (title, price, "Tunja, Boyaca", neighborhood, "3", "2", area, "Agencia", "u")


WORKED = [
    _row("a", 100.0, "Norte", "10"),
    _row("b", 600.0, "NORTE", "20"),
    _row("c", 600.0, "Sur", "30"),
    _row("d", 900.0, "N/A", "10"),
    _row("d", 900.0, "", "10"),
    _row("d", 900.0, None, "10"),
    _row("e", 0.0, "Sur", "10"),
    _row("e", -5.0, "Sur", "10"),
    _row("e", None, "Sur", "10"),
    _row("e", float("nan"), "Sur", "10"),
    _row("f", 900.0, "Sur", "N/A"),
    _row("f", 900.0, "Sur", "0"),
    _row("f", 900.0, "Sur", "12.5"),
    _row("f", 900.0, "Sur", None),
]


def test_worked_report(spark):
    clean = clean_listings(_rows(spark, WORKED))
    assert clean.count() == 3
    metrics = {r.neighborhood: r for r in report.neighborhood_metrics(clean).collect()}
    assert metrics["norte"].property_count == 2
    assert metrics["norte"].avg_price == pytest.approx(350.0)
    # Mean of row ratios (10 and 30), not total price over total area.
    assert metrics["norte"].avg_price_per_m2 == pytest.approx(20.0)
    assert metrics["sur"].avg_price_per_m2 == pytest.approx(20.0)
    overall = report.overall_stats(clean).collect()[0]
    assert overall.total_properties == 3
    assert overall.avg_price == pytest.approx(433.3333333)
    rng = report.price_range(clean).collect()[0]
    assert (rng.min_price, rng.max_price, rng.price_range) == (100.0, 600.0, 500.0)
    top = [r.neighborhood for r in report.top_neighborhoods(report.neighborhood_metrics(clean))
           .orderBy("rank").collect()]
    assert top == ["sur", "norte"]
    featured = {r.kind: r.title for r in report.featured_listings(clean).collect()}
    # b and c tie at 600; b wins on title.
    assert featured == {"cheapest": "a", "most_expensive": "b"}


def test_rejections_partition_the_rows(spark):
    rows = _rows(spark, WORKED).withColumn("file_name", F.lit("f.csv"))
    reasons = sorted(r.reason for r in rejected_listings(rows).collect())
    assert reasons.count("no_neighborhood") == 3
    assert reasons.count("bad_price") == 4
    assert reasons.count("bad_area") == 4
    assert len(reasons) + clean_listings(rows).count() == len(WORKED)


def test_lone_listing_appears_twice(spark):
    clean = clean_listings(_rows(spark, [WORKED[0]]))
    kinds = sorted(r.kind for r in report.featured_listings(clean).collect())
    assert kinds == ["cheapest", "most_expensive"]


def test_empty_input_gives_no_report(spark):
    clean = clean_listings(_rows(spark, WORKED[3:]))
    assert report.overall_stats(clean).count() == 0
    assert report.price_range(clean).count() == 0
    assert report.featured_listings(clean).count() == 0
    assert report.rows_at_extreme_price(clean).count() == 0


def test_summary_tables_equal_direct_reports(spark, small):
    clean = market.clean(spark, small)
    tables = report.report_tables(report.neighborhood_summary(clean))
    assert_rows_close(spark_rows(tables["by_neighborhood"]),
                      spark_rows(report.neighborhood_metrics(clean)))
    assert_rows_close(spark_rows(tables["overall"]), spark_rows(report.overall_stats(clean)))
    assert_rows_close(spark_rows(tables["featured"]), spark_rows(report.featured_listings(clean)))
    assert_rows_close(spark_rows(tables["price_range"]), spark_rows(report.price_range(clean)))
    assert_rows_close(spark_rows(tables["top_neighborhoods"]), spark_rows(
        report.top_neighborhoods(report.neighborhood_metrics(clean))))


def test_display_formatting(spark):
    from listingscope.functions.formatting import display_table, format_currency
    df = spark.createDataFrame([(1234567.5, 1234.25, 3), (None, None, 1), (0.5, 0.05, 2)],
                               "avg_price double, avg_area_m2 double, total_properties int")
    got = [tuple(r) for r in display_table(df).collect()]
    # Half away from zero: 1234567.5 -> 1,234,568 and 0.5 -> 1.
    assert got == [("$1,234,568", "1,234.3", 3), (None, None, 1), ("$1", "0.1", 2)]
    neg = spark.createDataFrame([(-2.5,)], "v double").select(format_currency(F.col("v")))
    assert neg.first()[0] == "$-3"

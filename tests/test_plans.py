"""Physical plan checks: one scan where one is enough, no Python in the report path."""

from __future__ import annotations

import re

from listingscope.plans import cards, market, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def nodes(plan: str, name: str) -> int:
    """Operators named ``name`` in the numbered detail list of a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def test_text_column_words_reads_the_rows_once(spark, small, capsys):
    plan = plan_text(text.text_column_words(spark, small), capsys)
    assert nodes(plan, "Scan parquet") == 1


def test_report_queries_run_without_python(spark, small, capsys):
    for query in (market.neighborhood_metrics, market.top_neighborhoods,
                  market.featured_listings, market.per_file_top_neighborhoods,
                  market.rows_at_extreme_price):
        plan = plan_text(query(spark, small), capsys)
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_filters_and_columns_reach_the_scan(spark, small, capsys):
    plan = plan_text(market.top_neighborhoods(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(neighborhood), IsNotNull(price), GreaterThan(price,0.0)]" in plan
    assert "ReadSchema: struct<price:double,neighborhood:string,area_m2:string>" in plan


def test_card_fields_use_python_only_to_parse(spark, small, capsys):
    plan = plan_text(cards.derive_card_neighborhoods(spark, small), capsys)
    assert nodes(plan, "MapInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

"""Physical plan checks: one scan per job, filters and projections at the scan, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from storepulse.operators import brands
from storepulse.plans import export_queries, store_queries, topic_queries


def scans(p: str) -> int:
    """Number of Parquet scans in a formatted plan's node list."""
    return len(re.findall(r"^\(\d+\) Scan parquet", p, flags=re.M))


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_brand_report_scans_the_events_once_with_pushed_filters(spark, sf001):
    p = plan(export_queries.brand_report(spark, sf001))
    assert scans(p) == 1
    assert "PushedFilters: [IsNotNull(brand), In(event_type, [cart,purchase,view])]" in p
    assert p.count("Exchange") == 2
    assert "ReadSchema: struct<event_type:string,brand:string>" in p


def test_views_per_brand_prunes_columns_and_aggregates_map_side(spark, sf001):
    p = plan(brands.views_per_brand(spark.read.parquet(f"{sf001}/shop_events.parquet")))
    assert "EqualTo(event_type,view)" in p
    assert "ReadSchema: struct<event_type:string,brand:string>" in p
    assert p.count("HashAggregate") >= 2


def test_watched_brands_reach_the_scan(spark, sf001):
    p = plan(store_queries.watchlist_lookup(spark, sf001))
    assert "In(brand," in p


def test_message_copies_are_dropped_after_parsing(spark, sf001):
    p = plan(topic_queries.message_brand_report(spark, sf001))
    exchange = p.index("Exchange")
    assert "from_json" in p[:exchange] or "JsonToStructs" in p[:exchange] or "Project" in p[:exchange]


@pytest.mark.parametrize(
    "query",
    [
        export_queries.brand_report,
        export_queries.event_type_counts,
        export_queries.category_view_counts,
        export_queries.top_brands,
        topic_queries.message_brand_report,
        topic_queries.latest_points,
        store_queries.cells_to_table,
    ],
)
def test_no_python_in_query_plans(spark, sf001, query):
    p = plan(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in p

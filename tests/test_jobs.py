"""Batch jobs with side effects: table replacement, strict panels, stored upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.operators import brands
from storepulse.plans import export_queries, jobs, store_queries
from storepulse.schemas import EVENT_SCHEMA, REPORT_SCHEMA
from storepulse.sinks.generations import claim_generation, current_generation, finish_generation
from storepulse.sinks.tables import read_report, replace_table
from tests.conftest import bag


def test_a_run_replaces_the_whole_stored_report(spark, sf0001, tmp_path):
    path = str(tmp_path / "report")
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet")
    replace_table(brands.brand_report(events), path)
    smaller = brands.brand_report(events.where(F.col("event_type") == "purchase"))
    first = bag(jobs.table_reset(spark, sf0001, path).collect())
    assert first == bag(brands.brand_report(events).collect())
    replace_table(smaller, path)
    assert bag(read_report(spark, path).collect()) == bag(smaller.collect())
    again = jobs.table_reset(spark, sf0001, path)
    assert bag(again.collect()) == first


def test_brand_panel_strict_mode(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/store_cells.parquet")
    watch = spark.read.parquet(f"{sf0001}/watchlist.parquet")
    panel, series = jobs.brand_watchlist_job(spark, cells, watch)
    assert panel.count() == watch.count()
    assert series.count() == 3 * watch.select("brand").distinct().count()
    # The watchlist's last brand never occurs, so strict mode must refuse.
    with pytest.raises(ValueError):
        jobs.brand_watchlist_job(spark, cells, watch, strict=True)


def test_upsert_writes_the_merged_report(spark, sf0001, tmp_path):
    path = str(tmp_path / "merged")
    merged = store_queries.report_upsert(spark, sf0001, path)
    assert bag(read_report(spark, path).collect()) == bag(merged.collect())
    views = brands.views_per_brand(spark.read.parquet(f"{sf0001}/shop_events.parquet")).where("brand IS NOT NULL")
    got = {r.brand: r.view_count for r in merged.collect()}
    assert all(got[r.brand] == r.view_count for r in views.collect())


def test_default_watchlist_panel(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/store_cells.parquet")
    panel, _ = jobs.brand_watchlist_job(spark, cells)
    rows = panel.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert rows[0].brand == "samsung" and rows[-1].brand == "intel"


def test_state_partitions_restore_the_session_setting(spark):
    from storepulse.session import state_partitions

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
    with state_partitions(spark, None):
        assert spark.conf.get(key) == before


def test_overlapping_runs_claim_different_generations(spark, tmp_path):
    root = str(tmp_path)
    earlier, later = claim_generation(spark, root), claim_generation(spark, root)
    assert earlier < later and current_generation(spark, root) == 0
    finish_generation(spark, root, later)
    finish_generation(spark, root, earlier)
    assert current_generation(spark, root) == later
    replace_table(spark.createDataFrame([("a", 1, None, None)], REPORT_SCHEMA), root)
    assert current_generation(spark, root) == later + 1


def test_brand_counts_see_rows_added_between_calls(spark, tmp_path):
    def add(brand, n):  # view events made up for the test
        row = ("", "view", 1, None, None, brand, None, 1, None)
        spark.createDataFrame([row] * n, EVENT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/shop_events.parquet")

    queries = export_queries.views_per_brand, export_queries.brands_by_count, store_queries.report_upsert
    spark.createDataFrame([], "table_name string, row_key string, family string, qualifier string, value string, ts_millis long").write.parquet(f"{tmp_path}/store_cells.parquet")
    add("a", 3)
    assert [[r.view_count for r in query(spark, str(tmp_path)).collect()] for query in queries] == [[3]] * 3
    add("a", 5)
    assert [[r.view_count for r in query(spark, str(tmp_path)).collect()] for query in queries] == [[8]] * 3


def test_rejects_go_to_a_quarantine_table(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/event_messages.parquet")
    got = jobs.quarantine_job(spark, records, f"{tmp_path}/q")
    assert got.count() > 0 and bag(got.collect()) == bag(spark.read.parquet(f"{tmp_path}/q").collect())
    with pytest.raises(ValueError, match="rejected record"):
        jobs.quarantine_job(spark, records, f"{tmp_path}/strict", strict=True)

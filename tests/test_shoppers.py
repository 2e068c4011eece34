"""Shopper, category and traffic reports against SQL or plain Python over the same tables."""

from __future__ import annotations

import collections
import math
import re

import pyarrow.parquet as pq
import pytest

from storepulse.plans import jobs, shopper_queries, stream_queries
from tests.conftest import bag, duck_rows, norm


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (shopper_queries.price_drop_alerts_job, shopper_queries.PRICE_DROP_ALERTS_SQL),
        (shopper_queries.purchase_cohorts_job, shopper_queries.PURCHASE_COHORTS_SQL),
        (shopper_queries.shopper_recommendations_job, shopper_queries.SHOPPER_RECOMMENDATIONS_SQL),
        (stream_queries.traffic_alerts_job, stream_queries.TRAFFIC_ALERTS_SQL),
    ],
)
def test_reports_match_sql(spark, data_root, sample, query, sql):
    got = query(spark, f"{data_root}/{sample}").collect()
    assert bag(got) == bag(duck_rows(sql, f"{data_root}/{sample}"))
    assert got or sample == "odd"


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_category_tree_matches_python(spark, data_root, sample):
    white = re.compile(r"[\t-\r\x1c-\x20\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]*")
    want = collections.defaultdict(lambda: [0, 0, set(), []])
    for row in pq.read_table(f"{data_root}/{sample}/shop_events.parquet").to_pylist():
        code = row["category_code"]
        if code is None or white.fullmatch(code):
            continue
        parts = code.split(".")
        for level in range(1, len(parts) + 1):
            held = want[".".join(parts[:level]), level]
            held[0] += row["event_type"] == "view"
            if row["event_type"] == "purchase":
                held[1] += 1
                held[2].add(row["user_id"])
                held[3] += [row["price"]] if row["price"] is not None and not math.isnan(row["price"]) else []
    got = shopper_queries.category_tree_report_job(spark, f"{data_root}/{sample}").collect()
    assert {tuple(r)[:5] for r in got} == {(*key, views, n, len(users)) for key, (views, n, users, _) in want.items()}
    assert all(r["revenue"] == pytest.approx(math.fsum(want[r["category"], r["level"]][3])) for r in got)


def test_archive_holds_each_event_once(spark, data_root):
    got = stream_queries.event_archive_job(spark, f"{data_root}/sf0.01").collect()
    events = {tuple(norm(x) for x in r)[1:9] for r in got}
    typed = jobs.run_parse_events(spark, f"{data_root}/sf0.01").select("event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session")
    assert events == {tuple(None if x == "" else norm(x) for x in r) for r in typed.collect()}
    assert len(got) == len({tuple(norm(x) for x in r)[:9] for r in got})


def test_recommendations_in_several_lots_match_sql(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(shopper_queries, "LOT_SIZE", 20_000)
    monkeypatch.setattr(shopper_queries, "TASK_SCORES", 10_000)
    got = shopper_queries.shopper_recommendations_job(spark, folder).collect()
    assert bag(got) == bag(duck_rows(shopper_queries.SHOPPER_RECOMMENDATIONS_SQL, folder))


def test_parts_of_scores_are_added_up_without_a_shuffle(spark, data_root):
    found = shopper_queries.shopper_recommendations_job(spark, f"{data_root}/sf0.001")
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [after for line, after in zip(plan, plan[1:]) if re.search(r"functions=\[sum\(\(.*interest", line)]
    assert below and all("partial_sum" in line for line in below)

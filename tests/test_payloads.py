"""Event and count payloads: acceptance, rejects, count maps and series points."""

from __future__ import annotations

from pyspark.sql import functions as F

from storepulse.functions.payloads import parse_counts
from storepulse.functions.text import is_blank, top_level_category
from storepulse.operators import messages, series
from storepulse.schemas import MESSAGE_SCHEMA


def records(spark, values, keys=None, topic="shop-events"):
    """Topic records made up for the test: one per payload, offsets 0, 1, 2, ..."""
    keys = keys or [None] * len(values)
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), topic, 0, i, None, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("offset") + F.lit(1_700_000_000)))


def test_event_payload_status(spark):
    values = [
        '{"event_type":"VIEW"}',
        '{"event_type":""}',
        '{"event_type":5}',
        '{"event_type":{"x": 1}}',
        '{"event_type":null}',
        "{}",
        "{bad",
        "",
        None,
        '[{"event_type":"view"}]',
        "5",
        '{"event_type":"view","null":[1]}',
    ]
    parsed = messages.parsed_records(records(spark, values)).orderBy("offset").collect()
    got = [(r.status, r.event_type) for r in parsed]
    assert got == [
        ("accepted", "VIEW"),
        ("accepted", ""),
        ("accepted", "5"),
        ("accepted", '{"x":1}'),
        ("no_event_type", None),
        ("no_event_type", None),
        ("unparsable", None),
        ("unparsable", None),
        ("unparsable", None),
        ("unparsable", None),
        ("unparsable", None),
        ("accepted", "view"),
    ]
    rejects = messages.rejected_records(records(spark, values))
    assert rejects.count() == 7
    assert rejects.count() + messages.parse_events(records(spark, values)).count() == len(values)


def test_copies_count_once_and_resent_payloads_count_again(spark):
    base = records(spark, ['{"event_type":"view"}', '{"event_type":"view"}'])
    doubled = base.unionByName(base.where("offset = 0"))
    assert messages.parse_events(doubled).count() == 2


def test_typed_fields_from_quoted_numbers(spark):
    v = '{"event_time":"t","event_type":"view","product_id":"9007199254740993","category_id":"","price":"1e3","user_id":"x1","brand":""}'
    row = messages.parse_events(records(spark, [v])).first()
    assert row.product_id == 9007199254740993 and row.category_id is None and row.user_id is None
    assert row.price == 1000.0 and row.brand == "" and row.category_code is None


def test_count_payloads(spark):
    df = spark.createDataFrame([('{"view":15,"cart":1}',), ("{}",), ('{"":3,"x":4294967296}',), ("{bad",), (None,), ("[1]",)], "v string")
    got = [r.c for r in df.select(parse_counts(F.col("v")).alias("c")).collect()]
    assert got == [{"view": 15, "cart": 1}, {}, {"": 3, "x": 4294967296}, None, None, None]


def test_points_need_the_key_and_a_nonempty_object(spark):
    values = ["{}", '{"view":9}', "{}", '{"view":2}', '{"wishlist":1}']
    keys = [None, "other", "event_type_agg", "event_type_agg", "event_type_agg"]
    pts = series.series_points(records(spark, values, keys, "shop-analytics")).orderBy("offset").collect()
    assert [(p.view, p.purchase, p.cart) for p in pts] == [(2, 0, 0), (0, 0, 0)]


def test_newest_fifteen_points_oldest_first(spark):
    values = [f'{{"view":{i}}}' for i in range(1, 21)]
    pts = series.series_points(records(spark, values, ["event_type_agg"] * 20, "shop-analytics"))
    got = [r.view for r in series.latest_points(pts).orderBy("position").collect()]
    assert got == list(range(6, 21))
    for n in (0, 15, 16):
        few = pts.where(F.col("view") <= n)
        assert series.latest_points(few).count() == min(n, 15)


def test_blank_codes_and_top_level(spark):
    em_space, no_break = "\u2003", "\u00a0"
    codes = ["a.b.c", "a", "a.", ".a", " a.b", None, "", " ", "\t", em_space, no_break, no_break + "x.y", ".", ".."]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    rows = df.select("c", is_blank(F.col("c")).alias("blank"), top_level_category(F.col("c")).alias("top")).collect()
    kept = {r.c: r.top for r in rows if not r.blank}
    assert kept == {
        "a.b.c": "a",
        "a": "a",
        "a.": "a",
        ".a": "",
        " a.b": " a",
        no_break: no_break,
        no_break + "x.y": no_break + "x",
        ".": "",
        "..": "",
    }


def test_events_to_json_reads_back_as_the_row(spark, sf001):
    import json
    import math

    from storepulse.plans import export_queries

    rows = spark.read.parquet(f"{sf001}/shop_events.parquet").collect()
    values = [json.loads(r.value) for r in export_queries.events_to_json(spark, sf001).collect()]
    assert len(values) == len(rows)
    want = sorted(
        tuple("" if r[c] is None else (repr(r[c]) if c == "price" else str(r[c])) for c in r.__fields__) for r in rows
    )
    got = []
    for v in values:
        assert list(v) == list(rows[0].__fields__)
        price = v["price"]
        if price not in ("", "NaN"):
            price = repr(float(price))
        elif price == "NaN":
            price = repr(math.nan)
        got.append(tuple(price if k == "price" else v[k] for k in v))
    assert sorted(got) == want


def test_strict_parsing_raises_on_the_first_reject(spark):
    good = records(spark, ['{"event_type":"view"}'])
    messages.check_no_rejects(good)
    import pytest

    with pytest.raises(ValueError):
        messages.check_no_rejects(records(spark, ['{"event_type":"view"}', "{bad"]))


def test_kafka_topics_read_from_the_earliest_offset():
    from storepulse.sources.topics import kafka_topic

    topic = kafka_topic("broker:9092", "shop-events")
    assert topic.format == "kafka"
    assert topic.options["subscribe"] == "shop-events"
    assert topic.options["startingOffsets"] == "earliest"
    assert "failOnDataLoss" not in topic.options  # lost records are an error unless a job says otherwise


def test_published_events_are_keyless_objects_of_the_nine_columns(spark, sf0001):
    import json

    from storepulse.plans import jobs
    from storepulse.schemas import EVENT_COLUMNS

    published = jobs.run_publish_events(spark, sf0001).collect()
    assert len(published) == spark.read.parquet(f"{sf0001}/shop_events.parquet").count()
    assert all(r.key is None and list(json.loads(r.value)) == list(EVENT_COLUMNS) for r in published)
    assert all(isinstance(x, str) for r in published for x in json.loads(r.value).values())


def test_payloads_hold_one_json_value_and_integer_counts(spark):
    from storepulse.functions.payloads import parse_counts
    from storepulse.operators.messages import parsed_records

    # Deliberately malformed payloads, made up for the test.
    payloads = ['{"event_type":"view"}', '{"event_type":"view"} xyz', '{"event_type":"view"}{"event_type":"cart"}', '{"event_type":"view"},{}', ' {"event_type":"a"}\n']
    rows = [(None, p.encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    got = parsed_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.status for r in got] == ["accepted", "unparsable", "unparsable", "unparsable", "accepted"]
    counts = spark.createDataFrame([('{"view":15,"note":"x","cart":1.5,"big":3000000000}',), ("{} {}",), ("{}",)], "v string")
    assert [r[0] for r in counts.select(parse_counts(F.col("v"))).collect()] == [{"view": 15, "big": 3000000000}, None, {}]

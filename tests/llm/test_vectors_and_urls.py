"""Vector and URL operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import storepulse.llm.near_vectors as near_vectors_module
from storepulse.llm.near_vectors import near_vectors
from storepulse.llm.nearest import nearest
from storepulse.llm.url_verdicts import Rule, url_verdicts

ODD = [(9001, None, 1), (9002, [0.0] * 8, 1), (9003, [1.0] * 7 + [float("nan")], 1), (9004, [1.0] * 7 + [None], 1), (9005, [1.0] * 8, None)]


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(4)
    base = chance.normal(size=(300, 8))
    near = base[chance.integers(0, 60, 200)] + chance.normal(scale=0.12, size=(200, 8))
    every = np.concatenate([base, near, base[:20], base[:5]])
    return [(i, [float(x) for x in np.float32(v)], int(i % 2)) for i, v in enumerate(every)]


def test_nearest_match_brute_force(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v, _ in vectors + ODD[:4]], "id long, vector array<float>")
    units = np.array([v for _, v, _ in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest(rows.where("id % 50 = 0"), rows).collect()}
    assert len(got) == 5 * len(range(0, len(vectors), 50))
    for query in range(0, len(vectors), 50):
        cosine = units @ units[query]
        cosine[query] = -9
        for rank, best in enumerate(np.lexsort((np.arange(len(units)), -cosine.round(12)))[:5], 1):
            assert got[query, rank] == (best, pytest.approx(cosine[best]))


def test_repeated_candidates_leave_room_for_others(spark):
    candidates = [(1, [1.0, 0.01])] * 9 + [(i, [1.0, i / 10]) for i in range(2, 12)]
    schema = "id long, vector array<double>"
    got = nearest(spark.createDataFrame([(0, [1.0, 0.0])], schema), spark.createDataFrame(candidates, schema).coalesce(1))
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_near_vectors_match_brute_force(spark, vectors):
    rows = spark.createDataFrame(vectors + ODD, "vec_id long, embedding array<float>, label int")
    units = np.array([v for _, v, _ in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([x for *_, x in vectors])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    component = np.arange(len(units))
    while True:
        low = np.where(linked, component, len(units)).min(axis=1)
        if (low == component).all():
            break
        component = low
    want = {i: (linked[i].sum() - 1, component[i], component[i] == i) for i in range(len(units))}
    want |= {i: (0, i, True) for i, *_ in ODD}
    assert {r["vec_id"]: tuple(r)[1:] for r in near_vectors(rows).collect()} == want
    assert near_vectors(rows.limit(0)).collect() == []


def test_dense_groups_within_reach_are_joined(spark):
    chance = np.random.default_rng(7)
    axes = np.eye(64)
    centres = [axes[0], 0.95 * axes[0] + np.sqrt(1 - 0.95**2) * axes[1], axes[2]]
    every = np.concatenate([c + chance.normal(scale=s / 8, size=(n, 64)) for c, n, s in zip(centres, (80, 80, 250), (0.05, 0.05, 0.5))])
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(every)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()}
    assert [got[i] for i in range(160)] == [(159, 0)] * 160


def test_links_between_shards_are_found_by_the_audit(spark, monkeypatch):
    """Pairs in random directions, made up so that many share none of their nearest pivots at first."""
    chance = np.random.default_rng(3)
    base = chance.normal(size=(1500, 64))
    near = base + chance.normal(scale=0.36, size=base.shape)
    every = np.concatenate([base, near]).astype(np.float32)
    units = every / np.linalg.norm(every.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.93
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(every)], "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(near_vectors_module, "SHARD_ROWS", 8)
    monkeypatch.setattr(near_vectors_module, "OVERLAP", 1)
    found = {}
    for audited in (1, 3000):
        monkeypatch.setattr(near_vectors_module, "AUDITED", audited)
        found[audited] = sum(r["n_links"] for r in near_vectors(rows).collect())
    want = linked.sum() - len(units)
    assert found[1] < 0.9 * want and found[3000] == want > 500


def test_url_rules_and_models(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("block", "net")]
    urls = [f"http://good{i}.com/news/{i}" for i in range(60)] + [f"http://cheap{i}.net/pills/{i}" for i in range(60)]
    odd = [None, "", "no mark", "HTTP://Sub.BAD.com/x/1?q#f", "http://bad.com", "ftp://a.org?x/y"]
    likely = ["http://good7.org/news/5", "http://cheap7.org/pills/5"]
    pages = spark.createDataFrame(list(enumerate(urls + odd + likely)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_verdicts(pages, rules).orderBy("page_id").collect()]
    assert got[0] == ("good0.com", "/news/0", "com/", "allow") and got[60] == ("cheap0.net", "/pills/0", "net/", "block")
    assert [r[:3] for r in got[120:126]] == [("", "", None)] * 3 + [("sub.bad.com", "/x/1", "bad.com/x/"), ("bad.com", "", None), ("a.org", "", None)]
    assert [r[3] for r in got[126:]] == ["allow", "block"]

    targets = [f"http://a{i}.com/go?to=news{i}" for i in range(60)] + [f"http://b{i}.net/go?to=pills{i}" for i in range(60)]
    hidden = ["http://c.org/go?to=news5", "http://c.org/go?to=pills5"]
    pages_by_target = spark.createDataFrame(list(enumerate(targets + hidden)), "page_id long, url string")
    assert [r["verdict"] for r in url_verdicts(pages_by_target, rules).orderBy("page_id").collect()[120:]] == ["allow", "block"]
    assert url_verdicts(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in url_verdicts(pages, []).collect()} == {"allow"}

"""Accepting and rejecting URLs by rules, and by language models of the URLs that rules decide.

Two variable-order Markov models of characters, one of accepted and one of
rejected URLs, give each further URL a log-likelihood ratio per character.
The threshold lies between the ratios of accepted and rejected URLs that the
models haven't seen. Everything is DataFrame operations: the models are a
table of character runs, whose size is bounded by the alphabet.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.tables import saved

ORDER = 4  # characters in a run: three of context and the next one
BACKING = 2.0  # how many sightings of a context the next shorter one counts as
ALPHABET = 64
PARTS = ["host", "path", "tail"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _parts(url: str) -> tuple[Column, Column, Column]:
    """Host and path of a URL, both empty when it is null or has no ``://``, and what else it holds."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), CAPITALS, SMALL)
    tail = F.when(mark > 0, F.regexp_extract(rest, r"(?s)\A[^?#]*(.*)", 1)).otherwise(F.col(url))
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.coalesce(tail, F.lit(""))


def _ruled(rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block"))
    found = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def _runs(urls: DataFrame) -> DataFrame:
    """One row for each character of host, path and tail, and for their end, with the characters before it."""
    letters = F.split(F.concat(F.lit("\t" * (ORDER - 1)), "host", "path", "tail", F.lit("\n")), "")
    urls = urls.select("id", "verdict", "tested", F.posexplode(letters).alias("at", "letter"), letters.alias("letters"))
    run = F.concat(*(F.get("letters", F.col("at") - i) for i in range(ORDER - 1, -1, -1)))
    return urls.where(F.col("at") >= ORDER - 1).select("id", "verdict", "tested", run.alias("run"))


def _ratios(runs: DataFrame) -> DataFrame:
    """(run, ratio): how much likelier the last character is among accepted URLs, as a natural logarithm.

    A run's probability backs off to that of the run without its first
    character, down to an even chance for every character.
    """
    known = ~F.col("tested")
    table = runs.groupBy("run").agg(*(F.count_if(known & (F.col("verdict") == v)).alias(v) for v in ("allow", "block")))
    table = saved(table, "url-runs")
    totals = table.agg(F.sum("allow"), F.sum("block")).first()
    chance = {"allow": F.lit(1 / ALPHABET), "block": F.lit(1 / ALPHABET)}
    for size in range(1, ORDER + 1):
        suffix = Window.partitionBy(F.substring("run", ORDER + 1 - size, size))
        context = Window.partitionBy(F.substring("run", ORDER + 1 - size, size - 1))
        for verdict, total in zip(("allow", "block"), totals):
            seen = F.sum(verdict).over(context) if size > 1 else F.lit(total or 0)
            table = table.withColumn(f"{verdict}_{size}", (F.sum(verdict).over(suffix) + BACKING * chance[verdict]) / (seen + BACKING))
            chance[verdict] = F.col(f"{verdict}_{size}")
    return table.select("run", F.log(chance["allow"] / chance["block"]).alias("ratio"))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    The longest rule that fits decides; ``rule`` is its host and path. Other
    URLs are allowed when ``score``, their mean log ratio by character,
    reaches the threshold; if rules accept or reject no URL at all, there is
    nothing to learn and they are allowed. Null URLs, and those without
    ``://``, have an empty host and path and are judged by the models, which
    read all of a URL but its scheme.
    Repeated rows are kept; other columns are not read.
    """
    parts = [part.alias(name) for part, name in zip(_parts("url"), PARTS)]
    urls = pages.select("page_id", *parts).withColumn("ruled", _ruled(rules))
    distinct = urls.select(*PARTS, "ruled.verdict").distinct()
    distinct = distinct.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))  # small rows, but hundreds of characters each
    distinct = distinct.withColumns({"id": F.monotonically_increasing_id(), "tested": F.pmod(F.xxhash64(*PARTS), F.lit(5)) == 0})
    distinct = saved(distinct, "distinct-urls")
    runs = _runs(distinct)
    judged = runs.where("tested OR verdict IS NULL").join(_ratios(runs), "run").groupBy("id").agg(F.avg("ratio").alias("score"))
    judged = saved(distinct.join(judged, "id").select(*PARTS, "verdict", "score"), "url-scores")
    seen = {r["verdict"]: r for r in judged.where("verdict IS NOT NULL").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = _between(seen["block"], seen["allow"]) if len(seen) == 2 else float("-inf")
    scores = judged.where("verdict IS NULL").select(*PARTS, "score")
    verdict = F.coalesce("ruled.verdict", F.when(F.col("score") < threshold, "block").otherwise("allow"))
    return urls.join(scores, PARTS, "left").select("page_id", "host", "path", "ruled.rule", verdict.alias("verdict"), "score")


def _between(low: dict, high: dict) -> float:
    """The score as many standard deviations above the lower mean as below the higher one."""
    spread = low["spread"] + high["spread"]
    return (low["mean"] * high["spread"] + high["mean"] * low["spread"]) / spread if spread else (low["mean"] + high["mean"]) / 2

"""Reports on shoppers, prices and categories, from the typed event export.

Event times are read as UTC; rows whose time can't be read are left out where a
report depends on it. Types, ids and categories compare exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.text import is_not_blank
from storepulse.functions.times import parse_event_time
from storepulse.operators.ranking import global_row_number, top_n_per_group
from storepulse.plans.session_queries import product_pairs
from storepulse.sources.tables import read_table

TIMED_EVENTS_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
                    THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')
               WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                    THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
FROM shop_events
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH timed AS (SELECT *, price > 0 AND NOT isnan(price) AS priced FROM ({TIMED_EVENTS_SQL}) WHERE ts IS NOT NULL),
wishes AS (
    SELECT user_id, product_id, ts AS wish_time, price AS wish_price FROM timed WHERE priced AND event_type IN ('cart', 'wishlist')
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, price) = 1),
prices AS (
    SELECT product_id, price AS current_price FROM timed WHERE priced
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, price) = 1)
SELECT user_id, product_id, timezone('UTC', wish_time) AS wish_time, wish_price, current_price
FROM wishes w JOIN prices USING (product_id)
WHERE current_price < wish_price AND NOT EXISTS (
    SELECT 1 FROM timed p
    WHERE p.user_id = w.user_id AND p.product_id = w.product_id AND p.event_type = 'purchase' AND p.ts >= w.wish_time)
"""

PURCHASE_COHORTS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM ({TIMED_EVENTS_SQL})
    WHERE event_type = 'purchase' AND ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM bought GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS shoppers FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS buyers, count(*) / any_value(shoppers) AS retention
FROM bought JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
"""

SHOPPER_RECOMMENDATIONS_SQL = """
WITH events AS (
    SELECT * FROM shop_events WHERE event_type IN ('view', 'cart', 'wishlist', 'purchase') AND product_id IS NOT NULL),
acted AS (
    SELECT user_id, product_id, max(CASE event_type WHEN 'view' THEN 1 WHEN 'purchase' THEN 3 ELSE 2 END) AS interest
    FROM events WHERE user_id IS NOT NULL GROUP BY ALL),
together AS (SELECT DISTINCT user_session, product_id FROM events WHERE user_session IS NOT NULL),
sessions AS (SELECT product_id, count(*) AS n FROM together GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS n
    FROM together a JOIN together b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY ALL),
likeness AS (
    SELECT p.product_id, other, round(p.n / sqrt(a.n * b.n), 9) AS likeness
    FROM pairs p JOIN sessions a ON a.product_id = p.product_id JOIN sessions b ON b.product_id = other
    QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY likeness DESC, other) <= 50),
popular AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place FROM acted GROUP BY product_id),
scores AS (
    SELECT user_id, other AS product_id, round(sum(interest * likeness), 6) AS score
    FROM acted JOIN likeness USING (product_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY coalesce(score, 0) DESC, place, product_id) AS rank,
       product_id, coalesce(score, 0) AS score
FROM (SELECT DISTINCT user_id FROM acted) CROSS JOIN popular LEFT JOIN scores USING (user_id, product_id)
     LEFT JOIN acted USING (user_id, product_id)
WHERE interest IS DISTINCT FROM 3 QUALIFY rank <= 10
"""

INTEREST = {"view": 1, "cart": 2, "wishlist": 2, "purchase": 3}  # how much an action tells about a shopper's interest
TASK_SCORES = 2_000_000  # parts of scores that one task adds up, on average
LOT_SIZE = 8_000_000  # likenesses of products that are sent to all tasks at once, some 100 MB


def price_drop_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that became cheaper after a shopper put them in the cart or on the wish list and didn't buy them since.

    A product's price is that of its latest priced event by anyone. Of several
    prices at one time the lowest counts.
    """
    events = read_table(spark, data_dir, "shop_events").select("user_id", "product_id", "event_type", "price", parse_event_time(F.col("event_time")).alias("at"))
    offer = F.when((F.col("price") > 0) & ~F.isnan("price"), F.struct("at", (-F.col("price")).alias("lowest")))
    events = events.where("at IS NOT NULL").withColumn("offer", offer)
    current = events.groupBy("product_id").agg((-F.max("offer")["lowest"]).alias("current_price"))
    wished = events.where("event_type IN ('cart', 'wishlist', 'purchase')").groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") != "purchase", F.col("offer"))).alias("wish"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("at"))).alias("bought"),
    )
    wished = wished.select("user_id", "product_id", F.col("wish.at").alias("wish_time"), (-F.col("wish.lowest")).alias("wish_price"), "bought")
    waiting = wished.where("wish_time IS NOT NULL AND coalesce(bought < wish_time, true)").drop("bought")
    return waiting.join(current, "product_id").where("current_price < wish_price").select(
        "user_id", "product_id", "wish_time", "wish_price", "current_price"
    )


def purchase_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the shoppers who first purchased in a week, how many purchased in it and in each later week; weeks begin on Monday."""
    events = read_table(spark, data_dir, "shop_events").where("event_type = 'purchase'")
    days = F.floor(F.unix_seconds(parse_event_time(F.col("event_time"))) / 86400)
    weeks = events.select("user_id", F.floor((days + 3) / 7).cast("int").alias("week")).where("week IS NOT NULL")  # the epoch began on a Thursday
    shoppers = weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    bought = shoppers.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    counts = bought.groupBy("first", "week").agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("first") == F.col("week"), F.col("buyers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"),
        "buyers",
        (F.col("buyers") / size).alias("retention"),
    )


def _with_paths(rows: DataFrame) -> DataFrame:
    """Each row once for every level of its category_code, as ``category``."""
    parts = F.split("category_code", r"\.", -1)
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda level: F.array_join(F.slice(parts, F.lit(1), level), "."))
    return rows.withColumn("category", F.explode(paths)).drop("category_code")


def category_tree_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases, buyers and revenue of every category and of all above it; missing prices add nothing.

    Events are added up by their full code first, so only one row for each code
    is copied to the levels above, and one for each code and buyer.
    """
    events = read_table(spark, data_dir, "shop_events").where(is_not_blank(F.col("category_code")))
    purchase = F.col("event_type") == "purchase"
    codes = events.groupBy("category_code").agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase & ~F.isnan("price"), F.col("price"))), F.lit(0.0)).alias("revenue"),
    )
    totals = _with_paths(codes).groupBy("category").agg(*(F.sum(c).alias(c) for c in ("views", "purchases", "revenue")))
    buyers = _with_paths(events.where(purchase).select("category_code", "user_id").distinct()).distinct()
    buyers = buyers.groupBy("category").agg(F.count("user_id").alias("buyers"))
    level = F.size(F.split("category", r"\.", -1)).alias("level")
    return totals.join(buyers, "category", "left").select("category", level, "views", "purchases", F.coalesce("buyers", F.lit(0)).alias("buyers"), "revenue")


def shopper_recommendations_job(spark: SparkSession, data_dir: str, n: int = 10, alike: int = 50) -> DataFrame:
    """For every shopper, the ``n`` products not purchased yet that fit their interest best.

    Two products are alike when many of the sessions with one of them have
    both. A product's score is its likeness to what the shopper viewed, wished
    for or purchased, where each product passes its interest on to the
    ``alike`` products most like it. Products of equal score, and those that
    fill up the list of a shopper with little history, come by popularity.
    """
    events = read_table(spark, data_dir, "shop_events").where(F.col("event_type").isin(*INTEREST) & F.col("product_id").isNotNull())
    weight = F.coalesce(*(F.when(F.col("event_type") == kind, value) for kind, value in INTEREST.items()))
    acted = events.where("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(F.max(weight).alias("interest"))
    bought = acted.where(F.col("interest") == INTEREST["purchase"]).select("user_id", "product_id")

    sessions = events.where("user_session IS NOT NULL").select("user_session", "product_id")
    sizes = sessions.distinct().groupBy("product_id").agg(F.count("*").alias("size"))
    pairs = product_pairs(sessions).groupBy("product_id", "related_product_id").agg(F.count("*").alias("both"))
    pairs = pairs.join(sizes, "product_id").join(sizes.toDF("related_product_id", "related_size"), "related_product_id")
    pairs = pairs.withColumn("likeness", F.round(F.col("both") / F.sqrt(F.col("size") * F.col("related_size")), 9))
    ways = F.array(F.struct(F.col("product_id").alias("a"), F.col("related_product_id").alias("b")), F.struct(F.col("related_product_id").alias("a"), F.col("product_id").alias("b")))
    likeness = pairs.select(F.explode(ways).alias("way"), "likeness").select(F.col("way.a").alias("product_id"), F.col("way.b").alias("other"), "likeness")
    likeness = top_n_per_group(likeness, "product_id", [F.desc("likeness"), F.col("other")], alike).drop("rank")

    popular = global_row_number(acted.groupBy("product_id").agg(F.count("*").alias("shoppers")), [F.desc("shoppers"), F.col("product_id")], "place")
    products, actions = popular.agg(F.count("*"), F.coalesce(F.sum("shoppers"), F.lit(0))).first()
    popular = popular.select("product_id", "place")
    # However many of the popular products a shopper has purchased, n others are among these.
    reach = acted.groupBy("user_id").agg((F.count_if(F.col("interest") == INTEREST["purchase"]) + n).cast("int").alias("reach"))
    others = reach.select("user_id", F.explode(F.sequence(F.lit(1), F.least("reach", F.lit(products)))).alias("place"), F.lit(0).alias("interest"))
    shown = acted.join(popular, "product_id").select("user_id", "place", "interest").unionByName(others)
    shown = shown.repartition(actions * alike // TASK_SCORES + 1, "user_id")
    places = likeness.join(popular, "product_id").join(popular.toDF("other", "other_place"), "other").select("place", "other_place", "likeness")

    lots = products * alike // LOT_SIZE + 1
    best = [_best_offers(shown, places, n, F.pmod(F.col("place"), F.lit(lots)) == lot, F.pmod(F.col("other_place"), F.lit(lots)) == lot) for lot in range(lots)]
    ranked = best[0] if lots == 1 else top_n_per_group(reduce(DataFrame.unionByName, best).drop("rank"), "user_id", [F.desc("score"), F.col("place")], n)
    return ranked.join(popular, "place").select("user_id", "rank", "product_id", "score")


def _best_offers(shown: DataFrame, places: DataFrame, n: int, own: Column, other: Column) -> DataFrame:
    """(user_id, place, score, rank) of each shopper's ``n`` best products in one lot, which ``own`` and ``other`` tell from the rest.

    ``shown`` has all rows of a shopper in one partition. Products come to it
    with those most like them, so that scores are added up where they arise:
    there are many times more of them than of actions.
    """
    alike = places.where(other).groupBy("place").agg(F.collect_list(F.struct("other_place", "likeness")).alias("alike"))
    alike = alike.select("place", F.col("alike.other_place").alias("others"), F.col("alike.likeness").alias("likenesses"))
    itself = F.when(own, F.array("place")), F.when(own, F.array(F.lit(0.0)))
    known = (F.col("interest") > 0) & F.col("others").isNotNull()
    nothing = F.array().cast("array<int>"), F.array().cast("array<double>")
    lists = [
        F.concat(F.coalesce(mine, empty), F.when(known, F.col(name)).otherwise(empty)).alias(name)
        for mine, name, empty in zip(itself, ("others", "likenesses"), nothing, strict=True)
    ]
    joined = shown.join(F.broadcast(alike), "place", "left").select("user_id", F.col("place").alias("from"), "interest", *lists)
    points = joined.select("user_id", "from", "interest", F.explode(F.arrays_zip("others", "likenesses")).alias("to"))
    bought = (F.col("to.others") == F.col("from")) & (F.col("interest") == INTEREST["purchase"])
    scores = points.groupBy("user_id", F.col("to.others").alias("place")).agg(
        F.round(F.sum(F.col("interest") * F.col("to.likenesses")), 6).alias("score"), F.max(bought).alias("bought")
    )
    return top_n_per_group(scores.where("NOT bought").drop("bought"), "user_id", [F.desc("score"), F.col("place")], n)

"""Dropping lines that repeat across documents, with variable parts generalised.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their first three. Numbers count as equal, except in lines made mostly of them,
such as the rows of a table: those repeat only with the same numbers. The other
lines at a leaf share one template, the most frequent word at each place; a line
belongs to it when it agrees at 85 % of its places, so names or dates in
boilerplate don't hide it.

A leaf may hold further templates. Its lines are cut into as many stretches as
they may have differing words, and one more: two lines that agree at 85 % of
their places have at least one stretch in common. The earliest line with a
stretch is a template for the others with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import saved

LEADING_WORDS = 3
MIN_AGREEMENT = 0.85
DIFFERING = "int(size(words) * 15L div 100)"  # words that may differ between a line and its template
VARIABLE_WORD = r"0\S*|(?<!\S)[^\s\p{L}0]+(?!\S)"  # with numbers written as 0: a word with a number, or without any letter


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, place, line, form, leaf) for every line of three words or more; ``mark`` tells texts of one doc_id apart."""
    spaced = F.replace(F.replace("text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.posexplode(F.split(spaced, "\n")).alias("place", "line"))
    rows = rows.withColumn("line", F.trim("line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    rows = rows.where(words >= LEADING_WORDS).withColumn("general", F.regexp_replace("line", "[0-9]+", "0"))
    other_digits = (F.octet_length("general") > F.length("general")) & F.rlike("general", F.lit(r"\p{Nd}"))
    mostly = 2 * F.regexp_count("general", F.lit(VARIABLE_WORD)) >= F.regexp_count("general", F.lit(r"\S+"))
    rows = rows.withColumn("numeric", (F.contains("general", F.lit("0")) | other_digits) & mostly)
    rows = rows.withColumn("line", F.when(F.col("numeric"), F.col("line")).otherwise(F.col("general")))
    leaf = F.when(F.col("numeric"), F.xxhash64("line")).otherwise(F.xxhash64(words, F.substring_index("line", " ", LEADING_WORDS)))
    rows = rows.withColumns({"form": F.xxhash64("line"), "leaf": leaf})
    return rows.drop("general", "numeric")


def _further_templates(lines: DataFrame) -> DataFrame:
    """(form, first_id) for lines (form, leaf, first_id, words) that agree with an earlier one at 85 % of their places."""
    cuts = F.expr(f"transform(sequence(0, {DIFFERING} + 1), i -> int(i * (size(words) - {LEADING_WORDS}L) div ({DIFFERING} + 1)) + {LEADING_WORDS} + 1)")
    lines = lines.where(f"{DIFFERING} > 0").withColumn("cuts", cuts)
    stretches = F.expr(f"transform(sequence(0, {DIFFERING}), i -> xxhash64(leaf, i, slice(words, cuts[i], cuts[i + 1] - cuts[i])))")
    stretches = lines.select("form", F.explode(stretches).alias("stretch"))
    lines = lines.select("form", "first_id", "words")
    earliest = stretches.join(lines.select("form", "first_id"), "form").groupBy("stretch").agg(F.min(F.struct("first_id", "form")).alias("model"), F.count("*").alias("lines"))
    pairs = stretches.join(earliest.where("lines > 1"), "stretch").select("form", F.col("model.form").alias("model")).where("form <> model").distinct()
    models = lines.select(F.col("form").alias("model"), "first_id", F.col("words").alias("model_words"))
    pairs = pairs.join(lines.drop("first_id"), "form").join(models, "model")
    return pairs.where(f"size(filter(zip_with(words, model_words, (a, b) -> a <> b), x -> x)) <= {DIFFERING}").select("form", "first_id")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their columns, without the lines of ``text`` that an earlier document has.

    Of the documents with lines of one template, the one with the smallest
    doc_id keeps its lines; repeats within a document stay. Tabs count as
    spaces. Lines of one or two words are left alone, and so are null and
    empty texts and rows without a doc_id. A text may end up empty. Repeated
    rows are treated alike.
    """
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    placed = saved(_lines(known).drop("line"), "lines")
    forms = placed.groupBy("form", "leaf").agg(F.min("doc_id").alias("first_id"))
    shared = forms.groupBy("leaf").agg(F.min("form").alias("low"), F.max("form").alias("high")).where("low < high")
    varied = forms.join(shared.select("leaf"), "leaf", "left_semi")
    spelled = _lines(known).groupBy("form").agg(F.first("line").alias("line")).join(varied, "form")  # one row for a common line before the shuffle
    hashes = F.transform(F.split("line", " "), lambda word: F.hash(word))
    lines = saved(spelled.select("form", "leaf", "first_id", hashes.alias("words")), "varied-lines")
    words = lines.select("form", "leaf", F.posexplode("words").alias("at", "word"))

    votes = words.groupBy("leaf", "at", "word").agg(F.count("*").alias("votes"))
    template = votes.groupBy("leaf", "at").agg(F.max_by("word", F.struct("votes", "word")).alias("usual"))
    agreeing = words.join(template, ["leaf", "at"]).groupBy("form").agg(F.avg(F.expr("int(word = usual)")).alias("agreement"))
    agreeing = agreeing.where(F.col("agreement") >= MIN_AGREEMENT).join(lines, "form").select("form", "leaf", "first_id")
    agreeing = saved(agreeing, "usual-lines")
    firsts = agreeing.groupBy("leaf").agg(F.min("first_id").alias("first_id"))
    usual = agreeing.select("form", "leaf").join(firsts, "leaf").select("form", "first_id")

    repeats = forms.select("form", "first_id").unionByName(usual).unionByName(_further_templates(lines))
    repeats = repeats.groupBy("form").agg(F.min("first_id").alias("first_id"))
    repeats = placed.join(repeats, "form").where("doc_id > first_id")
    places = repeats.groupBy("doc_id", "mark").agg(F.collect_set("place").alias("places"))

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*(docs[c] for c in others)).alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("text_mark"),
        F.split("text", "\n").alias("lines"),
    )
    rows = rows.join(places, (F.col("id") == F.col("doc_id")) & (F.col("text_mark") == F.col("mark")), "left")
    wanted = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    left = F.when(F.col("places").isNull(), F.col("lines")).otherwise(F.transform(wanted, lambda i: F.get("lines", i)))
    text = F.array_join(left, "\n").alias("text")
    return rows.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))

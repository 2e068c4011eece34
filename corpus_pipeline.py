"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all that its predecessor
kept, and returns a DataFrame; all but the last return the columns of the
documents. ``run`` writes every stage's result as a table in the shared job
folder and reads it again for the next one, so a lost executor costs a part
of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.near_copies import near_copies
from storepulse.llm.packing import packed
from storepulse.llm.pseudonyms import with_pseudonyms
from storepulse.llm.queries import PSEUDONYM_KEY, toxicity_model
from storepulse.llm.repeated_lines import without_repeated_lines
from storepulse.llm.tables import saved
from storepulse.llm.toxicity import without_toxic
from storepulse.sources.tables import read_table

VISIBLE = r"\S"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; null and empty texts are judged like a text without n-grams."""
    return without_toxic(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have.

    Those left without any visible character by that have nothing of their own
    and go; null, empty and blank texts stay.
    """
    flag = "had_text" + "_" * max(map(len, docs.columns))  # longer than any name of the documents' own
    shorter = without_repeated_lines(docs.withColumn(flag, F.coalesce(docs["text"].rlike(VISIBLE), F.lit(False))))
    return shorter.where(~F.col(flag) | F.col("text").rlike(VISIBLE)).drop(flag)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Different texts under one doc_id are judged each; equal rows stay or go
    together. Texts without words and rows without a doc_id stay.
    """
    copies = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("copy_id"), "mark").distinct()
    same = (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["mark"])
    return docs.join(copies, same, "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data; null and empty texts stay as they are."""
    return with_pseudonyms(docs, PSEUDONYM_KEY)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each part of each document goes in the training sequences; null and empty texts take one token."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

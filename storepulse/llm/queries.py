"""The operators applied to whole stored tables; each query takes (spark, data_dir)."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.alignment import aligned_tokens, with_link_counts
from storepulse.llm.byte_pairs import token_digests, tokens
from storepulse.llm.language_model import text_scores
from storepulse.llm.languages import language_models, text_languages, vocabulary
from storepulse.llm.near_copies import near_copies
from storepulse.llm.near_vectors import near_vectors
from storepulse.llm.nearest import nearest
from storepulse.llm.packing import packed
from storepulse.llm.part_codes import books_digest, part_codes, with_label_errors
from storepulse.llm.pseudonyms import with_pseudonyms
from storepulse.llm.repeated_lines import without_repeated_lines
from storepulse.llm.toxicity import toxicity_scores, train
from storepulse.llm.url_verdicts import Rule, url_verdicts
from storepulse.sources.tables import read_table

PSEUDONYM_KEY = (os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(24)).encode()[:48]  # without a key of one's own, pseudonyms hold for one session

PIECES = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents have."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors.where("id % 50 = 0"), vectors, k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens, near copies in different ones."""
    docs = read_table(spark, data_dir, "documents")
    clusters = near_copies(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    return packed(docs.select("doc_id", "text", "source").join(clusters, "doc_id", "left"), capacity=2048)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The toxicity classifier, learned from two thirds of the labels; the others are left for tests."""
    return train(docs, labels.where(_share("doc_id", 3) != 1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_scores(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (_share("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose personal data is replaced by pseudonyms of the same format."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"), PSEUDONYM_KEY)


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-pair token counts of whole documents, with digests of their ids and of the decoded bytes.

    ``ranks_path`` is the path of a rank file; by default the multilingual
    one in the folder that TOKENIZER_DIR names.
    """
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", ranks_path)
    return token_digests(tokens(read_table(spark, data_dir, "documents"), ranks))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a word model learned from nine tenths of them."""
    return text_scores(read_table(spark, data_dir, "documents"), _share("doc_id", 10) != 0)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by its likeness to URLs that rules decide."""
    return url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct word pairs."""
    return near_copies(read_table(spark, data_dir, "documents"), width=2, percent=80).drop("mark")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for each embedding, its error, that of its label, and a digest of the codebooks."""
    coded, books = part_codes(read_table(spark, data_dir, "embeddings"))
    code = F.lower(F.hex("code")).alias("code")
    return with_label_errors(coded).select("vec_id", code, "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common its links are in all of them.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE vocabulary
    and a SentencePiece model; by default those in the folder that
    TOKENIZER_DIR names.
    """
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", byte_level), _tokenizer_file(PIECES, pieces))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """The language of each document, learned from four fifths of those whose language is known.

    ``pieces`` is the path of a SentencePiece model whose vocabulary the
    language models share; by default the one in the folder that TOKENIZER_DIR
    names.
    """
    docs, names = read_table(spark, data_dir, "documents"), vocabulary(_tokenizer_file(PIECES, pieces))
    held_out = _share("doc_id", 5) == 0
    found = text_languages(docs, language_models(docs.where(~held_out), names), names)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _tokenizer_file(name: str, path: str | None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def _share(column: str, parts: int) -> Column:
    """A fixed part number from 0 to ``parts`` - 1 for each value of ``column``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts

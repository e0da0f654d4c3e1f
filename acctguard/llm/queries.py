"""The text operators applied to a folder of stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctguard.llm import (
    decontamination,
    filter_audit,
    html_text,
    licenses,
    manifest,
    nearest_vectors,
    packing,
    quality,
    similar_documents,
    similar_vectors,
    substrings,
    toxicity,
    url_rules,
)
from acctguard.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passage, and a digest of the rest."""
    return substrings.passage_digest(_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the smallest doc_id of its group of near copies."""
    return similar_documents.near_copies_at_90(_table(spark, tables_dir, "documents"))


def _held_out(folds: int, fold: int) -> Column:
    """Documents whose labels are kept for judging a model."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document that holds a benchmark item: the item, and how much of it stands there."""
    return decontamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document a toxicity score from a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's article text and its length."""
    pages = html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which license notice."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document a quality score from a model that never saw the labels of the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page, by given rules and rules mined from what these decide."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding its near copies: how many, and the group's smallest vec_id."""
    return similar_vectors.link_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order, for each language."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in a Merkle manifest, checked against a copy in which a fifth of the texts lost its capitals."""
    docs = _table(spark, tables_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copied = F.when(_held_out(5, 0), small).otherwise(F.col("text"))
    leaf, claim = (manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text) for text in (F.col("text"), copied))
    return manifest.build_manifest(docs, leaf, claim)

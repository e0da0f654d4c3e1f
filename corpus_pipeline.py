"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that
the stage before it kept.  All but the last return the columns of
``documents``.  ``run`` stores every stage's result as Parquet in the
shared work folder and reads it back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctguard.llm import decontamination, packing, similar_documents, substrings, toxicity
from acctguard.llm.tables import stored
from acctguard.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = toxicity.score_toxicity(docs, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similar_documents.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any stay as they are."""
    found = substrings.remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (
        found.withColumn("text", text)
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

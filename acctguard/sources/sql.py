"""Spark SQL over the scored table."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCORED_VIEW = "scored_users"

_SELECT = re.compile(r"^\s*(WITH|SELECT)\b", re.IGNORECASE)


def register_scored(scored: DataFrame, view: str = SCORED_VIEW) -> str:
    """Expose the scored table to SQL under ``view`` (a session temp view)."""
    scored.createOrReplaceTempView(view)
    return view


def sql_over_scored(spark: SparkSession, scored: DataFrame, statement: str, view: str = SCORED_VIEW) -> DataFrame:
    """Answer one SELECT over the scored table; Spark parses, optimises and plans it."""
    if not _SELECT.match(statement):
        raise ValueError("only SELECT statements are answered")
    register_scored(scored, view)
    return spark.sql(statement.strip().rstrip(";"))


@dataclass(frozen=True)
class Statement:
    name: str
    title: str
    text: str

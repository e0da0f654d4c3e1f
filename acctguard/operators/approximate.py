"""Approximate statistics for exports too large for exact answers.

Quantiles use Spark's Greenwald-Khanna sketches (``percentile_approx``),
whose merged size depends on the accuracy, not on the row count, and
distinct counts use HyperLogLog++.  Heavy addresses are found exactly
from per-partition candidates, which keeps the shuffle small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.schema import NUMERIC_COLUMNS, TIERS

# Rank error of percentile_approx is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_fill_values(df: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median fill value per column that has nulls: (column_name, fill_value).

    Each value is an actual value of its column whose rank is within
    n / accuracy of the median rank.
    """
    columns = tuple(c for c in columns if c in df.columns)
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{c}__m") for c in columns],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__m").alias("fill_value"),
                    F.col(f"{c}__nulls").alias("nulls"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows).where(F.col("nulls") > 0).select("column_name", "fill_value")


def approx_distinct(df: DataFrame, column: str = "ip_address", rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-null values of ``column`` (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias("distinct_ips"))


def approx_quartiles(
    scored: DataFrame, value_col: str = "ff_ratio", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate q1, median and q3 of ``value_col`` per tier with a non-null value."""
    q = F.percentile_approx(F.col(value_col), [0.25, 0.5, 0.75], accuracy)
    out = (
        scored.where(F.col(value_col).isNotNull())
        .groupBy("risk_tier")
        .agg(q.alias("_q"))
        .select("risk_tier", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )
    order = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("risk_tier"))
    return out.orderBy(order)


def _local_heavy(share: float, column: str):
    """Proposes the values with ``share`` of a partition's rows, keeping at most 2 / ``share`` counts between batches.

    When there are more, all counts are lowered by the largest that has to
    go.  Each time that takes as much from all others that stay, so what a value has
    lost comes to less than half of ``share``, and is allowed for in the end.
    """
    most = math.ceil(2 / share)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = lost = 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch[column].value_counts(dropna=True), fill_value=0).astype("int64")
            if len(counts) > most:
                cut = int(counts.nlargest(most + 1).iloc[-1])
                counts = counts[counts > cut] - cut
                lost += cut
        heavy = counts[counts + lost >= max(share * rows, 1)]
        yield pd.DataFrame({column: heavy.index.astype("object")})

    return per_partition


def heavy_values(
    df: DataFrame, column: str = "ip_address", share: float = 0.01, broadcast_limit: int = 100_000
) -> DataFrame:
    """Values of ``column`` on at least ``share`` of all rows, with exact row counts.

    A value with that share overall has it within at least one input
    partition, so each partition proposes its own heavy values (at most
    2/share each, counted in Arrow batches).  The candidates are then
    counted exactly: through a broadcast semi-join when there are at most
    ``broadcast_limit`` of them, otherwise by a plain grouped count.
    Nulls are ignored; the share is of all rows, nulls included.
    """
    candidates = df.select(column).mapInPandas(_local_heavy(share, column), f"{column} STRING").distinct()
    total = df.agg(F.count(F.lit(1))).scalar()
    n_candidates = candidates.count()
    if n_candidates <= broadcast_limit:
        kept = df.join(F.broadcast(candidates), column, "left_semi")
    else:
        kept = df.where(F.col(column).isNotNull())
    counted = kept.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= total * F.lit(share)).select(column, F.col("rows").cast("long"))

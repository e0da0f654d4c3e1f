"""How far the account measures have moved since the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.operators.cleaning import dedupe_rows, value_histogram
from acctguard.operators.ranks import running_sums
from acctguard.operators.updates import latest_messages
from acctguard.schema import NUMERIC_COLUMNS

_COUNTS = ("before", "after", "before_nulls", "after_nulls")


def measure_drift(raw: DataFrame, updates: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, before_values, after_values, before_null_pct, after_null_pct, drift) for each of ``columns``.

    Before are the deduplicated export rows, after each account's latest
    message, unless it closed the account.  Values are those received; NaN
    must have been read as null.  drift is the greatest distance between the
    cumulative shares of both sides (the Kolmogorov-Smirnov statistic), null
    if one has no values.

    Both sides are reduced to counts per distinct value before they are ordered.
    """
    latest = latest_messages(updates, ("op", *columns)).where("op = 'upsert'")
    sides = {"before": dedupe_rows(raw), "after": latest}
    parts = []
    for side, rows in sides.items():
        found, null = value_histogram(rows, columns), F.col("value").isNull()
        counts = {c: F.lit(0).cast("long") for c in _COUNTS}
        counts[side] = F.when(null, F.lit(0)).otherwise(F.col("n"))
        counts[f"{side}_nulls"] = F.when(null, F.col("n")).otherwise(F.lit(0))
        parts.append(found.select("column_name", "value", *[n.alias(c) for c, n in counts.items()]))
    values = parts[0].unionByName(parts[1]).groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in _COUNTS])

    def share_up_to(side: str):
        return F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_total"))

    found = running_sums(values, ("column_name",), _COUNTS).groupBy("column_name").agg(
        *[F.max(f"{c}_total").alias(c) for c in _COUNTS], F.max(F.abs(share_up_to("before") - share_up_to("after"))).alias("drift")
    )
    named = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    values_of = {s: F.coalesce(s, F.lit(0)).cast("long") for s in sides}
    null_pct = {s: F.try_divide(100 * F.col(f"{s}_nulls"), F.col(s) + F.col(f"{s}_nulls")) for s in sides}
    return named.join(found, "column_name", "left").select(
        "column_name", *[v.alias(f"{s}_values") for s, v in values_of.items()],
        *[p.alias(f"{s}_null_pct") for s, p in null_pct.items()], "drift",
    )

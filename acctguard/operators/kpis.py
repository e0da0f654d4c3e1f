"""Headline detection KPIs, computed in one aggregation over the scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.functions.numeric import HALF_EVEN, div_round, mean_from_units, ratio, units

KPI_METRICS = (
    "total_users",
    "high_risk_count",
    "medium_risk_count",
    "low_risk_count",
    "high_risk_pct",
    "bot_detection_rate",
    "false_positive_rate",
    "new_acct_high_risk_pct",
    "avg_risk_score",
    "median_risk_score",
)
_COUNT_METRICS = KPI_METRICS[:4]
# Rates shown as N/A when zero as well as when undefined.
_NA_WHEN_ZERO = ("bot_detection_rate", "false_positive_rate", "new_acct_high_risk_pct")


def kpi_overview(scored: DataFrame, new_account_days: int = 60, label_col: str | None = "is_bot_label") -> DataFrame:
    """One row of tier counts, rates and score statistics.

    Rates are exact ratios rounded to one decimal, halves to even; a rate
    whose divisor is 0 is null, and a true zero is 0.0.  Mean and median
    work on the scores in tenths, so they are exact as well.  Without a
    label column the two label rates are null.
    """
    tier = F.col("risk_tier")
    high = tier == "High"
    score_units = units(F.col("risk_score"), 1)
    has_label = label_col is not None and label_col in scored.columns
    label = F.col(label_col) if has_label else F.lit(None).cast("long")
    counts = scored.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(high).alias("high_risk_count"),
        F.count_if(tier == "Medium").alias("medium_risk_count"),
        F.count_if(tier == "Low").alias("low_risk_count"),
        F.count_if(high & (label == 1)).alias("_high_bots"),
        F.count_if(label == 1).alias("_bots"),
        F.count_if(high & (label == 0)).alias("_high_humans"),
        F.count_if(label == 0).alias("_humans"),
        F.count_if(high & (F.col("account_age_days") < new_account_days)).alias("_high_new"),
        F.sum(score_units).alias("_score_units"),
        F.count(score_units).alias("_scores"),
        F.median(score_units).alias("_median_units"),
    )
    return counts.select(
        *[F.col(c).cast("long").alias(c) for c in _COUNT_METRICS],
        ratio(F.col("high_risk_count"), F.col("total_users"), 1, HALF_EVEN, 100).alias("high_risk_pct"),
        ratio(F.col("_high_bots"), F.col("_bots"), 1, HALF_EVEN, 100).alias("bot_detection_rate"),
        ratio(F.col("_high_humans"), F.col("_humans"), 1, HALF_EVEN, 100).alias("false_positive_rate"),
        ratio(F.col("_high_new"), F.col("high_risk_count"), 1, HALF_EVEN, 100).alias("new_acct_high_risk_pct"),
        mean_from_units(F.col("_score_units"), F.col("_scores"), 1, HALF_EVEN, unit_digits=1).alias("avg_risk_score"),
        # The median in tenths is a whole or a half number; halves go to even.
        (div_round(F.rint(F.col("_median_units") * 2).cast("long"), F.lit(2), HALF_EVEN) / 10.0).alias(
            "median_risk_score"
        ),
    )


def kpi_summary(overview: DataFrame) -> DataFrame:
    """The ten (metric, value) text rows of the KPI file, in a fixed order.

    Counts print as integers and other figures with one decimal; the
    three detection rates show N/A when null or zero, the rest when null.
    """
    def text(metric: str):
        c = F.col(metric)
        if metric in _COUNT_METRICS:
            return c.cast("string")
        shown = F.format_string("%.1f", c)
        if metric in _NA_WHEN_ZERO:
            return F.when(c.isNull() | (c == 0.0), F.lit("N/A")).otherwise(shown)
        return F.when(c.isNull(), F.lit("N/A")).otherwise(shown)

    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("ordinal"), F.lit(m).alias("metric"), text(m).alias("value"))
                for i, m in enumerate(KPI_METRICS)
            ]
        )
    )
    return overview.select(rows).orderBy("ordinal").select("metric", "value")

"""Judging the rules against the ground-truth labels.

Everything here reduces the scored rows to a bounded table first (tiers
x labels, distinct scores, or flag patterns, at most 256 rows) and
derives the figures from it, so the row-level work is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctguard.functions.numeric import HALF_EVEN, ratio
from acctguard.functions.rules import DEFAULT_RULES, Rule, tier_of, total_weight
from acctguard.operators.scoring import flag_patterns, score_from_flags
from acctguard.schema import FLAG_COLUMNS, TIERS

LABEL = "is_bot_label"


def _pct(num, den):
    """100 * num / den unrounded, null when den is 0."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def detection_confusion(scored: DataFrame) -> DataFrame:
    """Rows per (tier, label): six rows, zeros included."""
    label = F.col(LABEL)
    wide = scored.agg(
        *[F.count_if((F.col("risk_tier") == t) & (label == y)).alias(f"{t}__{y}") for t in TIERS for y in (0, 1)]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("risk_tier"),
                    F.lit(y).cast("long").alias(LABEL),
                    F.col(f"{t}__{y}").cast("long").alias("accounts"),
                )
                for t in TIERS
                for y in (0, 1)
            ]
        )
    )
    return wide.select(rows)


def score_calibration(scored: DataFrame) -> DataFrame:
    """Per distinct risk score: accounts, labelled bots and their share (unrounded)."""
    return (
        scored.groupBy("risk_score")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col(LABEL) == 1).alias("bots"))
        .select(
            "risk_score",
            F.col("accounts").cast("long"),
            F.col("bots").cast("long"),
            (F.col("bots") / F.col("accounts")).alias("bot_rate"),
        )
        .orderBy("risk_score")
    )


def cutoff_sweep(scored: DataFrame) -> DataFrame:
    """For every score present taken as the High cut-off: flagged rows, bots, recall, FPR, precision.

    The rows collapse to one row per distinct score (at most one per
    flag pattern) before the running sums, so the window runs over a
    bounded table.
    """
    per_score = scored.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col(LABEL) == 1).alias("bots"),
        F.count_if(F.col(LABEL) == 0).alias("humans"),
    ).where(F.col("risk_score").isNotNull())
    down = Window.orderBy(F.col("risk_score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    swept = per_score.select(
        F.col("risk_score").alias("threshold"),
        F.sum("accounts").over(down).alias("flagged"),
        F.sum("bots").over(down).alias("flagged_bots"),
        F.sum("humans").over(down).alias("flagged_humans"),
        F.sum("bots").over(everything).alias("all_bots"),
        F.sum("humans").over(everything).alias("all_humans"),
    )
    return swept.select(
        "threshold",
        F.col("flagged").cast("long"),
        F.col("flagged_bots").cast("long"),
        _pct(F.col("flagged_bots"), F.col("all_bots")).alias("recall_pct"),
        _pct(F.col("flagged") - F.col("flagged_bots"), F.col("all_humans")).alias("false_positive_pct"),
        _pct(F.col("flagged_bots"), F.col("flagged")).alias("precision_pct"),
    ).orderBy("threshold")


def rule_precision(scored: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS) -> DataFrame:
    """Per rule: hits, bot hits, precision and recall (unrounded per cent)."""
    bot = F.col(LABEL) == 1
    wide = scored.agg(
        F.count_if(bot).alias("_bots"),
        *[F.count_if(F.col(f) == 1).alias(f"{f}__hits") for f in flags],
        *[F.count_if((F.col(f) == 1) & bot).alias(f"{f}__bot_hits") for f in flags],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("signal"),
                    F.col(f"{f}__hits").cast("long").alias("hits"),
                    F.col(f"{f}__bot_hits").cast("long").alias("bot_hits"),
                    _pct(F.col(f"{f}__bot_hits"), F.col(f"{f}__hits")).alias("precision_pct"),
                    _pct(F.col(f"{f}__bot_hits"), F.col("_bots")).alias("recall_pct"),
                )
                for f in flags
            ]
        )
    )
    return wide.select(rows)


def signal_combinations(scored: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows per combination of fired flags with its raw score, signal count and bots."""
    flags = tuple(r.name for r in rules)
    patterns = flag_patterns(scored, flags)
    pattern = F.concat(*[F.col(f).cast("string") for f in flags])
    raw = sum((F.col(r.name) * r.weight for r in rules[1:]), F.col(rules[0].name) * rules[0].weight)
    count = sum((F.col(f) for f in flags[1:]), F.col(flags[0]))
    return patterns.select(
        pattern.alias("pattern"),
        raw.cast("long").alias("raw_score"),
        count.cast("long").alias("signals_triggered"),
        F.col("accounts").cast("long"),
        F.col("bots").cast("long").alias("labelled_bots"),
    ).orderBy("pattern")


def rule_ablation(scored: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Tiers and detection rates with each rule dropped in turn (and with none dropped).

    Evaluated on the flag-pattern table: each pattern is expanded into
    nine variants (weights of the dropped rule set to 0, divisor reduced
    by it), scored, tiered and summed.
    """
    flags = tuple(r.name for r in rules)
    total = total_weight(rules)
    patterns = flag_patterns(scored, flags)
    raw = sum((F.col(r.name) * r.weight for r in rules[1:]), F.col(rules[0].name) * rules[0].weight)
    variants = [("none", F.lit(0), 0, -1)] + [
        (r.name, F.col(r.name) * r.weight, r.weight, i) for i, r in enumerate(rules)
    ]
    expanded = patterns.select(
        "accounts",
        "bots",
        "humans",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("ordinal"),
                        F.lit(name).alias("removed_signal"),
                        score_from_flags((raw - lost).cast("long"), total - weight).alias("risk_score"),
                    )
                    for name, lost, weight, i in variants
                ]
            )
        ),
    ).withColumn("risk_tier", tier_of(F.col("risk_score")))
    high = F.col("risk_tier") == "High"
    per_variant = expanded.groupBy("ordinal", "removed_signal").agg(
        *[F.sum(F.when(F.col("risk_tier") == t, F.col("accounts")).otherwise(0)).alias(t) for t in TIERS],
        F.sum(F.when(high, F.col("bots")).otherwise(0)).alias("_high_bots"),
        F.sum(F.when(high, F.col("humans")).otherwise(0)).alias("_high_humans"),
        F.sum("bots").alias("_bots"),
        F.sum("humans").alias("_humans"),
    )
    return per_variant.orderBy("ordinal").select(
        "removed_signal",
        F.col("High").cast("long").alias("high_count"),
        F.col("Medium").cast("long").alias("medium_count"),
        F.col("Low").cast("long").alias("low_count"),
        ratio(F.col("_high_bots"), F.col("_bots"), 1, HALF_EVEN, 100).alias("bot_detection_rate"),
        ratio(F.col("_high_humans"), F.col("_humans"), 1, HALF_EVEN, 100).alias("false_positive_rate"),
    )

"""Which threshold of each rule separates labelled bots from humans best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.functions.rules import MEASURE_RULES, MeasureRule
from acctguard.operators.ranks import running_sums

_COUNTS = ("bots", "humans", "all_bots", "all_humans")


def rule_threshold_search(scored: DataFrame, rules: tuple[MeasureRule, ...] = MEASURE_RULES) -> DataFrame:
    """One row per rule on a single measure: its threshold, the best one, and how well each separates.

    A threshold's separation is the share of label-1 rows that fire less that
    of label-0 rows; null measures never fire.  Candidates are the present
    threshold and every value of the measure; ties go to the smallest.  Shares
    are compared as integers.  Without rows of both labels only signal and
    threshold are filled.

    The rows are reduced to labels per distinct value, whose running sums give
    the rows on either side of every threshold at once.
    """
    bot, human = ((F.col("is_bot_label") == y).cast("long") for y in (1, 0))
    measures = [F.struct(F.lit(r.signal).alias("signal"), F.col(r.measure).cast("double").alias("value")) for r in rules]
    labelled = scored.select(bot.alias("bot"), human.alias("human"), F.inline(F.array(*measures)))
    known = F.col("value").isNotNull().cast("long")
    found = labelled.groupBy("signal", "value").agg(F.sum("bot").alias("all_bots"), F.sum("human").alias("all_humans"))
    found = found.withColumns({"bots": F.coalesce("all_bots", F.lit(0)) * known, "humans": F.coalesce("all_humans", F.lit(0)) * known})
    present = scored.sparkSession.createDataFrame(
        [(r.signal, r.threshold, r.comparison) for r in rules], "signal string, threshold double, comparison string"
    )
    zeros = present.select("signal", F.col("threshold").alias("value"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    values = found.unionByName(zeros).groupBy("signal", "value").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    sums = running_sums(values, ("signal",), _COUNTS).where("value IS NOT NULL").join(F.broadcast(present), "signal")

    def firing(count: str):
        below, at, total = F.col(f"{count}_before"), F.col(count), F.col(f"{count}_total")
        return F.when(F.col("comparison") == "<", below).when(F.col("comparison") == ">=", total - below).otherwise(total - below - at)

    total_bots, total_humans = F.col("all_bots_total"), F.col("all_humans_total")
    whole = "decimal(38,0)"
    lead = firing("bots").cast("decimal(19,0)") * total_humans.cast("decimal(18,0)") - firing("humans").cast("decimal(19,0)") * total_bots.cast("decimal(18,0)")
    share = F.try_divide(firing("bots"), total_bots) - F.try_divide(firing("humans"), total_humans)
    judged = sums.select("signal", "threshold", "value", lead.cast(whole).alias("lead"), share.alias("separation"))
    best = F.max_by(F.struct("value", "separation"), F.struct("lead", -F.col("value")))
    return judged.groupBy("signal", "threshold").agg(
        F.max(F.when(F.col("value") == F.col("threshold"), F.col("separation"))).alias("separation"), best.alias("best")
    ).select(
        "signal", "threshold", "separation",
        F.when(F.col("separation").isNotNull(), F.col("best.value")).alias("best_threshold"),
        F.when(F.col("separation").isNotNull(), F.col("best.separation")).alias("best_separation"),
    )

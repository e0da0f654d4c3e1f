"""Scoring operators: flags, weighted scores, tiers and the review queue.

Scoring is a chain of projections over the clean rows: no shuffle, one
whole-stage-codegen span.  Weight sets from the rule table enter the
projection through one scalar subquery, so the same plan scores any set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.functions.numeric import HALF_EVEN, ratio
from acctguard.functions.rules import DEFAULT_RULES, Rule, tier_of, total_weight
from acctguard.schema import FLAG_COLUMNS, SCORED_COLUMNS, TIERS


def signal_flags(clean: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Add one 0/1 BIGINT flag column per rule, in rule order."""
    return clean.withColumns({r.name: r.flag() for r in rules})


def score_from_flags(raw_score: Column, total: Column | int) -> Column:
    """raw / total * 100 rounded exactly to one decimal, halves to even; null if total is 0.

    With a fixed total both numbers are small.  A double then tells every
    quotient from a tie, so no decimals are needed.
    """
    if not isinstance(total, Column) and 0 < total < 1_000_000:
        return F.rint(raw_score * F.lit(1000) / F.lit(int(total))) / 10.0
    total_col = total if isinstance(total, Column) else F.lit(int(total))
    return ratio(raw_score, total_col, 1, HALF_EVEN, scale=100)


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def risk_scores(
    flagged: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    weights: dict[str, Column] | None = None,
    total: Column | int | None = None,
) -> DataFrame:
    """Add raw_score, risk_score and signals_triggered.

    ``weights`` may give a column per rule (for weights read from a
    table) with ``total`` their sum; by default each rule's own weight
    is used and the divisor is the sum of the rule weights.
    """
    if weights is None:
        weights = {r.name: F.lit(r.weight) for r in rules}
        total = total_weight(rules)
    elif total is None:
        total = _sum([weights[r.name] for r in rules])
    raw = _sum([F.col(r.name) * weights[r.name] for r in rules]).cast("long")
    return flagged.withColumn("raw_score", raw).withColumns(
        {
            "risk_score": score_from_flags(F.col("raw_score"), total),
            "signals_triggered": _sum([F.col(r.name) for r in rules]).cast("long"),
        }
    )


def risk_tiers(scored: DataFrame) -> DataFrame:
    """Add risk_tier from the rounded score: below 25 Low, below 55 Medium, else High."""
    return scored.withColumn("risk_tier", tier_of(F.col("risk_score")))


def score_accounts(clean: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The 25-column scored table: clean columns, flags, then the four score columns.

    Flags and the raw score come from one projection, the rounded score
    and the tier from a second one over it.
    """
    flags = {r.name: r.flag() for r in rules}
    raw = _sum([flags[r.name] * F.lit(r.weight) for r in rules]).cast("long")
    fired = _sum(list(flags.values())).cast("long")
    with_flags = clean.select(
        *clean.columns,
        *[flags[r.name].alias(r.name) for r in rules],
        raw.alias("raw_score"),
        fired.alias("signals_triggered"),
    )
    score = score_from_flags(F.col("raw_score"), total_weight(rules))
    return with_flags.select(
        *clean.columns,
        *[r.name for r in rules],
        "raw_score",
        score.alias("risk_score"),
        "signals_triggered",
        tier_of(score).alias("risk_tier"),
    )


def risk_explanations(scored: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Why each account scored what it did: the rules it fired, heaviest first.

    One row per scored row with a non-zero score: user_id, risk_score,
    risk_tier, fired (the fired rules as (signal, weight, description)
    structs, by weight descending, then rule order) and explanation, the
    same as text, for example ``extreme_posts (+25): posts/day > 100``.
    A projection only; no shuffle.
    """
    entries = [
        F.when(
            F.col(r.name) == 1,
            F.struct(
                F.lit(-r.weight).alias("_order"),
                F.lit(i).alias("_rule"),
                F.lit(r.name).alias("signal"),
                F.lit(r.weight).cast("long").alias("weight"),
                F.lit(r.description).alias("description"),
            ),
        )
        for i, r in enumerate(rules)
    ]
    fired = F.array_sort(F.array_compact(F.array(*entries)))
    shown = F.transform(fired, lambda e: F.struct(e["signal"], e["weight"], e["description"]))
    text = F.array_join(
        F.transform(
            fired,
            lambda e: F.format_string("%s (+%d): %s", e["signal"], e["weight"], e["description"]),
        ),
        "; ",
    )
    return scored.where(F.col("raw_score") > 0).select(
        "user_id", "risk_score", "risk_tier", shown.alias("fired"), text.alias("explanation")
    )


def review_queue(scored: DataFrame, tier: str = "High") -> DataFrame:
    """Every row of ``tier`` with all columns, highest score first, no limit.

    Ties are broken by user_id and then the other columns, so the order
    is reproducible.  The sort is a range-partitioned distributed sort;
    nothing is gathered to one task.
    """
    rest = [F.col(c).asc_nulls_first() for c in scored.columns if c not in ("risk_score", "user_id")]
    return scored.where(F.col("risk_tier") == tier).orderBy(F.desc("risk_score"), F.asc("user_id"), *rest)


def queue_changes(old: DataFrame, new: DataFrame, tier: str = "High") -> DataFrame:
    """(user_id, change, old_score, new_score) for each account with a row of ``tier`` in either scored table.

    change is 'entered', 'stayed' or 'left'.  Scores are the highest of the
    account's rows, null where it has none.  Both tables go through one
    aggregation, which needs neither a sort nor a join.
    """

    def side(scored: DataFrame, is_new: bool) -> DataFrame:
        return scored.select("user_id", "risk_score", (F.col("risk_tier") == tier).alias("queued"), F.lit(is_new).alias("is_new"))

    def most(column: str, is_new: bool) -> Column:
        return F.max(F.when(F.col("is_new") == is_new, F.col(column)))

    both = side(old, False).unionByName(side(new, True)).groupBy("user_id").agg(
        most("risk_score", False).alias("old_score"), most("risk_score", True).alias("new_score"),
        F.coalesce(most("queued", False), F.lit(False)).alias("was"), F.coalesce(most("queued", True), F.lit(False)).alias("now"),
    )
    change = F.when(F.col("was") & F.col("now"), "stayed").when(F.col("now"), "entered").otherwise("left")
    return both.where("was OR now").select("user_id", change.alias("change"), "old_score", "new_score")


def rule_summary(scored: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Per rule: signal, weight, hits and description, in rule order (one pass)."""
    hits = scored.agg(*[F.coalesce(F.sum(r.name), F.lit(0)).cast("long").alias(r.name) for r in rules])
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(r.name).alias("signal"),
                    F.lit(r.weight).cast("long").alias("weight"),
                    F.col(r.name).alias("hits"),
                    F.lit(r.description).alias("description"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return hits.select(rows).orderBy("ordinal").select("signal", "weight", "hits", "description")


def tier_distribution(scored: DataFrame) -> DataFrame:
    """Accounts and share per tier; always the three tiers, Low to High."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("risk_tier") == t).alias(t) for t in TIERS],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(t).alias("risk_tier"),
                    F.col(t).cast("long").alias("accounts"),
                    ratio(F.col(t), F.col("total"), 1, HALF_EVEN, scale=100).alias("pct"),
                )
                for i, t in enumerate(TIERS)
            ]
        )
    )
    return counts.select(rows).orderBy("ordinal").select("risk_tier", "accounts", "pct")


# --- weight sets from the rule table ------------------------------------------------


def weight_sets(rule_weights: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """(weight_set, weights): every stored set with its weight per rule and their total.

    Signal names are compared without case and surrounding spaces.  Several
    rows of a set for one signal add up, a signal without a row weighs 0, and
    rows that name no rule are ignored.
    """
    signal = F.lower(F.trim(F.col("signal")))
    wide = rule_weights.groupBy("weight_set").agg(
        *[F.coalesce(F.sum(F.when(signal == r.name, F.col("weight"))), F.lit(0)).cast("long").alias(r.name) for r in rules]
    )
    total = _sum([F.col(r.name) for r in rules]).alias("total")
    return wide.select("weight_set", F.struct(*[r.name for r in rules], total).alias("weights"))


def _scored_by(rows: DataFrame, weights: Column, rules: tuple[Rule, ...]) -> DataFrame:
    """Score and tier by a column of weights; a total of 0 gives neither."""
    return risk_tiers(risk_scores(rows, rules, weights={r.name: weights[r.name] for r in rules}, total=weights["total"]))


def score_with_weight_set(
    flagged: DataFrame, rule_weights: DataFrame, weight_set: str = "default", rules: tuple[Rule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Score flagged rows with a named weight set from the rule table.

    A signal without a row in the set weighs 0; a set whose weights sum
    to 0 gives a null score and a null tier, and so does an unknown set.
    """
    chosen = weight_sets(rule_weights, rules).where(F.col("weight_set") == weight_set).select("weights").scalar()
    return _scored_by(flagged.withColumn("_weights", chosen), F.col("_weights"), rules).select(*SCORED_COLUMNS)


def score_with_weight_sets(
    flagged: DataFrame, rule_weights: DataFrame, weight_set: str | None = None, rules: tuple[Rule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Score every flagged row with each stored weight set, or with the one named: weight_set, then the scored columns.

    The sets are a small table by nature; all of them reach the rows as one
    value, so the rows are read once and never shuffled.
    """
    sets = weight_sets(rule_weights, rules)
    if weight_set is not None:
        sets = sets.where(F.col("weight_set") == weight_set)
    applied = flagged.withColumn("_set", F.explode(sets.agg(F.collect_list(F.struct("weight_set", "weights"))).scalar()))
    return _scored_by(applied, F.col("_set.weights"), rules).select("_set.weight_set", *SCORED_COLUMNS)


def flag_patterns(scored: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS) -> DataFrame:
    """Rows per combination of flags, with labelled bots and humans.

    At most 2**8 rows whatever the input size: every what-if over the
    weights can then be evaluated on this table instead of the rows.
    """
    label = F.col("is_bot_label")
    return scored.groupBy(*flags).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(label == 1).alias("bots"),
        F.count_if(label == 0).alias("humans"),
    )


def weight_set_comparison(
    scored: DataFrame, rule_weights: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Tiers and labelled bots per weight set, three rows per set.

    The rows are first reduced to their flag patterns, at most 256, and each
    set scores these.  The work over the account rows is one aggregation,
    whatever the number of sets.
    """
    patterns = flag_patterns(scored, tuple(r.name for r in rules))
    patterns = patterns.agg(F.collect_list(F.struct(*patterns.columns))).scalar()
    pairs = weight_sets(rule_weights, rules).withColumn("_pattern", F.explode_outer(patterns))
    evaluated = _scored_by(pairs.select("weight_set", "weights", "_pattern.*"), F.col("weights"), rules)
    per_set = evaluated.groupBy("weight_set").agg(
        *[F.sum(F.when(F.col("risk_tier") == t, F.col("accounts")).otherwise(0)).alias(f"{t}__accounts") for t in TIERS],
        *[F.sum(F.when(F.col("risk_tier") == t, F.col("bots")).otherwise(0)).alias(f"{t}__bots") for t in TIERS],
        F.sum("bots").alias("all_bots"),
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(t).alias("risk_tier"),
                    F.col(f"{t}__accounts").cast("long").alias("accounts"),
                    F.col(f"{t}__bots").cast("long").alias("labelled_bots"),
                    ratio(F.col(f"{t}__bots"), F.col("all_bots"), 1, HALF_EVEN, scale=100).alias("pct_of_bots"),
                )
                for i, t in enumerate(TIERS)
            ]
        )
    )
    return (
        per_set.select("weight_set", rows)
        .orderBy("weight_set", "ordinal")
        .select("weight_set", "risk_tier", "accounts", "labelled_bots", "pct_of_bots")
    )


__all__ = [
    "signal_flags",
    "risk_scores",
    "risk_tiers",
    "score_accounts",
    "review_queue",
    "risk_explanations",
    "rule_summary",
    "tier_distribution",
    "weight_sets",
    "score_with_weight_set",
    "score_with_weight_sets",
    "flag_patterns",
    "weight_set_comparison",
]

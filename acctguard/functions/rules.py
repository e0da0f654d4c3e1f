"""The risk rules: eight weighted signals over a clean account row.

A rule is a name, a weight, a description and a predicate.  Its flag is
1 when the predicate holds and 0 otherwise, so a comparison with a null
value gives 0.  Rule sets are plain tuples, so callers can score with
any weights or predicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    weight: int
    description: str
    predicate: Callable[[], Column]

    def flag(self) -> Column:
        return F.when(self.predicate(), F.lit(1)).otherwise(F.lit(0)).cast("long")


# The standard rules: (flag column, weight, description), in scoring order.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("high_login_freq", 20, "logins/day > 10", lambda: F.col("logins_per_day") > 10),
    Rule(
        "new_high_activity",
        20,
        "account <60d AND posts >20/day",
        lambda: (F.col("account_age_days") < 60) & (F.col("posts_per_day") > 20),
    ),
    Rule("extreme_posts", 25, "posts/day > 100", lambda: F.col("posts_per_day") > 100),
    Rule("low_ff_ratio", 15, "followers/following < 0.1", lambda: F.col("ff_ratio") < 0.1),
    Rule("location_hopping", 15, "location_changes > 5 in 30d", lambda: F.col("location_changes") > 5),
    Rule("failed_login_flag", 15, "failed_logins > 5 in 7d", lambda: F.col("failed_logins") > 5),
    Rule("community_reported", 20, "reports >= 3", lambda: F.col("reports") >= 3),
    Rule("incomplete_profile", 10, "profile_completeness < 0.40", lambda: F.col("profile_completeness") < 0.40),
)


@dataclass(frozen=True)
class MeasureRule:
    """A rule that compares one measure with a threshold."""

    signal: str
    measure: str
    comparison: str
    threshold: float


# The standard rules that test a single measure, taken apart for tuning.
MEASURE_RULES: tuple[MeasureRule, ...] = (
    MeasureRule("high_login_freq", "logins_per_day", ">", 10.0),
    MeasureRule("extreme_posts", "posts_per_day", ">", 100.0),
    MeasureRule("low_ff_ratio", "ff_ratio", "<", 0.1),
    MeasureRule("location_hopping", "location_changes", ">", 5.0),
    MeasureRule("failed_login_flag", "failed_logins", ">", 5.0),
    MeasureRule("community_reported", "reports", ">=", 3.0),
    MeasureRule("incomplete_profile", "profile_completeness", "<", 0.40),
)

# The same predicates as DuckDB SQL text, for the reference queries.
DEFAULT_RULE_SQL = {
    "high_login_freq": "logins_per_day > 10",
    "new_high_activity": "account_age_days < 60 AND posts_per_day > 20",
    "extreme_posts": "posts_per_day > 100",
    "low_ff_ratio": "ff_ratio < 0.1",
    "location_hopping": "location_changes > 5",
    "failed_login_flag": "failed_logins > 5",
    "community_reported": "reports >= 3",
    "incomplete_profile": "profile_completeness < 0.40",
}

# Tier bands on the one-decimal score: below 25 Low, below 55 Medium, else High.
TIER_BANDS = ((25.0, "Low"), (55.0, "Medium"))
TOP_TIER = "High"


def total_weight(rules: tuple[Rule, ...] = DEFAULT_RULES) -> int:
    return sum(r.weight for r in rules)


def with_weights(weights: dict[str, int], rules: tuple[Rule, ...] = DEFAULT_RULES) -> tuple[Rule, ...]:
    """The same predicates under other weights; a rule missing from ``weights`` weighs 0."""
    return tuple(Rule(r.name, int(weights.get(r.name, 0)), r.description, r.predicate) for r in rules)


def tier_of(score: Column) -> Column:
    """Low, Medium or High from a rounded score; null stays null."""
    out = None
    for bound, name in TIER_BANDS:
        out = F.when(score < bound, F.lit(name)) if out is None else out.when(score < bound, F.lit(name))
    return out.when(score.isNotNull(), F.lit(TOP_TIER))


def sql_tier_of(score: str) -> str:
    parts = " ".join(f"WHEN {score} < {bound} THEN '{name}'" for bound, name in TIER_BANDS)
    return f"(CASE {parts} WHEN {score} IS NOT NULL THEN '{TOP_TIER}' END)"

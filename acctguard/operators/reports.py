"""Analyst reports over the scored table.

Two families answer the same questions: the longer reports (top 20 or
15, SQL-style rounding, halves away from zero) and the brief reports
(top 10, halves to even).  Each is one parameterised function; presets
give the two forms.  Every ordering ends in tie-breakers on the output
columns so results are reproducible; top-k plans as a bounded
take-ordered, never a global sort.  Means are exact: values are summed
in integer units and the ratio is rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.functions.numeric import HALF_EVEN, HALF_UP, mean_from_units, ratio, units
from acctguard.schema import FLAG_COLUMNS, TIERS


def _tie_break(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def top_rows(
    df: DataFrame, where: Column, sort_col: str, columns: list[str], limit: int | None
) -> DataFrame:
    """Rows meeting ``where``, by ``sort_col`` descending, then the output columns ascending."""
    ordered = (
        df.where(where)
        .select(*columns)
        .orderBy(F.col(sort_col).desc_nulls_last(), *_tie_break([c for c in columns if c != sort_col]))
    )
    return ordered.limit(limit) if limit is not None else ordered


def abnormal_logins(scored: DataFrame, limit: int = 20, threshold: float = 10.0, brief: bool = False) -> DataFrame:
    """Accounts logging in more than ``threshold`` times a day, most first."""
    columns = (
        ["user_id", "logins_per_day", "risk_score", "risk_tier"]
        if brief
        else ["user_id", "logins_per_day", "posts_per_day", "risk_score", "risk_tier"]
    )
    return top_rows(scored, F.col("logins_per_day") > threshold, "logins_per_day", columns, limit)


def new_account_bursts(
    scored: DataFrame, limit: int | None = None, max_age_days: int = 30, min_posts: float = 20.0, brief: bool = False
) -> DataFrame:
    """Accounts younger than ``max_age_days`` posting more than ``min_posts`` a day, busiest first."""
    columns = (
        ["user_id", "account_age_days", "posts_per_day", "risk_score", "risk_tier"]
        if brief
        else ["user_id", "account_age_days", "posts_per_day", "logins_per_day", "followers", "following", "risk_score"]
    )
    where = (F.col("account_age_days") < max_age_days) & (F.col("posts_per_day") > min_posts)
    return top_rows(scored, where, "posts_per_day", columns, limit)


def location_hoppers(scored: DataFrame, limit: int = 20, threshold: int = 5, brief: bool = False) -> DataFrame:
    """Accounts with more than ``threshold`` location changes in 30 days, most first."""
    columns = (
        ["user_id", "location_changes", "failed_logins", "risk_score", "risk_tier"]
        if brief
        else ["user_id", "location_changes", "failed_logins", "ip_address", "risk_score", "risk_tier"]
    )
    return top_rows(scored, F.col("location_changes") > threshold, "location_changes", columns, limit)


def priority_queue(scored: DataFrame, limit: int = 25, min_signals: int = 3, tier: str = "High") -> DataFrame:
    """The top-scoring accounts of ``tier`` with at least ``min_signals`` signals."""
    columns = [
        "user_id",
        "signals_triggered",
        "risk_score",
        "account_age_days",
        "posts_per_day",
        "logins_per_day",
        "location_changes",
        "failed_logins",
        "profile_completeness",
        "ff_ratio",
    ]
    where = (F.col("risk_tier") == tier) & (F.col("signals_triggered") >= min_signals)
    return top_rows(scored, where, "risk_score", columns, limit)


def shared_ips(
    scored: DataFrame, limit: int = 15, min_accounts: int = 2, brief: bool = False
) -> DataFrame:
    """Addresses used by at least ``min_accounts`` rows, most used first.

    The long form groups null addresses together and rounds the mean
    score half away from zero; the brief form drops null addresses,
    rounds halves to even and orders by the count alone.  Partial
    aggregation absorbs hot addresses (a carrier NAT) before the shuffle.
    """
    rows = scored.where(F.col("ip_address").isNotNull()) if brief else scored
    score_units = units(F.col("risk_score"), 1)
    grouped = rows.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum(score_units).alias("_units"),
        F.count(score_units).alias("_scores"),
        F.count_if(F.col("risk_tier") == "High").alias("high"),
        F.count_if(F.col("risk_tier") == "Medium").alias("medium"),
    ).where(F.col("account_count") >= min_accounts)
    mode = HALF_EVEN if brief else HALF_UP
    avg = mean_from_units(F.col("_units"), F.col("_scores"), 1, mode, unit_digits=1).alias("avg_risk_score")
    if brief:
        out = grouped.select(
            "ip_address", F.col("account_count").cast("long"), avg, F.col("high").cast("long").alias("high_risk_count")
        )
        order = [F.col("account_count").desc(), *_tie_break(["ip_address", "avg_risk_score", "high_risk_count"])]
    else:
        out = grouped.select(
            "ip_address",
            F.col("account_count").cast("long"),
            avg,
            F.col("high").cast("long").alias("high_risk_accounts"),
            F.col("medium").cast("long").alias("medium_risk_accounts"),
        )
        order = [
            F.col("account_count").desc(),
            F.col("avg_risk_score").desc_nulls_last(),
            *_tie_break(["ip_address", "high_risk_accounts", "medium_risk_accounts"]),
        ]
    return out.orderBy(*order).limit(limit)


# Columns profiled per tier: (output name, source column, decimals).
PROFILE_MEANS = (
    ("avg_profile_completeness", "profile_completeness", 3),
    ("avg_posts_per_day", "posts_per_day", 2),
    ("avg_logins_per_day", "logins_per_day", 2),
    ("avg_ff_ratio", "ff_ratio", 4),
    ("avg_risk_score", "risk_score", 1),
)


def tier_profile(scored: DataFrame) -> DataFrame:
    """Count and exact means per tier present, by mean score descending (halves away from zero)."""
    aggs = [F.count(F.lit(1)).alias("user_count")]
    for name, source, _ in PROFILE_MEANS:
        u = units(F.col(source))
        aggs += [F.sum(u).alias(f"{name}__sum"), F.count(u).alias(f"{name}__n")]
    grouped = scored.groupBy("risk_tier").agg(*aggs)
    means = [
        mean_from_units(F.col(f"{name}__sum"), F.col(f"{name}__n"), digits, HALF_UP).alias(name)
        for name, _, digits in PROFILE_MEANS
    ]
    return grouped.select("risk_tier", F.col("user_count").cast("long"), *means).orderBy(
        F.col("avg_risk_score").desc_nulls_last(), F.col("risk_tier").asc_nulls_first()
    )


BRIEF_PROFILE_MEANS = (
    ("avg_completeness", "profile_completeness"),
    ("avg_posts_per_day", "posts_per_day"),
    ("avg_logins_per_day", "logins_per_day"),
    ("avg_ff_ratio", "ff_ratio"),
)


def tier_profile_brief(scored: DataFrame, digits: int = 3) -> DataFrame:
    """Three rows, Low to High: count and means to ``digits`` decimals, halves to even.

    A tier without rows shows nulls, its count included.  One global
    aggregation with a conditional sum per tier; no join.
    """
    tier = F.col("risk_tier")
    aggs = []
    for t in TIERS:
        aggs.append(F.count_if(tier == t).alias(f"{t}__count"))
        for name, source in BRIEF_PROFILE_MEANS:
            u = F.when(tier == t, units(F.col(source)))
            aggs += [F.sum(u).alias(f"{t}__{name}__sum"), F.count(u).alias(f"{t}__{name}__n")]
    wide = scored.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordinal"),
                    F.lit(t).alias("risk_tier"),
                    F.when(F.col(f"{t}__count") > 0, F.col(f"{t}__count").cast("long")).alias("user_count"),
                    *[
                        F.when(
                            F.col(f"{t}__count") > 0,
                            mean_from_units(F.col(f"{t}__{name}__sum"), F.col(f"{t}__{name}__n"), digits, HALF_EVEN),
                        ).alias(name)
                        for name, _ in BRIEF_PROFILE_MEANS
                    ],
                )
                for i, t in enumerate(TIERS)
            ]
        )
    )
    return wide.select(rows).orderBy("ordinal").drop("ordinal")


def signal_frequency(
    scored: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS, brief: bool = False
) -> DataFrame:
    """Hits and per cent of rows per signal, most frequent first; one pass over the rows.

    The long form rounds halves away from zero; the brief form names its
    columns triggered_count and triggered_pct and rounds halves to even.
    """
    wide = scored.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in flags],
    )
    mode = HALF_EVEN if brief else HALF_UP
    count_name, pct_name = ("triggered_count", "triggered_pct") if brief else ("triggered", "pct")
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("signal"),
                    F.col(f).alias(count_name),
                    ratio(F.col(f), F.col("_rows"), 1, mode, 100).alias(pct_name),
                )
                for f in flags
            ]
        )
    )
    return wide.select(rows).orderBy(F.col(count_name).desc(), F.col("signal").asc())


# Age cohorts: (upper bound exclusive, label); the rest (null age included) is the last label.
AGE_BUCKETS = ((7, "0-7 days"), (30, "8-30 days"), (90, "31-90 days"), (365, "91-365 days"))
LAST_AGE_BUCKET = "1+ year"


def age_bucket(age: Column) -> Column:
    out = None
    for bound, label in AGE_BUCKETS:
        out = F.when(age < bound, F.lit(label)) if out is None else out.when(age < bound, F.lit(label))
    return out.otherwise(F.lit(LAST_AGE_BUCKET))


def age_cohorts(scored: DataFrame) -> DataFrame:
    """Per age cohort: size, High rows (null when none), High share and mean score."""
    high = F.col("risk_tier") == "High"
    score_units = units(F.col("risk_score"), 1)
    grouped = scored.groupBy(age_bucket(F.col("account_age_days")).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(high).alias("_high"),
        F.sum(score_units).alias("_units"),
        F.count(score_units).alias("_scores"),
        F.min("account_age_days").alias("_min_age"),
    )
    return grouped.select(
        "age_bucket",
        F.col("total_accounts").cast("long"),
        F.when(F.col("_high") > 0, F.col("_high").cast("long")).alias("high_risk"),
        ratio(F.col("_high"), F.col("total_accounts"), 1, HALF_UP, 100).alias("high_risk_pct"),
        mean_from_units(F.col("_units"), F.col("_scores"), 1, HALF_UP, unit_digits=1).alias("avg_risk_score"),
        "_min_age",
    ).orderBy(F.col("_min_age").asc_nulls_last(), "age_bucket").drop("_min_age")

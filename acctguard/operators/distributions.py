"""The numbers behind the distribution charts, as Spark aggregates.

Each statistic is a small aggregate over the scored rows: histogram
counts, a correlation matrix from integer sums, grid densities and
box-plot statistics from a value histogram.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.functions.numeric import units
from acctguard.operators.ranks import exact_quantiles
from acctguard.schema import FLAG_COLUMNS, TIERS
from acctguard.session import checkpoint_dir

HISTOGRAM_BINS = 29


def score_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Accounts per tier in ``bins`` equal score bins on [0, 100]; exactly 3 x ``bins`` rows.

    Bin b holds 100(b-1)/bins <= s < 100b/bins, and the last bin also
    holds 100.  The bin is found on the score in tenths with integer
    arithmetic, so scores on an edge fall the same way in every engine.
    One global aggregation with a conditional count per (tier, bin).
    """
    tenths = units(F.col("risk_score"), 1)
    b = F.least(F.floor(tenths * bins / 1000) + 1, F.lit(bins))
    binned = scored.select("risk_tier", F.when(tenths.isNotNull(), b).alias("_bin"))
    wide = binned.agg(
        *[
            F.count_if((F.col("risk_tier") == t) & (F.col("_bin") == k)).alias(f"{t}__{k}")
            for t in TIERS
            for k in range(1, bins + 1)
        ]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("risk_tier"),
                    F.lit(k).cast("long").alias("bin"),
                    (F.lit(100.0 * (k - 1)) / bins).alias("bin_start"),
                    (F.lit(100.0 * k) / bins).alias("bin_end"),
                    F.col(f"{t}__{k}").cast("long").alias("accounts"),
                )
                for t in TIERS
                for k in range(1, bins + 1)
            ]
        )
    )
    return wide.select(rows)


def _pair_sums(scored: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f"s__{f}") for f in flags]
    aggs += [
        F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)).cast("long").alias(f"p__{a}__{b}")
        for a, b in itertools.combinations(flags, 2)
    ]
    return scored.agg(*aggs)


def _pair(a: str, b: str, flags: tuple[str, ...]) -> str:
    i, j = sorted((flags.index(a), flags.index(b)))
    return f"p__{flags[i]}__{flags[j]}"


def _pair_rows(scored: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    """One row per ordered flag pair: signal_a, signal_b, n, sum_a, sum_b, sum_ab (all integers)."""
    sums = _pair_sums(scored, flags)

    def both(a, b):
        return F.col(f"s__{a}") if a == b else F.col(_pair(a, b, flags))

    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("signal_a"),
                    F.lit(b).alias("signal_b"),
                    F.col("n").alias("n"),
                    F.col(f"s__{a}").alias("sum_a"),
                    F.col(f"s__{b}").alias("sum_b"),
                    both(a, b).alias("sum_ab"),
                )
                for a in flags
                for b in flags
            ]
        )
    )
    return sums.select(rows)


def signal_correlation(scored: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of flags, 64 rows.

    Derived from one aggregation of the row count, the flag sums and the
    pairwise product sums, reshaped to one row per pair.  The moments
    are exact integers (DECIMAL(38, 0)); the correlation is null when a
    flag is constant or there are no rows, and the diagonal is exactly 1.0
    otherwise.
    """
    pairs = _pair_rows(scored, flags)
    d = "decimal(38,0)"
    n, sa, sb, sab = (F.col(c).cast(d) for c in ("n", "sum_a", "sum_b", "sum_ab"))
    var_a = n * sa - sa * sa
    var_b = n * sb - sb * sb
    r = (n * sab - sa * sb).cast("double") / (F.sqrt(var_a.cast("double")) * F.sqrt(var_b.cast("double")))
    clipped = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    same = F.col("signal_a") == F.col("signal_b")
    corr = F.when((var_a > 0) & (var_b > 0), F.when(same, F.lit(1.0)).otherwise(clipped))
    return pairs.select("signal_a", "signal_b", corr.alias("correlation"))


def signal_cooccurrence(scored: DataFrame, flags: tuple[str, ...] = FLAG_COLUMNS) -> DataFrame:
    """Rows on which both flags fire, for every ordered pair (64 rows); diagonal = hits."""
    return _pair_rows(scored, flags).select("signal_a", "signal_b", F.col("sum_ab").alias("both"))


def login_post_density(scored: DataFrame, logins_width: float = 1.0, posts_width: float = 10.0) -> DataFrame:
    """Accounts per tier and (logins, posts) grid cell; empty cells are absent."""
    return scored.groupBy(
        "risk_tier",
        F.floor(F.col("logins_per_day") / logins_width).alias("logins_cell"),
        F.floor(F.col("posts_per_day") / posts_width).alias("posts_cell"),
    ).agg(F.count(F.lit(1)).alias("accounts"))


def age_score_density(scored: DataFrame, age_width: int = 30) -> DataFrame:
    """Accounts per tier, age band and exact score; empty combinations are absent."""
    return scored.groupBy(
        "risk_tier",
        F.floor(F.col("account_age_days") / age_width).alias("age_cell"),
        "risk_score",
    ).agg(F.count(F.lit(1)).alias("accounts"))


# --- box plots ------------------------------------------------------------------------


def tier_value_histogram(scored: DataFrame, value_col: str = "ff_ratio") -> DataFrame:
    """(risk_tier, value, n) over the non-null values; the shuffle carries distinct values only.

    The histogram is checkpointed, since what is built on it reads it several times.
    """
    checkpoint_dir(scored.sparkSession)
    return (
        scored.where(F.col(value_col).isNotNull())
        .groupBy("risk_tier", F.col(value_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )


def quartile_fences(hist: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per tier: n, q1, median, q3 (linear interpolation) and the outlier fences."""
    q1, median, q3 = (F.col("quantiles")[i] for i in range(3))
    return exact_quantiles(hist, ("risk_tier",), (0.25, 0.5, 0.75)).select(
        "risk_tier",
        "n",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(whisker) * (q3 - q1)).alias("low_fence"),
        (q3 + F.lit(whisker) * (q3 - q1)).alias("high_fence"),
    )


def ratio_box_stats(scored: DataFrame, value_col: str = "ff_ratio", whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per tier with a non-null value.

    Everything comes from the (tier, value, count) histogram: first the
    quartiles, then, with the fences they give, the whiskers and the outlier
    count as one aggregate.  No task holds all values of a tier.
    """
    hist = tier_value_histogram(scored, value_col)
    fenced = hist.join(F.broadcast(quartile_fences(hist, whisker)).withColumnRenamed("n", "_total"), "risk_tier")
    v = F.col("value")
    inside = (v >= F.col("low_fence")) & (v <= F.col("high_fence"))
    return fenced.groupBy("risk_tier").agg(
        F.first("_total").cast("long").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("low_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("high_fence"), v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("long").alias("outliers"),
    )


def ratio_outliers(scored: DataFrame, value_col: str = "ff_ratio", whisker: float = 1.5) -> DataFrame:
    """Every row whose value lies outside its tier's fences; no limit, repeated rows kept."""
    fences = quartile_fences(tier_value_histogram(scored, value_col), whisker)
    v = F.col(value_col)
    return (
        scored.join(F.broadcast(fences.select("risk_tier", "low_fence", "high_fence")), "risk_tier")
        .where((v < F.col("low_fence")) | (v > F.col("high_fence")))
        .select("user_id", "risk_tier", value_col)
    )

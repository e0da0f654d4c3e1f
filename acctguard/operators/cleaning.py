"""Cleaning operators for the account export.

The order is fixed: exact duplicates go first, medians are taken over
the deduplicated rows before any capping, then caps, the completeness
clamp, integer truncation and finally the follower ratio on the capped
integer counts.

Scale notes.  Deduplication is the one shuffle of every column; its
map-side partial aggregation removes copies before they travel.  Exact
medians are taken from a (column, value, count) histogram: the shuffle
carries distinct values only, and the ranks are found range by range, so no
task holds all values of a column.  The fill values enter the row
projection as scalar subqueries over the same deduplicated input, whose
exchange Spark reuses, so the export is scanned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.functions.numeric import HALF_EVEN, div_round
from acctguard.operators.ranks import exact_quantiles
from acctguard.schema import COUNT_COLUMNS, DOUBLE_COLUMNS, INTEGER_COLUMNS, NUMERIC_COLUMNS

# Upper caps per measure (no lower caps; the account age is never capped).
DEFAULT_CAPS: tuple[tuple[str, float], ...] = (
    ("posts_per_day", 500.0),
    ("logins_per_day", 100.0),
    ("location_changes", 60.0),
    ("failed_logins", 100.0),
    ("followers", 1_000_000.0),
    ("following", 50_000.0),
    ("reports", 50.0),
)

# Completeness is a share and is clamped into [0, 1].
CLAMP_COLUMN = "profile_completeness"
CLAMP_RANGE = (0.0, 1.0)

_COUNT = "_rows"
_FILLS = "_fills"


def _keep_types(df: DataFrame, name: str, value: Column) -> Column:
    return value.cast(df.schema[name].dataType).alias(name)


def _replace(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


# --- deduplication -----------------------------------------------------------


def row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row once with the number of times it occurs (nulls compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COUNT))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows; nulls compare equal and strings compare exactly."""
    return df.dropDuplicates()


def _fence(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-element generator, so later filters stay above it.

    Filters on scored columns would otherwise be pushed below the
    deduplication together with the fill-value subquery: the export would
    then be deduplicated twice, once for the medians and once for the
    filtered rows.  Above the fence both share one exchange.  Deduplication
    reads every column anyway, so the fence costs no pruning.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def dedupe_report(df: DataFrame) -> DataFrame:
    """One row: input_rows, output_rows and dropped_rows of exact deduplication."""
    counted = row_counts(df)
    return counted.agg(
        F.coalesce(F.sum(_COUNT), F.lit(0)).cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("output_rows"),
    ).withColumn("dropped_rows", F.col("input_rows") - F.col("output_rows"))


# --- audits ------------------------------------------------------------------


def null_audit(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Null count per column, listing only columns that have any."""
    columns = tuple(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (
        counts.unpivot([], list(columns), "column_name", "null_count")
        .where(F.col("null_count") > 0)
        .select("column_name", F.col("null_count").cast("long"))
    )


def cap_audit(df: DataFrame, caps: tuple[tuple[str, float], ...] = DEFAULT_CAPS) -> DataFrame:
    """Per capped column, the values strictly above its cap; non-zero counts only."""
    present = [(c, cap) for c, cap in caps if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c) > cap).alias(c) for c, cap in present])
    cap_of = F.create_map(*[x for c, cap in present for x in (F.lit(c), F.lit(float(cap)))])
    return (
        counts.unpivot([], [c for c, _ in present], "column_name", "above_count")
        .where(F.col("above_count") > 0)
        .select("column_name", cap_of[F.col("column_name")].alias("cap"), F.col("above_count").cast("long"))
    )


# --- median filling ----------------------------------------------------------


def value_histogram(df: DataFrame, columns: tuple[str, ...], group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group..., column_name, value, n): how often each value occurs per column, nulls included."""
    long_form = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(group_cols), list(columns), "column_name", "value"
    )
    return long_form.groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def median_fill_values(df: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Exact median fill value of each column with nulls.

    Columns: column_name, fill_value, filled_count.  The median is the
    middle non-null value, or the mean of the two middle values.  An
    all-null column gets a null fill value and a filled count of 0.
    """
    columns = tuple(c for c in columns if c in df.columns)
    medians = exact_quantiles(value_histogram(df, columns), ("column_name",), (0.5,))
    fill = F.col("quantiles")[0]
    return medians.where(F.col("nulls") > 0).select(
        "column_name",
        fill.alias("fill_value"),
        F.when(fill.isNull(), F.lit(0)).otherwise(F.col("nulls")).cast("long").alias("filled_count"),
    )


def fill_with(df: DataFrame, fills: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Replace nulls with the fill values of a (column_name, fill_value) table.

    The values are read through one scalar subquery returning a struct.  It
    is a column of its own first: named once for each filled column, it
    would also be planned once for each.
    """
    columns = tuple(c for c in columns if c in df.columns)
    wide = fills.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("fill_value"))).alias(c) for c in columns]
    )
    filled = df.withColumn(_FILLS, wide.select(F.struct(*columns)).scalar())
    return _replace(filled, {c: F.coalesce(F.col(c).cast("double"), F.col(_FILLS)[c]) for c in columns}).drop(_FILLS)


def fill_with_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls with fixed fill values (for plans that cannot hold a subquery, such as streams)."""
    return _replace(
        df,
        {
            c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double"))
            for c, v in values.items()
            if c in df.columns
        },
    )


def impute_median(df: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Fill nulls in every numeric column with its exact median.

    Returns (filled table, fill values).  Filled count columns are doubles
    until ``coerce_integers`` truncates them.
    """
    fills = median_fill_values(df, columns)
    return fill_with(df, fills, columns), fills


# --- value fixes ---------------------------------------------------------------


def cap_outliers(df: DataFrame, caps: tuple[tuple[str, float], ...] = DEFAULT_CAPS) -> DataFrame:
    """Values strictly above a cap become the cap; nulls and lower values stay."""
    return _replace(
        df,
        {
            c: _keep_types(df, c, F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c)))
            for c, cap in caps
            if c in df.columns
        },
    )


def clamp_range(df: DataFrame, column: str = CLAMP_COLUMN, bounds: tuple[float, float] = CLAMP_RANGE) -> DataFrame:
    """Force ``column`` into ``bounds``; null stays null."""
    lo, hi = bounds
    c = F.col(column)
    fixed = F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    return _replace(df, {column: _keep_types(df, column, fixed)})


def coerce_integers(df: DataFrame, columns: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """Truncate ``columns`` toward zero into BIGINT; nulls stay null."""
    return _replace(df, {c: F.col(c).cast("long") for c in columns if c in df.columns})


def ff_ratio_expr(followers: Column, following: Column) -> Column:
    """followers / (following + 1) rounded exactly to 4 decimals, halves to even.

    Null when either count is null or when following + 1 is 0.
    """
    return div_round(followers.cast("long") * F.lit(10_000), following.cast("long") + 1, HALF_EVEN) / 10_000.0


def follower_ratio(df: DataFrame) -> DataFrame:
    """Add ff_ratio, the smoothed follower-to-following ratio."""
    return df.withColumn("ff_ratio", ff_ratio_expr(F.col("followers"), F.col("following")))


# --- the pipeline ----------------------------------------------------------------


class CleaningResult:
    """The clean table, with the audits the cleaning job reports built on first use."""

    def __init__(self, raw: DataFrame, deduplicated: DataFrame, filled: DataFrame, fills, clean: DataFrame, caps):
        self.raw = raw
        self.deduplicated = deduplicated
        self.filled = filled
        self.fill_values = fills
        self.clean = clean
        self._caps = caps

    @cached_property
    def dedupe_report(self) -> DataFrame:
        return dedupe_report(self.raw)

    @cached_property
    def null_audit(self) -> DataFrame:
        return null_audit(self.deduplicated)

    @cached_property
    def cap_audit(self) -> DataFrame:
        return cap_audit(self.filled, self._caps)


def clean_accounts_with_audits(
    raw: DataFrame,
    caps: tuple[tuple[str, float], ...] = DEFAULT_CAPS,
    dedupe: bool = True,
    fills: DataFrame | dict[str, float | None] | None = None,
) -> CleaningResult:
    """Deduplicate, fill, cap, clamp, truncate and add the follower ratio.

    ``fills`` replaces the medians of this input with given fill values
    (for example those of the export when cleaning update images), as a
    (column_name, fill_value) table or a dict of values.  Callers with
    input known to be free of copies may pass ``dedupe=False`` to skip
    the one full shuffle.  Columns beyond the twelve raw ones pass
    through untouched.
    """
    deduped = _fence(dedupe_rows(raw)) if dedupe else raw
    if fills is None:
        fills = median_fill_values(deduped)
    filled = fill_with_values(deduped, fills) if isinstance(fills, dict) else fill_with(deduped, fills)
    clean = follower_ratio(_fix_values(filled, caps))
    return CleaningResult(raw, deduped, filled, fills, clean, caps)


def _fix_values(df: DataFrame, caps: tuple[tuple[str, float], ...]) -> DataFrame:
    """Caps, the completeness clamp and integer truncation as one projection."""
    cap_of = dict(caps)
    lo, hi = CLAMP_RANGE
    fixed = {}
    for c in df.columns:
        x = F.col(c)
        if c in cap_of:
            x = F.when(x > cap_of[c], F.lit(cap_of[c])).otherwise(x)
        if c == CLAMP_COLUMN:
            x = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
        if c in INTEGER_COLUMNS:
            x = x.cast("long")
        elif c in cap_of or c == CLAMP_COLUMN:
            x = x.cast(df.schema[c].dataType)
        fixed[c] = x
    return df.select(*[fixed[c].alias(c) for c in df.columns])


def clean_accounts(raw: DataFrame, caps: tuple[tuple[str, float], ...] = DEFAULT_CAPS, dedupe: bool = True) -> DataFrame:
    """The clean account table: raw columns (counts as BIGINT) plus ff_ratio."""
    return clean_accounts_with_audits(raw, caps, dedupe).clean


# --- export quality --------------------------------------------------------------


def raw_validation_report(raw: DataFrame, caps: tuple[tuple[str, float], ...] = DEFAULT_CAPS) -> DataFrame:
    """Quality profile per measure column of the export, NaN kept apart from null.

    One row per numeric column: rows, nulls, nans, negatives, above_cap,
    out_of_range (completeness outside [0, 1]) and fractional (a
    non-integer value in a count column).  ``raw`` must still hold NaN.
    """
    cap_of = dict(caps)
    lo, hi = CLAMP_RANGE
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_COLUMNS:
        x = F.col(c)
        nan = F.isnan(x) if c in DOUBLE_COLUMNS else F.lit(False)
        real = x.isNotNull() & ~nan
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.count_if(x.isNotNull() & nan).alias(f"{c}__nans"),
            F.count_if(real & (x < 0)).alias(f"{c}__negatives"),
            (F.count_if(real & (x > cap_of[c])) if c in cap_of else F.lit(0).cast("long")).alias(f"{c}__above_cap"),
            (F.count_if(real & ((x < lo) | (x > hi))) if c == CLAMP_COLUMN else F.lit(0).cast("long")).alias(
                f"{c}__out_of_range"
            ),
            (
                F.count_if(real & (x != F.rint(x)))
                if c in COUNT_COLUMNS and c in DOUBLE_COLUMNS
                else F.lit(0).cast("long")
            ).alias(f"{c}__fractional"),
        ]
    wide = raw.agg(*aggs)
    metrics = ("nulls", "nans", "negatives", "above_cap", "out_of_range", "fractional")
    per_column = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").cast("long").alias(m) for m in metrics])
                for c in NUMERIC_COLUMNS
            ]
        )
    )
    return wide.select(F.col("rows").cast("long").alias("rows"), per_column).select(
        "column_name", "rows", *metrics
    )


def duplicate_id_conflicts(raw: DataFrame, key: str = "user_id") -> DataFrame:
    """Ids that keep two or more different rows after exact deduplication.

    Columns: user_id, distinct_rows, raw_rows and the sorted names of the
    columns whose values differ among the id's rows (nulls equal).
    Differences come from min, max and null counts, which combine map-side.
    The rows are hash-partitioned by id once: the whole-row counting and
    the per-id aggregation both run on that partitioning, so the export
    is shuffled once instead of twice.
    """
    counted = row_counts(raw.repartition(key))
    others = [c for c in raw.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("distinct_rows"), F.sum(_COUNT).cast("long").alias("raw_rows")]
    for c in others:
        aggs += [
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count(c).alias(f"{c}__values"),
        ]
    grouped = counted.groupBy(key).agg(*aggs).where(F.col("distinct_rows") > 1)
    differs = {
        c: (F.col(f"{c}__min") != F.col(f"{c}__max"))
        | ((F.col(f"{c}__nulls") > 0) & (F.col(f"{c}__values") > 0))
        for c in others
    }
    names = F.array_sort(F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()])))
    return grouped.select(key, "distinct_rows", "raw_rows", names.alias("differing_columns"))

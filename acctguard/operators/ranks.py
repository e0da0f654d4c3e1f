"""Running sums and exact quantiles over a table of distinct values.

The table holds, for each group, every distinct value once with its counts.
No task ever holds all values of a group: values are first summed by range,
a range being all values that share their leading binary digits.  There are
at most a few thousand ranges whatever the number of rows, so they can be
added up in order.  Within a range, values are added up on their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12
_RANGE = "_range"


def value_range(value: Column, bits: int = RANGE_BITS) -> Column:
    """The lower end of the range of values that share ``value``'s first ``bits`` binary digits.

    Ranges are in the order of their values.  Null has a range before all others.
    """
    size = F.abs(value)
    power = F.floor(F.log2(size))
    # the logarithm of a number just below a power of two can be rounded up to it
    power = F.when(F.pow(F.lit(2.0), power) > size, power - 1).otherwise(power)
    unit = F.pow(F.lit(2.0), power - bits)
    start = F.when(size < float("inf"), F.floor(value / unit) * unit)
    return F.coalesce(start, value, F.lit(float("-inf")))


def _range_sums(values: DataFrame, groups: tuple[str, ...], sums: tuple[str, ...]) -> DataFrame:
    """(groups, range) with, for each sum, its part before the range, in it and in the whole group."""
    ranges = values.groupBy(*groups, _RANGE).agg(*[F.sum(s).alias(f"{s}_inside") for s in sums])
    upwards, whole = Window.partitionBy(*groups).orderBy(_RANGE), Window.partitionBy(*groups)
    before = [(F.sum(f"{s}_inside").over(upwards) - F.col(f"{s}_inside")).alias(f"{s}_start") for s in sums]
    return ranges.select("*", *before, *[F.sum(f"{s}_inside").over(whole).alias(f"{s}_total") for s in sums])


def _within_ranges(values: DataFrame, ranges: DataFrame, groups: tuple[str, ...], sums: tuple[str, ...]) -> DataFrame:
    upwards = Window.partitionBy(*groups, _RANGE).orderBy("value")
    before = {f"{s}_before": F.col(f"{s}_start") + F.sum(s).over(upwards) - F.col(s) for s in sums}
    joined = values.join(ranges, [*groups, _RANGE]).withColumns(before)
    return joined.drop(_RANGE, *[f"{s}_{x}" for s in sums for x in ("start", "inside")])


def running_sums(values: DataFrame, groups: tuple[str, ...], sums: tuple[str, ...]) -> DataFrame:
    """Add, for each of ``sums``, ``*_before`` (over the group's smaller values) and ``*_total`` (over the group).

    ``values`` has each ``value`` of a group once.
    """
    values = values.withColumn(_RANGE, value_range(F.col("value")))
    return _within_ranges(values, _range_sums(values, groups, sums), groups, sums)


def exact_quantiles(values: DataFrame, groups: tuple[str, ...], shares: tuple[float, ...]) -> DataFrame:
    """(groups, n, nulls, quantiles): each group's counts of non-null and null values and its exact quantiles at ``shares``.

    ``values`` has each ``value`` of a group once, with its count ``n``.  A
    quantile between two neighbouring values is interpolated.  Only ranges
    that hold a wanted rank are looked into.  A group without values has
    null quantiles.
    """
    null = F.col("value").isNull()
    values = values.select(
        *groups, "value", value_range(F.col("value")).alias(_RANGE),
        F.when(null, F.lit(0)).otherwise(F.col("n")).alias("n"), F.when(null, F.col("n")).otherwise(F.lit(0)).alias("nulls"),
    )
    ranges = _range_sums(values, groups, ("n", "nulls"))
    places = [(F.col("n_total") - 1) * F.lit(share) for share in shares]

    def holds(start: Column, n: Column, rank: Column) -> Column:
        return (start <= rank) & (rank < start + n)

    ends = [end(place) for place in places for end in (F.floor, F.ceil)]
    wanted = reduce(Column.__or__, [holds(F.col("n_start"), F.col("n_inside"), rank) for rank in ends], F.col("n_total") == 0)
    inside = _within_ranges(values, ranges.where(wanted), groups, ("n",))
    found = inside.groupBy(*groups).agg(
        F.max("n_total").alias("n_total"), F.max("nulls_total").alias("nulls"),
        *[F.max(F.when(holds(F.col("n_before"), F.col("n"), rank), F.col("value"))).alias(f"_v{i}") for i, rank in enumerate(ends)],
    )
    quantiles = []
    for i, place in enumerate(places):
        low, high = F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(low == high, low).otherwise(between))
    return found.select(*groups, F.col("n_total").alias("n"), "nulls", F.array(*quantiles).alias("quantiles"))

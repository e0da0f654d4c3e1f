"""Exact quantiles and running sums against sorted lists."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctguard.operators import ranks


def _values() -> dict[str, list[float | None]]:
    rng = random.Random(6)
    near_powers = [math.nextafter(2.0**p, up) for p in range(-6, 12) for up in (0.0, 1e9)] + [2.0**p for p in range(-6, 12)]
    return {
        "spread": [rng.lognormvariate(0, 6) * rng.choice([-1, 1]) for _ in range(2000)],
        "close": [1000 + rng.random() / 1e6 for _ in range(300)],
        "powers": near_powers + [-x for x in near_powers] + [0.0, -0.0],
        "whole": [float(rng.randrange(9)) for _ in range(501)] + [None] * 40,
        "one": [7.25], "two": [1.0, 2.0, None], "none": [None, None],
    }


@pytest.fixture(scope="module")
def histogram(spark):
    rows = [(g, v) for g, values in _values().items() for v in values]
    return spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").agg(F.count(F.lit(1)).alias("n"))


def test_quantiles_equal_those_of_sorted_lists(histogram):
    shares = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    found = {r.g: r for r in ranks.exact_quantiles(histogram, ("g",), shares).collect()}
    for group, values in _values().items():
        known = [v for v in values if v is not None]
        assert (found[group].n, found[group].nulls) == (len(known), len(values) - len(known))
        expected = pytest.approx(np.quantile(known, shares).tolist(), rel=1e-12) if known else [None] * len(shares)
        assert found[group].quantiles == expected


def test_running_sums_count_what_is_smaller(histogram):
    for r in ranks.running_sums(histogram.where("value IS NOT NULL"), ("g",), ("n",)).collect():
        known = [v for v in _values()[r.g] if v is not None]
        assert (r.n_before, r.n_total) == (sum(v < r.value for v in known), len(known))


def test_no_range_holds_a_large_part_of_spread_values(histogram):
    sizes = histogram.where("g = 'spread'").groupBy(ranks.value_range(F.col("value"))).count()
    assert sizes.agg(F.max("count")).first()[0] <= 5

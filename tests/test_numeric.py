"""Exact rounding in Spark and in its DuckDB twins, against Python fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from acctguard.functions import numeric as N
from acctguard.operators.scoring import score_from_flags


def _round(q: Fraction, mode: str) -> int:
    sign = -1 if q < 0 else 1
    a = abs(q)
    whole = a.numerator // a.denominator
    rest = a - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and (mode == N.HALF_UP or whole % 2 == 1)):
        whole += 1
    return sign * whole


def _cases(seed: int = 11, n: int = 400) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    cases = [(1, 2), (3, 2), (5, 2), (-5, 2), (7, -2), (0, 5), (25, 10), (35, 10), (1, 8), (17, 800)]
    for _ in range(n):
        den = rng.choice([rng.randint(1, 50), rng.randint(1, 10**6), 10 ** rng.randint(0, 4) * rng.randint(1, 9)])
        num = rng.randint(-(10**9), 10**9)
        if rng.random() < 0.3:
            num = den * rng.randint(-1000, 1000) + rng.choice([den // 2, -(den // 2), 0])
        cases.append((num, den))
    return cases


@pytest.mark.parametrize("mode", [N.HALF_EVEN, N.HALF_UP])
def test_ratio_rounding_is_exact_in_both_engines(spark, mode):
    cases = _cases()
    df = spark.createDataFrame(cases, "num BIGINT, den BIGINT")
    got = df.select(
        "num", "den", N.div_round(F.col("num"), F.col("den"), mode).alias("r"), N.ratio(F.col("num"), F.col("den"), 2, mode).alias("r2")
    ).collect()
    for row in got:
        q = Fraction(row.num, row.den)
        assert row.r == _round(q, mode), (row.num, row.den)
        assert row.r2 == _round(q * 100, mode) / 100, (row.num, row.den)
    con = duckdb.connect()
    try:
        con.execute("CREATE TABLE t (num BIGINT, den BIGINT)")
        con.executemany("INSERT INTO t VALUES (?, ?)", cases)
        sql = f"SELECT num, den, {N.sql_div_round('num', 'den', mode)}, {N.sql_ratio('num', 'den', 2, mode)} FROM t"
        for num, den, r, r2 in con.execute(sql).fetchall():
            q = Fraction(num, den)
            assert r == _round(q, mode) and r2 == _round(q * 100, mode) / 100, (num, den)
    finally:
        con.close()


def test_zero_divisor_gives_null(spark):
    row = spark.createDataFrame([(5, 0)], "num BIGINT, den BIGINT").select(
        N.div_round(F.col("num"), F.col("den")).alias("r"), N.ratio(F.col("num"), F.col("den"), 1).alias("p")
    ).first()
    assert row.r is None and row.p is None


def test_means_from_units_round_the_exact_mean(spark):
    rng = random.Random(5)
    groups = [[round(rng.uniform(0, 300), 1) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    groups += [[0.05, 0.1], [0.25], [2.5, 2.6, 2.45]]
    rows = [(i, v) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    out = (
        df.groupBy("g")
        .agg(F.sum(N.units(F.col("v"))).alias("s"), F.count("v").alias("n"))
        .select("g", N.mean_from_units(F.col("s"), F.col("n"), 1, N.HALF_UP).alias("m"))
        .collect()
    )
    for row in out:
        exact = sum(Fraction(str(v)) for v in groups[row.g]) / len(groups[row.g])
        assert row.m == _round(exact * 10, N.HALF_UP) / 10


def test_scores_round_exactly_for_every_total(spark):
    for total in (3, 8, 16, 140, 999, 2000):
        rows = spark.range(total + 1).select("id", score_from_flags(F.col("id"), total).alias("score")).collect()
        assert all(r.score == _round(Fraction(1000 * r.id, total), N.HALF_EVEN) / 10 for r in rows)

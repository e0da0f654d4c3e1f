"""Cleaning steps on hand-built rows."""

from __future__ import annotations

import math

from acctguard.operators import cleaning
from acctguard.sources.accounts import conform
from acctguard.schema import RAW_SCHEMA
from tests.rows import account, raw_frame


def _row_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_duplicates_with_nulls_collapse_and_differing_rows_stay(spark):
    rows = [
        account(user_id="U0001", posts_per_day=None, ip_address=None),
        account(user_id="U0001", posts_per_day=None, ip_address=None),
        account(user_id="U0002", posts_per_day=3.0),
        account(user_id="U0002", posts_per_day=4.0),
        account(user_id="U0003", ip_address="10.0.0.9"),
        account(user_id="U0003", ip_address="10.0.0.9 "),
    ]
    df = raw_frame(spark, rows)
    out = cleaning.dedupe_rows(df)
    assert out.count() == 5
    report = cleaning.dedupe_report(df).first()
    assert (report.input_rows, report.output_rows, report.dropped_rows) == (6, 5, 1)
    conflicts = {r.user_id: r for r in cleaning.duplicate_id_conflicts(df).collect()}
    assert set(conflicts) == {"U0002", "U0003"}
    assert conflicts["U0002"].differing_columns == ["posts_per_day"]
    assert conflicts["U0003"].differing_columns == ["ip_address"]
    assert conflicts["U0002"].raw_rows == 2


def test_dedupe_is_idempotent(spark):
    df = raw_frame(spark, [account(), account(), account(user_id="U0002")])
    once = cleaning.dedupe_rows(df)
    assert sorted(once.collect()) == sorted(cleaning.dedupe_rows(once).collect())


def test_nan_is_read_as_null(spark):
    # A NaN completeness, as a raw export may hold it.
    df = spark.createDataFrame([account(profile_completeness=float("nan"))], RAW_SCHEMA)
    value = conform(df, RAW_SCHEMA).first().profile_completeness
    assert value is None


def test_median_interpolates_and_truncation_follows(spark):
    rows = [
        account(user_id="U0001", failed_logins=5.0),
        account(user_id="U0002", failed_logins=6.0),
        account(user_id="U0003", failed_logins=None),
    ]
    result = cleaning.clean_accounts_with_audits(raw_frame(spark, rows))
    fills = {r.column_name: (r.fill_value, r.filled_count) for r in result.fill_values.collect()}
    assert fills == {"failed_logins": (5.5, 1)}
    filled = {r.user_id: r.failed_logins for r in result.clean.collect()}
    assert filled["U0003"] == 5  # 5.5 truncated toward zero, so the failed-login rule stays quiet


def test_all_null_column_keeps_nulls(spark):
    rows = [account(user_id=f"U000{i}", profile_completeness=None) for i in range(3)]
    result = cleaning.clean_accounts_with_audits(raw_frame(spark, rows))
    fills = {r.column_name: (r.fill_value, r.filled_count) for r in result.fill_values.collect()}
    assert fills == {"profile_completeness": (None, 0)}
    assert all(r.profile_completeness is None for r in result.clean.collect())


def test_caps_keep_nulls_and_lower_values(spark):
    rows = [
        account(user_id="U0001", posts_per_day=900.0, followers=2_000_000, following=None),
        account(user_id="U0002", posts_per_day=500.0, followers=10),
        account(user_id="U0003", posts_per_day=None, followers=-3),
    ]
    df = raw_frame(spark, rows)
    out = {r.user_id: r for r in cleaning.cap_outliers(df).collect()}
    assert out["U0001"].posts_per_day == 500.0 and out["U0001"].followers == 1_000_000
    assert out["U0001"].following is None
    assert out["U0002"].posts_per_day == 500.0
    assert out["U0003"].posts_per_day is None and out["U0003"].followers == -3
    audit = {r.column_name: (r.cap, r.above_count) for r in cleaning.cap_audit(df).collect()}
    assert audit == {"posts_per_day": (500.0, 1), "followers": (1_000_000.0, 1)}
    assert sorted(cleaning.cap_outliers(cleaning.cap_outliers(df)).collect()) == sorted(cleaning.cap_outliers(df).collect())


def test_clamp_and_truncation(spark):
    rows = [
        account(user_id="U0001", profile_completeness=1.3),
        account(user_id="U0002", profile_completeness=-0.2),
        account(user_id="U0003", profile_completeness=None),
        account(user_id="U0004", profile_completeness=0.4, failed_logins=5.5),
        account(user_id="U0005", failed_logins=-0.5),
    ]
    df = raw_frame(spark, rows)
    clamped = {r.user_id: r.profile_completeness for r in cleaning.clamp_range(df).collect()}
    assert clamped == {"U0001": 1.0, "U0002": 0.0, "U0003": None, "U0004": 0.4, "U0005": 0.8}
    ints = {r.user_id: r.failed_logins for r in cleaning.coerce_integers(df).collect()}
    assert ints["U0004"] == 5 and ints["U0005"] == 0


def test_follower_ratio_rounds_half_even(spark):
    rows = [
        account(user_id="U0001", followers=1, following=31),
        account(user_id="U0002", followers=17, following=799),
        account(user_id="U0003", followers=2499, following=24999),
        account(user_id="U0004", followers=42, following=0),
        account(user_id="U0005", followers=42, following=-1),
        account(user_id="U0006", followers=None, following=5),
    ]
    out = {r.user_id: r.ff_ratio for r in cleaning.follower_ratio(raw_frame(spark, rows)).collect()}
    assert out == {"U0001": 0.0312, "U0002": 0.0212, "U0003": 0.1, "U0004": 42.0, "U0005": None, "U0006": None}


def test_validation_report_keeps_nan_apart(spark):
    # A made-up export with NaN, negative, out-of-range and fractional values.
    rows = [
        account(user_id="U0001", posts_per_day=float("nan"), failed_logins=2.5, profile_completeness=1.2),
        account(user_id="U0002", posts_per_day=None, followers=-1, profile_completeness=-0.1),
        account(user_id="U0003", posts_per_day=600.0),
    ]
    report = {r.column_name: r for r in cleaning.raw_validation_report(raw_frame(spark, rows)).collect()}
    assert len(report) == 10
    posts = report["posts_per_day"]
    assert (posts.rows, posts.nulls, posts.nans, posts.above_cap) == (3, 1, 1, 1)
    assert report["failed_logins"].fractional == 1
    assert report["followers"].negatives == 1
    assert report["profile_completeness"].out_of_range == 2


def test_partitioning_does_not_change_the_clean_table(spark, small_tables):
    from acctguard.sources import accounts

    raw = accounts.raw_accounts(spark, small_tables)
    one = cleaning.clean_accounts(raw.coalesce(1)).collect()
    many = cleaning.clean_accounts(raw.repartition(7)).collect()
    assert sorted(one, key=_row_key) == sorted(many, key=_row_key)
    assert not any(isinstance(v, float) and math.isnan(v) for r in one for v in r)

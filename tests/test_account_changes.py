"""Drift, returning accounts and the monthly refresh against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from acctguard.operators import cleaning, returns, scoring
from acctguard.plans import batch, feed
from acctguard.schema import NUMERIC_COLUMNS, RAW_COLUMNS
from tests.rows import account, raw_frame

TABLES = pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])


def _version(m: dict) -> tuple:
    return m["updated_at"], m["received_at"], m["update_id"]


def _rows(folder: str) -> tuple[list[dict], list[dict]]:
    raw, updates = (pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("raw_accounts", "account_updates"))
    for r in raw + updates:
        r.update({c: None for c in NUMERIC_COLUMNS if r[c] is not None and math.isnan(r[c])})
    return raw, sorted(updates, key=_version)


@TABLES
def test_drift_matches_comparing_every_value(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw, updates = _rows(folder)
    before = list({tuple(r[c] for c in RAW_COLUMNS): r for r in raw}.values())
    after = [m for m in {m["user_id"]: m for m in updates}.values() if m["op"] == "upsert"]
    found = {r.column_name: r for r in feed.measure_drift(spark, folder).collect()}
    assert set(found) == set(NUMERIC_COLUMNS)
    for c, r in found.items():
        a, b = ([x[c] for x in side if x[c] is not None] for side in (before, after))
        drift = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
        assert (r.before_values, r.after_values) == (len(a), len(b))
        expected = (100 - 100 * len(a) / len(before), 100 - 100 * len(b) / len(after), drift)
        assert (r.before_null_pct, r.after_null_pct, r.drift) == pytest.approx(expected, abs=1e-9)


def _returns(raw: list[dict], updates: list[dict]) -> dict:
    """``updates`` in the order of their versions."""
    exported, left, image, started = {}, [], {}, {}
    for r in raw:
        exported.setdefault(r["user_id"], set()).add(r["ip_address"])
    crowd = {(r["user_id"], r["ip_address"]) for r in raw + [m for m in updates if m["op"] == "upsert"]}
    for m in updates:
        u = m["user_id"]
        if m["op"] == "upsert":
            image[u] = m["ip_address"]
            started.setdefault(u, m)
        else:
            left += [(m["updated_at"], u, ip) for ip in ([image[u]] if u in image else exported.get(u, ()))]
    out = {}
    for u, m in started.items():
        ip, at = m["ip_address"], m["updated_at"]
        closed = max(((t, v) for t, v, x in left if x == ip and t < at), default=None)
        if u not in exported and ip is not None and closed:
            out[u] = (at.replace(tzinfo=None), ip, closed[1], closed[0].replace(tzinfo=None), sum(x == ip for _, x in crowd))
    return out


@TABLES
def test_returns_match_looking_at_every_closing(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = _returns(*_rows(folder))
    found = feed.returning_accounts(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r.user_id: (r.started_at, r.ip_address, r.closed_user_id, r.closed_at, r.address_accounts) for r in found} == expected


def test_only_earlier_closings_count(spark):
    # Made-up accounts: U1 leaves its later address b, U2 both addresses of the export; U8 starts as U3 closes.
    rows = [("U1", "a"), ("U2", "c"), ("U2", "d"), ("U3", "e")]
    moves = [("U1", "b", 1, "upsert"), ("U1", None, 2, "delete"), ("U2", None, 5, "delete"), ("U3", None, 9, "delete"),
             ("U5", "a", 10, "upsert"), ("U6", "b", 200, "upsert"), ("U7", "d", 6, "upsert"), ("U8", "e", 9, "upsert"), ("U9", None, 300, "upsert")]
    start = dt.datetime(2026, 3, 1)
    updates = [(i, u, start + dt.timedelta(minutes=m), start, op, ip) for i, (u, ip, m, op) in enumerate(moves)]
    schema = "update_id long, user_id string, updated_at timestamp, received_at timestamp, op string, ip_address string"
    raw = raw_frame(spark, [account(user_id=u, ip_address=ip) for u, ip in rows])
    found = returns.returning_accounts(raw, spark.createDataFrame(updates + updates[:3], schema)).collect()
    assert {(r.user_id, r.ip_address, r.closed_user_id, r.address_accounts) for r in found} == {("U6", "b", "U1", 2), ("U7", "d", "U2", 2)}


def test_refresh_writes_its_tables_and_tells_who_moved(spark, odd_tables, tmp_path):
    changes = feed.monthly_refresh_job(spark, odd_tables, str(tmp_path)).collect()
    for table in ("current_accounts", "clean/clean_accounts", "score/scored_accounts", "score/review_queue", "kpi_summary"):
        assert spark.read.parquet(str(tmp_path / table)).count() > 0

    def scores(scored):
        highest, high = {}, set()
        for r in scored.select("user_id", "risk_score", "risk_tier").collect():
            highest[r.user_id] = max(highest.get(r.user_id, 0), r.risk_score)
            high |= {r.user_id} if r.risk_tier == "High" else set()
        return highest, high

    (old, was), (new, now) = scores(batch.scored_rows(spark, odd_tables)), scores(batch.read_scored_table(spark, str(tmp_path / "score/scored_accounts")))
    expected = {(u, "left" if u not in now else "stayed" if u in was else "entered", old.get(u), new.get(u)) for u in was | now}
    assert {tuple(r) for r in changes} == expected and len(changes) == len(expected)
    same = batch.scored_rows(spark, odd_tables)
    assert all(r.change == "stayed" and r.old_score == r.new_score for r in scoring.queue_changes(same, same).collect())


def test_refresh_removes_copies_once_and_sorts_no_scores(spark, small_tables, tmp_path, monkeypatch):
    calls, dedupe = [], cleaning.dedupe_rows
    monkeypatch.setattr(cleaning, "dedupe_rows", lambda df: calls.append(1) or dedupe(df))
    changes = feed.monthly_refresh_job(spark, small_tables, str(tmp_path))
    assert len(calls) == 1
    assert "FullOuter" not in changes._jdf.queryExecution().optimizedPlan().toString()
    current = spark.read.parquet(str(tmp_path / "current_accounts")).select(*RAW_COLUMNS)
    assert current.count() == current.distinct().count()

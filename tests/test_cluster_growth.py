"""Clusters by day against union-find run day after day."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from acctguard.operators import clusters
from acctguard.plans import feed
from tests.rows import account, raw_frame

FIRST = dt.date(2026, 3, 1)


def _daily_union_find(raw: list[tuple], updates: list[tuple], days: int = 31) -> dict[tuple, tuple]:
    """``raw``: (account, address); ``updates``: (account, address, date) of upserts."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(user, address):
        find(("account", user))
        if address is not None:
            parent[find(("account", user))] = find(("address", address))

    def state() -> dict[str, frozenset]:
        groups: dict = {}
        for kind, name in list(parent):
            if kind == "account":
                groups.setdefault(find((kind, name)), set()).add(name)
        return {u: g for g in map(frozenset, groups.values()) for u in g}

    for user, address in raw:
        add(user, address)
    before, out = state(), {}
    for n in range(days):
        day = FIRST + dt.timedelta(n)
        for user, address, date in updates:
            if date == day or (n == 0 and date < day):
                add(user, address)
        now = state()
        for group in set(now.values()):
            if len(group) > 1:
                out[day, min(group)] = (len(group), max(len(before.get(u, ())) for u in group))
        before = now
    return out


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_growth_matches_union_find(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw, updates = (pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("raw_accounts", "account_updates"))
    expected = _daily_union_find(
        [(r["user_id"], r["ip_address"]) for r in raw],
        [(r["user_id"], r["ip_address"], r["updated_at"].date()) for r in updates if r["op"] == "upsert"],
    )
    found = feed.cluster_growth_by_day(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.day, r.cluster_id): (r.cluster_size, r.size_before) for r in found} == expected


def test_new_accounts_old_clusters_and_chains(spark):
    # Made-up accounts: two clusters of the export meet on the third day through a new account.
    rows = [("U1", "a"), ("U2", "a"), ("U3", "b"), ("U4", "b"), ("U5", "b"), ("U6", None)]
    moves = [("U8", "n", 2), ("U9", "n", 2), ("U7", "a", 3), ("U7", "b", 3), ("U6", "n", 4), ("U6", "c", 5), ("U0", "c", 5)]
    updates = [(u, ip, dt.datetime(2026, 3, day, 12), "upsert") for u, ip, day in moves] + [("U1", "n", dt.datetime(2026, 3, 2), "delete")]
    raw = raw_frame(spark, [account(user_id=u, ip_address=ip) for u, ip in rows])
    feed_rows = spark.createDataFrame(updates, "user_id string, ip_address string, updated_at timestamp, op string")
    found = clusters.cluster_growth_by_day(raw, feed_rows, days=6).collect()
    expected = _daily_union_find(rows, [(u, ip, FIRST.replace(day=day)) for u, ip, day in moves], days=6)
    assert {(r.day, r.cluster_id): (r.cluster_size, r.size_before) for r in found} == expected
    assert expected[dt.date(2026, 3, 3), "U1"] == (6, 3)

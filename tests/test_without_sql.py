"""Queries without a reference statement: brute force, exact answers, laws and accuracy."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from acctguard.functions.rules import DEFAULT_RULES
from acctguard.operators import approximate, cleaning, clusters, scoring, synthetic
from acctguard.plans import batch, feed
from acctguard.schema import SCORED_SCHEMA
from acctguard.sources import accounts
from tests.conftest import assert_same_rows, rows_of
from tests.rows import account, raw_frame


def _row_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _union_find_clusters(tables_dir: str) -> dict[str, tuple[str, int]]:
    raw = pq.read_table(os.path.join(tables_dir, "raw_accounts.parquet"), columns=["user_id", "ip_address"]).to_pandas()
    upd = pq.read_table(
        os.path.join(tables_dir, "account_updates.parquet"), columns=["user_id", "ip_address", "op"]
    ).to_pandas()
    upd = upd[upd.op == "upsert"][["user_id", "ip_address"]]
    both = pd.concat([raw, upd])
    parent = {u: u for u in both.user_id}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for _, users in both.dropna(subset=["ip_address"]).groupby("ip_address").user_id:
        first = None
        for u in users:
            if first is None:
                first = find(u)
                continue
            a, b = find(first), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
            first = min(a, b)
    members: dict[str, list[str]] = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    out = {}
    for group in members.values():
        smallest = min(group)  # Python compares str by code point, the binary order for these ids
        for u in group:
            out[u] = (smallest, len(group))
    return out


def test_clusters_match_union_find(spark, small_tables):
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in feed.ip_account_clusters(spark, small_tables).collect()}
    assert got == _union_find_clusters(small_tables)


def test_clusters_on_odd_tables(spark, odd_tables):
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in feed.ip_account_clusters(spark, odd_tables).collect()}
    assert got == _union_find_clusters(odd_tables)


def test_a_chain_of_shared_addresses_is_one_cluster(spark):
    # Made-up accounts: U5-U4 share a, U4-U3 share b, ... so the chain is one component.
    rows = [account(user_id=f"U{i}", ip_address=f"ip{i}") for i in range(1, 7)]
    rows += [account(user_id=f"U{i}", ip_address=f"ip{i + 1}", posts_per_day=9.0) for i in range(1, 6)]
    raw = raw_frame(spark, rows)
    empty = spark.createDataFrame([], "user_id STRING, ip_address STRING, op STRING")
    out = {r.user_id: (r.cluster_id, r.cluster_size) for r in clusters.ip_account_clusters(raw, empty).collect()}
    assert out == {f"U{i}": ("U1", 6) for i in range(1, 7)}


def test_cluster_summary_counts_accounts_not_rows(spark, small_tables):
    summary = feed.cluster_risk_summary(spark, small_tables).collect()
    sizes = {cid: size for cid, size in {v for v in _union_find_clusters(small_tables).values()}}
    assert all(r.cluster_size >= 2 and sizes[r.cluster_id] == r.cluster_size for r in summary)
    assert all(r.high_risk_accounts <= r.cluster_size and r.labelled_bots <= r.cluster_size for r in summary)


def _rank_ok(values: list[float], v: float, p: float, slack: float) -> bool:
    s = sorted(values)
    n = len(s)
    lo = sum(1 for x in s if x < v)
    hi = sum(1 for x in s if x <= v)
    target = p * n
    return v in s and lo - slack * n <= target <= hi + slack * n


def test_approximate_medians_are_close_in_rank(spark, medium_tables):
    deduped = cleaning.dedupe_rows(accounts.raw_accounts(spark, medium_tables))
    approx = {r.column_name: r.fill_value for r in feed.approx_impute_median(spark, medium_tables).collect()}
    exact = {r.column_name for r in batch.median_fill_values(spark, medium_tables).collect()}
    assert set(approx) == exact
    data = deduped.toPandas()
    for column, value in approx.items():
        values = data[column].dropna().astype(float).tolist()
        assert _rank_ok(values, value, 0.5, 0.01), column


def test_approximate_quartiles_and_distinct_count(spark, medium_tables):
    scored = batch.scored_rows(spark, medium_tables).select("risk_tier", "ff_ratio").toPandas()
    for r in feed.approx_ratio_quartiles(spark, medium_tables).collect():
        values = scored[scored.risk_tier == r.risk_tier].ff_ratio.dropna().tolist()
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(values, v, p, 0.01)
    estimate = feed.approx_distinct_ips(spark, medium_tables).first().distinct_ips
    exact = accounts.raw_accounts(spark, medium_tables).select(F.count_distinct("ip_address")).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_addresses_are_exact(spark, medium_tables):
    raw = accounts.raw_accounts(spark, medium_tables)
    n = raw.count()
    exact = raw.where(F.col("ip_address").isNotNull()).groupBy("ip_address").count().where(F.col("count") >= 0.01 * n)
    got = feed.approx_heavy_ips(spark, medium_tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))
    forced = approximate.heavy_values(raw.select("ip_address"), broadcast_limit=0)
    assert sorted(map(tuple, forced.collect())) == sorted(map(tuple, exact.collect()))


def test_stand_in_addresses_follow_their_laws(spark, medium_tables):
    raw = accounts.raw_accounts(spark, medium_tables)
    ips = synthetic.generate_shared_ips(raw, seed=7)
    again = synthetic.generate_shared_ips(raw.repartition(5), seed=7)
    assert sorted(ips.collect()) == sorted(again.collect())
    users = synthetic.labelled_users(raw)
    joined = ips.join(users, "user_id").toPandas()
    pool = set(spark.range(1).select(*[c.alias(f"p{i}") for i, c in enumerate(synthetic.shared_ip_pool(7))]).first())
    pooled = joined[joined.ip_address.isin(pool)]
    assert (pooled.is_bot_label == 1).all() and pooled.ip_address.nunique() <= 15
    bots = joined[joined.is_bot_label == 1]
    assert abs(len(bots[bots.ip_address.isin(pool)]) / len(bots) - 0.5) < 0.05
    octets = joined.ip_address.str.split(".", expand=True).astype(int)
    fresh = ~joined.ip_address.isin(pool)
    assert octets[fresh][0].between(1, 254).all() and octets[fresh][3].between(1, 254).all()
    assert octets[1].between(0, 255).all() and octets[2].between(0, 255).all()


def test_injected_nulls_keep_values_and_rate(spark, medium_tables):
    clean = batch.clean_rows(spark, medium_tables)
    out = synthetic.inject_nulls(clean, seed=3)
    assert out.columns == clean.columns
    again = synthetic.inject_nulls(clean.repartition(3), seed=3)
    assert sorted(out.collect(), key=str) == sorted(again.collect(), key=str)
    n = clean.count()
    for c in synthetic.NULL_COLUMNS:
        blank = out.where(F.col(c).isNull()).count() - clean.where(F.col(c).isNull()).count()
        assert abs(blank / n - 0.03) < 0.006, c


def test_generated_accounts_keep_ids_and_ranges(spark, small_tables):
    out = feed.generate_accounts(spark, small_tables).toPandas()
    raw_ids = accounts.raw_accounts(spark, small_tables).select("user_id").distinct().count()
    assert len(out) == raw_ids and out.user_id.is_unique
    bots = out[out.is_bot_label == 1]
    assert bots.posts_per_day.between(20, 150).all() and bots.account_age_days.between(1, 44).all()
    humans = out[out.is_bot_label == 0]
    assert humans.profile_completeness.between(0.4, 1.0).all()


def test_learned_weights_cover_the_rules(spark, small_tables):
    rows = feed.learned_rule_weights(spark, small_tables).collect()
    assert [r.signal for r in rows] == [r.name for r in DEFAULT_RULES]
    assert all(r.learned_weight >= 0 for r in rows)


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up rows with a trailing space, an empty string, nulls and long doubles.
    rows = [
        account(user_id="U0001", ip_address="10.0.0.1  ", posts_per_day=0.1 + 0.2),
        account(user_id="U0002", ip_address="", profile_completeness=None),
        account(user_id="U0003", ip_address=None, failed_logins=None),
    ]
    scored = scoring.score_accounts(cleaning.clean_accounts(raw_frame(spark, rows)))
    path = str(tmp_path / "scored_csv")
    accounts.write_csv_table(scored, path)
    back = accounts.read_csv_table(spark, path, SCORED_SCHEMA)
    assert_same_rows(rows_of(back.collect()), rows_of(scored.collect()), rel=0)

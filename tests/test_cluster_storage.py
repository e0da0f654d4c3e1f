"""What the search for clusters has to look at and to store. All accounts are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from acctguard.operators import clusters
from acctguard.session import checkpoint_dir
from tests.rows import account, raw_frame

UPDATES = "user_id string, ip_address string, updated_at timestamp, op string"


def _stored_bytes(spark) -> int:
    folder = checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def _crowd(spark, n: int):
    """``n`` accounts, half of them at one address and the others each at their own."""
    address = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("ip"), F.col("id")))
    return spark.range(n).select(F.format_string("U%07d", "id").alias("user_id"), address.alias("ip_address"))


def test_only_links_between_addresses_are_searched(spark, monkeypatch):
    searched, search = [], clusters._spread_labels
    monkeypatch.setattr(clusters, "_spread_labels", lambda edges: searched.append(edges.count()) or search(edges))
    rows = [(f"U{i:03}", "a") for i in range(0, 100)] + [(f"U{i:03}", "b") for i in range(99, 200)]
    raw = raw_frame(spark, [account(user_id=u, ip_address=ip) for u, ip in rows])
    found = clusters.ip_account_clusters(raw, spark.createDataFrame([], UPDATES)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {("U000", 200)} and len(found) == 200
    assert searched == [2]


def test_growth_stores_no_copy_of_each_account_for_each_day(spark):
    raw = _crowd(spark, 40_000).withColumn("op", F.lit("upsert"))
    # everyone with an own address comes to the crowded one on the second day
    moves = raw.where("ip_address <> 'hot'").select("user_id", F.lit("hot").alias("ip_address"), F.lit(dt.datetime(2026, 3, 2, 12)).alias("updated_at"), "op")
    before = _stored_bytes(spark)
    found = clusters.cluster_growth_by_day(raw, moves, days=20).collect()
    assert sorted((r.day.day, r.cluster_size, r.size_before) for r in found) == [
        (1, 20_000, 20_000), (2, 40_000, 20_000), *[(day, 40_000, 40_000) for day in range(3, 21)]
    ]
    assert _stored_bytes(spark) - before < 40_000 * 100


def test_summary_stores_a_few_bytes_for_each_account(spark):
    raw = _crowd(spark, 40_000)
    scored = raw.select("user_id", F.lit("High").alias("risk_tier"), F.lit(1).alias("is_bot_label"), F.lit(70.0).alias("risk_score"))
    before = _stored_bytes(spark)
    found = clusters.ip_account_clusters(raw, raw.withColumn("op", F.lit("delete")))
    assert [tuple(r) for r in clusters.cluster_risk_summary(found, scored).collect()] == [("U0000000", 20_000, 20_000, 20_000, 70.0)]
    assert _stored_bytes(spark) - before < 40_000 * 100


def test_accounts_that_share_no_address_are_not_stored(spark):
    own = spark.range(40_000).select(F.format_string("U%07d", "id").alias("user_id"), F.concat(F.lit("ip"), F.col("id")).alias("ip_address"))
    raw = own.unionByName(spark.createDataFrame([("V1", "ip7"), (None, "ip7"), ("V2", None)], "user_id string, ip_address string"))
    before = _stored_bytes(spark)
    found = clusters.ip_account_clusters(raw, raw.withColumn("op", F.lit("delete")))
    assert _stored_bytes(spark) - before < 40_000
    assert {tuple(r) for r in found.where("cluster_size > 1").collect()} == {("U0000007", "U0000007", 2), ("V1", "U0000007", 2)}
    assert found.where("cluster_size = 1 AND cluster_id = user_id").count() == 40_000  # V2 in place of the one that V1 shares with

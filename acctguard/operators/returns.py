"""New accounts at the address of an account closed before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctguard.operators.clusters import ip_edges
from acctguard.operators.history import CHUNK_SECONDS
from acctguard.operators.updates import VERSION


def with_latest(rows: DataFrame, key: str, order: Column, value: Column) -> DataFrame:
    """Add ``latest``: the greatest ``value`` among the rows of the same ``key`` up to this one by ``order``.

    ``order`` starts with the time ``at``.  One key can have a large share of
    all rows, so they are ordered hour by hour, and each hour is told the
    greatest value of those before it.
    """
    chunk = [key, "_chunk"]
    rows = rows.withColumns({"_chunk": F.floor(F.unix_seconds("at") / CHUNK_SECONDS), "_order": order, "_value": value})
    hours = rows.groupBy(chunk).agg(F.max("_value").alias("_most"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_carried", F.max("_most").over(earlier)).drop("_most")
    inside = rows.withColumn("_inside", F.max("_value").over(Window.partitionBy(chunk).orderBy("_order")))
    return inside.join(hours, chunk).withColumn("latest", F.coalesce("_inside", "_carried")).drop(
        "_chunk", "_order", "_value", "_inside", "_carried"
    )


def left_addresses(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(user_id, at, ip_address): the addresses that closed accounts left, and when.

    It is the address of the last image before the deletion or, without
    one, every address that the export has for the account.
    """
    version = F.struct(*VERSION)
    messages = updates.select("user_id", F.col("updated_at").alias("at"), "op", version.alias("version"), "ip_address")
    image = F.when(F.col("op") == "upsert", F.struct("version", "ip_address"))
    closed = with_latest(messages, "user_id", F.struct("at", "version"), image).where("op = 'delete'")
    closed = closed.select("user_id", "at", "latest")
    exported = raw.select("user_id", "ip_address").distinct()
    return (
        closed.where("latest IS NOT NULL").select("user_id", "at", "latest.ip_address")
        .unionByName(closed.where("latest IS NULL").drop("latest").join(exported, "user_id"))
        .where("ip_address IS NOT NULL")
    )


def returning_accounts(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(user_id, started_at, ip_address, closed_user_id, closed_at, address_accounts), a row for each suspected return.

    Accounts absent from the export start with their first image.  Of the
    accounts that left this address earlier, the one closed last counts, the
    greatest id if tied.  address_accounts tells how many accounts were ever
    seen there, as a crowded address says little.
    """
    first = F.min(F.struct(*VERSION, "ip_address")).alias("first")
    started = updates.where("op = 'upsert'").groupBy("user_id").agg(first).join(raw.select("user_id"), "user_id", "left_anti")
    started = started.select("user_id", F.col("first.updated_at").alias("at"), "first.ip_address", F.lit(False).alias("closing"))
    events = started.where("ip_address IS NOT NULL").unionByName(left_addresses(raw, updates).withColumn("closing", F.lit(True)))
    # at the same moment starts come first, as only earlier closings count
    closing = F.when(F.col("closing"), F.struct("at", "user_id"))
    found = with_latest(events, "ip_address", F.struct("at", "closing"), closing).where("NOT closing AND latest IS NOT NULL")
    crowd = ip_edges(raw, updates).groupBy("ip_address").agg(F.count(F.lit(1)).alias("address_accounts"))
    return found.join(crowd, "ip_address").select(
        "user_id", F.col("at").alias("started_at"), "ip_address", F.col("latest.user_id").alias("closed_user_id"),
        F.col("latest.at").alias("closed_at"), "address_accounts",
    )

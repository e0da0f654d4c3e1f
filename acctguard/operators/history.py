"""Each account's images in time order: tier histories and takeovers.

An account can have a large share of all messages, so its images are never
ordered in one task.  They are cut into chunks by the hour.  Each chunk is
ordered on its own, and what one chunk has to know of its neighbours, a
single row for each, is passed along between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctguard.operators.updates import scored_messages
from acctguard.session import checkpoint_dir

EXPORT_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
CHUNK_SECONDS = 3600

_CHUNK = ["user_id", "_chunk"]


def account_images(scored: DataFrame, updates: DataFrame, fills: DataFrame, export_time: dt.datetime = EXPORT_TIME) -> DataFrame:
    """(user_id, at, update_id, ip_address, risk_score, risk_tier): each account's images, one for each time.

    An account starts with its highest-scoring export row, at
    ``export_time``.  Of messages with the same time the last one counts (by
    received_at, then update_id), and any message counts more than the export
    row.  A deletion is an image without score and tier.  Redelivered messages
    change nothing, since they are equal.
    """
    state = ("received_at", "update_id", "ip_address", "risk_score", "risk_tier")
    no_message = {"received_at": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("long")}
    export = scored.withColumns({"at": F.timestamp_micros(F.lit(int(export_time.timestamp() * 1e6))), **no_message})
    messages = scored_messages(updates, fills).withColumnRenamed("updated_at", "at")
    # among export rows the score decides, among messages what stands before it
    order = F.struct("received_at", "update_id", "risk_score", "risk_tier", "ip_address")
    rows = export.select("user_id", "at", *state).unionByName(messages.select("user_id", "at", *state))
    last = rows.groupBy("user_id", "at").agg(F.max(order).alias("m"))
    checkpoint_dir(scored.sparkSession)
    return last.select("user_id", "at", "m.update_id", "m.ip_address", "m.risk_score", "m.risk_tier").checkpoint()


def _in_chunks(images: DataFrame) -> DataFrame:
    return images.withColumn("_chunk", F.floor(F.unix_seconds("at") / CHUNK_SECONDS))


def with_previous(images: DataFrame) -> DataFrame:
    """Add ``before``: the score and tier of the account's preceding image, null for its first."""
    rows = _in_chunks(images).withColumn("_state", F.struct("risk_score", "risk_tier"))
    ends = rows.groupBy(_CHUNK).agg(F.max_by("_state", "at").alias("_end"))
    ends = ends.withColumn("_carried", F.lag("_end").over(Window.partitionBy("user_id").orderBy("_chunk"))).drop("_end")
    inside = F.lag("_state").over(Window.partitionBy(_CHUNK).orderBy("at"))
    return rows.withColumn("_inside", inside).join(ends, _CHUNK).withColumn(
        "before", F.coalesce("_inside", "_carried")
    ).drop("_chunk", "_state", "_inside", "_carried")


def tier_stays(images: DataFrame) -> DataFrame:
    """(user_id, risk_tier, valid_from, valid_to): unbroken runs of images with the same tier.

    valid_to is the time of the image or deletion that ended the stay, null
    while it lasts.
    """
    changes = with_previous(images).where(~F.col("risk_tier").eqNullSafe(F.col("before.risk_tier")))
    changes = _in_chunks(changes.select("user_id", "at", "risk_tier"))
    firsts = changes.groupBy(_CHUNK).agg(F.min("at").alias("_first"))
    firsts = firsts.withColumn("_next", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_chunk"))).drop("_first")
    inside = F.lead("at").over(Window.partitionBy(_CHUNK).orderBy("at"))
    return changes.withColumn("_inside", inside).join(firsts, _CHUNK).where(F.col("risk_tier").isNotNull()).select(
        "user_id", "risk_tier", F.col("at").alias("valid_from"), F.coalesce("_inside", "_next").alias("valid_to")
    )


def account_takeovers(images: DataFrame, raw: DataFrame) -> DataFrame:
    """(user_id, moved_at, ip_address, old_score, new_score): accounts that turned High at a new address.

    The message's image is High and the one before it was not, and the
    account had addresses before, in any export row or earlier image, but not
    this one.  Case and surrounding spaces make no other address.
    """
    address = F.lower(F.trim("ip_address")).alias("_address")
    # export rows come before all images
    exported = raw.select("user_id", address, F.timestamp_seconds(F.lit(0)).alias("at"))
    seen = exported.unionByName(images.select("user_id", address, "at")).where("_address IS NOT NULL")
    first_there = seen.groupBy("user_id", "_address").agg(F.min("at").alias("_there"))
    first_anywhere = first_there.groupBy("user_id").agg(F.min("_there").alias("_anywhere"))
    turned = with_previous(images).where("update_id IS NOT NULL AND risk_tier = 'High' AND before.risk_tier <> 'High'")
    moved = turned.withColumn("_address", address).join(first_there, ["user_id", "_address"]).join(first_anywhere, "user_id")
    return moved.where("_there = at AND _anywhere < at").select(
        "user_id", F.col("at").alias("moved_at"), "ip_address",
        F.col("before.risk_score").alias("old_score"), F.col("risk_score").alias("new_score"),
    )

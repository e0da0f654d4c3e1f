"""Labelled stand-in data derived from the export's accounts.

Every draw is a hash of (seed, the row's key, a salt) mapped to [0, 1),
so the output depends on the seed and the data only, never on the
partitioning or the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctguard.schema import RAW_SCHEMA

_SPAN = 2**53

POOL_SIZE = 15
POOL_SHARE = 0.5


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A deterministic draw in [0, 1) from the seed, a salt and key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return F.pmod(h, F.lit(_SPAN)).cast("double") / float(_SPAN)


def draw_int(seed: int, salt: str, lo: int, hi: int, *keys: Column) -> Column:
    """A deterministic integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(seed, salt, *keys) * (hi - lo + 1))).cast("long")


def _address(seed: int, salt: str, *keys: Column) -> Column:
    return F.concat_ws(
        ".",
        draw_int(seed, f"{salt}:o1", 1, 254, *keys).cast("string"),
        draw_int(seed, f"{salt}:o2", 0, 255, *keys).cast("string"),
        draw_int(seed, f"{salt}:o3", 0, 255, *keys).cast("string"),
        draw_int(seed, f"{salt}:o4", 1, 254, *keys).cast("string"),
    )


def shared_ip_pool(seed: int, size: int = POOL_SIZE) -> list[Column]:
    """The ``size`` pool addresses of a seed, as literal-valued columns."""
    return [_address(seed, "pool", F.lit(k)) for k in range(size)]


def stand_in_ip(is_bot: Column, user_id: Column, seed: int = 42, pool_size: int = POOL_SIZE, pool_share: float = POOL_SHARE) -> Column:
    """A stand-in IPv4 address: a pool address for some bots, else a fresh one.

    A fresh address is redrawn should it hit a pool address, so only
    bots ever hold one.
    """
    pool = F.array(*shared_ip_pool(seed, pool_size))
    pooled = is_bot & (uniform(seed, "share", user_id) < pool_share)
    slot = draw_int(seed, "slot", 0, pool_size - 1, user_id)
    fresh = _address(seed, "fresh", user_id)
    fresh = F.when(F.array_contains(pool, fresh), _address(seed, "fresh2", user_id)).otherwise(fresh)
    fresh = F.when(F.array_contains(pool, fresh), _address(seed, "fresh3", user_id)).otherwise(fresh)
    return F.when(pooled, F.element_at(pool, (slot + 1).cast("int"))).otherwise(fresh)


def labelled_users(accounts: DataFrame) -> DataFrame:
    """One row per user_id with its label: 1 when any of its rows is labelled a bot, else 0."""
    return accounts.groupBy("user_id").agg(
        F.max(F.when(F.col("is_bot_label") == 1, 1).otherwise(0)).cast("long").alias("is_bot_label")
    )


def generate_shared_ips(accounts: DataFrame, seed: int = 42, pool_size: int = POOL_SIZE, pool_share: float = POOL_SHARE) -> DataFrame:
    """One stand-in IPv4 address per user_id of ``accounts``.

    A bot (any row with is_bot_label = 1; null counts as human) takes one
    of ``pool_size`` pool addresses with probability ``pool_share``;
    everyone else gets a fresh address.
    """
    users = labelled_users(accounts)
    ip = stand_in_ip(F.col("is_bot_label") == 1, F.col("user_id"), seed, pool_size, pool_share)
    return users.select("user_id", ip.alias("ip_address"))


NULL_COLUMNS = ("posts_per_day", "failed_logins", "profile_completeness")


def inject_nulls(df: DataFrame, seed: int = 42, rate: float = 0.03, columns: tuple[str, ...] = NULL_COLUMNS) -> DataFrame:
    """Blank each of ``columns`` independently with probability ``rate``.

    The draw for a cell hashes the whole row, so identical rows are
    blanked alike and the result does not depend on partitioning.
    """
    row = [F.col(c) for c in df.columns]
    return df.select(
        *[
            F.when(uniform(seed, f"null:{c}", *row) < rate, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


# Class ranges of the generated measures: column -> ((bot lo, hi), (human lo, hi), decimals).
MEASURE_RANGES = {
    "account_age_days": ((1, 44), (30, 1999), 0),
    "posts_per_day": ((20, 150), (0, 10), 1),
    "logins_per_day": ((8, 30), (0.5, 5), 1),
    "location_changes": ((3, 19), (0, 3), 0),
    "failed_logins": ((3, 19), (0, 2), 0),
    "followers": ((0, 199), (50, 9999), 0),
    "following": ((500, 4999), (10, 1999), 0),
    "reports": ((1, 9), (0, 1), 0),
    "profile_completeness": ((0.05, 0.38), (0.40, 1.00), 2),
}


def generate_accounts(accounts: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled synthetic measures for every user_id of an export.

    Each account keeps its label (null counts as human) and draws its
    nine measures uniformly from the bot or human range of each column,
    then gets a stand-in address from ``generate_shared_ips``.  The result
    has the raw export's twelve columns.
    """
    users = labelled_users(accounts)
    uid = F.col("user_id")
    bot = F.col("is_bot_label") == 1
    measures = {}
    for c, ((blo, bhi), (hlo, hhi), d) in MEASURE_RANGES.items():
        scale = 10**d
        b = draw_int(seed, f"bot:{c}", round(blo * scale), round(bhi * scale), uid)
        h = draw_int(seed, f"human:{c}", round(hlo * scale), round(hhi * scale), uid)
        v = F.when(bot, b).otherwise(h)
        measures[c] = (v / float(scale)) if d else v
    measures["ip_address"] = stand_in_ip(bot, uid, seed)
    out = users.select("user_id", "is_bot_label", *[m.alias(c) for c, m in measures.items()])
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])

"""Declared schemas and column groups of the account tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns, in their stored order.
RAW_COLUMNS = (
    "user_id",
    "account_age_days",
    "posts_per_day",
    "logins_per_day",
    "ip_address",
    "location_changes",
    "failed_logins",
    "followers",
    "following",
    "reports",
    "profile_completeness",
    "is_bot_label",
)

_RAW_TYPES = {
    "user_id": T.StringType(),
    "account_age_days": T.LongType(),
    "posts_per_day": T.DoubleType(),
    "logins_per_day": T.DoubleType(),
    "ip_address": T.StringType(),
    "location_changes": T.LongType(),
    "failed_logins": T.DoubleType(),
    "followers": T.LongType(),
    "following": T.LongType(),
    "reports": T.LongType(),
    "profile_completeness": T.DoubleType(),
    "is_bot_label": T.LongType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, _RAW_TYPES[c], True) for c in RAW_COLUMNS])

# Numeric columns of the export: the ones median filling looks at.
NUMERIC_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("user_id", "ip_address"))

# Double-typed measures, where NaN can occur and is read as null.
DOUBLE_COLUMNS = tuple(c for c in RAW_COLUMNS if isinstance(_RAW_TYPES[c], T.DoubleType))

# Counts that cleaning truncates to integers (the label is truncated as well).
COUNT_COLUMNS = (
    "account_age_days",
    "location_changes",
    "failed_logins",
    "followers",
    "following",
    "reports",
)
INTEGER_COLUMNS = COUNT_COLUMNS + ("is_bot_label",)

CLEAN_COLUMNS = RAW_COLUMNS + ("ff_ratio",)
_CLEAN_TYPES = dict(_RAW_TYPES, failed_logins=T.LongType(), ff_ratio=T.DoubleType())
CLEAN_SCHEMA = T.StructType([T.StructField(c, _CLEAN_TYPES[c], True) for c in CLEAN_COLUMNS])

# Flag columns in rule order.
FLAG_COLUMNS = (
    "high_login_freq",
    "new_high_activity",
    "extreme_posts",
    "low_ff_ratio",
    "location_hopping",
    "failed_login_flag",
    "community_reported",
    "incomplete_profile",
)

SCORE_COLUMNS = ("raw_score", "risk_score", "signals_triggered", "risk_tier")
SCORED_COLUMNS = CLEAN_COLUMNS + FLAG_COLUMNS + SCORE_COLUMNS
_SCORED_TYPES = dict(
    _CLEAN_TYPES,
    **{f: T.LongType() for f in FLAG_COLUMNS},
    raw_score=T.LongType(),
    risk_score=T.DoubleType(),
    signals_triggered=T.LongType(),
    risk_tier=T.StringType(),
)
SCORED_SCHEMA = T.StructType([T.StructField(c, _SCORED_TYPES[c], True) for c in SCORED_COLUMNS])

# Update feed columns: the message keys, then the account columns in export order.
# Readers select by name, so the stored column order does not matter.
UPDATE_COLUMNS = (
    "update_id",
    "user_id",
    "updated_at",
    "received_at",
    "op",
    "account_age_days",
    "posts_per_day",
    "logins_per_day",
    "ip_address",
    "location_changes",
    "failed_logins",
    "followers",
    "following",
    "reports",
    "profile_completeness",
    "is_bot_label",
)
_UPDATE_TYPES = dict(
    _RAW_TYPES,
    update_id=T.LongType(),
    updated_at=T.TimestampType(),
    received_at=T.TimestampType(),
    op=T.StringType(),
)
UPDATE_SCHEMA = T.StructType([T.StructField(c, _UPDATE_TYPES[c], True) for c in UPDATE_COLUMNS])

RULE_WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("weight_set", T.StringType(), True),
        T.StructField("signal", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

TIERS = ("Low", "Medium", "High")


def type_of(column: str) -> T.DataType:
    """Declared type of a raw, clean or scored column."""
    return _SCORED_TYPES[column]

"""Hand-built account rows for the tests.

The rows are made up for the tests; defaults describe a quiet account
on which no rule fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctguard.schema import RAW_COLUMNS, RAW_SCHEMA

QUIET = {
    "user_id": "U0001",
    "account_age_days": 400,
    "posts_per_day": 2.0,
    "logins_per_day": 1.5,
    "ip_address": "10.0.0.1",
    "location_changes": 1,
    "failed_logins": 0.0,
    "followers": 300,
    "following": 200,
    "reports": 0,
    "profile_completeness": 0.8,
    "is_bot_label": 0,
}


def account(**values) -> tuple:
    row = dict(QUIET, **values)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)

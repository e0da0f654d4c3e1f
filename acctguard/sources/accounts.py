"""Readers for the account export, the update feed and the weight sets.

Each reader selects the declared columns by name, casts them to the
declared types and reads NaN as null, so later steps see SQL nulls only.
Selecting by name keeps column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctguard.schema import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    RULE_WEIGHT_SCHEMA,
    UPDATE_COLUMNS,
    UPDATE_SCHEMA,
)
from acctguard.session import table_path


def nan_to_null(col: Column) -> Column:
    return F.nanvl(col, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType, keep_nan: bool = False) -> DataFrame:
    """Select ``schema``'s columns by name with declared types; NaN becomes null unless kept."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = c.cast("double") if keep_nan else nan_to_null(c.cast("double"))
        elif isinstance(field.dataType, T.LongType):
            source = df.schema[field.name].dataType
            if isinstance(source, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
            c = c.cast("long")
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_raw_accounts(spark: SparkSession, path: str, fmt: str = "parquet", keep_nan: bool = False) -> DataFrame:
    """The account export with the declared twelve-column schema."""
    if fmt == "parquet":
        return conform(spark.read.parquet(path), RAW_SCHEMA, keep_nan=keep_nan)
    if fmt == "csv":
        return read_csv_table(spark, path, RAW_SCHEMA)
    raise ValueError(f"unsupported format {fmt!r}")


def read_account_updates(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), UPDATE_SCHEMA)


def read_rule_weights(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), RULE_WEIGHT_SCHEMA)


def raw_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_accounts(spark, table_path(tables_dir, "raw_accounts"))


def account_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_account_updates(spark, table_path(tables_dir, "account_updates"))


def rule_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rule_weights(spark, table_path(tables_dir, "rule_weights"))


# Stands in for a quoted empty field while reading CSV; never part of the data.
_EMPTY_MARK = "\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema.

    Integer columns are read as doubles first and then cast, so a count
    written as ``2.0`` is kept instead of silently turning null.  Spaces
    around values are kept: an address with a trailing space is another
    address.  Quoted values may hold line breaks.  A record's end is therefore
    known only from its file's beginning, and each file is read by one task:
    large tables should come as many files, as ``write_csv_table`` writes them.
    """
    as_read = T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.LongType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    df = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .schema(as_read)
        .csv(path)
    )
    # A quoted empty field is an empty string; an unquoted one is null.
    restored = df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in as_read.fields
        ]
    )
    return conform(restored, schema)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write headed CSV files, nulls as empty fields, overwriting ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


__all__ = [
    "RAW_COLUMNS",
    "UPDATE_COLUMNS",
    "conform",
    "nan_to_null",
    "read_raw_accounts",
    "read_account_updates",
    "read_rule_weights",
    "raw_accounts",
    "account_updates",
    "rule_weights",
    "read_csv_table",
    "write_csv_table",
]

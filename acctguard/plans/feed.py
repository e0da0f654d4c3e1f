"""Query functions over the export together with the update feed, and the other job families.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctguard.operators import approximate, cleaning, clusters, drift, history, kpis, learning, returns, scoring, synthetic, updates
from acctguard.plans.batch import clean_rows, read_scored_table, run_clean_job, run_score_job, scored_rows
from acctguard.schema import RAW_COLUMNS
from acctguard.session import work_path
from acctguard.sources import accounts
from acctguard.streaming import feed as streams


def merge_into_current_table(spark: SparkSession, current_path: str, messages: DataFrame, out_path: str) -> str:
    """Write the current-accounts table after merging ``messages`` into the one at ``current_path``."""
    current = spark.read.parquet(current_path)
    updates.merge_updates(current, messages).write.mode("overwrite").parquet(out_path)
    return out_path


def current_accounts_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the current-accounts table from the export and merge the feed into it; returns the visible rows.

    Each version of the table is written to its own folder.  Merging
    messages already applied changes nothing.
    """
    out_dir = out_dir or work_path(spark, "current_accounts_upsert")
    start = os.path.join(out_dir, "version=0")
    updates.initial_current_table(accounts.raw_accounts(spark, tables_dir)).write.mode("overwrite").parquet(start)
    merged = merge_into_current_table(spark, start, accounts.account_updates(spark, tables_dir), os.path.join(out_dir, "version=1"))
    return updates.current_view(spark.read.parquet(merged))


def _fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.export_fill_values(accounts.raw_accounts(spark, tables_dir))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.tier_transitions(
        scored_rows(spark, tables_dir), accounts.account_updates(spark, tables_dir), _fills(spark, tables_dir)
    )


def tier_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.tier_counts_by_day(
        scored_rows(spark, tables_dir), accounts.account_updates(spark, tables_dir), _fills(spark, tables_dir)
    )


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.account_images(
        scored_rows(spark, tables_dir), accounts.account_updates(spark, tables_dir), _fills(spark, tables_dir)
    )


def account_risk_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated stays of every account in a risk tier; returns the written table."""
    path = out_dir or work_path(spark, "account_risk_history")
    history.tier_stays(_images(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def account_takeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that turned High at the moment they appeared at a new address."""
    return history.account_takeovers(_images(spark, tables_dir), accounts.raw_accounts(spark, tables_dir))


def returning_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New accounts that start at the address of an account closed earlier."""
    return returns.returning_accounts(accounts.raw_accounts(spark, tables_dir), accounts.account_updates(spark, tables_dir))


def measure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each measure has shifted between the export and the accounts' latest images."""
    return drift.measure_drift(accounts.raw_accounts(spark, tables_dir), accounts.account_updates(spark, tables_dir))


def monthly_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch again on the current accounts; returns who entered, stayed in or left the review queue.

    Writes the current accounts, the cleaned and the scored table, the
    review queue and the KPI summary under ``out_dir``.  The export is
    deduplicated once, as version 0 of the current accounts: the old scores
    come from there, and merging adds one image for each account, no copies.
    """
    out_dir = out_dir or work_path(spark, "monthly_refresh_job")
    current_path = os.path.join(out_dir, "current_accounts")
    versions = os.path.join(out_dir, "versions")
    current_accounts_upsert(spark, tables_dir, versions).write.parquet(current_path)
    current = spark.read.parquet(current_path).select(*RAW_COLUMNS)
    cleaned = run_clean_job(spark, current, os.path.join(out_dir, "clean"), dedupe=False)
    scored = run_score_job(spark, spark.read.parquet(cleaned.clean_path), os.path.join(out_dir, "score"))
    new = read_scored_table(spark, scored.scored_path)
    kpis.kpi_summary(kpis.kpi_overview(new)).write.parquet(os.path.join(out_dir, "kpi_summary"))
    export = spark.read.parquet(os.path.join(versions, "version=0")).select(*RAW_COLUMNS)
    return scoring.queue_changes(scoring.score_accounts(cleaning.clean_accounts(export, dedupe=False)), new)


def ip_account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.ip_account_clusters(
        accounts.raw_accounts(spark, tables_dir), accounts.account_updates(spark, tables_dir)
    )


def cluster_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_growth_by_day(
        accounts.raw_accounts(spark, tables_dir), accounts.account_updates(spark, tables_dir)
    )


def cluster_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_risk_summary(ip_account_clusters(spark, tables_dir), scored_rows(spark, tables_dir))


# --- streams ------------------------------------------------------------------------


def stream_dedupe_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.dedupe_updates(spark, tables_dir)


def stream_score_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.score_updates(spark, tables_dir, accounts.raw_accounts(spark, tables_dir))


def stream_tier_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.tier_counts_hourly(spark, tables_dir, accounts.raw_accounts(spark, tables_dir))[0]


def stream_high_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.high_risk_alerts(spark, tables_dir, accounts.raw_accounts(spark, tables_dir))


def stream_shared_ip_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.shared_ip_watch(spark, tables_dir)


# --- approximate statistics -------------------------------------------------------------


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_fill_values(cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir)))


def approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct(accounts.raw_accounts(spark, tables_dir))


def approx_ratio_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_quartiles(scored_rows(spark, tables_dir))


def approx_heavy_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.heavy_values(accounts.raw_accounts(spark, tables_dir).select("ip_address"))


# --- synthetic data ----------------------------------------------------------------------


def generate_shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.generate_shared_ips(accounts.raw_accounts(spark, tables_dir), seed=42)


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.inject_nulls(clean_rows(spark, tables_dir), seed=42, rate=0.03)


def generate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.generate_accounts(accounts.raw_accounts(spark, tables_dir), seed=42)


# --- learned models -----------------------------------------------------------------------


def labelled_scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows that also carry the label as exported, before median filling."""
    raw = accounts.raw_accounts(spark, tables_dir).withColumn(learning.RAW_LABEL, F.col("is_bot_label"))
    return scoring.score_accounts(cleaning.clean_accounts(raw))


def bot_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the classifier, write the scores and the held-out AUC report; returns the scores."""
    out_dir = out_dir or work_path(spark, "bot_classifier")
    result = learning.bot_classifier(labelled_scored_rows(spark, tables_dir))
    result.scores.write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    learning.auc_report(spark, result).write.mode("overwrite").parquet(os.path.join(out_dir, "auc"))
    return spark.read.parquet(os.path.join(out_dir, "scores"))


def learned_rule_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.learned_rule_weights(labelled_scored_rows(spark, tables_dir))

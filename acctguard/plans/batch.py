"""Batch jobs over a folder of account tables, and one query function per report.

Every function here takes ``(spark, tables_dir)``: it reads the stored
tables, cleans and scores the export, and returns the result as a lazy
DataFrame (the jobs also write their tables).  Operators live in
``acctguard.operators``; this module only composes them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctguard.operators import cleaning, distributions, evaluation, kpis, reports, scoring, thresholds
from acctguard.plans.analyst_statements import ANALYST_STATEMENTS
from acctguard.schema import SCORED_COLUMNS, SCORED_SCHEMA
from acctguard.session import work_path
from acctguard.sources import accounts
from acctguard.sources.sql import register_scored, sql_over_scored


# --- shared inputs --------------------------------------------------------------


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_accounts(accounts.raw_accounts(spark, tables_dir))


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.signal_flags(clean_rows(spark, tables_dir))


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_accounts(clean_rows(spark, tables_dir))


# --- cleaning steps -------------------------------------------------------------


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir))


def dedupe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_report(accounts.raw_accounts(spark, tables_dir))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_audit(cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir)))


def median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.median_fill_values(cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir)))


def median_filled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_median(cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir)))[0]


def capped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cap_outliers(accounts.raw_accounts(spark, tables_dir))


def cap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = cleaning.dedupe_rows(accounts.raw_accounts(spark, tables_dir))
    return cleaning.cap_audit(cleaning.impute_median(deduped)[0])


def clamped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clamp_range(accounts.raw_accounts(spark, tables_dir))


def integer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_integers(accounts.raw_accounts(spark, tables_dir))


def follower_ratio_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.follower_ratio(accounts.raw_accounts(spark, tables_dir))


def raw_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = accounts.read_raw_accounts(spark, os.path.join(tables_dir, "raw_accounts.parquet"), keep_nan=True)
    return cleaning.raw_validation_report(raw)


def duplicate_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_id_conflicts(accounts.raw_accounts(spark, tables_dir))


# --- scoring --------------------------------------------------------------------


def signal_flag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_rows(spark, tables_dir)


def risk_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.risk_scores(flagged_rows(spark, tables_dir))


def risk_tier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(spark, tables_dir)


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rule_summary(scored_rows(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.tier_distribution(scored_rows(spark, tables_dir))


def review_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review queue table (every High row, highest score first); returns it in order."""
    path = _write(scoring.review_queue(scored_rows(spark, tables_dir)), out_dir or work_path(spark, "review_queue"))
    return scoring.review_queue(read_scored_table(spark, path))


def risk_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.risk_explanations(scored_rows(spark, tables_dir))


def score_with_default_weight_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_with_weight_set(
        flagged_rows(spark, tables_dir), accounts.rule_weights(spark, tables_dir), "default"
    )


def score_with_every_weight_set(spark: SparkSession, tables_dir: str, weight_set: str | None = None) -> DataFrame:
    """The scored rows under each stored weight set, or under the one named."""
    return scoring.score_with_weight_sets(flagged_rows(spark, tables_dir), accounts.rule_weights(spark, tables_dir), weight_set)


def weight_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.weight_set_comparison(flagged_rows(spark, tables_dir), accounts.rule_weights(spark, tables_dir))


# --- KPIs and reports --------------------------------------------------------------


def kpi_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_overview(scored_rows(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten-row KPI summary table; returns it in its fixed order."""
    summary = kpis.kpi_summary(kpis.kpi_overview(scored_rows(spark, tables_dir)))
    return _ordered_kpi_summary(spark, _write(summary, out_dir or work_path(spark, "kpi_summary")))


def abnormal_logins_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.abnormal_logins(scored_rows(spark, tables_dir))


def abnormal_logins_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.abnormal_logins(scored_rows(spark, tables_dir), limit=10, brief=True)


def shared_ips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_ips(scored_rows(spark, tables_dir))


def shared_ips_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_ips(scored_rows(spark, tables_dir), limit=10, brief=True)


def new_account_bursts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_account_bursts(scored_rows(spark, tables_dir))


def new_account_bursts_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_account_bursts(scored_rows(spark, tables_dir), limit=10, brief=True)


def location_hoppers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_hoppers(scored_rows(spark, tables_dir))


def location_hoppers_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_hoppers(scored_rows(spark, tables_dir), limit=10, brief=True)


def tier_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_profile(scored_rows(spark, tables_dir))


def tier_profile_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_profile_brief(scored_rows(spark, tables_dir))


def signal_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.signal_frequency(scored_rows(spark, tables_dir))


def signal_frequency_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.signal_frequency(scored_rows(spark, tables_dir), brief=True)


def priority_queue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.priority_queue(scored_rows(spark, tables_dir))


def age_cohorts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_cohorts(scored_rows(spark, tables_dir))


# --- distributions and evaluation --------------------------------------------------


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.score_histogram(scored_rows(spark, tables_dir))


def signal_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.signal_correlation(scored_rows(spark, tables_dir))


def signal_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.signal_cooccurrence(scored_rows(spark, tables_dir))


def login_post_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.login_post_density(scored_rows(spark, tables_dir))


def age_score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.age_score_density(scored_rows(spark, tables_dir))


def ratio_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.ratio_box_stats(scored_rows(spark, tables_dir))


def ratio_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.ratio_outliers(scored_rows(spark, tables_dir))


def detection_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.detection_confusion(scored_rows(spark, tables_dir))


def cutoff_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.cutoff_sweep(scored_rows(spark, tables_dir))


def rule_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rule_precision(scored_rows(spark, tables_dir))


def rule_threshold_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.rule_threshold_search(scored_rows(spark, tables_dir))


def rule_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rule_ablation(scored_rows(spark, tables_dir))


def signal_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.signal_combinations(scored_rows(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.score_calibration(scored_rows(spark, tables_dir))


# --- jobs that write tables -----------------------------------------------------------


@dataclass(frozen=True)
class CleanJobOutput:
    clean_path: str
    audits: dict[str, str]


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def run_clean_job(spark: SparkSession, raw: DataFrame, out_dir: str, dedupe: bool = True) -> CleanJobOutput:
    """Write the clean table and the cleaning audits under ``out_dir``.

    The deduplicated export is written first: the medians and the clean
    rows are then read from that table, so the one full shuffle runs
    once and a lost executor never recomputes it.  Callers with a stored
    table known to be free of copies may pass ``dedupe=False``; it is then
    read as it is.
    """
    deduped = raw
    if dedupe:
        deduped = spark.read.parquet(_write(cleaning.dedupe_rows(raw), os.path.join(out_dir, "deduplicated")))
    fills_path = _write(cleaning.median_fill_values(deduped), os.path.join(out_dir, "audits", "fill_values"))
    result = cleaning.clean_accounts_with_audits(deduped, dedupe=False, fills=spark.read.parquet(fills_path))
    audits = {
        "dedupe_report": _write(
            raw.agg(F.count(F.lit(1)).alias("input_rows"))
            .withColumn("output_rows", deduped.agg(F.count(F.lit(1))).scalar())
            .withColumn("dropped_rows", F.col("input_rows") - F.col("output_rows")),
            os.path.join(out_dir, "audits", "dedupe_report"),
        ),
        "null_audit": _write(result.null_audit, os.path.join(out_dir, "audits", "null_audit")),
        "fill_values": fills_path,
        "cap_audit": _write(result.cap_audit, os.path.join(out_dir, "audits", "cap_audit")),
    }
    clean_path = _write(result.clean, os.path.join(out_dir, "clean_accounts"))
    return CleanJobOutput(clean_path, audits)


def clean_accounts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export into the clean account table; returns the written table."""
    out_dir = out_dir or work_path(spark, "clean_accounts_job")
    out = run_clean_job(spark, accounts.raw_accounts(spark, tables_dir), out_dir)
    return spark.read.parquet(out.clean_path)


@dataclass(frozen=True)
class ScoreJobOutput:
    scored_path: str
    review_queue_path: str
    rule_summary_path: str
    tier_distribution_path: str


def read_scored_table(spark: SparkSession, path: str) -> DataFrame:
    """A scored table written by ``run_score_job``, columns in their declared order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(SCORED_SCHEMA[c].dataType) for c in SCORED_COLUMNS])


def run_score_job(spark: SparkSession, clean: DataFrame, out_dir: str) -> ScoreJobOutput:
    """Write the scored table (partitioned by tier), the review queue and the rule audits.

    Partitioning by tier lets the queue, and any High-only report, read
    the High partition alone.
    """
    scored_path = _write(scoring.score_accounts(clean), os.path.join(out_dir, "scored_accounts"), ("risk_tier",))
    scored = read_scored_table(spark, scored_path)
    queue_path = _write(scoring.review_queue(scored), os.path.join(out_dir, "review_queue"))
    summary_path = _write(scoring.rule_summary(scored), os.path.join(out_dir, "rule_summary"))
    tiers_path = _write(scoring.tier_distribution(scored), os.path.join(out_dir, "tier_distribution"))
    return ScoreJobOutput(scored_path, queue_path, summary_path, tiers_path)


def score_accounts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the clean accounts and write the scored table and review queue; returns the scored table."""
    out_dir = out_dir or work_path(spark, "score_accounts_job")
    out = run_score_job(spark, clean_rows(spark, tables_dir), out_dir)
    return read_scored_table(spark, out.scored_path)


def raw_to_review_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch, raw export to review queue, writing every stage; returns the queue."""
    out_dir = out_dir or work_path(spark, "raw_to_review_queue")
    cleaned = run_clean_job(spark, accounts.raw_accounts(spark, tables_dir), os.path.join(out_dir, "clean"))
    scored = run_score_job(spark, spark.read.parquet(cleaned.clean_path), os.path.join(out_dir, "score"))
    return scoring.review_queue(read_scored_table(spark, scored.review_queue_path))


def analysis_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the KPI summary and the six brief reports; returns the KPI summary."""
    out_dir = out_dir or work_path(spark, "analysis_report_job")
    scored_path = _write(scored_rows(spark, tables_dir), os.path.join(out_dir, "scored_accounts"))
    scored = read_scored_table(spark, scored_path)
    summary_path = _write(kpis.kpi_summary(kpis.kpi_overview(scored)), os.path.join(out_dir, "kpi_summary"))
    briefs = {
        "abnormal_logins_brief": reports.abnormal_logins(scored, limit=10, brief=True),
        "shared_ips_brief": reports.shared_ips(scored, limit=10, brief=True),
        "new_account_bursts_brief": reports.new_account_bursts(scored, limit=10, brief=True),
        "location_hoppers_brief": reports.location_hoppers(scored, limit=10, brief=True),
        "tier_profile_brief": reports.tier_profile_brief(scored),
        "signal_frequency_brief": reports.signal_frequency(scored, brief=True),
    }
    for name, df in briefs.items():
        _write(df, os.path.join(out_dir, "reports", name))
    return _ordered_kpi_summary(spark, summary_path)


def _ordered_kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    from acctguard.operators.kpis import KPI_METRICS

    order = F.array_position(F.array(*[F.lit(m) for m in KPI_METRICS]), F.col("metric"))
    return spark.read.parquet(path).orderBy(order).select("metric", "value")


def chart_stats_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the numbers behind the six charts; returns an index of what was written.

    The index has one row per statistic: its name, the folder and the
    number of rows written.
    """
    out_dir = out_dir or work_path(spark, "chart_stats_job")
    scored_path = _write(scored_rows(spark, tables_dir), os.path.join(out_dir, "scored_accounts"))
    scored = read_scored_table(spark, scored_path)
    stats = {
        "tier_distribution": scoring.tier_distribution(scored),
        "score_histogram": distributions.score_histogram(scored),
        "signal_correlation": distributions.signal_correlation(scored),
        "login_post_density": distributions.login_post_density(scored),
        "ratio_box_stats": distributions.ratio_box_stats(scored),
        "ratio_outliers": distributions.ratio_outliers(scored),
        "age_score_density": distributions.age_score_density(scored),
    }
    parts = []
    for name, df in stats.items():
        path = _write(df, os.path.join(out_dir, "charts", name))
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("statistic"), F.lit(path).alias("path"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the eight analyst statements over ``scored_users``, carrying on past errors.

    Each result is written as a table under ``out_dir``.  Returns one
    row per statement: name, title, status ('ok' or 'error'), the number
    of rows returned, where the result was written and the error text.
    """
    out_dir = out_dir or work_path(spark, "sql_report_job")
    scored = spark.read.parquet(_write(scored_rows(spark, tables_dir), os.path.join(out_dir, "scored_users")))
    register_scored(scored)
    results = []
    for st in ANALYST_STATEMENTS:
        path = os.path.join(out_dir, "results", st.name)
        try:
            _write(spark.sql(st.text), path)
            rows = spark.read.parquet(path).count()
            results.append((st.name, st.title, "ok", rows, path, None))
        except Exception as exc:  # each statement's failure is reported, not raised
            results.append((st.name, st.title, "error", None, None, str(exc)))
    return spark.createDataFrame(
        results, "statement STRING, title STRING, status STRING, rows BIGINT, path STRING, error STRING"
    )


def sql_over_scored_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An example SELECT over ``scored_users``: rows and mean score per tier."""
    return sql_over_scored(
        spark,
        scored_rows(spark, tables_dir),
        "SELECT risk_tier, COUNT(*) AS accounts, AVG(risk_score) AS mean_score FROM scored_users GROUP BY risk_tier",
    )


def csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the scored table as headed CSV and read it back with the declared schema."""
    path = path or work_path(spark, "csv_round_trip")
    accounts.write_csv_table(scored_rows(spark, tables_dir), path)
    return accounts.read_csv_table(spark, path, SCORED_SCHEMA)



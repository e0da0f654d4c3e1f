"""Each query against its DuckDB reference statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from acctguard.operators import feed_reference_sql as FR
from acctguard.operators import reference_sql as R
from acctguard.plans import batch, feed
from tests.conftest import assert_same_rows, rows_of
from tests.reference import duckdb_rows

# (query function, reference statement, whether row order is part of the result)
CASES = {
    "dedupe_rows": (batch.dedupe_rows, R.DEDUPE_ROWS_SQL, False),
    "dedupe_report": (batch.dedupe_report, R.DEDUPE_REPORT_SQL, False),
    "sql_over_scored": (batch.sql_over_scored_default, R.SQL_OVER_SCORED_SQL, False),
    "null_audit": (batch.null_audit, R.NULL_AUDIT_SQL, False),
    "impute_median": (batch.median_fill_values, R.IMPUTE_MEDIAN_SQL, False),
    "cap_outliers": (batch.capped_rows, R.CAP_OUTLIERS_SQL, False),
    "cap_audit": (batch.cap_audit, R.CAP_AUDIT_SQL, False),
    "clamp_range": (batch.clamped_rows, R.CLAMP_RANGE_SQL, False),
    "coerce_integers": (batch.integer_rows, R.COERCE_INTEGERS_SQL, False),
    "follower_ratio": (batch.follower_ratio_rows, R.FOLLOWER_RATIO_SQL, False),
    "raw_validation_report": (batch.raw_validation_report, R.RAW_VALIDATION_REPORT_SQL, False),
    "duplicate_id_conflicts": (batch.duplicate_id_conflicts, R.DUPLICATE_ID_CONFLICTS_SQL, False),
    "clean_accounts_job": (batch.clean_accounts_job, R.CLEAN_ACCOUNTS_SQL, False),
    "signal_flags": (batch.signal_flag_rows, R.SIGNAL_FLAGS_SQL, False),
    "risk_scores": (batch.risk_score_rows, R.RISK_SCORES_SQL, False),
    "risk_tiers": (batch.risk_tier_rows, R.SCORED_ACCOUNTS_SQL, False),
    "rule_summary": (batch.rule_summary, R.RULE_SUMMARY_SQL, True),
    "tier_distribution": (batch.tier_distribution, R.TIER_DISTRIBUTION_SQL, True),
    "review_queue": (batch.review_queue, R.REVIEW_QUEUE_SQL, True),
    "score_accounts_job": (batch.score_accounts_job, R.SCORED_ACCOUNTS_SQL, False),
    "raw_to_review_queue": (batch.raw_to_review_queue, R.REVIEW_QUEUE_SQL, True),
    "score_with_weight_set": (batch.score_with_default_weight_set, R.SCORE_WITH_WEIGHT_SET_SQL, False),
    "score_with_every_weight_set": (batch.score_with_every_weight_set, R.SCORE_WITH_WEIGHT_SETS_SQL, False),
    "weight_set_comparison": (batch.weight_set_comparison, R.WEIGHT_SET_COMPARISON_SQL, True),
    "kpi_overview": (batch.kpi_overview, R.KPI_OVERVIEW_SQL, False),
    "kpi_summary": (batch.kpi_summary, R.KPI_SUMMARY_SQL, True),
    "analysis_report_job": (batch.analysis_report_job, R.KPI_SUMMARY_SQL, True),
    "abnormal_logins": (batch.abnormal_logins_report, R.ABNORMAL_LOGINS_SQL, True),
    "abnormal_logins_brief": (batch.abnormal_logins_brief, R.ABNORMAL_LOGINS_BRIEF_SQL, True),
    "shared_ips": (batch.shared_ips_report, R.SHARED_IPS_SQL, True),
    "shared_ips_brief": (batch.shared_ips_brief, R.SHARED_IPS_BRIEF_SQL, True),
    "new_account_bursts": (batch.new_account_bursts_report, R.NEW_ACCOUNT_BURSTS_SQL, True),
    "new_account_bursts_brief": (batch.new_account_bursts_brief, R.NEW_ACCOUNT_BURSTS_BRIEF_SQL, True),
    "location_hoppers": (batch.location_hoppers_report, R.LOCATION_HOPPERS_SQL, True),
    "location_hoppers_brief": (batch.location_hoppers_brief, R.LOCATION_HOPPERS_BRIEF_SQL, True),
    "tier_profile": (batch.tier_profile_report, R.TIER_PROFILE_SQL, True),
    "tier_profile_brief": (batch.tier_profile_brief, R.TIER_PROFILE_BRIEF_SQL, True),
    "signal_frequency": (batch.signal_frequency_report, R.SIGNAL_FREQUENCY_SQL, True),
    "signal_frequency_brief": (batch.signal_frequency_brief, R.SIGNAL_FREQUENCY_BRIEF_SQL, True),
    "priority_queue": (batch.priority_queue_report, R.PRIORITY_QUEUE_SQL, True),
    "age_cohorts": (batch.age_cohorts_report, R.AGE_COHORTS_SQL, True),
    "score_histogram": (batch.score_histogram, R.SCORE_HISTOGRAM_SQL, False),
    "signal_correlation": (batch.signal_correlation, R.SIGNAL_CORRELATION_SQL, False),
    "signal_cooccurrence": (batch.signal_cooccurrence, R.SIGNAL_COOCCURRENCE_SQL, False),
    "login_post_density": (batch.login_post_density, R.LOGIN_POST_DENSITY_SQL, False),
    "age_score_density": (batch.age_score_density, R.AGE_SCORE_DENSITY_SQL, False),
    "ratio_box_stats": (batch.ratio_box_stats, R.RATIO_BOX_STATS_SQL, False),
    "ratio_outliers": (batch.ratio_outliers, R.RATIO_OUTLIERS_SQL, False),
    "detection_confusion": (batch.detection_confusion, R.DETECTION_CONFUSION_SQL, False),
    "cutoff_sweep": (batch.cutoff_sweep, R.CUTOFF_SWEEP_SQL, True),
    "rule_precision": (batch.rule_precision, R.RULE_PRECISION_SQL, False),
    "rule_ablation": (batch.rule_ablation, R.RULE_ABLATION_SQL, True),
    "signal_combinations": (batch.signal_combinations, R.SIGNAL_COMBINATIONS_SQL, False),
    "score_calibration": (batch.score_calibration, R.SCORE_CALIBRATION_SQL, True),
    "rule_threshold_search": (batch.rule_threshold_search, R.RULE_THRESHOLD_SEARCH_SQL, False),
    "csv_round_trip": (batch.csv_round_trip, R.SCORED_ACCOUNTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_small_tables(spark, small_tables, name):
    query, sql, ordered = CASES[name]
    actual = rows_of(query(spark, small_tables).collect())
    expected = rows_of(duckdb_rows(small_tables, sql))
    assert_same_rows(actual, expected, ordered=ordered)


ODD_CASES = sorted(set(CASES) - {"raw_to_review_queue", "analysis_report_job", "score_accounts_job", "clean_accounts_job"})


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_tables(spark, odd_tables, name):
    query, sql, ordered = CASES[name]
    actual = rows_of(query(spark, odd_tables).collect())
    expected = rows_of(duckdb_rows(odd_tables, sql))
    assert_same_rows(actual, expected, ordered=ordered)


# Feed queries, streaming ones included: once a stream has consumed the whole feed
# its result must equal the batch statement.

FEED_CASES = {
    "current_accounts_upsert": (feed.current_accounts_upsert, FR.CURRENT_ACCOUNTS_UPSERT_SQL, False),
    "tier_transitions": (feed.tier_transitions, FR.TIER_TRANSITIONS_SQL, False),
    "tier_counts_by_day": (feed.tier_counts_by_day, FR.TIER_COUNTS_BY_DAY_SQL, True),
    "account_risk_history": (feed.account_risk_history, FR.ACCOUNT_RISK_HISTORY_SQL, False),
    "account_takeovers": (feed.account_takeovers, FR.ACCOUNT_TAKEOVERS_SQL, False),
    "stream_dedupe_updates": (feed.stream_dedupe_updates, FR.STREAM_DEDUPE_UPDATES_SQL, False),
    "stream_score_updates": (feed.stream_score_updates, FR.STREAM_SCORE_UPDATES_SQL, False),
    "stream_tier_counts_hourly": (feed.stream_tier_counts_hourly, FR.STREAM_TIER_COUNTS_HOURLY_SQL, False),
    "stream_high_risk_alerts": (feed.stream_high_risk_alerts, FR.STREAM_HIGH_RISK_ALERTS_SQL, False),
    "stream_shared_ip_watch": (feed.stream_shared_ip_watch, FR.STREAM_SHARED_IP_WATCH_SQL, False),
}


@pytest.mark.parametrize("name", sorted(FEED_CASES))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_feed_matches_reference(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    query, sql, ordered = FEED_CASES[name]
    actual = rows_of(query(spark, tables_dir).collect())
    expected = rows_of(duckdb_rows(tables_dir, sql))
    assert_same_rows(actual, expected, ordered=ordered)


def test_every_weight_set_matches_reference(spark, small_tables):
    from acctguard.operators import scoring
    from acctguard.sources import accounts

    weights = accounts.rule_weights(spark, small_tables)
    names = [r.weight_set for r in weights.select("weight_set").distinct().collect()]
    flagged = batch.flagged_rows(spark, small_tables)
    assert len(names) > 1
    for name in names:
        actual = rows_of(scoring.score_with_weight_set(flagged, weights, name).collect())
        expected = rows_of(duckdb_rows(small_tables, R.score_with_weight_set_sql(name)))
        assert_same_rows(actual, expected)

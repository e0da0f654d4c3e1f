"""Physical plans: pushdown, pruning, top-k, no Python on the row path, single scans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from acctguard.operators import clusters, kpis, reports, scoring
from acctguard.plans import batch
from acctguard.schema import RAW_SCHEMA
from acctguard.sources import accounts
from tests.rows import account, raw_frame


def nodes(plan: str, name: str) -> int:
    """How many operators called ``name`` the formatted plan lists in its details."""
    return len(re.findall(rf"^\(\d+\) {re.escape(name)}\b", plan, flags=re.MULTILINE))


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    raw = accounts.raw_accounts(spark, small_tables)
    plan = plan_of(raw.where(F.col("account_age_days") < 30).select("user_id", "account_age_days"))
    assert "PushedFilters: [IsNotNull(account_age_days), LessThan(account_age_days,30)]" in plan
    assert "ReadSchema: struct<user_id:string,account_age_days:bigint>" in plan


def test_scoring_has_no_python_and_no_extra_shuffle(spark, small_tables):
    scored = batch.scored_rows(spark, small_tables)
    plan = plan_of(scored)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
    main = plan.split("===== Subqueries =====")[0]
    assert nodes(main, "Exchange") == 1  # the deduplication shuffle only


def test_top_k_reports_do_not_sort_globally(spark, small_tables):
    scored = batch.scored_rows(spark, small_tables)
    for df in (reports.priority_queue(scored), reports.abnormal_logins(scored), reports.shared_ips(scored)):
        plan = plan_of(df)
        assert "TakeOrderedAndProject" in plan
        assert "Sort [" not in plan.split("===== Subqueries =====")[0].split("TakeOrderedAndProject")[0]


def test_stored_scored_table_prunes_to_the_high_partition(spark, small_tables, tmp_path):
    out = batch.run_score_job(spark, batch.clean_rows(spark, small_tables), str(tmp_path / "score"))
    scored = batch.read_scored_table(spark, out.scored_path)
    plan = plan_of(scoring.review_queue(scored))
    assert "PartitionFilters: [isnotnull(risk_tier" in plan and "(risk_tier" in plan and "= High)" in plan


def test_signal_frequency_and_kpis_scan_a_stored_table_once(spark, small_tables, tmp_path):
    out = batch.run_score_job(spark, batch.clean_rows(spark, small_tables), str(tmp_path / "score"))
    scored = batch.read_scored_table(spark, out.scored_path)
    for df in (reports.signal_frequency(scored), kpis.kpi_overview(scored)):
        assert nodes(plan_of(df), "Scan parquet") == 1


def test_score_filters_share_the_deduplication(spark, small_tables):
    scored = batch.scored_rows(spark, small_tables)
    df = reports.priority_queue(scored)
    tree = plan_of(df).split("\n\n")[0]
    assert tree.index("Filter") < tree.index("Generate") < tree.index("Exchange")
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in executed


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\r", "\n", 'say "x"', '"', "back\\", '\\"', "a,b", " spaces ", "", None, "plain"]
    rows = [account(user_id=f"U{i}", ip_address=x) for i, x in enumerate(texts)]
    accounts.write_csv_table(raw_frame(spark, rows).repartition(3), str(tmp_path / "csv"))
    found = accounts.read_csv_table(spark, str(tmp_path / "csv"), RAW_SCHEMA)
    assert {r.user_id: r.ip_address for r in found.collect()} == {f"U{i}": x for i, x in enumerate(texts)}


def test_a_crowded_address_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    }
    accounts_at = spark.range(0, 60_000, 1, 8).select(
        F.format_string("U%06d", "id").alias("user_id"), F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("ip_address")
    )
    clusters.checkpoint_dir(spark)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = clusters.labels_on_offer(accounts_at, accounts_at.select("user_id", F.col("user_id").alias("label")))
        assert len(found.where("ip_label = 'U000001'").collect()) == 54_000
        found.collect()
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)

"""Rules, scores, tiers, KPIs and reports on hand-built rows."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from acctguard.functions.rules import DEFAULT_RULES, tier_of
from acctguard.operators import cleaning, distributions, evaluation, kpis, reports, scoring
from acctguard.plans import batch
from acctguard.schema import FLAG_COLUMNS, RAW_SCHEMA, SCORED_COLUMNS
from acctguard.sources.accounts import conform
from tests.rows import account, raw_frame


def scored_of(spark, rows):
    return scoring.score_accounts(cleaning.clean_accounts(raw_frame(spark, rows)))


def flags_of(row) -> dict:
    return {f: row[f] for f in FLAG_COLUMNS}


def test_boundary_values_fire_nothing(spark):
    row = account(
        logins_per_day=10.0,
        posts_per_day=100.0,
        followers=10,
        following=99,
        location_changes=5,
        failed_logins=5.0,
        reports=2,
        profile_completeness=0.40,
        account_age_days=60,
    )
    out = scored_of(spark, [row]).first()
    assert out.ff_ratio == 0.1
    assert set(flags_of(out).values()) == {0}
    assert (out.raw_score, out.risk_score, out.signals_triggered, out.risk_tier) == (0, 0.0, 0, "Low")


def test_reports_three_fire_and_new_account_posts(spark):
    rows = [
        account(user_id="U0001", reports=3),
        account(user_id="U0002", account_age_days=59, posts_per_day=20.0),
        account(user_id="U0003", account_age_days=59, posts_per_day=20.1),
    ]
    out = {r.user_id: r for r in scored_of(spark, rows).collect()}
    assert out["U0001"].community_reported == 1
    assert out["U0002"].new_high_activity == 0
    assert out["U0003"].new_high_activity == 1


def test_null_or_nan_scored_without_cleaning_gives_zero(spark):
    rows = [account(user_id="U0001", logins_per_day=None), account(user_id="U0002", logins_per_day=float("nan"))]
    df = cleaning.follower_ratio(conform(raw_frame(spark, rows), RAW_SCHEMA))
    flags = [r.high_login_freq for r in scoring.signal_flags(df).collect()]
    assert flags == [0, 0]


def test_score_and_tier_bands(spark):
    df = spark.createDataFrame([(30,), (35,), (75,), (80,), (125,), (140,)], "raw_score BIGINT")
    out = df.select(scoring.score_from_flags(F.col("raw_score"), 140).alias("s")).select("s", tier_of(F.col("s")).alias("t"))
    assert [tuple(r) for r in out.collect()] == [
        (21.4, "Low"),
        (25.0, "Medium"),
        (53.6, "Medium"),
        (57.1, "High"),
        (89.3, "High"),
        (100.0, "High"),
    ]


def test_all_flag_combinations_score_monotonically(spark):
    combos = list(itertools.product((0, 1), repeat=8))
    df = spark.createDataFrame(combos, ", ".join(f"{f} BIGINT" for f in FLAG_COLUMNS))
    scored = {tuple(r[f] for f in FLAG_COLUMNS): r for r in scoring.risk_scores(df).collect()}
    assert len(scored) == 256
    weights = [r.weight for r in DEFAULT_RULES]
    for combo, r in scored.items():
        assert r.raw_score == sum(w * f for w, f in zip(weights, combo))
        assert r.signals_triggered == sum(combo)
        assert 0.0 <= r.risk_score <= 100.0
        for i, bit in enumerate(combo):
            if not bit:
                more = combo[:i] + (1,) + combo[i + 1 :]
                assert scored[more].risk_score >= r.risk_score
    assert len({r.risk_score for r in scored.values()}) == 27


def test_null_ips_form_a_group_only_in_the_long_report(spark):
    rows = [
        account(user_id="U0001", ip_address=None),
        account(user_id="U0002", ip_address=None),
        account(user_id="U0003", ip_address="10.0.0.5"),
    ]
    scored = scored_of(spark, rows)
    long_form = [r.ip_address for r in reports.shared_ips(scored).collect()]
    brief = [r.ip_address for r in reports.shared_ips(scored, limit=10, brief=True).collect()]
    assert long_form == [None]
    assert brief == []


def test_age_buckets(spark):
    ages = [6, 7, 29, 30, 89, 90, 364, 365]
    rows = [account(user_id=f"U{i:04d}", account_age_days=a) for i, a in enumerate(ages)]
    scored = scored_of(spark, rows)
    bucket = {r.account_age_days: r.b for r in scored.select("account_age_days", reports.age_bucket(F.col("account_age_days")).alias("b")).collect()}
    labels = ["0-7 days", "8-30 days", "8-30 days", "31-90 days", "31-90 days", "91-365 days", "91-365 days", "1+ year"]
    assert [bucket[a] for a in ages] == labels
    cohorts = reports.age_cohorts(scored).collect()
    assert [c.age_bucket for c in cohorts] == ["0-7 days", "8-30 days", "31-90 days", "91-365 days", "1+ year"]
    assert all(c.high_risk is None and c.high_risk_pct == 0.0 for c in cohorts)


def test_missing_tier_in_distribution_and_profiles(spark):
    bot = dict(logins_per_day=20.0, posts_per_day=150.0, account_age_days=10, reports=5, location_changes=9)
    rows = [account(user_id="U0001"), account(user_id="U0002", **bot)]
    scored = scored_of(spark, rows)
    assert [tuple(r) for r in scoring.tier_distribution(scored).collect()] == [
        ("Low", 1, 50.0),
        ("Medium", 0, 0.0),
        ("High", 1, 50.0),
    ]
    brief = {r.risk_tier: r for r in reports.tier_profile_brief(scored).collect()}
    assert brief["Medium"].user_count is None and brief["Medium"].avg_ff_ratio is None
    assert [r.risk_tier for r in reports.tier_profile(scored).collect()] == ["High", "Low"]


def test_kpis_without_labels_bots_or_rows(spark):
    rows = [account(user_id="U0001", is_bot_label=0), account(user_id="U0002", is_bot_label=0)]
    scored = scored_of(spark, rows)
    k = kpis.kpi_overview(scored).first()
    assert k.bot_detection_rate is None and k.false_positive_rate == 0.0 and k.new_acct_high_risk_pct is None
    no_label = kpis.kpi_overview(scored.drop("is_bot_label"), label_col=None).first()
    assert no_label.bot_detection_rate is None and no_label.false_positive_rate is None
    empty = kpis.kpi_overview(scored.where(F.lit(False))).first()
    assert (empty.total_users, empty.high_risk_count) == (0, 0)
    assert empty.high_risk_pct is None and empty.avg_risk_score is None and empty.median_risk_score is None
    summary = dict(kpis.kpi_summary(kpis.kpi_overview(scored)).collect())
    assert summary["bot_detection_rate"] == "N/A" and summary["false_positive_rate"] == "N/A"
    assert summary["total_users"] == "2" and summary["avg_risk_score"] == "0.0"


def test_constant_flag_has_null_correlation_and_full_score_is_last_bin(spark):
    bot = dict(
        logins_per_day=20.0, posts_per_day=150.0, account_age_days=10, reports=5, location_changes=9,
        failed_logins=9.0, followers=1, following=900, profile_completeness=0.1,
    )
    rows = [account(user_id="U0001"), account(user_id="U0002", **bot), account(user_id="U0003", logins_per_day=11.0)]
    scored = scored_of(spark, rows)
    corr = {(r.signal_a, r.signal_b): r.correlation for r in distributions.signal_correlation(scored).collect()}
    assert len(corr) == 64
    assert corr[("extreme_posts", "extreme_posts")] == 1.0
    assert corr[("high_login_freq", "extreme_posts")] == corr[("extreme_posts", "high_login_freq")]
    never = scored.where(F.col("user_id") != "U0002")
    corr_never = {(r.signal_a, r.signal_b): r.correlation for r in distributions.signal_correlation(never).collect()}
    assert corr_never[("extreme_posts", "high_login_freq")] is None
    hist = {(r.risk_tier, r.bin): r.accounts for r in distributions.score_histogram(scored).collect()}
    assert len(hist) == 87 and hist[("High", 29)] == 1 and sum(hist.values()) == 3


def test_review_queue_orders_and_counts(spark, small_tables):
    scored = batch.scored_rows(spark, small_tables)
    queue = scoring.review_queue(scored).collect()
    scores = [r.risk_score for r in queue]
    assert scores == sorted(scores, reverse=True) and min(scores) >= 55
    assert len(queue) == kpis.kpi_overview(scored).first().high_risk_count
    assert list(queue[0].asDict()) == list(SCORED_COLUMNS)


def test_evaluations_sum_to_the_row_count(spark, small_tables):
    scored = batch.scored_rows(spark, small_tables)
    n = scored.count()
    assert sum(r.accounts for r in evaluation.detection_confusion(scored).collect()) == n
    assert sum(r.accounts for r in evaluation.signal_combinations(scored).collect()) == n
    sweep = evaluation.cutoff_sweep(scored).collect()
    flagged = [r.flagged for r in sweep]
    assert flagged == sorted(flagged, reverse=True) and flagged[0] == n
    ablation = {r.removed_signal: r for r in evaluation.rule_ablation(scored).collect()}
    base = kpis.kpi_overview(scored).first()
    assert ablation["none"].high_count == base.high_risk_count
    assert ablation["none"].bot_detection_rate == base.bot_detection_rate
    co = {(r.signal_a, r.signal_b): r.both for r in distributions.signal_cooccurrence(scored).collect()}
    hits = {r.signal: r.hits for r in scoring.rule_summary(scored).collect()}
    assert all(co[(f, f)] == hits[f] for f in FLAG_COLUMNS)


def test_explanations_list_the_fired_rules(spark, small_tables):
    rows = [
        account(user_id="U0001"),
        account(user_id="U0002", reports=4),
        account(user_id="U0003", posts_per_day=150.0, account_age_days=10, profile_completeness=0.1),
    ]
    out = {e.user_id: e for e in scoring.risk_explanations(scored_of(spark, rows)).collect()}
    assert set(out) == {"U0002", "U0003"}
    assert [f.signal for f in out["U0002"].fired] == ["community_reported"]
    assert [(f.signal, f.weight) for f in out["U0003"].fired] == [
        ("extreme_posts", 25),
        ("new_high_activity", 20),
        ("incomplete_profile", 10),
    ]
    assert out["U0003"].explanation.startswith("extreme_posts (+25): posts/day > 100; new_high_activity (+20)")
    scored = batch.scored_rows(spark, small_tables)
    assert scoring.risk_explanations(scored).count() == scored.where(F.col("raw_score") > 0).count()


def test_every_weight_set_is_compared_and_repeated_signals_add_up(spark):
    # Made-up sets: one names no rule at all, one splits a rule's weight over two spellings.
    weights = [("none", "no such rule", 5), ("split", "extreme_posts", 2), ("split", " Extreme_Posts ", 3), ("split", "community_reported", 5)]
    table = spark.createDataFrame([(*w, None) for w in weights], "weight_set string, signal string, weight long, description string")
    flagged = scoring.signal_flags(cleaning.clean_accounts(raw_frame(spark, [account(posts_per_day=200.0, is_bot_label=1)])))
    found = {(r.weight_set, r.risk_tier): (r.accounts, r.labelled_bots) for r in scoring.weight_set_comparison(flagged, table).collect()}
    assert found == {("none", t): (0, 0) for t in ("Low", "Medium", "High")} | {("split", "Low"): (0, 0), ("split", "Medium"): (1, 1), ("split", "High"): (0, 0)}
    scores = {r.weight_set: (r.raw_score, r.risk_score) for r in scoring.score_with_weight_sets(flagged, table).collect()}
    assert scores == {"none": (0, None), "split": (5, 50.0)}
    assert len(scoring.weight_set_comparison(flagged.limit(0), table).collect()) == 6

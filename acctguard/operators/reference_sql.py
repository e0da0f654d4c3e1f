"""Reference SQL for DuckDB, one statement per query, used to test the operators.

Each statement runs over the stored tables registered as views under
their own names (``raw_accounts``, ``account_updates``,
``rule_weights``) and states independently what the matching Spark
operator returns: a common clean-and-score chain written step by step,
then the report over it.  Rounding uses the integer twins in
``acctguard.functions.numeric``.
"""

from __future__ import annotations

import itertools

from acctguard.functions.numeric import (
    HALF_EVEN,
    HALF_UP,
    sql_mean_from_units,
    sql_ratio,
    sql_units,
)
from acctguard.functions.rules import DEFAULT_RULES, DEFAULT_RULE_SQL, MEASURE_RULES, MeasureRule, sql_tier_of
from acctguard.operators.cleaning import CLAMP_RANGE, DEFAULT_CAPS
from acctguard.operators.reports import AGE_BUCKETS, LAST_AGE_BUCKET
from acctguard.schema import COUNT_COLUMNS, DOUBLE_COLUMNS, FLAG_COLUMNS, INTEGER_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS

TIERS = ("Low", "Medium", "High")
_CAPS = dict(DEFAULT_CAPS)
_CLEAN = RAW_COLUMNS + ("ff_ratio",)
_SCORED = _CLEAN + FLAG_COLUMNS + ("raw_score", "risk_score", "signals_triggered", "risk_tier")


def _cols(cols) -> str:
    return ", ".join(cols)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLUMNS else c


RAW_CTE = f"raw AS (SELECT {_cols(_nan_null(c) for c in RAW_COLUMNS)} FROM raw_accounts)"
DEDUP_CTE = "dedup AS (SELECT DISTINCT * FROM raw)"
MEDIANS_CTE = f"med AS (SELECT {_cols(f'median(CAST({c} AS DOUBLE)) AS {c}' for c in NUMERIC_COLUMNS)} FROM dedup)"


def _filled(c: str) -> str:
    return f"coalesce(CAST(d.{c} AS DOUBLE), m.{c}) AS {c}" if c in NUMERIC_COLUMNS else f"d.{c} AS {c}"


FILLED_CTE = f"filled AS (SELECT {_cols(_filled(c) for c in RAW_COLUMNS)} FROM dedup d CROSS JOIN med m)"


def _capped(c: str) -> str:
    if c in _CAPS:
        return f"CASE WHEN {c} > {_CAPS[c]!r} THEN {_CAPS[c]!r} ELSE {c} END AS {c}"
    if c == "profile_completeness":
        lo, hi = CLAMP_RANGE
        return f"CASE WHEN {c} < {lo!r} THEN {lo!r} WHEN {c} > {hi!r} THEN {hi!r} ELSE {c} END AS {c}"
    return c


FIXED_CTE = f"fixed AS (SELECT {_cols(_capped(c) for c in RAW_COLUMNS)} FROM filled)"


def _truncated(c: str, columns) -> str:
    return f"CAST(trunc({c}) AS BIGINT) AS {c}" if c in columns else c


def _ff_ratio(followers: str = "followers", following: str = "following") -> str:
    return f"{sql_ratio(followers, f'({following}) + 1', 4, HALF_EVEN)} AS ff_ratio"


CLEAN_CTE = (
    f"ints AS (SELECT {_cols(_truncated(c, INTEGER_COLUMNS) for c in RAW_COLUMNS)} FROM fixed), "
    f"clean AS (SELECT *, {_ff_ratio()} FROM ints)"
)

_FLAGS = ", ".join(f"CAST(CASE WHEN {DEFAULT_RULE_SQL[r.name]} THEN 1 ELSE 0 END AS BIGINT) AS {r.name}" for r in DEFAULT_RULES)
_RAW_SCORE = " + ".join(f"{r.weight} * {r.name}" for r in DEFAULT_RULES)
_TOTAL = sum(r.weight for r in DEFAULT_RULES)
SCORED_CTE = (
    f"flagged AS (SELECT *, {_FLAGS} FROM clean), "
    f"points AS (SELECT *, CAST({_RAW_SCORE} AS BIGINT) AS raw_score FROM flagged), "
    f"scored0 AS (SELECT *, {sql_ratio('raw_score', str(_TOTAL), 1, HALF_EVEN, 100)} AS risk_score, "
    f"CAST({' + '.join(FLAG_COLUMNS)} AS BIGINT) AS signals_triggered FROM points), "
    f"scored AS (SELECT *, {sql_tier_of('risk_score')} AS risk_tier FROM scored0)"
)

CLEAN_CHAIN = ", ".join([RAW_CTE, DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FIXED_CTE, CLEAN_CTE])
SCORED_CHAIN = CLEAN_CHAIN + ", " + SCORED_CTE


def _over_scored(select: str) -> str:
    return f"WITH {SCORED_CHAIN} {select}"


def _union(selects) -> str:
    return " UNION ALL ".join(selects)


# --- cleaning -------------------------------------------------------------------

DEDUPE_ROWS_SQL = f"WITH {RAW_CTE}, {DEDUP_CTE} SELECT * FROM dedup"

NULL_AUDIT_SQL = (
    f"WITH {RAW_CTE}, {DEDUP_CTE}, counts AS (SELECT "
    + _cols(f"count_if({c} IS NULL) AS {c}" for c in RAW_COLUMNS)
    + " FROM dedup) SELECT column_name, null_count FROM ("
    + _union(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS null_count FROM counts" for c in RAW_COLUMNS)
    + ") WHERE null_count > 0"
)

IMPUTE_MEDIAN_SQL = (
    f"WITH {RAW_CTE}, {DEDUP_CTE}, {MEDIANS_CTE}, nulls AS (SELECT "
    + _cols(f"count_if({c} IS NULL) AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM dedup) SELECT column_name, fill_value, filled_count FROM ("
    + _union(
        f"SELECT '{c}' AS column_name, m.{c} AS fill_value, "
        f"CAST(CASE WHEN m.{c} IS NULL THEN 0 ELSE n.{c} END AS BIGINT) AS filled_count, n.{c} AS nulls "
        f"FROM med m CROSS JOIN nulls n"
        for c in NUMERIC_COLUMNS
    )
    + ") WHERE nulls > 0"
)


def _raw_with(expr_for) -> str:
    return f"WITH {RAW_CTE} SELECT {_cols(expr_for(c) for c in RAW_COLUMNS)} FROM raw"


def _cap_raw(c: str) -> str:
    if c in _CAPS:
        cast = "DOUBLE" if c in DOUBLE_COLUMNS else "BIGINT"
        return f"CAST(CASE WHEN {c} > {_CAPS[c]!r} THEN {_CAPS[c]!r} ELSE {c} END AS {cast}) AS {c}"
    return c


CAP_OUTLIERS_SQL = _raw_with(_cap_raw)


def _clamp_raw(c: str) -> str:
    if c == "profile_completeness":
        lo, hi = CLAMP_RANGE
        return f"CASE WHEN {c} < {lo!r} THEN {lo!r} WHEN {c} > {hi!r} THEN {hi!r} ELSE {c} END AS {c}"
    return c


CLAMP_RANGE_SQL = _raw_with(_clamp_raw)
COERCE_INTEGERS_SQL = _raw_with(lambda c: _truncated(c, COUNT_COLUMNS))
FOLLOWER_RATIO_SQL = f"WITH {RAW_CTE} SELECT *, {_ff_ratio()} FROM raw"

CAP_AUDIT_SQL = (
    f"WITH {RAW_CTE}, {DEDUP_CTE}, {MEDIANS_CTE}, {FILLED_CTE}, counts AS (SELECT "
    + _cols(f"count_if({c} > {cap!r}) AS {c}" for c, cap in DEFAULT_CAPS)
    + " FROM filled) SELECT column_name, cap, above_count FROM ("
    + _union(
        f"SELECT '{c}' AS column_name, {cap!r} AS cap, CAST({c} AS BIGINT) AS above_count FROM counts"
        for c, cap in DEFAULT_CAPS
    )
    + ") WHERE above_count > 0"
)


def _validation_row(c: str) -> str:
    nan = f"isnan({c})" if c in DOUBLE_COLUMNS else "false"
    real = f"({c} IS NOT NULL AND NOT {nan})"
    above = f"count_if({real} AND {c} > {_CAPS[c]!r})" if c in _CAPS else "0"
    lo, hi = CLAMP_RANGE
    oor = f"count_if({real} AND ({c} < {lo!r} OR {c} > {hi!r}))" if c == "profile_completeness" else "0"
    frac = f"count_if({real} AND {c} <> round({c}))" if c in COUNT_COLUMNS and c in DOUBLE_COLUMNS else "0"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, CAST(count_if({c} IS NOT NULL AND {nan}) AS BIGINT) AS nans, "
        f"CAST(count_if({real} AND {c} < 0) AS BIGINT) AS negatives, CAST({above} AS BIGINT) AS above_cap, "
        f"CAST({oor} AS BIGINT) AS out_of_range, CAST({frac} AS BIGINT) AS fractional FROM raw_accounts"
    )


RAW_VALIDATION_REPORT_SQL = _union(_validation_row(c) for c in NUMERIC_COLUMNS)

_OTHERS = [c for c in RAW_COLUMNS if c != "user_id"]
DUPLICATE_ID_CONFLICTS_SQL = (
    f"WITH {RAW_CTE}, counted AS (SELECT *, count(*) AS _rows FROM raw GROUP BY ALL) "
    "SELECT user_id, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(_rows) AS BIGINT) AS raw_rows, "
    "list_sort(list_filter(["
    + ", ".join(
        f"CASE WHEN min({c}) <> max({c}) OR (count_if({c} IS NULL) > 0 AND count({c}) > 0) THEN '{c}' END"
        for c in _OTHERS
    )
    + "], lambda x: x IS NOT NULL)) AS differing_columns FROM counted GROUP BY user_id HAVING count(*) > 1"
)

CLEAN_ACCOUNTS_SQL = f"WITH {CLEAN_CHAIN} SELECT {_cols(_CLEAN)} FROM clean"

# --- scoring --------------------------------------------------------------------------

SIGNAL_FLAGS_SQL = f"WITH {SCORED_CHAIN} SELECT {_cols(_CLEAN + FLAG_COLUMNS)} FROM scored"
RISK_SCORES_SQL = f"WITH {SCORED_CHAIN} SELECT {_cols(_SCORED[:-1])} FROM scored"
SCORED_ACCOUNTS_SQL = f"WITH {SCORED_CHAIN} SELECT {_cols(_SCORED)} FROM scored"
REVIEW_QUEUE_SQL = _over_scored(
    f"SELECT {_cols(_SCORED)} FROM scored WHERE risk_tier = 'High' ORDER BY risk_score DESC, user_id, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _SCORED if c not in ("risk_score", "user_id"))
)

RULE_SUMMARY_SQL = _over_scored(
    "SELECT signal, weight, hits, description FROM ("
    + _union(
        f"SELECT {i} AS ordinal, '{r.name}' AS signal, CAST({r.weight} AS BIGINT) AS weight, "
        f"CAST(coalesce(sum({r.name}), 0) AS BIGINT) AS hits, '{r.description}' AS description FROM scored"
        for i, r in enumerate(DEFAULT_RULES)
    )
    + ") ORDER BY ordinal"
)

TIER_DISTRIBUTION_SQL = _over_scored(
    "SELECT risk_tier, accounts, pct FROM ("
    + _union(
        f"SELECT {i} AS ordinal, '{t}' AS risk_tier, CAST(count_if(risk_tier = '{t}') AS BIGINT) AS accounts, "
        f"{sql_ratio(f'count_if(risk_tier = {chr(39)}{t}{chr(39)})', 'count(*)', 1, HALF_EVEN, 100)} AS pct FROM scored"
        for i, t in enumerate(TIERS)
    )
    + ") ORDER BY ordinal"
)

_WEIGHTS_CTE = (
    "weights AS (SELECT weight_set, lower(trim(signal)) AS signal, sum(weight) AS weight "
    "FROM rule_weights GROUP BY weight_set, lower(trim(signal)))"
)


def _set_weights_cte(weight_set: str) -> str:
    cols = _cols(
        f"coalesce(max(CASE WHEN signal = '{f}' THEN weight END), 0) AS w_{f}" for f in FLAG_COLUMNS
    )
    return f"w AS (SELECT {cols} FROM weights WHERE weight_set = '{weight_set}')"


def score_with_weight_set_sql(weight_set: str = "default") -> str:
    raw = " + ".join(f"{f} * w_{f}" for f in FLAG_COLUMNS)
    total = " + ".join(f"w_{f}" for f in FLAG_COLUMNS)
    return (
        f"WITH {SCORED_CHAIN}, {_WEIGHTS_CTE}, {_set_weights_cte(weight_set)}, "
        f"p AS (SELECT {_cols(_CLEAN + FLAG_COLUMNS)}, CAST({raw} AS BIGINT) AS raw_score, "
        f"CAST({total} AS BIGINT) AS total, signals_triggered FROM scored CROSS JOIN w), "
        f"s AS (SELECT *, {sql_ratio('raw_score', 'total', 1, HALF_EVEN, 100)} AS risk_score FROM p) "
        f"SELECT {_cols(_CLEAN + FLAG_COLUMNS)}, raw_score, risk_score, signals_triggered, "
        f"{sql_tier_of('risk_score')} AS risk_tier FROM s"
    )


SCORE_WITH_WEIGHT_SET_SQL = score_with_weight_set_sql("default")

_WIDE_WEIGHTS_CTE = (
    "wide AS (SELECT weight_set, "
    + _cols(f"coalesce(sum(CASE WHEN signal = '{f}' THEN weight END), 0) AS w_{f}" for f in FLAG_COLUMNS)
    + " FROM weights GROUP BY weight_set)"
)
_WEIGHTED = (
    f"CAST(({' + '.join(f'{f} * w_{f}' for f in FLAG_COLUMNS)}) AS BIGINT) AS raw_score, "
    f"CAST(({' + '.join(f'w_{f}' for f in FLAG_COLUMNS)}) AS BIGINT) AS total"
)

SCORE_WITH_WEIGHT_SETS_SQL = (
    f"WITH {SCORED_CHAIN}, {_WEIGHTS_CTE}, {_WIDE_WEIGHTS_CTE}, "
    f"p AS (SELECT weight_set, {_cols(_CLEAN + FLAG_COLUMNS)}, {_WEIGHTED}, signals_triggered FROM scored CROSS JOIN wide), "
    f"s AS (SELECT *, {sql_ratio('raw_score', 'total', 1, HALF_EVEN, 100)} AS risk_score FROM p) "
    f"SELECT weight_set, {_cols(_CLEAN + FLAG_COLUMNS)}, raw_score, risk_score, signals_triggered, "
    f"{sql_tier_of('risk_score')} AS risk_tier FROM s"
)

WEIGHT_SET_COMPARISON_SQL = (
    f"WITH {SCORED_CHAIN}, {_WEIGHTS_CTE}, {_WIDE_WEIGHTS_CTE}, "
    f"p AS (SELECT weight_set, is_bot_label, {_WEIGHTED} FROM scored CROSS JOIN wide), "
    f"t AS (SELECT weight_set, is_bot_label, {sql_tier_of(sql_ratio('raw_score', 'total', 1, HALF_EVEN, 100))} AS tier FROM p), "
    "tiers AS (SELECT * FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High')) v(ordinal, risk_tier)), "
    "grid AS (SELECT weight_set, ordinal, risk_tier, (SELECT count_if(is_bot_label = 1) FROM scored) AS all_bots FROM wide CROSS JOIN tiers) "
    "SELECT g.weight_set, g.risk_tier, CAST(count(t.tier) AS BIGINT) AS accounts, "
    "CAST(count_if(t.is_bot_label = 1) AS BIGINT) AS labelled_bots, "
    + sql_ratio("count_if(t.is_bot_label = 1)", "max(g.all_bots)", 1, HALF_EVEN, 100)
    + " AS pct_of_bots FROM grid g LEFT JOIN t ON t.weight_set = g.weight_set AND t.tier = g.risk_tier "
    "GROUP BY g.weight_set, g.risk_tier, g.ordinal ORDER BY g.weight_set, g.ordinal"
)

# --- KPIs -------------------------------------------------------------------------------

_KPI_BASE = (
    "k AS (SELECT count(*) AS total_users, count_if(risk_tier = 'High') AS high, "
    "count_if(risk_tier = 'Medium') AS medium, count_if(risk_tier = 'Low') AS low, "
    "count_if(risk_tier = 'High' AND is_bot_label = 1) AS high_bots, count_if(is_bot_label = 1) AS bots, "
    "count_if(risk_tier = 'High' AND is_bot_label = 0) AS high_humans, count_if(is_bot_label = 0) AS humans, "
    "count_if(risk_tier = 'High' AND account_age_days < 60) AS high_new, "
    f"sum({sql_units('risk_score', 1)}) AS score_units, count(risk_score) AS scores, "
    f"median({sql_units('risk_score', 1)}) AS median_units FROM scored)"
)
_KPI_SELECT = (
    "SELECT CAST(total_users AS BIGINT) AS total_users, CAST(high AS BIGINT) AS high_risk_count, "
    "CAST(medium AS BIGINT) AS medium_risk_count, CAST(low AS BIGINT) AS low_risk_count, "
    f"{sql_ratio('high', 'total_users', 1, HALF_EVEN, 100)} AS high_risk_pct, "
    f"{sql_ratio('high_bots', 'bots', 1, HALF_EVEN, 100)} AS bot_detection_rate, "
    f"{sql_ratio('high_humans', 'humans', 1, HALF_EVEN, 100)} AS false_positive_rate, "
    f"{sql_ratio('high_new', 'high', 1, HALF_EVEN, 100)} AS new_acct_high_risk_pct, "
    f"{sql_mean_from_units('score_units', 'scores', 1, HALF_EVEN, 1)} AS avg_risk_score, "
    "round_even(median_units, 0) / 10.0 AS median_risk_score FROM k"
)
KPI_OVERVIEW_SQL = f"WITH {SCORED_CHAIN}, {_KPI_BASE} {_KPI_SELECT}"

_KPI_COUNTS = ("total_users", "high_risk_count", "medium_risk_count", "low_risk_count")
_KPI_NA_ZERO = ("bot_detection_rate", "false_positive_rate", "new_acct_high_risk_pct")
_KPI_ORDER = _KPI_COUNTS + ("high_risk_pct",) + _KPI_NA_ZERO + ("avg_risk_score", "median_risk_score")


def _kpi_text(m: str) -> str:
    if m in _KPI_COUNTS:
        return f"CAST({m} AS VARCHAR)"
    shown = f"printf('%.1f', {m})"
    if m in _KPI_NA_ZERO:
        return f"CASE WHEN {m} IS NULL OR {m} = 0 THEN 'N/A' ELSE {shown} END"
    return f"CASE WHEN {m} IS NULL THEN 'N/A' ELSE {shown} END"


KPI_SUMMARY_SQL = (
    f"WITH {SCORED_CHAIN}, {_KPI_BASE}, o AS ({_KPI_SELECT}) SELECT metric, value FROM ("
    + _union(f"SELECT {i} AS ordinal, '{m}' AS metric, {_kpi_text(m)} AS value FROM o" for i, m in enumerate(_KPI_ORDER))
    + ") ORDER BY ordinal"
)

# --- analyst reports -------------------------------------------------------------------------


def _top(where: str, sort_col: str, columns: list[str], limit: int | None) -> str:
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c != sort_col)
    lim = f" LIMIT {limit}" if limit is not None else ""
    return _over_scored(
        f"SELECT {_cols(columns)} FROM scored WHERE {where} ORDER BY {sort_col} DESC NULLS LAST, {ties}{lim}"
    )


ABNORMAL_LOGINS_SQL = _top(
    "logins_per_day > 10", "logins_per_day", ["user_id", "logins_per_day", "posts_per_day", "risk_score", "risk_tier"], 20
)
ABNORMAL_LOGINS_BRIEF_SQL = _top(
    "logins_per_day > 10", "logins_per_day", ["user_id", "logins_per_day", "risk_score", "risk_tier"], 10
)
NEW_ACCOUNT_BURSTS_SQL = _top(
    "account_age_days < 30 AND posts_per_day > 20",
    "posts_per_day",
    ["user_id", "account_age_days", "posts_per_day", "logins_per_day", "followers", "following", "risk_score"],
    None,
)
NEW_ACCOUNT_BURSTS_BRIEF_SQL = _top(
    "account_age_days < 30 AND posts_per_day > 20",
    "posts_per_day",
    ["user_id", "account_age_days", "posts_per_day", "risk_score", "risk_tier"],
    10,
)
LOCATION_HOPPERS_SQL = _top(
    "location_changes > 5",
    "location_changes",
    ["user_id", "location_changes", "failed_logins", "ip_address", "risk_score", "risk_tier"],
    20,
)
LOCATION_HOPPERS_BRIEF_SQL = _top(
    "location_changes > 5",
    "location_changes",
    ["user_id", "location_changes", "failed_logins", "risk_score", "risk_tier"],
    10,
)
PRIORITY_QUEUE_SQL = _top(
    "risk_tier = 'High' AND signals_triggered >= 3",
    "risk_score",
    [
        "user_id",
        "signals_triggered",
        "risk_score",
        "account_age_days",
        "posts_per_day",
        "logins_per_day",
        "location_changes",
        "failed_logins",
        "profile_completeness",
        "ff_ratio",
    ],
    25,
)

_SCORE_UNITS = sql_units("risk_score", 1)
SHARED_IPS_SQL = _over_scored(
    "SELECT ip_address, CAST(count(*) AS BIGINT) AS account_count, "
    f"{sql_mean_from_units(f'sum({_SCORE_UNITS})', f'count({_SCORE_UNITS})', 1, HALF_UP, 1)} AS avg_risk_score, "
    "CAST(count_if(risk_tier = 'High') AS BIGINT) AS high_risk_accounts, "
    "CAST(count_if(risk_tier = 'Medium') AS BIGINT) AS medium_risk_accounts "
    "FROM scored GROUP BY ip_address HAVING count(*) > 1 "
    "ORDER BY account_count DESC, avg_risk_score DESC NULLS LAST, ip_address ASC NULLS FIRST, "
    "high_risk_accounts, medium_risk_accounts LIMIT 15"
)
SHARED_IPS_BRIEF_SQL = _over_scored(
    "SELECT ip_address, CAST(count(*) AS BIGINT) AS account_count, "
    f"{sql_mean_from_units(f'sum({_SCORE_UNITS})', f'count({_SCORE_UNITS})', 1, HALF_EVEN, 1)} AS avg_risk_score, "
    "CAST(count_if(risk_tier = 'High') AS BIGINT) AS high_risk_count "
    "FROM scored WHERE ip_address IS NOT NULL GROUP BY ip_address HAVING count(*) > 1 "
    "ORDER BY account_count DESC, ip_address ASC NULLS FIRST, avg_risk_score, high_risk_count LIMIT 10"
)

_PROFILE = (
    ("avg_profile_completeness", "profile_completeness", 3),
    ("avg_posts_per_day", "posts_per_day", 2),
    ("avg_logins_per_day", "logins_per_day", 2),
    ("avg_ff_ratio", "ff_ratio", 4),
    ("avg_risk_score", "risk_score", 1),
)
TIER_PROFILE_SQL = _over_scored(
    "SELECT risk_tier, CAST(count(*) AS BIGINT) AS user_count, "
    + _cols(
        f"{sql_mean_from_units(f'sum({sql_units(src)})', f'count({sql_units(src)})', d, HALF_UP)} AS {name}"
        for name, src, d in _PROFILE
    )
    + " FROM scored GROUP BY risk_tier ORDER BY avg_risk_score DESC NULLS LAST, risk_tier"
)

_BRIEF_PROFILE = (
    ("avg_completeness", "profile_completeness"),
    ("avg_posts_per_day", "posts_per_day"),
    ("avg_logins_per_day", "logins_per_day"),
    ("avg_ff_ratio", "ff_ratio"),
)
TIER_PROFILE_BRIEF_SQL = _over_scored(
    "SELECT t.risk_tier, CAST(g.user_count AS BIGINT) AS user_count, "
    + _cols(f"g.{name}" for name, _ in _BRIEF_PROFILE)
    + " FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High')) t(ordinal, risk_tier) LEFT JOIN ("
    "SELECT risk_tier, count(*) AS user_count, "
    + _cols(
        f"{sql_mean_from_units(f'sum({sql_units(src)})', f'count({sql_units(src)})', 3, HALF_EVEN)} AS {name}"
        for name, src in _BRIEF_PROFILE
    )
    + " FROM scored GROUP BY risk_tier) g USING (risk_tier) ORDER BY t.ordinal"
)


def _signal_frequency_sql(brief: bool) -> str:
    count_name, pct_name = ("triggered_count", "triggered_pct") if brief else ("triggered", "pct")
    mode = HALF_EVEN if brief else HALF_UP
    return _over_scored(
        f"SELECT signal, {count_name}, {pct_name} FROM ("
        + _union(
            f"SELECT '{f}' AS signal, CAST(coalesce(sum({f}), 0) AS BIGINT) AS {count_name}, "
            f"{sql_ratio(f'coalesce(sum({f}), 0)', 'count(*)', 1, mode, 100)} AS {pct_name} FROM scored"
            for f in FLAG_COLUMNS
        )
        + f") ORDER BY {count_name} DESC, signal"
    )


SIGNAL_FREQUENCY_SQL = _signal_frequency_sql(False)
SIGNAL_FREQUENCY_BRIEF_SQL = _signal_frequency_sql(True)

_BUCKET = (
    "CASE "
    + " ".join(f"WHEN account_age_days < {b} THEN '{label}'" for b, label in AGE_BUCKETS)
    + f" ELSE '{LAST_AGE_BUCKET}' END"
)
AGE_COHORTS_SQL = _over_scored(
    f"SELECT {_BUCKET} AS age_bucket, CAST(count(*) AS BIGINT) AS total_accounts, "
    "CAST(sum(CASE WHEN risk_tier = 'High' THEN 1 END) AS BIGINT) AS high_risk, "
    f"{sql_ratio('count_if(risk_tier = ' + chr(39) + 'High' + chr(39) + ')', 'count(*)', 1, HALF_UP, 100)} AS high_risk_pct, "
    f"{sql_mean_from_units(f'sum({_SCORE_UNITS})', f'count({_SCORE_UNITS})', 1, HALF_UP, 1)} AS avg_risk_score "
    "FROM scored GROUP BY 1 ORDER BY min(account_age_days) NULLS LAST, age_bucket"
)

# --- distributions ---------------------------------------------------------------------------------

SCORE_HISTOGRAM_SQL = _over_scored(
    "SELECT t.risk_tier, CAST(b.bin AS BIGINT) AS bin, 100.0 * (b.bin - 1) / 29 AS bin_start, "
    "100.0 * b.bin / 29 AS bin_end, CAST(count(s.risk_tier) AS BIGINT) AS accounts "
    "FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High')) t(ordinal, risk_tier) "
    "CROSS JOIN range(1, 30) b(bin) "
    f"LEFT JOIN (SELECT risk_tier, least(({_SCORE_UNITS} * 29) // 1000 + 1, 29) AS bin FROM scored) s "
    "ON s.risk_tier = t.risk_tier AND s.bin = b.bin GROUP BY t.ordinal, t.risk_tier, b.bin ORDER BY t.ordinal, b.bin"
)

_PAIRS_CTE = (
    "sums AS (SELECT CAST(count(*) AS HUGEINT) AS n, "
    + _cols(f"CAST(coalesce(sum({f}), 0) AS HUGEINT) AS s_{f}" for f in FLAG_COLUMNS)
    + ", "
    + _cols(
        f"CAST(coalesce(sum({a} * {b}), 0) AS HUGEINT) AS p_{a}__{b}" for a, b in itertools.combinations(FLAG_COLUMNS, 2)
    )
    + " FROM scored)"
)


def _pair(a: str, b: str) -> str:
    i, j = sorted((FLAG_COLUMNS.index(a), FLAG_COLUMNS.index(b)))
    return f"p_{FLAG_COLUMNS[i]}__{FLAG_COLUMNS[j]}"


def _corr(a: str, b: str) -> str:
    va = f"(n * s_{a} - s_{a} * s_{a})"
    vb = f"(n * s_{b} - s_{b} * s_{b})"
    if a == b:
        return f"CASE WHEN {va} > 0 THEN 1.0 END"
    num = f"CAST(n * {_pair(a, b)} - s_{a} * s_{b} AS DOUBLE)"
    r = f"({num} / (sqrt(CAST({va} AS DOUBLE)) * sqrt(CAST({vb} AS DOUBLE))))"
    return f"CASE WHEN {va} > 0 AND {vb} > 0 THEN greatest(-1.0, least(1.0, {r})) END"


SIGNAL_CORRELATION_SQL = (
    f"WITH {SCORED_CHAIN}, {_PAIRS_CTE} "
    + _union(
        f"SELECT '{a}' AS signal_a, '{b}' AS signal_b, CAST({_corr(a, b)} AS DOUBLE) AS correlation FROM sums"
        for a in FLAG_COLUMNS
        for b in FLAG_COLUMNS
    )
)
SIGNAL_COOCCURRENCE_SQL = (
    f"WITH {SCORED_CHAIN}, {_PAIRS_CTE} "
    + _union(
        f"SELECT '{a}' AS signal_a, '{b}' AS signal_b, CAST({('s_' + a) if a == b else _pair(a, b)} AS BIGINT) AS both "
        "FROM sums"
        for a in FLAG_COLUMNS
        for b in FLAG_COLUMNS
    )
)

LOGIN_POST_DENSITY_SQL = _over_scored(
    "SELECT risk_tier, CAST(floor(logins_per_day / 1.0) AS BIGINT) AS logins_cell, "
    "CAST(floor(posts_per_day / 10.0) AS BIGINT) AS posts_cell, CAST(count(*) AS BIGINT) AS accounts "
    "FROM scored GROUP BY ALL"
)
AGE_SCORE_DENSITY_SQL = _over_scored(
    "SELECT risk_tier, CAST(floor(account_age_days / 30.0) AS BIGINT) AS age_cell, risk_score, "
    "CAST(count(*) AS BIGINT) AS accounts FROM scored GROUP BY ALL"
)

_FENCES_CTE = (
    "q AS (SELECT risk_tier, count(*) AS n, quantile_cont(ff_ratio, 0.25) AS q1, "
    "quantile_cont(ff_ratio, 0.5) AS median, quantile_cont(ff_ratio, 0.75) AS q3 "
    "FROM scored WHERE ff_ratio IS NOT NULL GROUP BY risk_tier), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"
)
RATIO_BOX_STATS_SQL = (
    f"WITH {SCORED_CHAIN}, {_FENCES_CTE} "
    "SELECT f.risk_tier, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, "
    "min(CASE WHEN s.ff_ratio >= f.lo THEN s.ff_ratio END) AS whisker_low, "
    "max(CASE WHEN s.ff_ratio <= f.hi THEN s.ff_ratio END) AS whisker_high, "
    "CAST(count_if(s.ff_ratio < f.lo OR s.ff_ratio > f.hi) AS BIGINT) AS outliers "
    "FROM f JOIN scored s ON s.risk_tier = f.risk_tier AND s.ff_ratio IS NOT NULL "
    "GROUP BY f.risk_tier, f.n, f.q1, f.median, f.q3"
)
RATIO_OUTLIERS_SQL = (
    f"WITH {SCORED_CHAIN}, {_FENCES_CTE} "
    "SELECT s.user_id, s.risk_tier, s.ff_ratio FROM scored s JOIN f ON s.risk_tier = f.risk_tier "
    "WHERE s.ff_ratio < f.lo OR s.ff_ratio > f.hi"
)

# --- evaluation --------------------------------------------------------------------------------

DETECTION_CONFUSION_SQL = _over_scored(
    "SELECT t.risk_tier, CAST(y.label AS BIGINT) AS is_bot_label, CAST(count(s.risk_tier) AS BIGINT) AS accounts "
    "FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High')) t(ordinal, risk_tier) "
    "CROSS JOIN (VALUES (0), (1)) y(label) "
    "LEFT JOIN scored s ON s.risk_tier = t.risk_tier AND s.is_bot_label = y.label "
    "GROUP BY t.ordinal, t.risk_tier, y.label ORDER BY t.ordinal, y.label"
)

SCORE_CALIBRATION_SQL = _over_scored(
    "SELECT risk_score, CAST(count(*) AS BIGINT) AS accounts, CAST(count_if(is_bot_label = 1) AS BIGINT) AS bots, "
    "count_if(is_bot_label = 1) / count(*) AS bot_rate FROM scored GROUP BY risk_score ORDER BY risk_score"
)

CUTOFF_SWEEP_SQL = _over_scored(
    "SELECT risk_score AS threshold, "
    "CAST(sum(accounts) OVER w AS BIGINT) AS flagged, CAST(sum(bots) OVER w AS BIGINT) AS flagged_bots, "
    "100.0 * sum(bots) OVER w / nullif(sum(bots) OVER (), 0) AS recall_pct, "
    "100.0 * (sum(accounts) OVER w - sum(bots) OVER w) / nullif(sum(humans) OVER (), 0) AS false_positive_pct, "
    "100.0 * sum(bots) OVER w / nullif(sum(accounts) OVER w, 0) AS precision_pct "
    "FROM (SELECT risk_score, count(*) AS accounts, count_if(is_bot_label = 1) AS bots, "
    "count_if(is_bot_label = 0) AS humans FROM scored WHERE risk_score IS NOT NULL GROUP BY risk_score) "
    "WINDOW w AS (ORDER BY risk_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ORDER BY threshold"
)

RULE_PRECISION_SQL = _over_scored(
    _union(
        f"SELECT '{f}' AS signal, CAST(count_if({f} = 1) AS BIGINT) AS hits, "
        f"CAST(count_if({f} = 1 AND is_bot_label = 1) AS BIGINT) AS bot_hits, "
        f"100.0 * count_if({f} = 1 AND is_bot_label = 1) / nullif(count_if({f} = 1), 0) AS precision_pct, "
        f"100.0 * count_if({f} = 1 AND is_bot_label = 1) / nullif(count_if(is_bot_label = 1), 0) AS recall_pct "
        "FROM scored"
        for f in FLAG_COLUMNS
    )
)

SIGNAL_COMBINATIONS_SQL = _over_scored(
    "SELECT " + " || ".join(f"CAST({f} AS VARCHAR)" for f in FLAG_COLUMNS) + " AS pattern, "
    "raw_score, signals_triggered, CAST(count(*) AS BIGINT) AS accounts, "
    "CAST(count_if(is_bot_label = 1) AS BIGINT) AS labelled_bots FROM scored "
    "GROUP BY ALL ORDER BY pattern"
)


def _ablation_select(i: int, removed: str | None) -> str:
    rules = [r for r in DEFAULT_RULES if r.name != removed]
    total = sum(r.weight for r in rules)
    raw = " + ".join(f"{r.weight} * {r.name}" for r in rules)
    tier = sql_tier_of(sql_ratio(f"({raw})", str(total), 1, HALF_EVEN, 100))
    return (
        f"SELECT {i} AS ordinal, '{removed or 'none'}' AS removed_signal, is_bot_label, {tier} AS tier FROM scored"
    )


RULE_ABLATION_SQL = (
    f"WITH {SCORED_CHAIN}, v AS ("
    + _union([_ablation_select(0, None)] + [_ablation_select(i + 1, r.name) for i, r in enumerate(DEFAULT_RULES)])
    + ") SELECT removed_signal, CAST(count_if(tier = 'High') AS BIGINT) AS high_count, "
    "CAST(count_if(tier = 'Medium') AS BIGINT) AS medium_count, CAST(count_if(tier = 'Low') AS BIGINT) AS low_count, "
    + sql_ratio("count_if(tier = 'High' AND is_bot_label = 1)", "count_if(is_bot_label = 1)", 1, HALF_EVEN, 100)
    + " AS bot_detection_rate, "
    + sql_ratio("count_if(tier = 'High' AND is_bot_label = 0)", "count_if(is_bot_label = 0)", 1, HALF_EVEN, 100)
    + " AS false_positive_rate FROM v GROUP BY ordinal, removed_signal ORDER BY ordinal"
)

DEDUPE_REPORT_SQL = (
    f"WITH {RAW_CTE}, {DEDUP_CTE} SELECT CAST(count(*) AS BIGINT) AS input_rows, "
    "CAST((SELECT count(*) FROM dedup) AS BIGINT) AS output_rows, "
    "CAST(count(*) - (SELECT count(*) FROM dedup) AS BIGINT) AS dropped_rows FROM raw"
)



def _threshold_select(rule: MeasureRule) -> str:
    fires = f"s.v {rule.comparison} c.t"
    return (
        f"SELECT '{rule.signal}' AS signal, {rule.threshold!r}::DOUBLE AS threshold, c.t, "
        f"count_if({fires} AND y = 1)::HUGEINT AS b, count_if({fires} AND y = 0)::HUGEINT AS h, "
        "count_if(y = 1)::HUGEINT AS bs, count_if(y = 0)::HUGEINT AS hs "
        f"FROM (SELECT CAST({rule.measure} AS DOUBLE) AS v, is_bot_label AS y FROM scored) s CROSS JOIN "
        f"(SELECT {rule.threshold!r}::DOUBLE AS t UNION SELECT CAST({rule.measure} AS DOUBLE) FROM scored WHERE {rule.measure} IS NOT NULL) c "
        "GROUP BY c.t"
    )


# Every candidate threshold is tried on every row: for small tables only.
RULE_THRESHOLD_SEARCH_SQL = (
    f"WITH {SCORED_CHAIN}, tried AS ({_union(_threshold_select(r) for r in MEASURE_RULES)}), "
    "judged AS (SELECT *, b * hs - h * bs AS lead, b / nullif(bs, 0) - h / nullif(hs, 0) AS separation FROM tried), "
    "best AS (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY signal ORDER BY lead DESC, t) = 1) "
    "SELECT j.signal, j.threshold, j.separation, CASE WHEN j.separation IS NOT NULL THEN b.t END AS best_threshold, "
    "b.separation AS best_separation FROM judged j JOIN best b ON b.signal = j.signal WHERE j.t = j.threshold"
)

# The example statement the SQL query function answers: rows and mean score per tier.
SQL_OVER_SCORED_SQL = _over_scored(
    "SELECT risk_tier, CAST(count(*) AS BIGINT) AS accounts, avg(risk_score) AS mean_score FROM scored GROUP BY risk_tier"
)

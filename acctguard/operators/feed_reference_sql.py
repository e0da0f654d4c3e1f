"""Reference SQL for DuckDB over the export and the update feed, used to test the feed queries.

Streaming queries are stated with batch semantics over the whole feed:
once the stream has consumed every message, its result must equal these
statements.  Timestamps are compared as UTC wall-clock values.
"""

from __future__ import annotations

from acctguard.functions.numeric import HALF_EVEN, sql_ratio
from acctguard.functions.rules import DEFAULT_RULE_SQL, DEFAULT_RULES, sql_tier_of
from acctguard.operators.cleaning import CLAMP_RANGE, DEFAULT_CAPS
from acctguard.operators.reference_sql import MEDIANS_CTE, RAW_CTE, DEDUP_CTE, SCORED_CHAIN
from acctguard.schema import DOUBLE_COLUMNS, FLAG_COLUMNS, INTEGER_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS, UPDATE_COLUMNS

_CAPS = dict(DEFAULT_CAPS)
_MSG_META = ("update_id", "updated_at", "received_at", "op")


def _msg_col(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    if c in ("updated_at", "received_at"):
        return f"CAST({c} AS TIMESTAMP) AS {c}"
    return c


MSGS_CTE = (
    "msgs AS (SELECT "
    + ", ".join(_msg_col(c) for c in UPDATE_COLUMNS)
    + " FROM account_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1)"
)
LATEST_CTE = (
    "latest AS (SELECT * FROM msgs QUALIFY row_number() OVER "
    "(PARTITION BY user_id ORDER BY updated_at DESC, received_at DESC, update_id DESC) = 1)"
)


def image_chain(src: str, name: str, keys: tuple[str, ...]) -> str:
    """CTEs scoring upsert images of relation ``src`` into ``name``, with the export's fill values.

    ``keys`` are extra columns of ``src`` carried through.  Requires the
    ``med`` CTE of the export's medians.
    """
    def filled(c):
        return f"coalesce(CAST(i.{c} AS DOUBLE), m.{c}) AS {c}" if c in NUMERIC_COLUMNS else f"i.{c} AS {c}"

    def fixed(c):
        if c in _CAPS:
            return f"CASE WHEN {c} > {_CAPS[c]!r} THEN {_CAPS[c]!r} ELSE {c} END AS {c}"
        if c == "profile_completeness":
            lo, hi = CLAMP_RANGE
            return f"CASE WHEN {c} < {lo!r} THEN {lo!r} WHEN {c} > {hi!r} THEN {hi!r} ELSE {c} END AS {c}"
        return c

    def ints(c):
        return f"CAST(trunc({c}) AS BIGINT) AS {c}" if c in INTEGER_COLUMNS else c

    carried = [k for k in keys if k not in RAW_COLUMNS]
    raw_cols = ", ".join(RAW_COLUMNS)
    flags = ", ".join(
        f"CAST(CASE WHEN {DEFAULT_RULE_SQL[r.name]} THEN 1 ELSE 0 END AS BIGINT) AS {r.name}" for r in DEFAULT_RULES
    )
    raw_score = " + ".join(f"{r.weight} * {r.name}" for r in DEFAULT_RULES)
    total = sum(r.weight for r in DEFAULT_RULES)
    keep = "".join(f", {k}" for k in carried)
    return ", ".join(
        [
            f"{name}_f AS (SELECT {', '.join(filled(c) for c in RAW_COLUMNS)}"
            + "".join(f", i.{k} AS {k}" for k in carried)
            + f" FROM {src} i CROSS JOIN med m WHERE i.op = 'upsert')",
            f"{name}_x AS (SELECT {', '.join(fixed(c) for c in RAW_COLUMNS)}{keep} FROM {name}_f)",
            f"{name}_i AS (SELECT {', '.join(ints(c) for c in RAW_COLUMNS)}{keep} FROM {name}_x)",
            f"{name}_c AS (SELECT {raw_cols}, {sql_ratio('followers', '(following) + 1', 4, HALF_EVEN)} AS ff_ratio{keep} "
            f"FROM {name}_i)",
            f"{name}_g AS (SELECT *, {flags} FROM {name}_c)",
            f"{name}_p AS (SELECT *, CAST({raw_score} AS BIGINT) AS raw_score, "
            f"CAST({' + '.join(FLAG_COLUMNS)} AS BIGINT) AS signals_triggered FROM {name}_g)",
            f"{name}_s AS (SELECT *, {sql_ratio('raw_score', str(total), 1, HALF_EVEN, 100)} AS risk_score FROM {name}_p)",
            f"{name} AS (SELECT *, {sql_tier_of('risk_score')} AS risk_tier FROM {name}_s)",
        ]
    )


_EXPORT_MEDIANS = f"{RAW_CTE}, {DEDUP_CTE}, {MEDIANS_CTE}"

STREAM_DEDUPE_UPDATES_SQL = f"WITH {MSGS_CTE} SELECT {', '.join(UPDATE_COLUMNS)} FROM msgs"

_RAW_OUT = ", ".join(RAW_COLUMNS)
CURRENT_ACCOUNTS_UPSERT_SQL = (
    f"WITH {RAW_CTE}, {DEDUP_CTE}, {MSGS_CTE}, {LATEST_CTE} "
    f"SELECT {_RAW_OUT}, CAST(NULL AS TIMESTAMP) AS last_updated_at FROM dedup "
    "WHERE user_id NOT IN (SELECT user_id FROM latest) "
    f"UNION ALL SELECT {_RAW_OUT}, updated_at AS last_updated_at FROM latest WHERE op = 'upsert'"
)

STREAM_SCORE_UPDATES_SQL = (
    f"WITH {_EXPORT_MEDIANS}, {MSGS_CTE}, {LATEST_CTE}, {image_chain('latest', 'img', _MSG_META)} "
    "SELECT user_id, update_id, updated_at, raw_score, risk_score, signals_triggered, risk_tier FROM img"
)

TIER_TRANSITIONS_SQL = (
    f"WITH {SCORED_CHAIN}, {MSGS_CTE}, {LATEST_CTE}, {image_chain('latest', 'img', _MSG_META)} "
    "SELECT s.risk_tier AS old_tier, i.risk_tier AS new_tier, CAST(count(*) AS BIGINT) AS accounts "
    "FROM latest l LEFT JOIN img i ON i.user_id = l.user_id LEFT JOIN scored s ON s.user_id = l.user_id "
    "GROUP BY ALL"
)

TIER_COUNTS_BY_DAY_SQL = (
    f"WITH {SCORED_CHAIN}, {MSGS_CTE}, "
    "days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY) t(d)), "
    "dm AS (SELECT d.day, m.* FROM days d JOIN msgs m ON m.updated_at < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY "
    "QUALIFY row_number() OVER (PARTITION BY d.day, m.user_id ORDER BY m.updated_at DESC, m.received_at DESC, "
    "m.update_id DESC) = 1), "
    f"{image_chain('dm', 'img', _MSG_META + ('day',))}, "
    "state AS (SELECT day, risk_tier FROM img UNION ALL "
    "SELECT d.day, s.risk_tier FROM days d CROSS JOIN scored s "
    "WHERE NOT EXISTS (SELECT 1 FROM dm WHERE dm.day = d.day AND dm.user_id = s.user_id)), "
    "tiers AS (SELECT * FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High')) v(ordinal, risk_tier)) "
    "SELECT d.day, t.risk_tier, CAST(count(s.risk_tier) AS BIGINT) AS accounts FROM days d CROSS JOIN tiers t "
    "LEFT JOIN state s ON s.day = d.day AND s.risk_tier = t.risk_tier GROUP BY d.day, t.ordinal, t.risk_tier "
    "ORDER BY d.day, t.ordinal"
)

STREAM_TIER_COUNTS_HOURLY_SQL = (
    f"WITH {_EXPORT_MEDIANS}, {MSGS_CTE}, {image_chain('msgs', 'img', _MSG_META)} "
    "SELECT date_trunc('hour', updated_at) AS window_start, risk_tier, CAST(count(*) AS BIGINT) AS updates "
    "FROM img WHERE received_at - updated_at <= INTERVAL 2 HOUR GROUP BY ALL ORDER BY window_start, risk_tier"
)

STREAM_HIGH_RISK_ALERTS_SQL = (
    f"WITH {_EXPORT_MEDIANS}, {MSGS_CTE}, {image_chain('msgs', 'img', _MSG_META)} "
    "SELECT user_id, update_id, updated_at, received_at, risk_score FROM img WHERE risk_tier = 'High' "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, update_id) = 1"
)

STREAM_SHARED_IP_WATCH_SQL = (
    f"WITH {MSGS_CTE}, "
    "firsts AS (SELECT ip_address, user_id, min((received_at, update_id)) AS f FROM msgs "
    "WHERE op = 'upsert' AND ip_address IS NOT NULL GROUP BY ip_address, user_id), "
    "ranked AS (SELECT *, count(*) OVER (PARTITION BY ip_address) AS accounts, "
    "row_number() OVER (PARTITION BY ip_address ORDER BY f, user_id) AS k FROM firsts) "
    "SELECT ip_address, CAST(accounts AS BIGINT) AS accounts, f[1] AS alert_received_at FROM ranked "
    "WHERE accounts >= 2 AND k = 2"
)

# Each account's images in time order: the best export row, then its messages, the last of those with equal times.
IMAGES_CTE = (
    f"{SCORED_CHAIN}, {MSGS_CTE}, {image_chain('msgs', 'img', _MSG_META)}, "
    "candidates AS (SELECT user_id, TIMESTAMP '2026-03-01' AS image_at, CAST(NULL AS TIMESTAMP) AS received_at, "
    "CAST(NULL AS BIGINT) AS update_id, ip_address, risk_score, risk_tier FROM scored "
    "UNION ALL SELECT user_id, updated_at, received_at, update_id, ip_address, risk_score, risk_tier FROM img "
    "UNION ALL SELECT user_id, updated_at, received_at, update_id, NULL, NULL, NULL FROM msgs WHERE op = 'delete'), "
    "images AS (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY user_id, image_at "
    "ORDER BY received_at DESC NULLS LAST, update_id DESC NULLS LAST, risk_score DESC) = 1), "
    "ordered AS (SELECT *, lag(risk_tier) OVER w AS old_tier, lag(risk_score) OVER w AS old_score FROM images "
    "WINDOW w AS (PARTITION BY user_id ORDER BY image_at))"
)

ACCOUNT_RISK_HISTORY_SQL = (
    f"WITH {IMAGES_CTE}, changes AS (SELECT *, lead(image_at) OVER (PARTITION BY user_id ORDER BY image_at) AS valid_to "
    "FROM ordered WHERE risk_tier IS DISTINCT FROM old_tier) "
    "SELECT user_id, risk_tier, image_at AS valid_from, valid_to FROM changes WHERE risk_tier IS NOT NULL"
)

ACCOUNT_TAKEOVERS_SQL = (
    f"WITH {IMAGES_CTE}, seen AS (SELECT user_id, lower(trim(ip_address, ' ')) AS ip, TIMESTAMP '1970-01-01' AS image_at FROM raw "
    "UNION ALL SELECT user_id, lower(trim(ip_address, ' ')), image_at FROM images) "
    "SELECT user_id, image_at AS moved_at, ip_address, old_score, risk_score AS new_score FROM ordered o "
    "WHERE update_id IS NOT NULL AND risk_tier = 'High' AND old_tier <> 'High' AND ip_address IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM seen s WHERE s.user_id = o.user_id AND s.image_at < o.image_at AND s.ip IS NOT NULL) "
    "AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = o.user_id AND s.image_at < o.image_at AND s.ip = lower(trim(o.ip_address, ' ')))"
)

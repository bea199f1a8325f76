"""Expected-result SQL (DuckDB) for the capture-side and streaming jobs; tests compare each job with it."""

from __future__ import annotations

from tidemark.plans.sql_fragments import FIELDS, PAYLOAD, STATE_COLS, changed_list, flat, state_cte_from, with_valid

TYPES = {
    "ID": "BIGINT", "QUANTITY": "DECIMAL(19,0)", "YEAR": "DECIMAL(19,0)", "MONTH": "DECIMAL(19,0)",
    "DAY": "DECIMAL(19,0)", "M_DATE": "BIGINT", "LATITUDE": "DECIMAL(20,10)", "LONGITUDE": "DECIMAL(20,10)",
}
TOPIC = "cdc1.SALESAPP.CUSTOMERS"


def _json_image(side: str) -> str:
    cols = []
    for f in FIELDS:
        e = f"json_extract_string(v, '$.{side}.{f}')"
        if f in TYPES:
            e = f"CAST({e} AS {TYPES[f]})"
        cols.append(f'CASE WHEN ok THEN {e} END AS "{side}_{f}"')
    return ", ".join(cols)


TOPIC_DECODE_SQL = f"""
SELECT kpartition, koffset, ktimestamp,
       CAST(json_extract_string(decode("key"), '$.ID') AS BIGINT) AS key_id,
       CASE WHEN ok THEN json_extract_string(v, '$.op') END AS op,
       CASE WHEN ok THEN CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) END AS ts_ms,
       {_json_image("before")}, {_json_image("after")}
FROM (SELECT *, decode("value") AS v, json_valid(decode("value")) AS ok FROM topic_records
      WHERE topic = '{TOPIC}' AND "value" IS NOT NULL)
"""

TOMBSTONE_FILTER_SQL = 'SELECT "key", "value", topic, kpartition, koffset, ktimestamp FROM topic_records WHERE "value" IS NOT NULL'

TOPIC_ROUTE_TABLES_SQL = f"""
SELECT 'CUSTOMERS' AS table_name, "key", "value", topic, kpartition, koffset, ktimestamp FROM topic_records
WHERE topic = '{TOPIC}'
"""

TOPIC_LANDING_SQL = f"""
SELECT {', '.join(f'"{s}_{f}"' for s in ("before", "after") for f in FIELDS)}, op, ts_ms,
       '{TOPIC}' AS topic, kpartition AS log_partition, koffset AS log_offset, ktimestamp AS log_time
FROM ({TOPIC_DECODE_SQL})
"""

TOPIC_SCHEMA_DRIFT_SQL = """
SELECT topic, field, count(*) AS n_records, min(ktimestamp) AS first_seen, max(ktimestamp) AS last_seen FROM (
  SELECT DISTINCT topic, kpartition, koffset, ktimestamp, unnest(list_distinct(list_concat(
      coalesce(json_keys(json_extract(decode("value"), '$.before')), []),
      coalesce(json_keys(json_extract(decode("value"), '$.after')), [])))) AS field
  FROM topic_records
  WHERE "value" IS NOT NULL AND contains(topic, '.') AND NOT starts_with(topic, '__'))
GROUP BY topic, field
"""

HEARTBEAT_GAP_REPORT_SQL = """
SELECT kpartition, prev AS gap_start, ktimestamp AS gap_end,
       CAST((epoch_us(ktimestamp) - epoch_us(prev)) // 1000 AS BIGINT) AS gap_ms
FROM (SELECT *, lag(ktimestamp) OVER (PARTITION BY kpartition ORDER BY ktimestamp) AS prev FROM topic_records
      WHERE topic = '__heartbeat.cdc1')
WHERE prev IS NOT NULL AND epoch_us(ktimestamp) - epoch_us(prev) > 600000 * 1000
"""


def snapshot_image(alias: str, side: str) -> str:
    cols = []
    for f in FIELDS:
        e = f'{alias}."{f}"'
        if f == "M_DATE":
            e = f"CAST(epoch_ms({e}) AS BIGINT)"
        cols.append(f'{e} AS "{side}_{f}"')
    return ", ".join(cols)


def _null_image(side: str) -> str:
    return ", ".join(f'CAST(NULL AS {TYPES.get(f, "VARCHAR")}) AS "{side}_{f}"' for f in FIELDS)


SOURCE_SNAPSHOT_LOAD_SQL = f"""
SELECT "ID" AS id, 'r' AS op, CAST(epoch_ms("SNAPSHOT_AT") AS BIGINT) AS ts_ms, {_null_image("before")},
       {snapshot_image("s", "after")}
FROM source_snapshots s WHERE "SNAPSHOT_ID" = 1
"""

SNAPSHOT_CHANGE_CAPTURE_SQL = f"""
WITH o AS (SELECT * FROM source_snapshots WHERE "SNAPSHOT_ID" = 1),
     n AS (SELECT * FROM source_snapshots WHERE "SNAPSHOT_ID" = 2),
     t AS (SELECT CAST(epoch_ms(max("SNAPSHOT_AT")) AS BIGINT) AS ts FROM n)
SELECT coalesce(o."ID", n."ID") AS id,
       CASE WHEN o."ID" IS NULL THEN 'c' WHEN n."ID" IS NULL THEN 'd' ELSE 'u' END AS op, (SELECT ts FROM t) AS ts_ms,
       {snapshot_image("o", "before")}, {snapshot_image("n", "after")}
FROM o FULL OUTER JOIN n ON o."ID" = n."ID"
WHERE o."ID" IS NULL OR n."ID" IS NULL
   OR {' OR '.join(f'o."{f}" IS DISTINCT FROM n."{f}"' for f in FIELDS if f != "ID")}
"""


def conformed_snapshot(where: str) -> str:
    cols = []
    for f in FIELDS:
        e = f'"{f}"'
        if f in ("QUANTITY", "YEAR", "MONTH", "DAY"):
            e = f"TRY_CAST({e} AS BIGINT)"
        elif f in ("NCODE_MASKED", "MOBILE_MASKED"):
            e = f"trim({e}, ' ')"
        elif f == "M_DATE":
            e = f"CAST(timezone('UTC', {e}) AS DATE)"
        cols.append(f'{e} AS "{f.lower()}"')
    return f"SELECT {', '.join(cols)} FROM source_snapshots WHERE {where}"


SOURCE_REPLICA_RECONCILE_SQL = f"""
WITH src AS ({conformed_snapshot('"SNAPSHOT_ID" = 2')}),
     rep AS (SELECT id, count(*) AS n, first({{{', '.join(f"'{c}': {c}" for c in PAYLOAD)}}}) AS r
             FROM replica_rows GROUP BY id),
     srow AS (SELECT id, {{{', '.join(f"'{c}': {c}" for c in PAYLOAD)}}} AS s FROM src)
SELECT coalesce(srow.id, rep.id) AS id,
       CASE WHEN rep.id IS NULL THEN 'missing' WHEN srow.id IS NULL THEN 'extra' WHEN rep.n > 1 THEN 'duplicate'
            WHEN srow.s IS DISTINCT FROM rep.r THEN 'different' ELSE 'same' END AS status,
       coalesce(rep.n, 0) AS n_replica
FROM srow FULL OUTER JOIN rep ON srow.id = rep.id
"""

SOURCE_REPLICA_RECONCILE_SUMMARY_SQL = f"SELECT status, count(*) AS n_ids FROM ({SOURCE_REPLICA_RECONCILE_SQL}) GROUP BY status"

LOG_SOURCE_RECONCILE_SQL = (
    f"WITH src AS ({conformed_snapshot(chr(34) + 'SNAPSHOT_ID' + chr(34) + ' = 2')}),"
    + state_cte_from("change_log", "st")
    + f"""SELECT coalesce(st.id, src.id) AS id,
       CASE WHEN st.id IS NULL THEN 'missing_in_lake' WHEN src.id IS NULL THEN 'extra_in_lake'
            WHEN {' OR '.join(f'st."{c}" IS DISTINCT FROM src."{c}"' for c in PAYLOAD)} THEN 'different'
            ELSE 'same' END AS status,
       CASE WHEN st.id IS NOT NULL AND src.id IS NOT NULL THEN {changed_list('st', 'src')}
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM st FULL OUTER JOIN src ON st.id = src.id"""
)

STREAM_DEDUP_EVENTS_SQL = (
    f"SELECT {flat()}, op, ts_ms, topic, log_partition, log_offset, log_time FROM "
    "(SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM change_log)"
)

STREAM_OP_COUNTS_HOURLY_SQL = with_valid(
    """SELECT make_timestamptz((ts_ms - ts_ms % 3600000) * 1000) AS window_start, op, count(*) AS n
FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM valid) GROUP BY 1, 2"""
)

STATE_COLUMNS = ", ".join(STATE_COLS)

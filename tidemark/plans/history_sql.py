"""Expected-result SQL (DuckDB) for the jobs in ``history_jobs``; tests compare each job with it.

The queries restate the rules directly, without the jobs' shortcuts: the daily
trend rebuilds the state once per day, and run versions filter by arrival.
"""

from __future__ import annotations

from tidemark.plans.sql_fragments import PAYLOAD, STATE_COLS, changed_list, conformed_pairs, state_cte_from, with_valid

NOW_MS = "(SELECT CAST(floor(epoch_us(max(log_time)) / 1000) AS BIGINT) FROM change_log)"
CUTOFF = f"((({NOW_MS}) // 1000 - 3600) * 1000)"

STATE_AS_OF_EVENT_TIME_SQL = (
    "WITH " + state_cte_from("change_log", "s", f"ts_ms < {CUTOFF}")
    + f"SELECT {', '.join(STATE_COLS)}, {CUTOFF} AS as_of_ms FROM s ORDER BY id"
)

SCD2_KEY_HISTORY_SQL = with_valid(
    """SELECT id, CAST(row_number() OVER w AS INTEGER) AS version_no, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER w AS valid_to_ms, deleted, lead(ts_ms) OVER w IS NULL AS is_current,
       row.quantity AS quantity, row.city AS city, row.province AS province
FROM starts WINDOW w AS (PARTITION BY id ORDER BY ts_ms, log_offset, log_partition)""",
    f"""versions AS (
  SELECT id, ts_ms, log_offset, log_partition, (op = 'd') AS deleted,
         CASE WHEN op <> 'd' THEN struct_pack({', '.join(f'"{c}" := {e}' for c, e in conformed_pairs("img") if c != "id")})
         END AS row
  FROM crow
),
marked AS (
  SELECT *, lag(deleted) OVER w AS pd, lag(row) OVER w AS pr FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms, log_offset, log_partition)
),
starts AS (SELECT * FROM marked WHERE pd IS NULL OR pd <> deleted OR pr IS DISTINCT FROM row)""",
)

T2 = "((SELECT max(ts_ms) FROM change_log) + 1)"
T1 = f"({T2} - 604800000)"

NET_CHANGES_BETWEEN_SQL = (
    "WITH " + state_cte_from("change_log", "s1", f"ts_ms < {T1}") + ","
    + state_cte_from("change_log", "s2", f"ts_ms < {T2}")
    + f"""SELECT coalesce(s1.id, s2.id) AS id,
       CASE WHEN s1.id IS NULL THEN 'insert' WHEN s2.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN s1.id IS NOT NULL AND s2.id IS NOT NULL THEN {changed_list('s1', 's2')}
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM s1 FULL OUTER JOIN s2 ON s1.id = s2.id
WHERE s1.id IS NULL OR s2.id IS NULL OR ({' OR '.join(f's1."{c}" IS DISTINCT FROM s2."{c}"' for c in PAYLOAD)})"""
)

PROVINCE_UNITS_DAILY_ASOF_SQL = with_valid(
    """SELECT day, img."PROVINCE" AS province, count(*) AS lines,
       CAST(sum(TRY_CAST(img."QUANTITY" AS BIGINT)) AS BIGINT) AS units
FROM last_at WHERE op <> 'd' GROUP BY 1, 2""",
    """days AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT CAST(DATE '1970-01-01' + CAST(floor(min(ts_ms) / 86400000.0) AS INTEGER) AS TIMESTAMP) FROM crow),
    (SELECT CAST(DATE '1970-01-01' + CAST(floor(max(ts_ms) / 86400000.0) AS INTEGER) + 1 AS TIMESTAMP) FROM crow),
    INTERVAL 1 DAY) t(d)
),
at_day AS (
  SELECT d.day, c.* FROM days d JOIN crow c
    ON c.ts_ms < (epoch_ms(CAST(d.day AS TIMESTAMP)) + 86400000)
),
last_at AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, id ORDER BY ts_ms DESC, log_offset DESC,
                                              log_partition DESC, topic DESC) AS rn FROM at_day) WHERE rn = 1
)""",
)


def _run_version(run_filter: str) -> str:
    run = f"(SELECT run_id, started_at FROM apply_runs WHERE {run_filter})"
    return (
        "WITH run AS " + run + ", "
        + state_cte_from("change_log", "s", "log_time <= (SELECT started_at FROM run)")
        + f"SELECT {', '.join(STATE_COLS)}, (SELECT run_id FROM run) AS run_id FROM s WHERE EXISTS (SELECT 1 FROM run)"
    )


TABLE_AT_RUN_VERSION_SQL = _run_version(
    "status = 'success' ORDER BY started_at DESC, run_id DESC LIMIT 1"
)

TABLE_AS_OF_COMMIT_TIME_SQL = _run_version(
    "status = 'success' AND finished_at <= (SELECT max(finished_at) FROM apply_runs) "
    "ORDER BY finished_at DESC, run_id DESC LIMIT 1"
)

RUN_AUDIT_LOG_SQL = """
WITH ok AS (
  SELECT run_id, started_at, lag(started_at) OVER (ORDER BY started_at, run_id) AS prev FROM apply_runs
  WHERE status = 'success'),
recs AS (
  SELECT *, CASE WHEN op IN ('r', 'c', 'u', 'd') AND img IS NOT NULL AND img."ID" IS NOT NULL
      AND (img."QUANTITY" IS NULL OR TRY_CAST(img."QUANTITY" AS BIGINT) IS NOT NULL)
      AND (img."YEAR" IS NULL OR TRY_CAST(img."YEAR" AS BIGINT) IS NOT NULL)
      AND (img."MONTH" IS NULL OR TRY_CAST(img."MONTH" AS BIGINT) IS NOT NULL)
      AND (img."DAY" IS NULL OR TRY_CAST(img."DAY" AS BIGINT) IS NOT NULL) THEN TRUE ELSE FALSE END AS ok
  FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) *,
               CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img FROM change_log))
SELECT o.run_id, o.started_at, count(r.ts_ms) AS n_records,
       count(*) FILTER (WHERE r.ok AND r.op = 'r') AS n_r, count(*) FILTER (WHERE r.ok AND r.op = 'c') AS n_c,
       count(*) FILTER (WHERE r.ok AND r.op = 'u') AS n_u, count(*) FILTER (WHERE r.ok AND r.op = 'd') AS n_d,
       count(*) FILTER (WHERE NOT r.ok) AS n_invalid, min(r.ts_ms) AS min_ts_ms, max(r.ts_ms) AS max_ts_ms
FROM ok o LEFT JOIN recs r ON r.log_time <= o.started_at AND (o.prev IS NULL OR r.log_time > o.prev)
GROUP BY o.run_id, o.started_at
"""

APPLY_RUN_HEALTH_SQL = """
WITH ok AS (
  SELECT logical_at, started_at, lag(started_at) OVER (ORDER BY started_at, run_id) AS prev FROM apply_runs
  WHERE status = 'success'),
gaps AS (
  SELECT CAST(timezone('UTC', logical_at) AS DATE) AS day, max(epoch_us(started_at) - epoch_us(prev)) / 1e6 AS max_gap_s
  FROM ok WHERE prev IS NOT NULL GROUP BY 1),
daily AS (
  SELECT CAST(timezone('UTC', logical_at) AS DATE) AS day, count(DISTINCT logical_at) AS n_scheduled,
         count(*) AS n_attempts, count(*) FILTER (WHERE status = 'failed') AS n_failed,
         count(DISTINCT CASE WHEN attempt > 1 THEN logical_at END) AS n_retried,
         avg(CASE WHEN finished_at IS NOT NULL THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END)
           AS avg_duration_s
  FROM apply_runs GROUP BY 1)
SELECT d.day, n_scheduled, n_attempts, n_failed, n_retried, g.max_gap_s, avg_duration_s
FROM daily d LEFT JOIN gaps g ON g.day = d.day
"""

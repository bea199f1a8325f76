"""Expected-result SQL (DuckDB) for the jobs in ``log_jobs``; tests compare each job with it."""

from __future__ import annotations

from tidemark.plans.sql_fragments import FIELDS, flat, with_valid

RECS = "(SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM change_log)"
VALID_RECS = "(SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM valid)"

BATCH_COUNTS_SQL = """
SELECT op, count(*) AS n_rows, count(DISTINCT (topic, log_partition, log_offset)) AS n_records
FROM change_log GROUP BY op
"""

HOT_KEYS_TOP_SQL = with_valid(
    """SELECT CAST(row_number() OVER (ORDER BY n_events DESC, id ASC) AS INTEGER) AS "rank", id, n_events,
       n_events / (SELECT count(*) FROM (SELECT DISTINCT topic, log_partition, log_offset FROM valid)) AS share
FROM (SELECT img."ID" AS id, count(DISTINCT (topic, log_partition, log_offset)) AS n_events FROM valid GROUP BY 1)
ORDER BY n_events DESC, id ASC LIMIT 20"""
)

CHANGED_COLUMNS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field,
       count(*) FILTER (WHERE "before"."{f}" IS DISTINCT FROM "after"."{f}") AS n_changed, count(*) AS n_updates
FROM {RECS} WHERE op = 'u' AND "before" IS NOT NULL AND "after" IS NOT NULL"""
    for f in FIELDS
)

EVENTS_PER_KEY_HISTOGRAM_SQL = with_valid(
    """SELECT n_events, count(*) AS n_keys FROM (
  SELECT id, count(DISTINCT (topic, log_partition, log_offset)) AS n_events FROM crow GROUP BY id)
GROUP BY n_events"""
)

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, log_time) AS "hour", count(*) AS n_records,
       count(*) FILTER (WHERE (op IS NULL OR op <> 'r') AND epoch_ms(log_time) - ts_ms > 600000) AS n_late,
       max(CASE WHEN op IS NULL OR op <> 'r' THEN epoch_ms(log_time) - ts_ms END) AS max_delay_ms
FROM {RECS} GROUP BY 1
"""

LATE_CHANGE_FLAGS_SQL = with_valid(
    f"""SELECT r.id, r.log_partition, r.log_offset, r.ts_ms, r.log_time,
       coalesce(max(o.ts_ms) > r.ts_ms, FALSE) AS is_late,
       CASE WHEN max(o.ts_ms) > r.ts_ms THEN max(o.ts_ms) - r.ts_ms END AS lateness_ms
FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) img."ID" AS id, * FROM valid) r
LEFT JOIN (SELECT img."ID" AS id, ts_ms, log_time FROM valid) o ON o.id = r.id AND o.log_time < r.log_time
GROUP BY r.id, r.log_partition, r.log_offset, r.ts_ms, r.log_time"""
)

TIED_TIMESTAMP_REPORT_SQL = with_valid(
    f"""SELECT id, ts_ms, count(*) AS n_records, max(log_offset) AS winner_offset FROM (
  SELECT img."ID" AS id, * FROM {VALID_RECS})
GROUP BY id, ts_ms HAVING count(DISTINCT (op, "before", "after")) >= 2"""
)

PARTITION_KEY_LOCALITY_SQL = with_valid(
    """SELECT id, count(DISTINCT log_partition) AS n_partitions,
       count(DISTINCT (topic, log_partition, log_offset)) AS n_records
FROM crow GROUP BY id HAVING count(DISTINCT log_partition) > 1"""
)

OFFSET_GAP_REPORT_SQL = """
SELECT topic, log_partition, min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       count(DISTINCT log_offset) AS n_offsets,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS n_missing, count(*) AS n_rows
FROM change_log GROUP BY topic, log_partition
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT b.topic, b.log_partition, b.n_rows, b.n_rows - b.n_off AS exact_dups, coalesce(r.resent, 0) AS resent
FROM (SELECT topic, log_partition, count(*) AS n_rows, count(DISTINCT log_offset) AS n_off
      FROM change_log GROUP BY 1, 2) b
LEFT JOIN (
  SELECT x.topic, x.log_partition, count(*) AS resent FROM {RECS} x
  WHERE EXISTS (SELECT 1 FROM change_log y WHERE y.topic = x.topic AND y.log_partition = x.log_partition
                AND y.log_offset < x.log_offset AND y.op IS NOT DISTINCT FROM x.op
                AND y.ts_ms IS NOT DISTINCT FROM x.ts_ms AND y."before" IS NOT DISTINCT FROM x."before"
                AND y."after" IS NOT DISTINCT FROM x."after")
  GROUP BY 1, 2) r ON r.topic = b.topic AND r.log_partition = b.log_partition
"""

CONSUMER_LAG_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, kpartition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets) WHERE rn = 1),
ends AS (SELECT topic, log_partition, max(log_offset) + 1 AS end_offset FROM change_log GROUP BY 1, 2)
SELECT c.group_id, c.topic, c.kpartition, c.committed_offset, c.committed_at, e.end_offset,
       e.end_offset - c.committed_offset AS lag,
       (SELECT count(DISTINCT l.log_offset) FROM change_log l
        WHERE l.topic = c.topic AND l.log_partition = c.kpartition AND l.log_offset >= c.committed_offset) AS backlog
FROM cur c LEFT JOIN ends e ON e.topic = c.topic AND e.log_partition = c.kpartition
"""

GROUP_OFFSET_REWINDS_SQL = """
SELECT group_id, topic, kpartition, committed_at, committed_offset, previous_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, kpartition
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM group_offsets) WHERE committed_offset < previous_offset
"""

HIGH_WATERMARK_SQL = "SELECT coalesce(max(ts_ms), 0) AS high_ts_ms FROM change_log"

WATERMARK_READ_SQL = """
SELECT 'customers' AS table_name, CAST(coalesce(max(last_ts), 0) AS BIGINT) AS last_ts
FROM watermarks WHERE table_name = 'customers'
"""

WATERMARK_UPSERT_SQL = """
WITH b AS (SELECT max(ts_ms) AS m FROM change_log)
SELECT table_name, CASE WHEN table_name = 'customers' AND (SELECT m FROM b) IS NOT NULL
                        THEN greatest(coalesce(last_ts, 0), (SELECT m FROM b)) ELSE last_ts END AS last_ts
FROM watermarks
UNION ALL
SELECT 'customers', (SELECT m FROM b)
WHERE NOT EXISTS (SELECT 1 FROM watermarks WHERE table_name = 'customers') AND (SELECT m FROM b) IS NOT NULL
"""

CHANGES_SINCE_WATERMARK_SQL = f"""
SELECT {flat()}, op, ts_ms, topic, log_partition, log_offset, log_time FROM change_log
WHERE ts_ms > (SELECT coalesce(max(last_ts), 0) FROM watermarks WHERE table_name = 'customers')
"""

QUARANTINE_REASON_COUNTS_SQL = """
SELECT reason, count(DISTINCT (topic, log_partition, log_offset)) AS n_records FROM (
  SELECT *, CASE
    WHEN op IS NULL THEN 'null_op'
    WHEN op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
    WHEN img IS NULL THEN 'no_image'
    WHEN img."ID" IS NULL THEN 'null_key'
    WHEN (img."QUANTITY" IS NOT NULL AND TRY_CAST(img."QUANTITY" AS BIGINT) IS NULL)
      OR (img."YEAR" IS NOT NULL AND TRY_CAST(img."YEAR" AS BIGINT) IS NULL)
      OR (img."MONTH" IS NOT NULL AND TRY_CAST(img."MONTH" AS BIGINT) IS NULL)
      OR (img."DAY" IS NOT NULL AND TRY_CAST(img."DAY" AS BIGINT) IS NULL) THEN 'out_of_range'
  END AS reason
  FROM (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img FROM change_log)
) WHERE reason IS NOT NULL GROUP BY reason
"""

KEY_LIFECYCLE_SQL = with_valid(
    """SELECT s.id, first_ts_ms, last_ts_ms, n_events, n_deletes, (l.op <> 'd') AS live FROM (
  SELECT id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
         count(DISTINCT (topic, log_partition, log_offset)) AS n_events,
         count(DISTINCT CASE WHEN op = 'd' THEN (topic, log_partition, log_offset) END) AS n_deletes
  FROM crow GROUP BY id) s JOIN latest l ON l.id = s.id"""
)

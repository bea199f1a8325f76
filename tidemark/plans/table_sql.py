"""Expected-result SQL (DuckDB) for the jobs over table versions, added columns, repairs, invoices and order lines."""

from __future__ import annotations

from tidemark.plans.capture_sql import SOURCE_REPLICA_RECONCILE_SQL, TOPIC
from tidemark.plans.sql_fragments import PAYLOAD, STATE_COLS, with_valid


def state_at(moments: str) -> str:
    """Each key's newest row among the records that arrived by each of ``moments(k, until)``."""
    return f"""seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.k, crow.*, row_number() OVER (PARTITION BY m.k, id ORDER BY ts_ms DESC, log_offset DESC,
                                           log_partition DESC, topic DESC) AS rn
    FROM ({moments}) m JOIN crow ON log_time <= m.until) WHERE rn = 1)"""


PROVINCE_SALES_AT_COMMIT_VERSION_SQL = with_valid(
    """SELECT k AS run_id, any_value(finished_at) AS committed_at, img."PROVINCE" AS province, count(*) AS lines,
       CAST(sum(CAST(img."QUANTITY" AS BIGINT)) AS BIGINT) AS units
FROM seen JOIN apply_runs ON run_id = k WHERE op <> 'd' GROUP BY k, img."PROVINCE" """,
    state_at("SELECT run_id AS k, started_at AS until FROM apply_runs WHERE status = 'success'"))

# Which bucket a key gets is left to the table, so only the counts over all buckets are stated.
ROWS_CHANGED_AND_STORED_SQL = with_valid(
    """SELECT o.run_id, (SELECT count(*) FROM seen WHERE k = o.run_id) AS rows_stored,
       (SELECT count(*) FROM seen a LEFT JOIN seen b ON b.k = o.prev AND b.id = a.id
        WHERE a.k = o.run_id AND (b.id IS NULL OR (a.ts_ms, a.log_offset, a.log_partition)
                                  <> (b.ts_ms, b.log_offset, b.log_partition))) AS rows_changed
FROM (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS prev FROM apply_runs WHERE status = 'success') o""",
    state_at("SELECT run_id AS k, started_at AS until FROM apply_runs WHERE status = 'success'"))

FACT_SALES_DAILY_REFRESH_SQL = with_valid(
    """SELECT d.k AS day, count(seen.id) FILTER (op <> 'd') AS lines,
       CAST(sum(CAST(img."QUANTITY" AS BIGINT)) FILTER (op <> 'd') AS BIGINT) AS units
FROM days d LEFT JOIN seen ON seen.k = d.k GROUP BY d.k""",
    "days AS (SELECT DISTINCT CAST(timezone('UTC', log_time) AS DATE) AS k FROM change_log), "
    + state_at("SELECT k, timezone('UTC', CAST(k + 1 AS TIMESTAMP)) - INTERVAL 1 MICROSECOND AS until FROM days"))

COMMIT_LATENCY_REPORT_SQL = """
WITH b AS (SELECT batch_id, max(committed_at) AS committed_at FROM stream_commits GROUP BY batch_id),
taken AS (
  SELECT s.batch_id, count(DISTINCT (c.topic, c.log_partition, c.log_offset)) AS n, max(c.log_time) AS newest
  FROM stream_commits s JOIN change_log c ON c.topic = s.topic AND c.log_partition = s.log_partition
       AND c.log_offset >= s.start_offset AND c.log_offset < s.end_offset
  GROUP BY s.batch_id)
SELECT b.batch_id, committed_at, coalesce(n, 0) AS n_records, newest AS newest_log_time,
       epoch_ms(committed_at) - epoch_ms(newest) AS delay_ms
FROM b LEFT JOIN taken USING (batch_id) WHERE committed_at IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_valid("""
SELECT a.p AS product_a, b.p AS product_b, count(*) AS invoices, any_value(x.n) AS invoices_a, any_value(y.n) AS invoices_b,
       count(*) * (SELECT count(DISTINCT i) FROM held)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.i = b.i AND a.p < b.p JOIN single x ON x.p = a.p JOIN single y ON y.p = b.p
GROUP BY a.p, b.p""", """
held AS (SELECT DISTINCT invoice_id AS i, gd_barcode AS p FROM state WHERE invoice_id IS NOT NULL AND gd_barcode IS NOT NULL),
single AS (SELECT p, count(*) AS n FROM held GROUP BY p)""")

# Records known to the log; the discount of each key's newest record is looked up in the topic.
SCHEMA_EVOLUTION_MERGE_SQL = with_valid(f"""
SELECT {", ".join(f"s.{c}" for c in STATE_COLS)},
       TRY_CAST(json_extract_string(decode(r."value"), '$.after.DISCOUNT_PCT') AS BIGINT) AS discount_pct
FROM state s JOIN latest l ON l.id = s.id
LEFT JOIN topic_records r ON r.topic = '{TOPIC}' AND r."value" IS NOT NULL AND l.topic = r.topic
     AND r.kpartition = l.log_partition AND r.koffset = l.log_offset""")

REPLICA_REPAIR_SQL = SOURCE_REPLICA_RECONCILE_SQL.split("SELECT coalesce")[0] + f"""
SELECT coalesce(srow.id, rep.id) AS id,
       CASE WHEN rep.id IS NULL THEN 'insert' WHEN srow.id IS NULL THEN 'delete' ELSE 'update' END AS action,
       {", ".join(f"s.{c} AS {c}" for c in PAYLOAD)}
FROM srow FULL OUTER JOIN rep ON srow.id = rep.id
WHERE (rep.id IS NULL OR srow.id IS NULL OR rep.n > 1 OR srow.s IS DISTINCT FROM rep.r)
  AND coalesce(srow.id, rep.id) NOT IN (
    SELECT "ID" FROM source_snapshots WHERE "SNAPSHOT_ID" = 2 AND (
      {" OR ".join(f'("{f}" IS NOT NULL AND TRY_CAST("{f}" AS BIGINT) IS NULL)' for f in ("QUANTITY", "YEAR", "MONTH", "DAY"))}))
"""

ORDER_LINES_MERGE_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag,
       l_linestatus, epoch_ms(l_shipdate) AS ts_ms
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY l_orderkey, l_linenumber
      ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST,
               l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST,
               l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST) AS rn
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL)
WHERE rn = 1 AND l_returnflag IS DISTINCT FROM 'R'
"""

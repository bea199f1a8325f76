"""Expected-result SQL (DuckDB) for the upkeep jobs, restated sales and order lines with their headers."""

from __future__ import annotations

from tidemark.plans.capture_sql import conformed_snapshot, snapshot_image
from tidemark.plans.sql_fragments import BIGINT_FIELDS, FIELDS, PAYLOAD, flat, state_cte_from, with_valid
from tidemark.plans.table_sql import ORDER_LINES_MERGE_SQL

CHANGE_LOG_RELAYOUT_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS DATE) AS event_day, {flat()},
       op, ts_ms, topic, log_partition, log_offset, log_time
FROM (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM change_log)
"""

_ERASED = ", ".join(
    f"""CASE WHEN "{side}"."ID" IN (SELECT id FROM state) THEN "{side}"."{f}" END AS "{side}_{f}" """
    if f in ("NCODE_MASKED", "MOBILE_MASKED") else f'"{side}"."{f}" AS "{side}_{f}"'
    for side in ("before", "after") for f in FIELDS)
DELETED_ROWS_ERASURE_SQL = with_valid(f"SELECT {_ERASED}, op, ts_ms, topic, log_partition, log_offset, log_time FROM change_log")

CAPTURE_GAP_REPAIR_SQL = with_valid(
    f"""SELECT id, op, ts_ms, {", ".join(f'CASE WHEN op <> {chr(39)}c{chr(39)} THEN raw_after."{f}" END AS "before_{f}"' for f in FIELDS)},
       {snapshot_image("raw", "after")}
FROM (
  SELECT coalesce(state.id, src.id) AS id, (SELECT CAST(epoch_ms(max("SNAPSHOT_AT")) AS BIGINT) FROM snap) AS ts_ms,
         CASE WHEN state.id IS NULL THEN 'c' WHEN src.id IS NULL THEN 'd'
              WHEN {" OR ".join(f'state."{c}" IS DISTINCT FROM src."{c}"' for c in PAYLOAD)} THEN 'u' END AS op
  FROM state FULL OUTER JOIN src ON state.id = src.id) needed
LEFT JOIN (SELECT id, raw_after, ts_ms AS last FROM latest) l USING (id)
LEFT JOIN snap raw ON raw."ID" = id
WHERE op IS NOT NULL AND coalesce(last <= ts_ms, ts_ms IS NOT NULL) AND EXISTS (FROM snap)
  AND NOT ({" OR ".join(f'(raw."{f}" IS NOT NULL AND TRY_CAST(raw."{f}" AS BIGINT) IS NULL)' for f in BIGINT_FIELDS)})""",
    f"""snap AS (SELECT * FROM source_snapshots WHERE "SNAPSHOT_ID" = 2), src AS ({conformed_snapshot('"SNAPSHOT_ID" = 2')})""")

DIMENSION_SPELLINGS_SQL = with_valid(
    """SELECT column_name, "value", lines, first_value(trim("value", ' ')) OVER (
         PARTITION BY column_name, lower(trim("value", ' ')) ORDER BY of_spelling DESC, trim("value", ' ')) AS standard
FROM (SELECT *, sum(lines) OVER (PARTITION BY column_name, trim("value", ' ')) AS of_spelling FROM held)""",
    "held AS (" + " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, {c} AS "value", count(*) AS lines FROM state WHERE {c} IS NOT NULL GROUP BY {c}"""
        for c in ("provider", "city", "province", "gd_cat", "gd_brand")) + ")")

_LATEST_RUN = """(SELECT started_at FROM apply_runs WHERE status = 'success' ORDER BY started_at DESC, run_id DESC LIMIT 1)"""
_EARLIER_RUN = f"""(SELECT max(started_at) FROM apply_runs WHERE status = 'success' AND started_at <= {_LATEST_RUN} - INTERVAL 7 DAY)"""
_MOVED = "(o.province, o.city, o.year, o.month) IS DISTINCT FROM (n.province, n.city, n.year, n.month)"


def _side(rows: str, figures: dict[str, str]) -> str:
    names = ("units_before", "added", "removed", "corrected", "moved_in", "moved_out", "units_after")
    side = rows[0]
    other = "n" if side == "o" else "o"
    return (f"SELECT {side}.province, {side}.city, {side}.year, {side}.month, "
            + ", ".join(f"{figures.get(f, '0')} AS {f}" for f in names)
            + f" FROM {'old_v' if side == 'o' else 'new_v'} {side} LEFT JOIN {'new_v' if side == 'o' else 'old_v'} {other} ON o.id = n.id")


SALES_RESTATEMENT_SQL = (
    "WITH " + state_cte_from("change_log", "old_v", f"log_time <= {_EARLIER_RUN}") + ","
    + state_cte_from("change_log", "new_v", f"log_time <= {_LATEST_RUN}")
    + "SELECT province, city, year, month, " + ", ".join(
        f"CAST(sum({f}) AS BIGINT) AS {f}"
        for f in ("units_before", "added", "removed", "corrected", "moved_in", "moved_out", "units_after"))
    + " FROM (" + _side("o", {
        "units_before": "coalesce(o.quantity, 0)", "removed": "CASE WHEN n.id IS NULL THEN coalesce(o.quantity, 0) ELSE 0 END",
        "moved_out": f"CASE WHEN n.id IS NOT NULL AND {_MOVED} THEN coalesce(o.quantity, 0) ELSE 0 END"})
    + " UNION ALL " + _side("n", {
        "units_after": "coalesce(n.quantity, 0)", "added": "CASE WHEN o.id IS NULL THEN coalesce(n.quantity, 0) ELSE 0 END",
        "moved_in": f"CASE WHEN o.id IS NOT NULL AND {_MOVED} THEN coalesce(n.quantity, 0) ELSE 0 END",
        "corrected": f"CASE WHEN o.id IS NOT NULL AND NOT {_MOVED} THEN coalesce(n.quantity, 0) - coalesce(o.quantity, 0) ELSE 0 END"})
    + ") GROUP BY ALL")

ORDER_LINES_WIDE_SQL = f"""
SELECT l.*, o_custkey, o_orderstatus, o_totalprice, o_orderpriority, epoch_ms(o_orderdate) AS o_ts_ms
FROM ({ORDER_LINES_MERGE_SQL}) l
LEFT JOIN orders ON o_orderkey = l_orderkey AND o_orderdate IS NOT NULL AND o_orderstatus IS DISTINCT FROM 'P'
"""

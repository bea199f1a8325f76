"""Expected-result SQL (DuckDB) for the jobs in ``state_jobs``; tests compare each job with it."""

from __future__ import annotations

from tidemark.plans.sql_fragments import FIELDS, PAYLOAD, STATE_COLS, coalesced, conformed, flat, with_valid

CHANGELOG_READ_SQL = f"SELECT {flat()}, op, ts_ms, topic, log_partition, log_offset, log_time FROM change_log"

CHANGE_ROWS_CONFORMED_SQL = with_valid(
    f"""SELECT DISTINCT ON (topic, log_partition, log_offset, id) {conformed("img")}, op, ts_ms, log_partition,
       log_offset
FROM crow"""
)

LATEST_PER_KEY_SQL = with_valid("SELECT id, op, ts_ms, log_partition, log_offset FROM latest")

ENVELOPE_FLATTEN_COALESCE_SQL = (
    f"SELECT {', '.join(STATE_COLS)}, op, ts_ms FROM ({coalesced()}) WHERE id IS NOT NULL AND op IS NOT NULL"
)

INVALID_EVENT_QUARANTINE_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, op, ts_ms, reason FROM (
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
) WHERE reason IS NOT NULL
"""

KEY_CHANGE_REPORT_SQL = with_valid(
    """SELECT DISTINCT c."before"."ID" AS old_id, c."after"."ID" AS new_id, c.ts_ms, c.log_partition, c.log_offset,
       (s.id IS NOT NULL) AS new_live
FROM change_log c LEFT JOIN state s ON s.id = c."after"."ID"
WHERE c.op = 'u' AND c."before"."ID" IS NOT NULL AND c."after"."ID" IS NOT NULL AND c."before"."ID" <> c."after"."ID"
"""
)

FACT_SALES_VIEW_SQL = with_valid(
    "SELECT " + ", ".join(
        f'CAST("{c}" AS DOUBLE) AS "{c.upper()}"' if c in ("latitude", "longitude") else f'"{c}" AS "{c.upper()}"'
        for c in PAYLOAD
    ) + " FROM state"
)


def _summary(dims: str, extra: str = "") -> str:
    return with_valid(f"SELECT {dims}, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units{extra} "
                      f"FROM state GROUP BY {dims}")


PROVINCE_SALES_NOW_SQL = _summary("province")
SALES_BY_PROVINCE_PERIOD_SQL = _summary('province, "year", "month"')
SALES_BY_CATEGORY_BRAND_SQL = _summary("gd_cat, gd_brand", ", count(DISTINCT gd_barcode) AS products")
SALES_BY_PROVIDER_SQL = _summary("provider", ", count(DISTINCT invoice_id) AS invoices")
SALES_BY_CITY_DAY_SQL = _summary("city, m_date")

TOP_PRODUCTS_BY_UNITS_SQL = with_valid(
    """SELECT gd_cat, CAST(rnk AS INTEGER) AS "rank", gd_barcode, units FROM (
  SELECT gd_cat, gd_barcode, units,
         row_number() OVER (PARTITION BY gd_cat ORDER BY units DESC, gd_barcode ASC) AS rnk
  FROM (SELECT gd_cat, gd_barcode, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
        FROM state WHERE gd_barcode IS NOT NULL GROUP BY gd_cat, gd_barcode))
WHERE rnk <= 5"""
)

INVOICE_TOTALS_SQL = with_valid(
    """SELECT invoice_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, min(m_date) AS first_m_date
FROM state WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""
)

COLUMN_NULL_PROFILE_SQL = with_valid(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, count(*) AS n_rows FROM state"
        for c in STATE_COLS
    )
)

DATE_FIELD_CONSISTENCY_SQL = with_valid(
    """SELECT id, p_date, "year", "month", "day", m_date, issue FROM (
  SELECT *, CASE
    WHEN p_date IS NOT NULL AND NOT regexp_full_match(p_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'p_date_format'
    WHEN p_date IS DISTINCT FROM (CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
         THEN lpad(CAST("year" AS VARCHAR), 4, '0') || '/' || lpad(CAST("month" AS VARCHAR), 2, '0') || '/'
              || lpad(CAST("day" AS VARCHAR), 2, '0') END) THEN 'p_date_mismatch'
    WHEN "year" IS DISTINCT FROM year(m_date) OR "month" IS DISTINCT FROM month(m_date)
         OR "day" IS DISTINCT FROM day(m_date) THEN 'm_date_mismatch'
  END AS issue FROM state) WHERE issue IS NOT NULL"""
)

STATE_PREVIEW_SQL = with_valid(f"SELECT {', '.join(STATE_COLS)} FROM state ORDER BY id LIMIT 10")

CHANGELOG_COMPACTION_SQL = with_valid(
    "SELECT id, " + ", ".join(f'raw_{s}."{f}" AS "{s}_{f}"' for s in ("before", "after") for f in FIELDS)
    + ", raw_op AS op, ts_ms, topic, log_partition, log_offset, log_time FROM latest"
)

TOMBSTONE_PURGE_SQL = with_valid(
    """SELECT id, (op = 'd') AS deleted, ts_ms, log_offset FROM latest
WHERE op <> 'd' OR ts_ms >= (SELECT CAST(floor(epoch_us(max(log_time)) / 1000) AS BIGINT) FROM change_log) - 86400000"""
)

LEGACY_STREAM_MERGE_SQL = f"""
SELECT {', '.join(STATE_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, log_offset DESC, log_partition DESC) AS rn
  FROM ({coalesced()}) WHERE id IS NOT NULL AND op IN ('c', 'u', 'd'))
WHERE rn = 1 AND op = 'c'
"""

LEGACY_BATCH_APPLY_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, log_offset DESC, log_partition DESC) AS rn
    FROM ({coalesced()}) WHERE id IS NOT NULL AND op IS NOT NULL) WHERE rn = 1)
SELECT {', '.join(STATE_COLS)} FROM replica_rows
WHERE id NOT IN (SELECT id FROM kept WHERE op IN ('d', 'u'))
UNION ALL
SELECT {', '.join(STATE_COLS)} FROM kept WHERE op IN ('c', 'u')
"""

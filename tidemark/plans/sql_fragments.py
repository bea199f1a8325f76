"""DuckDB SQL building blocks for the queries that state the jobs' expected results.

Each such query is plain SQL over the input tables registered as views
under their own names (``change_log``, ``watermarks``, ...).  The fragments
below state the shared rules once: which records are valid change events,
their keys and positions, and the conformed current state.
"""

from __future__ import annotations

FIELDS = [
    "ID", "PROVIDER", "QUANTITY", "GD_BARCODE", "GD_NAME", "P_DATE", "INVOICE_ID", "NCODE_MASKED",
    "MOBILE_MASKED", "YEAR", "MONTH", "DAY", "CITY", "PROVINCE", "M_DATE", "LATITUDE", "LONGITUDE",
    "PROVINCE_CODE", "MONTH_NAME", "GD_CAT", "GD_BRAND",
]
BIGINT_FIELDS = ["QUANTITY", "YEAR", "MONTH", "DAY"]
TRIM_FIELDS = ["NCODE_MASKED", "MOBILE_MASKED"]
PAYLOAD = [f.lower() for f in FIELDS if f != "ID"]
STATE_COLS = ["id", *PAYLOAD]


def conformed(img: str) -> str:
    """The 21 state columns of a row image struct."""
    return ", ".join(f'{e} AS "{c}"' for c, e in conformed_pairs(img))


def conformed_pairs(img: str) -> list[tuple[str, str]]:
    """(state column, expression) for each field of a row image struct."""
    out = []
    for f in FIELDS:
        src = f'{img}."{f}"'
        if f in BIGINT_FIELDS:
            e = f"TRY_CAST({src} AS BIGINT)"
        elif f in TRIM_FIELDS:
            e = f"trim({src}, ' ')"
        elif f == "M_DATE":
            e = f"CAST(DATE '1970-01-01' + CAST(floor({src} / 86400000.0) AS INTEGER) AS DATE)"
        else:
            e = src
        out.append((f.lower(), e))
    return out


def flat() -> str:
    """before_F and after_F columns of change_log rows."""
    cols = [f'"{side}"."{f}" AS "{side}_{f}"' for side in ("before", "after") for f in FIELDS]
    return ", ".join(cols)


def in_range(img: str) -> str:
    return " AND ".join(f'({img}."{f}" IS NULL OR TRY_CAST({img}."{f}" AS BIGINT) IS NOT NULL)' for f in BIGINT_FIELDS)


IMG = "CASE WHEN op = 'd' THEN \"before\" ELSE \"after\" END"

# Valid change events (copies kept), their expansion into keyed change rows,
# each key's newest row, the stored state and the live state.
VALID_CTE = f"""
ev AS (SELECT *, {IMG} AS img FROM change_log),
valid AS (
  SELECT * FROM ev
  WHERE op IN ('r', 'c', 'u', 'd') AND img IS NOT NULL AND img."ID" IS NOT NULL AND {in_range("img")}
),
crow AS (
  SELECT img."ID" AS id, op, ts_ms, log_offset, log_partition, topic, log_time, img, op AS raw_op,
         "before" AS raw_before, "after" AS raw_after FROM valid
  UNION ALL
  SELECT "before"."ID" AS id, 'd' AS op, ts_ms, log_offset, log_partition, topic, log_time, "before" AS img,
         op AS raw_op, "before" AS raw_before, "after" AS raw_after
  FROM valid
  WHERE op = 'u' AND "before"."ID" IS NOT NULL AND "after"."ID" IS NOT NULL AND "before"."ID" <> "after"."ID"
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, log_offset DESC, log_partition DESC,
                                 topic DESC) AS rn
    FROM crow) WHERE rn = 1
),
state AS (SELECT {conformed("img")} FROM latest WHERE op <> 'd')
"""


def with_valid(body: str, extra_ctes: str = "") -> str:
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {VALID_CTE}{extra}\n{body}"


def state_cte_from(source: str, name: str = "state_x", where: str = "TRUE") -> str:
    """CTEs giving the live state of change_log rows filtered by ``where`` (named ``name``)."""
    return f"""
{name}_ev AS (SELECT *, {IMG} AS img FROM {source} WHERE {where}),
{name}_valid AS (
  SELECT * FROM {name}_ev
  WHERE op IN ('r', 'c', 'u', 'd') AND img IS NOT NULL AND img."ID" IS NOT NULL AND {in_range("img")}
),
{name}_rows AS (
  SELECT img."ID" AS id, op, ts_ms, log_offset, log_partition, topic, img FROM {name}_valid
  UNION ALL
  SELECT "before"."ID" AS id, 'd' AS op, ts_ms, log_offset, log_partition, topic, "before" AS img FROM {name}_valid
  WHERE op = 'u' AND "before"."ID" IS NOT NULL AND "after"."ID" IS NOT NULL AND "before"."ID" <> "after"."ID"
),
{name}_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, log_offset DESC, log_partition DESC,
                                 topic DESC) AS rn
    FROM {name}_rows) WHERE rn = 1
),
{name} AS (SELECT {conformed("img")} FROM {name}_latest WHERE op <> 'd')
"""


def coalesced(where: str = "TRUE") -> str:
    """change_log flattened by falling back from after to before, column by column."""
    cols = []
    for f in FIELDS:
        src = f'coalesce("after"."{f}", "before"."{f}")'
        if f in BIGINT_FIELDS:
            e = f"TRY_CAST({src} AS BIGINT)"
        elif f in TRIM_FIELDS:
            e = f"trim({src}, ' ')"
        elif f == "M_DATE":
            e = f"CAST(DATE '1970-01-01' + CAST(floor({src} / 86400000.0) AS INTEGER) AS DATE)"
        else:
            e = src
        cols.append(f'{e} AS "{f.lower()}"')
    return (
        f"SELECT {', '.join(cols)}, op, ts_ms, log_offset, log_partition, topic, log_time FROM change_log "
        f"WHERE {where}"
    )


def distinct_null_safe(a: str, b: str, cols: list[str]) -> str:
    return " OR ".join(f'{a}."{c}" IS DISTINCT FROM {b}."{c}"' for c in cols)


def changed_list(a: str, b: str) -> str:
    """List of payload column names that differ between two rows, in column order."""
    items = ", ".join(f"CASE WHEN {a}.\"{c}\" IS DISTINCT FROM {b}.\"{c}\" THEN '{c}' END" for c in PAYLOAD)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"

"""Direct reads of the source table: initial snapshot events and snapshot diffs.

A snapshot row is what a database read returns: CHAR values padded, ``M_DATE``
a timestamp, decimals as stored.  ``snapshot_image`` turns it into a change-log
row image (``M_DATE`` as epoch milliseconds of the UTC instant), so snapshot
events can be applied exactly like captured ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.conform import EPOCH_DATE, cast_field, fits_bigint, utc_day_of_ts
from tidemark.sources.tables import flatten_images
from tidemark.spec import SALES, TableSpec


def snapshot_image(prefix: str = "", spec: TableSpec = SALES) -> Column:
    cols = []
    for f in spec.fields:
        c = F.col(f"{prefix}{f.name}")
        if f.kind == EPOCH_DATE:
            c = F.unix_millis(c)
        cols.append(c.cast(f.image_type).alias(f.name))
    return F.struct(*cols)


def snapshot_at_ms(snapshots: DataFrame, snapshot_id: int) -> int | None:
    row = snapshots.where(F.col("SNAPSHOT_ID") == snapshot_id).agg(F.max(F.unix_millis("SNAPSHOT_AT"))).first()
    return row[0]


def snapshot_load(snapshots: DataFrame, snapshot_id: int = 1, ts_ms: int | None = None,
                  spec: TableSpec = SALES) -> DataFrame:
    """Snapshot rows as ``r`` events: before null, after the row image, flattened."""
    rows = snapshots.where(F.col("SNAPSHOT_ID") == snapshot_id)
    ts = F.unix_millis("SNAPSHOT_AT") if ts_ms is None else F.lit(ts_ms).cast("bigint")
    events = rows.select(
        F.col(spec.key_field).alias("id"), F.lit("r").alias("op"), ts.alias("ts_ms"),
        F.lit(None).cast(spec.image_struct()).alias("before"), snapshot_image("", spec).alias("after"),
    )
    flat = flatten_images(events, spec, meta=["id", "op", "ts_ms"])
    return flat.select("id", "op", "ts_ms", *[c for c in flat.columns if c not in ("id", "op", "ts_ms")])


def capture_changes(snapshots: DataFrame, old_id: int = 1, new_id: int = 2, ts_ms: int | None = None,
                    spec: TableSpec = SALES) -> DataFrame:
    """Create, update and delete events that turn snapshot ``old_id`` into ``new_id``.

    Rows match on the key; an update is emitted when any payload column
    differs (nulls equal, strings exact).  Changes between the snapshots
    collapse into one event per key.
    """
    if ts_ms is None:
        ts_ms = snapshot_at_ms(snapshots, new_id)
    k = spec.key_field
    old = snapshots.where(F.col("SNAPSHOT_ID") == old_id).select(F.col(k).alias("_k"), snapshot_image("", spec).alias("o"))
    new = snapshots.where(F.col("SNAPSHOT_ID") == new_id).select(F.col(k).alias("_k"), snapshot_image("", spec).alias("n"))
    j = old.join(new, "_k", "full_outer")
    differs = F.lit(False)
    for f in spec.payload_fields:
        differs = differs | ~F.col(f"o.{f.name}").eqNullSafe(F.col(f"n.{f.name}"))
    op = F.when(F.col("o").isNull(), F.lit("c")).when(F.col("n").isNull(), F.lit("d")).when(differs, F.lit("u"))
    events = j.select(
        F.col("_k").alias("id"), op.alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.col("o").alias("before"), F.col("n").alias("after"),
    ).where(F.col("op").isNotNull())
    flat = flatten_images(events, spec, meta=["id", "op", "ts_ms"])
    return flat.select("id", "op", "ts_ms", *[c for c in flat.columns if c not in ("id", "op", "ts_ms")])


def unfit_rows(snapshots: DataFrame, snapshot_id: int, spec: TableSpec = SALES) -> DataFrame:
    """Snapshot rows with a number outside the range of the replica's columns."""
    fits = reduce(Column.__and__, [fits_bigint(F.col(name)) for name in spec.range_checked])
    return snapshots.where((F.col("SNAPSHOT_ID") == snapshot_id) & ~fits)


def conform_snapshot(snapshots: DataFrame, snapshot_id: int, spec: TableSpec = SALES) -> DataFrame:
    """Snapshot rows in current-state form: lower-case names, bigint parts, UTC date, trimmed CHARs."""
    rows = snapshots.where(F.col("SNAPSHOT_ID") == snapshot_id)
    cols = []
    for f in spec.fields:
        c = F.col(f.name)
        cols.append((utc_day_of_ts(c) if f.kind == EPOCH_DATE else cast_field(c, f)).alias(f.column))
    return rows.select(*cols)

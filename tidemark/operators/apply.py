"""Applying change rows to a keyed current-state table.

The apply rule: for each key the table holds the image of the event with the
greatest position ``(ts_ms, log_offset, log_partition)``, unless that event is
a delete.  ``r`` acts as ``c``.  The stored state keeps every key's position
and a deleted flag, so a late or redelivered older event never overwrites a
newer row or revives a deleted key, and the result does not depend on batch
boundaries, arrival order or redelivery.

Merging is a union of the stored rows with the batch's newest rows followed by
a newest-per-key pick (see ``operators.latest``): no full outer join, and a hot
key is reduced map-side before the shuffle.

The module also keeps the two legacy rule sets that earlier jobs used, so a
migration can compare their output with ours: the streaming MERGE (only an
unmatched create inserts, no position check) and the batch delete-then-insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import audit_stamp
from tidemark.operators.envelope import (POSITION, change_rows, coalesce_flatten, conformed_columns, image_column, row_keys,
                                         row_order)
from tidemark.operators.latest import latest_per_key
from tidemark.spec import SALES, TableSpec

def state_rows(latest: DataFrame, spec: TableSpec = SALES, now=None) -> DataFrame:
    """Stored-state rows from newest change rows: payload, audit time, position, deleted flag."""
    deleted = F.col("op") == "d"
    cols = conformed_columns(spec)
    payload = [(c if f.name in spec.key_fields else F.when(~deleted, c)).alias(f.column) for c, f in zip(cols, spec.fields)]
    ties = [F.struct(*[image_column(n).alias(n) for n in spec.tie_fields]).alias("_ties")] if spec.tie_fields else []
    return latest.select(
        *payload,
        F.when(~deleted, audit_stamp(now)).alias("last_updated"),
        F.col("ts_ms").alias("_ts_ms"),
        *ties,
        F.col("log_offset").alias("_log_offset"),
        F.col("log_partition").alias("_log_partition"),
        deleted.alias("_deleted"),
    )


def newest_rows(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Each key's newest valid change row."""
    return latest_per_key(change_rows(events, spec), row_keys(spec), row_order(spec))


def build_state(events: DataFrame, spec: TableSpec = SALES, now=None) -> DataFrame:
    """Stored state (live and remembered-deleted keys) from landed events alone."""
    return state_rows(newest_rows(events, spec), spec, now)


def live(state: DataFrame, spec: TableSpec = SALES, with_audit: bool = True) -> DataFrame:
    """Live rows of a stored state with the public table columns."""
    cols = spec.state_columns + (["last_updated"] if with_audit else [])
    return state.where(~F.col("_deleted")).select(*cols)


def current_state(events: DataFrame, spec: TableSpec = SALES, now=None, with_audit: bool = True) -> DataFrame:
    """The current-state table as a DataFrame: one row per live key."""
    return live(build_state(events, spec, now), spec, with_audit)


def merge_state(stored: DataFrame, incoming: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Merge newer state rows into stored ones; on an equal position the stored row stays."""
    cols = [*spec.state_columns, "last_updated", *spec.meta_columns]
    both = stored.select(*cols, F.lit(0).alias("_src")).unionByName(incoming.select(*cols, F.lit(1).alias("_src")))
    w = Window.partitionBy(*spec.keys).orderBy(*[F.col(c).desc() for c in spec.position_columns], F.col("_src").asc())
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_src")


# --- legacy rule sets, kept for migration comparison -------------------------------------------

def legacy_latest(flat: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Each key's last coalesce-flattened row by position."""
    w = Window.partitionBy(spec.key).orderBy(*[F.col(c).desc() for c in POSITION])
    return flat.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def legacy_stream_merge_empty(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """What the legacy streaming MERGE leaves when the whole log is one batch on an empty table.

    Snapshot rows are dropped before ranking, and on an empty target only an
    unmatched create inserts, so an id survives only if its last row is ``c``.
    """
    flat = coalesce_flatten(events, spec, keep=POSITION)
    flat = flat.where(F.col("op").isin("c", "u", "d"))
    return legacy_latest(flat, spec).where(F.col("op") == "c").select(*spec.state_columns)


def delete_keys(target: DataFrame, kept: DataFrame, spec: TableSpec = SALES, ops=("d", "u")) -> DataFrame:
    """Target rows whose key's kept op is not in ``ops`` (a keyed difference, as a left anti join)."""
    removed = kept.where(F.col("op").isin(*ops)).select(spec.key)
    return target.join(removed, spec.key, "left_anti")


def insert_changes(target: DataFrame, kept: DataFrame, spec: TableSpec = SALES, ops=("c", "u")) -> DataFrame:
    """Target rows followed by one row per key whose kept op is in ``ops`` (a union all)."""
    return target.select(*spec.state_columns).unionByName(kept.where(F.col("op").isin(*ops)).select(*spec.state_columns))


def legacy_batch_apply(target: DataFrame, events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """The legacy delete-then-insert upsert of a batch onto a target, duplicates and all.

    Target rows whose id's last op is ``d`` or ``u`` are removed, then one row
    per id whose last op is ``c`` or ``u`` is appended; a target row meeting a
    kept ``c`` therefore appears twice.
    """
    kept = legacy_latest(coalesce_flatten(events, spec, keep=POSITION), spec)
    return insert_changes(delete_keys(target.select(*spec.state_columns), kept, spec), kept, spec)


def late_changes(stored: DataFrame, incoming: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Incoming state rows flagged ``_late`` when not newer than the key's stored position.

    A late or redelivered row changes nothing when applied; the flag lets a
    job report such rows instead of silently dropping them.
    """
    mine = F.struct(*spec.position_columns)
    pos = stored.select(*spec.keys, mine.alias("_stored_pos"))
    return incoming.join(pos, spec.keys, "left").withColumn(
        "_late", F.coalesce(mine <= F.col("_stored_pos"), F.lit(False))
    ).drop("_stored_pos")

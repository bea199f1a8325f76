"""Events for changes that the capture missed, found by comparing the log with the source table itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import cast_field, fits_bigint, key_bucket
from tidemark.operators.envelope import change_rows, conformed_columns
from tidemark.operators.latest import latest_wide_rows
from tidemark.sources.snapshots import snapshot_at_ms, snapshot_image
from tidemark.spec import SALES, TableSpec

# Repairs come from no broker partition.  A number of their own keeps later records from sharing their identity.
REPAIR_PARTITION = -1


def missed_changes(log: DataFrame, snapshots: DataFrame, snapshot_id: int = 2, spec: TableSpec = SALES) -> DataFrame:
    """The create, update and delete events that bring the log's current state to a snapshot of the source.

    Returns ``id, op, ts_ms, before, after``.  A key whose last event is newer than the snapshot needs none, as the snapshot
    can't know it; a source row whose numbers don't fit the table's columns gives none either.  A snapshot without rows says nothing
    about the source and gives no events.
    """
    at = snapshot_at_ms(snapshots, snapshot_id)
    newest = latest_wide_rows(change_rows(log.withColumn("_after", F.col("after")), spec, extra=["_after"]))
    payload = [c.alias(f.column) for c, f in zip(conformed_columns(spec), spec.fields) if f.name != spec.key_field]
    lake = newest.select("id", (F.col("op") != "d").alias("live"), F.col("ts_ms").alias("last"), F.col("_after").alias("before"),
                         F.struct(*payload).alias("lake"))
    image = snapshot_image("", spec)
    fits = reduce(Column.__and__, [fits_bigint(F.col(n)) for n in spec.range_checked])
    source = snapshots.where(F.col("SNAPSHOT_ID") == snapshot_id).select(
        F.col(spec.key_field).alias("id"), image.alias("after"), fits.alias("fits"))
    source = source.withColumn("source", F.struct(*[cast_field(F.col(f"after.{f.name}"), f).alias(f.column) for f in spec.payload_fields]))
    live, there = F.coalesce("live", F.lit(False)), F.col("source").isNotNull()
    op = F.when(there & ~live, "c").when(live & ~there, "d").when(live & ~F.col("lake").eqNullSafe(F.col("source")), "u")
    known = F.lit(at is not None) & F.coalesce(F.col("last") <= F.lit(at), F.lit(True))
    events = lake.join(source, "id", "full_outer").withColumn("op", op)
    return events.where(F.col("op").isNotNull() & known & F.coalesce("fits", F.lit(True))).select(
        "id", "op", F.lit(at).cast("bigint").alias("ts_ms"), F.when(F.col("op") != "c", F.col("before")).alias("before"), "after")


def as_log_records(events: DataFrame, first_offset: int, now: Column | None = None, spec: TableSpec = SALES, parts: int = 256) -> DataFrame:
    """Events in the layout of the change log, numbered without gaps from ``first_offset``.

    The numbers follow from the keys alone, so a task that runs again gives the same ones: each of ``parts`` groups of keys is
    numbered by itself, after the groups before it.
    """
    grouped = events.withColumn("_part", key_bucket(F.col("id"), parts))
    sizes = grouped.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy("id"))
    numbered = grouped.withColumn("_rank", rank).join(starts, "_part")
    return numbered.select(
        "before", "after", "op", "ts_ms", F.lit(spec.topic).alias("topic"), F.lit(REPAIR_PARTITION).alias("log_partition"),
        (F.lit(first_offset) + F.col("_start") + F.col("_rank") - 1).cast("bigint").alias("log_offset"),
        (F.current_timestamp() if now is None else now).alias("log_time"))

"""Jobs on the capture side: topic records, source snapshots and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import apply as ap
from tidemark.operators import reconcile as rc
from tidemark.session import fresh_dir
from tidemark.sources import snapshots as sn
from tidemark.sources import topic as tp
from tidemark.sources.tables import changelog, flatten_images, load


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_decode(load(spark, tables_dir, "topic_records"))


def tombstone_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.drop_tombstones(load(spark, tables_dir, "topic_records"))


def topic_route_tables(spark: SparkSession, tables_dir: str, include: list[str] | None = None,
                       prefix: str = "cdc1", schema: str = "SALESAPP") -> DataFrame:
    return tp.route_tables(load(spark, tables_dir, "topic_records"), include or ["CUSTOMERS"], prefix, schema)


def topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sales topic as change-log files, then read the landed log back."""
    landing = tp.TopicLanding(spark, fresh_dir(spark, "landing"))
    landing.land(load(spark, tables_dir, "topic_records"))
    return flatten_images(landing.read())


def topic_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_schema_drift(load(spark, tables_dir, "topic_records"))


def heartbeat_gap_report(spark: SparkSession, tables_dir: str, max_gap_ms: int = 600_000) -> DataFrame:
    return tp.heartbeat_gaps(load(spark, tables_dir, "topic_records"), max_gap_ms)


def source_snapshot_load(spark: SparkSession, tables_dir: str, snapshot_id: int = 1) -> DataFrame:
    return sn.snapshot_load(load(spark, tables_dir, "source_snapshots"), snapshot_id)


def snapshot_change_capture(spark: SparkSession, tables_dir: str, old_id: int = 1, new_id: int = 2) -> DataFrame:
    return sn.capture_changes(load(spark, tables_dir, "source_snapshots"), old_id, new_id)


def source_replica_reconcile(spark: SparkSession, tables_dir: str, snapshot_id: int = 2) -> DataFrame:
    source = sn.conform_snapshot(load(spark, tables_dir, "source_snapshots"), snapshot_id)
    return rc.source_replica_reconcile(source, load(spark, tables_dir, "replica_rows"))


def replica_repair(spark: SparkSession, tables_dir: str, snapshot_id: int = 2) -> DataFrame:
    """Correct the rows of the replica that differ from the source, and return the corrections.

    Writes the repaired replica, the corrections and the source rows that don't fit the replica's columns, whose ids are
    left as they are, to a new folder each.
    """
    root = fresh_dir(spark, "repair")
    replica, snapshots = load(spark, tables_dir, "replica_rows"), load(spark, tables_dir, "source_snapshots")
    unfit = sn.unfit_rows(snapshots, snapshot_id)
    unfit.write.parquet(f"{root}/quarantine")
    changes = rc.corrections(sn.conform_snapshot(snapshots, snapshot_id), replica, unfit.select(F.col("ID").alias("id")))
    changes.write.parquet(f"{root}/corrections")
    written = spark.read.parquet(f"{root}/corrections")
    rc.corrected(replica, written).write.parquet(f"{root}/replica")
    return written


def log_source_reconcile(spark: SparkSession, tables_dir: str, snapshot_id: int = 2) -> DataFrame:
    source = sn.conform_snapshot(load(spark, tables_dir, "source_snapshots"), snapshot_id)
    state = ap.current_state(changelog(spark, tables_dir), with_audit=False)
    return rc.log_source_reconcile(state, source)


def source_replica_reconcile_summary(spark: SparkSession, tables_dir: str, snapshot_id: int = 2) -> DataFrame:
    """Number of keys per reconciliation status between the source and the replica."""
    return rc.reconcile_summary(source_replica_reconcile(spark, tables_dir, snapshot_id))

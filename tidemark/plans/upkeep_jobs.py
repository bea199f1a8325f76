"""Upkeep of the landed log and the names in it: layout by day, erasure, repair of capture gaps, standard spellings.

Each job writes its new log or table under a fresh folder and leaves its input as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.apply import current_state
from tidemark.operators.erasure import erase_deleted
from tidemark.operators.gap_repair import as_log_records, missed_changes
from tidemark.operators.spellings import spellings, with_standard_spellings
from tidemark.plans.state_jobs import rebuild_table
from tidemark.session import fresh_dir
from tidemark.sources.snapshots import unfit_rows
from tidemark.sources.state_table import StateTable
from tidemark.sources.tables import changelog, flatten_images, load, stream_path
from tidemark.streaming.day_log import DayLog


def change_log_relayout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log stored by day of source time in few large files, each record once."""
    root = fresh_dir(spark, "day-log")
    log = DayLog(spark, root).follow(stream_path(tables_dir, "change_log"), f"{root}/_checkpoint")
    return flatten_images(log.read(), meta=["event_day", "op", "ts_ms", "topic", "log_partition", "log_offset", "log_time"])


def deleted_rows_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without the customer codes of sales lines that no longer exist at the source."""
    path = fresh_dir(spark, "erased")
    log = changelog(spark, tables_dir)
    erase_deleted(log, current_state(log, with_audit=False)).write.parquet(path)
    return flatten_images(spark.read.parquet(path))


def capture_gap_repair(spark: SparkSession, tables_dir: str, snapshot_id: int = 2) -> DataFrame:
    """Events for the changes that the capture missed, written as log files that every job over the log can read.

    Source rows that don't fit the table's columns are written to a quarantine folder instead.
    """
    root = fresh_dir(spark, "gap-repair")
    log, snapshots = changelog(spark, tables_dir), load(spark, tables_dir, "source_snapshots")
    unfit_rows(snapshots, snapshot_id).write.parquet(f"{root}/quarantine")
    last = log.agg(F.max("log_offset")).first()[0]
    missed = missed_changes(log, snapshots, snapshot_id).persist()  # read twice: counted, then numbered
    try:
        as_log_records(missed, 0 if last is None else last + 1).write.parquet(f"{root}/log")
    finally:
        missed.unpersist()
    written = spark.read.parquet(f"{root}/log").withColumn("id", F.coalesce("after.ID", "before.ID"))
    return flatten_images(written, meta=["id", "op", "ts_ms"])


def dimension_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of providers, places, categories and brands with its standard one.

    The current state with standard spellings is written as a table of its own.
    """
    root = fresh_dir(spark, "spellings")
    table = rebuild_table(spark, changelog(spark, tables_dir), f"{root}/state")
    spellings(table.read(with_audit=False)).write.parquet(f"{root}/spellings")
    found = spark.read.parquet(f"{root}/spellings")
    StateTable(spark, f"{root}/standard").commit(with_standard_spellings(table.stored(), found), run_id="standard-spellings", full=True)
    return found

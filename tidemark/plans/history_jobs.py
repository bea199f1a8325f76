"""Jobs for past states, key histories, scheduled-run versions and run reports.

Where a moment is a parameter, the default is derived from the data so the
job always reads the whole log: "now" is the greatest arrival time in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conform import ts_to_epoch_ms
from tidemark.operators import history as hi
from tidemark.operators import runs as rn
from tidemark.operators import versions as vs
from tidemark.operators.restatement import restated_sales
from tidemark.sources.tables import changelog, load

DEFAULT_LOOKBACK_S = 3600
WEEK_MS = 7 * 86_400_000


def log_now_ms(events: DataFrame) -> int:
    """Greatest arrival time in the log, epoch ms (the log's "now")."""
    return events.agg(F.max(ts_to_epoch_ms(F.col("log_time")))).first()[0] or 0


def lookback_cutoff_ms(now_ms: int, lookback_s: int) -> int:
    """(now in whole epoch seconds minus the lookback) times 1000."""
    return (now_ms // 1000 - lookback_s) * 1000


def state_as_of_event_time(spark: SparkSession, tables_dir: str, cutoff_ms: int | None = None,
                           lookback_s: int = DEFAULT_LOOKBACK_S) -> DataFrame:
    events = changelog(spark, tables_dir)
    if cutoff_ms is None:
        cutoff_ms = lookback_cutoff_ms(log_now_ms(events), lookback_s)
    return hi.state_as_of(events, cutoff_ms)


def scd2_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.key_versions(changelog(spark, tables_dir))


def net_changes_between(spark: SparkSession, tables_dir: str, t1_ms: int | None = None,
                        t2_ms: int | None = None) -> DataFrame:
    """Net changes between two cutoffs; by default the last week of source time up to the end."""
    events = changelog(spark, tables_dir)
    if t2_ms is None:
        t2_ms = (events.agg(F.max("ts_ms")).first()[0] or 0) + 1
    if t1_ms is None:
        t1_ms = t2_ms - WEEK_MS
    return hi.net_changes_between(events, t1_ms, t2_ms)


def province_units_daily_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.province_units_daily_asof(changelog(spark, tables_dir))


def _run(runs: DataFrame, run_id: int):
    rows = runs.where(F.col("run_id") == run_id).select(
        "run_id", "status", F.unix_micros("started_at").alias("started_us")
    ).collect()
    return rows[0] if rows else None


def last_successful_run_id(runs: DataFrame) -> int | None:
    row = runs.where(F.col("status") == "success").orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
    return None if row is None else row.run_id


def version_of_run(events: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """The table a successful run committed: every record that had arrived by its start."""
    run = _run(runs, run_id)
    if run is None or run.status != "success":
        empty = hi.state_at_arrival(events.where(F.lit(False)), F.timestamp_micros(F.lit(0)))
        return empty.withColumn("run_id", F.lit(run_id).cast("bigint"))
    seen_by = F.timestamp_micros(F.lit(run.started_us))
    return hi.state_at_arrival(events, seen_by).withColumn("run_id", F.lit(run_id).cast("bigint"))


def table_at_run_version(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The table as a named run committed it (default: the latest successful run)."""
    runs = load(spark, tables_dir, "apply_runs")
    if run_id is None:
        run_id = last_successful_run_id(runs)
    return version_of_run(changelog(spark, tables_dir), runs, run_id if run_id is not None else -1)


def visible_run_id(runs: DataFrame, at) -> int | None:
    """The successful run whose commit readers saw at ``at``: greatest finished_at at or before it."""
    row = (
        runs.where((F.col("status") == "success") & (F.col("finished_at") <= at))
        .orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
        .first()
    )
    return None if row is None else row.run_id


def table_as_of_commit_time(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The table as readers saw it at wall-clock ``at`` (default: the last finish time)."""
    runs = load(spark, tables_dir, "apply_runs")
    if at is None:
        us = runs.agg(F.max(F.unix_micros("finished_at"))).first()[0]
        at = None if us is None else F.timestamp_micros(F.lit(us))
    elif not isinstance(at, F.Column):
        at = F.lit(at)
    run_id = visible_run_id(runs, at) if at is not None else None
    return version_of_run(changelog(spark, tables_dir), runs, run_id if run_id is not None else -1)


def week_earlier_run_id(runs: DataFrame, run_id: int) -> int | None:
    """The latest successful run that started at least seven days before the given one."""
    at = runs.where(F.col("run_id") == F.lit(run_id)).select(F.max("started_at").alias("until"))
    row = (
        runs.join(F.broadcast(at)).where((F.col("status") == "success")
                                         & (F.col("started_at") <= F.col("until") - F.expr("INTERVAL 7 DAYS")))
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
    )
    return None if row is None else row.run_id


def two_versions(spark: SparkSession, tables_dir: str, from_run: int | None, to_run: int | None) -> tuple[DataFrame, DataFrame]:
    """The tables that two runs committed; by default the latest successful run and the one a week before it.

    A run that committed nothing, or that does not exist, counts as an empty table.
    """
    runs, log = load(spark, tables_dir, "apply_runs"), changelog(spark, tables_dir)
    to_run = last_successful_run_id(runs) if to_run is None else to_run
    if from_run is None and to_run is not None:
        from_run = week_earlier_run_id(runs, to_run)
    old, new = (version_of_run(log, runs, -1 if run is None else run) for run in (from_run, to_run))
    return old, new


def state_version_diff(spark: SparkSession, tables_dir: str, from_run: int | None = None,
                       to_run: int | None = None) -> DataFrame:
    """Keys that differ between the tables two runs committed: inserted, deleted or updated, with the changed columns."""
    return hi.version_diff(*two_versions(spark, tables_dir, from_run, to_run))


def sales_restatement(spark: SparkSession, tables_dir: str, from_run: int | None = None,
                      to_run: int | None = None) -> DataFrame:
    """Units per place and sale month in the tables two runs committed, with the difference split by cause."""
    return restated_sales(*two_versions(spark, tables_dir, from_run, to_run))


def province_sales_at_commit_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live lines and units per province in every version that a scheduled run committed."""
    return vs.province_sales_by_version(changelog(spark, tables_dir), load(spark, tables_dir, "apply_runs"))


def bucket_write_amplification(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Keys each scheduled run changed against keys stored in the buckets it touched."""
    return vs.bucket_write_amplification(changelog(spark, tables_dir), load(spark, tables_dir, "apply_runs"), n)


def run_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.run_audit_log(changelog(spark, tables_dir), load(spark, tables_dir, "apply_runs"))


def apply_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.apply_run_health(load(spark, tables_dir, "apply_runs"))


def legacy_batch_replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.legacy_batch_replay(changelog(spark, tables_dir), load(spark, tables_dir, "apply_runs"))


def legacy_stream_replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rn.legacy_stream_replay(changelog(spark, tables_dir), load(spark, tables_dir, "apply_runs"))

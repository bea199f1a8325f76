"""Jobs that report on the landed log, consumer offsets and stored watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import offsets as of
from tidemark.operators import profile as pr
from tidemark.operators import watermark as wm
from tidemark.sources.tables import changelog, flatten_images, load


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.batch_counts(changelog(spark, tables_dir))


def hot_keys_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return pr.hot_keys_top(changelog(spark, tables_dir), k)


def changed_columns_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.changed_columns_profile(changelog(spark, tables_dir))


def events_per_key_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.events_per_key_histogram(changelog(spark, tables_dir))


def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_distinct_keys_per_day(changelog(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_delay_quantiles(changelog(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, threshold_ms: int = 600_000) -> DataFrame:
    return pr.late_arrival_report(changelog(spark, tables_dir), threshold_ms)


def late_change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.late_change_flags(changelog(spark, tables_dir))


def tied_timestamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.tied_timestamp_report(changelog(spark, tables_dir))


def partition_key_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.partition_key_locality(changelog(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.offset_gap_report(changelog(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_delivery_report(changelog(spark, tables_dir))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.consumer_lag(changelog(spark, tables_dir), load(spark, tables_dir, "group_offsets"))


def commit_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from the arrival of each micro-batch's newest record to its commit."""
    return of.commit_latency(load(spark, tables_dir, "stream_commits"), changelog(spark, tables_dir))


def group_offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.group_offset_rewinds(load(spark, tables_dir, "group_offsets"))


def high_watermark(spark: SparkSession, tables_dir: str, default: int = 0) -> DataFrame:
    return wm.high_watermark(changelog(spark, tables_dir), default)


def watermark_read(spark: SparkSession, tables_dir: str, table_name: str = "customers") -> DataFrame:
    return wm.watermark_read(load(spark, tables_dir, "watermarks"), table_name)


def watermark_upsert(spark: SparkSession, tables_dir: str, table_name: str = "customers") -> DataFrame:
    return wm.watermark_upsert(load(spark, tables_dir, "watermarks"), changelog(spark, tables_dir), table_name)


def changes_since_watermark(spark: SparkSession, tables_dir: str, table_name: str = "customers") -> DataFrame:
    last_ts = wm.watermark_value(load(spark, tables_dir, "watermarks"), table_name)
    return flatten_images(wm.changes_since(changelog(spark, tables_dir), last_ts))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invalid records per quarantine reason, to watch capture quality."""
    return pr.quarantine_counts(changelog(spark, tables_dir))


def key_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: first and last change, number of changes and deletes, and whether it is live."""
    return pr.key_lifecycle(changelog(spark, tables_dir))

"""Streaming jobs over the landed change log, each run to completion with ``availableNow``.

The library functions start long-running queries (30-second trigger by
default); these jobs run the same queries as catch-up passes so their result
can be read back: the sink's files, the state table, or the maintained figures.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.state_jobs import rebuild_table
from tidemark.session import fresh_dir
from tidemark.sources.tables import changelog, stream_path
from tidemark.sources.tables import flatten_images
from tidemark.streaming.merge import changelog_stream, replay, run_until_consumed
from tidemark.streaming.monitors import ChangeFeed, ProvinceFigures, dedup_records, op_counts_hourly


def _file_sink(df: DataFrame, out: str, checkpoint: str) -> None:
    q = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def changelog_stream_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log read as a file stream (declared schema, at most 500 files a trigger), landed and read back."""
    root = fresh_dir(spark, "stream-read")
    _file_sink(flatten_images(changelog_stream(spark, stream_path(tables_dir, "change_log"))), f"{root}/out",
               f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-dedup")
    _file_sink(dedup_records(changelog_stream(spark, stream_path(tables_dir, "change_log"))), f"{root}/out",
               f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_op_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly op counts kept in checkpointed streaming state; the complete result is read back."""
    root = fresh_dir(spark, "stream-ops")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{root}/out/batch={batch_id:08d}/attempt=a{uuid.uuid4().hex[:8]}")

    q = (
        op_counts_hourly(changelog_stream(spark, stream_path(tables_dir, "change_log")))
        .writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    out = spark.read.parquet(f"{root}/out")
    last = out.agg(F.max("batch")).first()[0]
    out = out.where(F.col("batch") == last)
    first = out.agg(F.min("attempt")).first()[0]
    return out.where(F.col("attempt") == first).select("window_start", "op", "n")


def cdc_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-merge")
    table = run_until_consumed(spark, stream_path(tables_dir, "change_log"), f"{root}/table", f"{root}/_checkpoint")
    return table.read()


def delta_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming merge that commits only changed keys and compacts them afterwards."""
    root = fresh_dir(spark, "delta-merge")
    table = run_until_consumed(spark, stream_path(tables_dir, "change_log"), f"{root}/table", f"{root}/_checkpoint",
                               delta_commits=True)
    table.compact()
    return table.refresh().read()


def stream_province_units_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-figures")
    figures = ProvinceFigures(spark, f"{root}/figures")
    run_until_consumed(spark, stream_path(tables_dir, "change_log"), f"{root}/table", f"{root}/_checkpoint",
                       on_commit=lambda table, v: ProvinceFigures(table.spark, figures.root).update(table, v))
    return figures.read()


def stream_state_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-feed")
    feed = ChangeFeed(spark, f"{root}/feed")
    run_until_consumed(spark, stream_path(tables_dir, "change_log"), f"{root}/table", f"{root}/_checkpoint",
                       on_commit=lambda table, v: ChangeFeed(table.spark, feed.root).update(table, v))
    return feed.read()


def changelog_replay_from_offset(spark: SparkSession, tables_dir: str,
                                 start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Rebuild the table, then replay the log onto it from per-partition offsets with a fresh checkpoint."""
    root = fresh_dir(spark, "replay")
    rebuild_table(spark, changelog(spark, tables_dir), f"{root}/table")
    table = replay(spark, stream_path(tables_dir, "change_log"), f"{root}/table", fresh_dir(spark, "replay-checkpoint"),
                   start_offsets)
    return table.read()

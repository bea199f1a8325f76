"""Figures of every committed version, without rebuilding any.

Each successful run commits one version: the table built from all records that had arrived by its start.  Between two
versions only those keys differ for which the run brought a newer event than any before.  These changes are found in one pass
over the log and summed up from run to run, so the cost does not grow with the number of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import key_bucket
from tidemark.operators.envelope import change_rows
from tidemark.operators.history import figures_by_step, live_values
from tidemark.operators.latest import latest_per_key
from tidemark.operators.runs import assign_to_runs, successful_runs
from tidemark.spec import SALES, TableSpec


def key_changes(events: DataFrame, numbered_runs: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per run (``seq``) and key it changed: the change row it left, and ``is_new`` for keys stored for the first time.

    Each map task sends at most one row per key and run, so a hot key costs no more than its runs.
    """
    newest = latest_per_key(assign_to_runs(change_rows(events, spec), numbered_runs), ["id", "seq"])
    position = F.struct("ts_ms", "log_offset", "log_partition")
    earlier = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    best = newest.withColumn("_best", F.max(position).over(earlier))
    return best.where(F.col("_best").isNull() | (position > F.col("_best"))).withColumn("is_new", F.col("_best").isNull()).drop("_best")


def province_sales_by_version(events: DataFrame, runs: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Live lines and units per province in each successful run's version."""
    numbered = successful_runs(runs)
    last = numbered.agg(F.max("seq")).first()[0] or 0
    figures = figures_by_step(live_values(key_changes(events, numbered, spec), "seq", last, spec), last)
    return figures.join(numbered.select(F.col("seq").alias("step"), "run_id", F.col("finished_at").alias("committed_at")), "step").select(
        "run_id", "committed_at", "province", "lines", "units")


def bucket_write_amplification(events: DataFrame, runs: DataFrame, n: int = 16, spec: TableSpec = SALES) -> DataFrame:
    """Per successful run: keys changed, keys stored, buckets touched, and stored keys that rewriting those buckets writes."""
    numbered = successful_runs(runs)
    changes = key_changes(events, numbered, spec).select("seq", key_bucket(F.col("id"), n).alias("bucket"), "is_new")
    per_bucket = changes.groupBy("seq", "bucket").agg(F.count(F.lit(1)).alias("changed"), F.count_if("is_new").alias("added"))
    so_far = Window.partitionBy("bucket").orderBy("seq")
    per_run = per_bucket.withColumn("stored", F.sum("added").over(so_far)).groupBy("seq").agg(
        F.sum("changed").alias("changed"), F.sum("added").alias("added"), F.count(F.lit(1)).alias("touched"), F.sum("stored").alias("rewritten"))
    rows = numbered.select("run_id", "seq").join(per_run, "seq", "left").fillna(0)
    changed, rewritten = F.col("changed"), F.col("rewritten")
    return rows.select(
        "run_id", changed.alias("rows_changed"), F.sum("added").over(Window.orderBy("seq")).alias("rows_stored"),
        F.col("touched").cast("int").alias("buckets_touched"), rewritten.alias("rows_rewritten"),
        F.when(changed > 0, rewritten / changed).alias("amplification"))

"""Consumer-group progress against the landed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import ts_to_epoch_ms

GROUP_KEY = ["group_id", "topic", "kpartition"]


def current_commits(offsets: DataFrame) -> DataFrame:
    """Each group's newest commit per partition (greatest committed_at, then offset)."""
    w = Window.partitionBy(*GROUP_KEY).orderBy(F.col("committed_at").desc(), F.col("committed_offset").desc())
    return offsets.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *GROUP_KEY, "committed_offset", "committed_at"
    )


def consumer_lag(events: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, end offset of the landed log, lag and backlog.

    The backlog counts distinct landed offsets at or above the commit.  All groups' commits cut a partition into a few
    stretches.  Each log row is counted once, in its own stretch, and a group's backlog is the sum of the stretches
    after its commit, so further groups add no work on the log.
    """
    cur = current_commits(offsets)
    place = ["topic", "kpartition"]
    part = events.select("topic", F.col("log_partition").alias("kpartition"), "log_offset")
    cuts = cur.groupBy(*place).agg(F.collect_set("committed_offset").alias("cuts"))
    reached = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("log_offset")))
    stretches = part.join(cuts, place, "left").groupBy(*place, reached.alias("from")).agg(
        F.count_distinct("log_offset").alias("n"), (F.max("log_offset") + 1).alias("end"))
    ends = stretches.groupBy(*place).agg(F.max("end").alias("end_offset"))
    backlog = (cur.join(stretches, place).where(F.col("from") >= F.col("committed_offset"))
               .groupBy(*GROUP_KEY).agg(F.sum("n").alias("backlog")))
    return (
        cur.join(ends, place, "left")
        .join(backlog, GROUP_KEY, "left")
        .select(
            *GROUP_KEY, "committed_offset", "committed_at", "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
            F.coalesce(F.col("backlog"), F.lit(0)).cast("bigint").alias("backlog"),
        )
    )


def commit_latency(commits: DataFrame, events: DataFrame) -> DataFrame:
    """Per committed micro-batch: the records it took and the delay from the newest one's arrival to the commit.

    A batch takes the log offsets from ``start_offset`` up to ``end_offset``; ranges of several batches may overlap after
    a restart.  The log is summed up in blocks of offsets about as long as a usual range.  A range takes whole blocks from
    these sums and looks at single records only in the two blocks at its ends, so a very large batch, or many
    overlapping ones, do not multiply the log's rows.
    """
    place = ["topic", "log_partition"]
    ranges = merged_ranges(commits.where("end_offset > start_offset"))
    width = ranges.agg(F.percentile_approx(F.col("end_offset") - F.col("start_offset"), 0.5)).first()[0] or 1
    block = F.floor(F.col("log_offset") / width)
    records = events.groupBy(*place, "log_offset").agg(F.max("log_time").alias("log_time")).withColumn("block", block)
    sums = records.groupBy(*place, "block").agg(F.count(F.lit(1)).alias("n"), F.max("log_time").alias("newest"))
    touched = ranges.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start_offset") / width), F.floor((F.col("end_offset") - 1) / width))))
    whole = (F.col("block") * width >= F.col("start_offset")) & ((F.col("block") + 1) * width <= F.col("end_offset"))
    inside = (F.col("log_offset") >= F.col("start_offset")) & (F.col("log_offset") < F.col("end_offset"))
    taken = touched.where(whole).join(sums, [*place, "block"]).select("batch_id", "n", "newest").unionByName(
        touched.where(~whole).join(records, [*place, "block"]).where(inside).select(
            "batch_id", F.lit(1).alias("n"), F.col("log_time").alias("newest")))
    per_batch = taken.groupBy("batch_id").agg(F.sum("n").alias("n_records"), F.max("newest").alias("newest_log_time"))
    committed = commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at")).where("committed_at is not null")
    delay = ts_to_epoch_ms(F.col("committed_at")) - ts_to_epoch_ms(F.col("newest_log_time"))
    return committed.join(per_batch, "batch_id", "left").select(
        "batch_id", "committed_at", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), "newest_log_time",
        delay.alias("delay_ms"))


def merged_ranges(commits: DataFrame) -> DataFrame:
    """Each batch's offset ranges per partition, with overlapping ones joined."""
    key = ["batch_id", "topic", "log_partition"]
    in_order = Window.partitionBy(*key).orderBy("start_offset", "end_offset")
    reach = F.max("end_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_offset") > reach, F.lit(True)).cast("int")
    pieces = commits.select(*key, "start_offset", "end_offset", opens.alias("opens"))
    return (pieces.withColumn("piece", F.sum("opens").over(in_order)).groupBy(*key, "piece")
            .agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")).drop("piece"))


def group_offset_rewinds(offsets: DataFrame) -> DataFrame:
    """Commits that moved a group's offset backwards (a reset followed by a replay)."""
    w = Window.partitionBy(*GROUP_KEY).orderBy("committed_at", "committed_offset")
    return (
        offsets.select(*GROUP_KEY, "committed_at", "committed_offset",
                       F.lag("committed_offset").over(w).alias("previous_offset"))
        .where(F.col("committed_offset") < F.col("previous_offset"))
    )

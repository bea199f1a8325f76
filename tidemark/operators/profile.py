"""Reports over the landed change log: volumes, skew, duplicates, lateness, gaps.

A *record* is one log position ``(topic, log_partition, log_offset)``; exact
copies of a row (a file written twice) count once.  Every report is an
aggregation with partial aggregation before the shuffle, so hot keys and hot
partitions are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import utc_hour_of_ts
from tidemark.operators.envelope import RECORD_ID, change_rows, event_field, valid_events, with_reason
from tidemark.operators.latest import latest_per_key
from tidemark.spec import SALES, TableSpec


def distinct_records(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(RECORD_ID)


def record_count() -> F.Column:
    return F.count_distinct(*[F.col(c) for c in RECORD_ID])


def content_digest() -> F.Column:
    """SHA-256 of a record's op and both images: equal for equal events, and 32 bytes instead of two rows."""
    return F.unhex(F.sha2(F.to_json(F.struct("op", "before", "after")), 256))


def batch_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct records per op value as stored."""
    return events.groupBy("op").agg(F.count(F.lit(1)).alias("n_rows"), record_count().alias("n_records"))


def keyed_records(events: DataFrame, spec: TableSpec = SALES, both_keys: bool = False) -> DataFrame:
    """Valid records with their key; a key change counts for the new key, or for both."""
    return change_rows(events, spec, expand_key_changes=both_keys)


def events_per_key(events: DataFrame, spec: TableSpec = SALES, both_keys: bool = False) -> DataFrame:
    return keyed_records(events, spec, both_keys).groupBy("id").agg(record_count().alias("n_events"))


def hot_keys_top(events: DataFrame, k: int = 20, spec: TableSpec = SALES) -> DataFrame:
    """The ``k`` keys with most distinct valid records, with their share of all of them.

    The total is one scalar; the ranking is a distributed top-k, and the rank
    window only ever sees the ``k`` rows left after the limit.
    """
    per_key = events_per_key(events, spec)
    total = per_key.agg(F.sum("n_events")).first()[0] or 0
    top = per_key.orderBy(F.col("n_events").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("n_events").desc(), F.col("id").asc())
    share = (F.col("n_events") / F.lit(total)) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "n_events", share.alias("share"))


def events_per_key_histogram(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    return events_per_key(events, spec, both_keys=True).groupBy("n_events").agg(F.count(F.lit(1)).alias("n_keys"))


def changed_columns_profile(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per image field: updates whose before and after values differ (nulls equal).

    Each record is reduced to one changed flag per field before copies are
    removed, so the shuffle carries booleans, not row images.
    """
    names = spec.field_names
    flags = [(~F.col(f"before.{n}").eqNullSafe(F.col(f"after.{n}"))).alias(f"c_{i}") for i, n in enumerate(names)]
    ups = distinct_records(
        events.where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
        .select(*RECORD_ID, *flags)
    )
    wide = ups.agg(
        F.count(F.lit(1)).alias("n_updates"),
        *[F.count_if(F.col(f"c_{i}")).alias(f"c_{i}") for i in range(len(names))],
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"c_{i}").alias("n_changed")) for i, n in enumerate(names)])
    return wide.select(F.inline(pairs), "n_updates")


def approx_distinct_keys_per_day(events: DataFrame, rsd: float = 0.01, spec: TableSpec = SALES) -> DataFrame:
    rows = keyed_records(events, spec)
    day = F.date_from_unix_date(((F.col("ts_ms") - F.pmod("ts_ms", F.lit(86_400_000))) / 86_400_000).cast("int"))
    return rows.groupBy(day.alias("day")).agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_keys"))


def approx_delay_quantiles(events: DataFrame, accuracy: int = 10_000, spec: TableSpec = SALES) -> DataFrame:
    """Approximate p50/p95/p99 of log_time minus ts_ms per partition, snapshot reads excluded."""
    recs = distinct_records(valid_events(events, spec).where(F.col("op") != "r").select(*RECORD_ID, "ts_ms", "log_time"))
    delay = (F.unix_millis("log_time") - F.col("ts_ms")).alias("delay_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return recs.groupBy("log_partition").agg(q.alias("q")).select(
        "log_partition",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"),
    )


def late_arrival_report(events: DataFrame, threshold_ms: int = 600_000) -> DataFrame:
    """Per arrival hour: records, late non-snapshot records, greatest non-snapshot delay."""
    recs = distinct_records(events.select(*RECORD_ID, "op", "ts_ms", "log_time"))
    delay = F.unix_millis("log_time") - F.col("ts_ms")
    not_snapshot = F.col("op").isNull() | (F.col("op") != "r")
    return recs.groupBy(utc_hour_of_ts(F.col("log_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(not_snapshot & (delay > threshold_ms)).alias("n_late"),
        F.max(F.when(not_snapshot, delay)).alias("max_delay_ms"),
    )


def tied_timestamp_report(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Keys with several different events at one source millisecond; only digests of images are shuffled."""
    recs = distinct_records(valid_events(events, spec).select(
        *RECORD_ID, "ts_ms", event_field(spec.key_field).alias("id"), content_digest().alias("_content")))
    return (
        recs.groupBy("id", "ts_ms")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("_content").alias("_n_contents"),
            F.max("log_offset").alias("winner_offset"),
        )
        .where(F.col("_n_contents") >= 2)
        .drop("_n_contents")
    )


def partition_key_locality(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Keys whose records lie in more than one partition."""
    return (
        keyed_records(events, spec, both_keys=True)
        .groupBy("id")
        .agg(F.count_distinct("log_partition").alias("n_partitions"), record_count().alias("n_records"))
        .where(F.col("n_partitions") > 1)
    )


def late_change_flags(events: DataFrame, spec: TableSpec = SALES, chunk_ms: int = 3_600_000) -> DataFrame:
    """Flag records that arrived after a newer change of the same key.

    Late means some record of the key has a strictly earlier ``log_time`` and
    a greater ``ts_ms``; the maximum ``ts_ms`` over strictly earlier arrivals
    gives both the flag and the lateness.  A key's records are split into
    arrival-time chunks of ``chunk_ms``: the running maximum is taken inside
    each (key, chunk) window, and the maximum of all earlier chunks comes from
    a per-(key, chunk) summary, so a hot key is spread over many tasks.
    """
    us = F.unix_micros("log_time")
    recs = distinct_records(
        keyed_records(events, spec).select("id", "topic", "log_partition", "log_offset", "ts_ms", "log_time")
    ).select(
        "id", "log_partition", "log_offset", "ts_ms", "log_time", us.alias("_us"),
        F.floor(us / F.lit(chunk_ms * 1000)).alias("_chunk"),
    )
    inside = Window.partitionBy("id", "_chunk").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = recs.groupBy("id", "_chunk").agg(F.max("ts_ms").alias("_m")).select(
        "id", "_chunk", F.max("_m").over(earlier).alias("_before")
    )
    flagged = recs.withColumn("_within", F.max("ts_ms").over(inside)).join(summary, ["id", "_chunk"])
    prior = F.greatest(F.col("_within"), F.col("_before"))
    late = prior > F.col("ts_ms")
    return flagged.select(
        "id", "log_partition", "log_offset", "ts_ms", "log_time",
        F.coalesce(late, F.lit(False)).alias("is_late"),
        F.when(late, prior - F.col("ts_ms")).alias("lateness_ms"),
    )


def offset_gap_report(events: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, offsets never landed, rows."""
    return (
        events.groupBy("topic", "log_partition")
        .agg(
            F.min("log_offset").alias("min_offset"),
            F.max("log_offset").alias("max_offset"),
            F.count_distinct("log_offset").alias("n_offsets"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            "topic", "log_partition", "min_offset", "max_offset", "n_offsets",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
            "n_rows",
        )
    )


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Per topic partition: copies of landed rows, and events re-sent at a later offset.

    Events are compared by a digest of their content, so no row images are shuffled.
    """
    base = events.groupBy("topic", "log_partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("log_offset").alias("_n_offsets")
    )
    resent = (
        events.groupBy("topic", "log_partition", "ts_ms", content_digest().alias("_content"))
        .agg(F.count_distinct("log_offset").alias("_n"))
        .groupBy("topic", "log_partition")
        .agg(F.sum(F.col("_n") - 1).alias("resent"))
    )
    return base.join(resent, ["topic", "log_partition"], "left").select(
        "topic", "log_partition", "n_rows",
        (F.col("n_rows") - F.col("_n_offsets")).alias("exact_dups"),
        F.coalesce(F.col("resent"), F.lit(0)).cast("bigint").alias("resent"),
    )


def quarantine_counts(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Distinct invalid records per reason."""
    return (
        with_reason(events, spec).where(F.col("reason").isNotNull())
        .groupBy("reason").agg(record_count().alias("n_records"))
    )


def key_lifecycle(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per key: first and last source time, distinct records, deletes, and whether it is live now.

    A key change counts for both keys (a delete for the old one).  Counts are
    partial aggregations and the live flag comes from the newest-per-key pick;
    both come out partitioned by key, so joining them adds no shuffle.
    """
    rows = keyed_records(events, spec, both_keys=True)
    stats = rows.groupBy("id").agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        record_count().alias("n_events"),
        F.count_distinct(F.when(F.col("op") == "d", F.struct(*RECORD_ID))).alias("n_deletes"),
    )
    last = latest_per_key(rows.select("id", "op", "ts_ms", "log_offset", "log_partition", "topic"))
    return stats.join(last.select("id", (F.col("op") != "d").alias("live")), "id")

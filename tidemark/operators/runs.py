"""Scheduled batch runs: which records each run saw, audits, health, legacy replays.

A successful run sees every record that arrived (``log_time``) by its
``started_at``; its *new* records are those that arrived after the previous
successful run started.  Assigning records to runs is a range join; it is
written as an equi-join on a time bucket followed by the exact range test.
The run side (one row per run and bucket) is tiny next to the log, so it is
broadcast when its row count is under a checked bound and shuffled otherwise.

The legacy replays are computed in closed form instead of run by run, so their
cost does not grow with the number of runs: see each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import utc_day_of_ts
from tidemark.operators.envelope import POSITION, RECORD_ID, coalesce_flatten, is_valid
from tidemark.operators.latest import latest_per_key
from tidemark.spec import SALES, TableSpec

MIN_BUCKET_US = 60_000_000


def successful_runs(runs: DataFrame) -> DataFrame:
    """Successful runs numbered 1..n by (started_at, run_id), with the previous start."""
    ok = runs.where(F.col("status") == "success").select("run_id", "started_at", "finished_at", "logical_at")
    w = Window.orderBy("started_at", "run_id")
    return ok.withColumn("seq", F.row_number().over(w)).withColumn("prev_started_at", F.lag("started_at").over(w))


def assign_to_runs(records: DataFrame, runs_seq: DataFrame, time_col: str = "log_time") -> DataFrame:
    """Add ``seq``: the successful run whose window (previous start, start] holds ``time_col``.

    Records that arrived after the last run started get no run and are dropped.
    """
    stats = runs_seq.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("started_at")).alias("lo"),
        F.max(F.unix_micros("started_at")).alias("hi"),
    ).first()
    if not stats.n:
        return records.withColumn("seq", F.lit(None).cast("int")).where(F.lit(False))
    width = max(MIN_BUCKET_US, (stats.hi - stats.lo) // max(stats.n, 1))
    lo_bucket = stats.lo // width
    start_b = F.floor(F.unix_micros("started_at") / width)
    prev_b = F.coalesce(F.floor(F.unix_micros("prev_started_at") / width), F.lit(lo_bucket))
    run_side = runs_seq.select(
        "seq", "started_at", "prev_started_at", F.explode(F.sequence(prev_b, start_b)).alias("_b")
    )
    rec_b = F.greatest(F.floor(F.unix_micros(time_col) / width), F.lit(lo_bucket)).alias("_b")
    joined = records.withColumn("_b", rec_b).join(run_side, "_b")
    inside = (F.col(time_col) <= F.col("started_at")) & (
        F.col("prev_started_at").isNull() | (F.col(time_col) > F.col("prev_started_at"))
    )
    return joined.where(inside).drop("_b", "started_at", "prev_started_at")


def run_audit_log(events: DataFrame, runs: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per successful run: its new distinct records by op, invalid ones, and their source-time range."""
    seq = successful_runs(runs)
    recs = events.select(*RECORD_ID, "op", "ts_ms", "log_time", is_valid(spec).alias("_ok")).dropDuplicates(RECORD_ID)
    assigned = assign_to_runs(recs, seq)
    valid = F.col("_ok")
    counts = assigned.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(valid & (F.col("op") == o)).alias(f"n_{o}") for o in ("r", "c", "u", "d")],
        F.count_if(~valid).alias("n_invalid"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
    zero = F.lit(0).cast("bigint")
    return seq.join(counts, "seq", "left").select(
        "run_id", "started_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_records", "n_r", "n_c", "n_u", "n_d", "n_invalid")],
        "min_ts_ms", "max_ts_ms",
    )


def apply_run_health(runs: DataFrame) -> DataFrame:
    """Daily job health: schedule, attempts, failures, retries, longest gap, mean duration."""
    day = utc_day_of_ts(F.col("logical_at"))
    dur = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    daily = runs.groupBy(day.alias("day")).agg(
        F.count_distinct("logical_at").alias("n_scheduled"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_distinct(F.when(F.col("attempt") > 1, F.col("logical_at"))).alias("n_retried"),
        F.avg(F.when(F.col("finished_at").isNotNull(), dur)).alias("avg_duration_s"),
    )
    seq = successful_runs(runs)
    gap = (F.unix_micros("started_at") - F.unix_micros("prev_started_at")) / F.lit(1_000_000.0)
    gaps = seq.where(F.col("prev_started_at").isNotNull()).groupBy(utc_day_of_ts(F.col("logical_at")).alias("day")).agg(
        F.max(gap).alias("max_gap_s")
    )
    return daily.join(gaps, "day", "left").select(
        "day", "n_scheduled", "n_attempts", "n_failed", "n_retried", "max_gap_s", "avg_duration_s"
    )


def _run_batches(events: DataFrame, runs: DataFrame, spec: TableSpec) -> DataFrame:
    """Coalesce-flattened rows, each tagged with the successful run that first saw it."""
    flat = coalesce_flatten(events, spec, keep=[*POSITION[1:], "log_time"])
    return assign_to_runs(flat, successful_runs(runs))


def legacy_batch_replay(events: DataFrame, runs: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Table left by the legacy scheduled batch job, run after run, from an empty start.

    Each run takes rows that have arrived and whose ``ts_ms`` is above the
    watermark, the greatest ``ts_ms`` taken so far.  By induction the
    watermark before run i is the greatest ``ts_ms`` of all rows that arrived
    by run i-1, so a row is taken exactly by the first run that sees it when
    its ``ts_ms`` is above that prefix maximum, and is lost otherwise.  Per id,
    rows kept as ``d`` or ``u`` remove everything before; the table keeps the
    ``c``/``u`` rows from the last such run on.
    """
    k = spec.key
    rows = _run_batches(events, runs, spec)
    per_run = rows.groupBy("seq").agg(F.max("ts_ms").alias("m"))
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_run.select("seq", F.coalesce(F.greatest(F.max("m").over(w), F.lit(0)), F.lit(0)).alias("w_before"))
    taken = rows.join(prior, "seq").where(F.col("ts_ms") > F.col("w_before"))
    kept = latest_per_key(taken, [k, "seq"], order=POSITION)
    last_reset = kept.where(F.col("op").isin("d", "u")).groupBy(k).agg(F.max("seq").alias("_reset"))
    return (
        kept.join(last_reset, k, "left")
        .where(F.col("op").isin("c", "u") & (F.col("seq") >= F.coalesce(F.col("_reset"), F.lit(0))))
        .select(*spec.state_columns)
    )


def legacy_stream_replay(events: DataFrame, runs: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Table the legacy streaming MERGE leaves when each run's new rows form one micro-batch.

    Per id the merge is a fold over its batches: a kept ``d`` empties the row,
    a ``c`` inserts only into an empty row, a ``u`` replaces only an existing
    row.  So after the id's last ``d`` (batch D), the first later ``c`` (batch
    C) brings the row back, and the last ``u`` after C, if any, sets its final
    values; ``u`` before C and ``c`` after C change nothing.
    """
    k = spec.key
    rows = _run_batches(events, runs, spec).where(F.col("op").isin("c", "u", "d"))
    kept = latest_per_key(rows, [k, "seq"], order=POSITION).select(*spec.state_columns, "op", "seq")
    last_d = kept.groupBy(k).agg(F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("_d"))
    k1 = kept.join(last_d, k)
    first_c = (
        k1.where((F.col("op") == "c") & (F.col("seq") > F.coalesce(F.col("_d"), F.lit(0))))
        .groupBy(k).agg(F.min("seq").alias("_c"))
    )
    k2 = kept.join(first_c, k)
    final = k2.where((F.col("seq") == F.col("_c")) | ((F.col("op") == "u") & (F.col("seq") > F.col("_c"))))
    return latest_per_key(final, k, order=["seq"]).select(*spec.state_columns)

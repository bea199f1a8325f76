"""Point-in-time reads and key histories rebuilt from the change log.

Two clocks exist.  *Source time* (``ts_ms``) orders events; a state "as of"
a source moment keeps events strictly before it, whenever they arrived.
*Arrival time* (``log_time``) decides what a scheduled run could see; a run's
version holds the records that had arrived by the time it started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import cast_field, epoch_ms_to_date
from tidemark.operators.apply import current_state
from tidemark.operators.envelope import POSITION, change_rows, conformed_columns, image_column
from tidemark.operators.latest import latest_per_key
from tidemark.spec import SALES, TableSpec


def state_as_of(events: DataFrame, cutoff_ms: int, spec: TableSpec = SALES) -> DataFrame:
    """Live rows as of a source-time cutoff (exclusive), with ``as_of_ms``, ordered by key."""
    before = events.where(F.col("ts_ms") < F.lit(cutoff_ms))
    state = current_state(before, spec, with_audit=False)
    return state.withColumn("as_of_ms", F.lit(cutoff_ms).cast("bigint")).orderBy(spec.key)


def state_at_arrival(events: DataFrame, seen_by, spec: TableSpec = SALES) -> DataFrame:
    """Live rows built from the records that had arrived by ``seen_by`` (inclusive)."""
    bound = seen_by if isinstance(seen_by, F.Column) else F.lit(seen_by)
    seen = events.where(F.col("log_time") <= bound)
    return current_state(seen, spec, with_audit=False)


def changed_columns(left: str, right: str, spec: TableSpec = SALES) -> F.Column:
    """Names of payload columns that differ between two row structs (nulls equal), in column order."""
    return F.array_compact(
        F.array(*[F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in spec.payload_columns])
    )


def key_versions(events: DataFrame, spec: TableSpec = SALES, chunk_ms: int = 86_400_000) -> DataFrame:
    """Validity intervals in source time of every version of every key.

    Each event starts a version (deleted for a delete); a version equal to the
    previous one in the deleted flag and all payload columns merges into it.

    A key's events are split into source-time chunks of ``chunk_ms`` so a hot
    key is spread over many tasks.  Inside a (key, chunk) window each event is
    compared with the one before it; the first event of a chunk is compared
    with the last event of the key's previous chunk, taken from a per-chunk
    summary.  Version numbers and the next version's start cross chunks the
    same way, through per-chunk counts and first starts.
    """
    rows = change_rows(events, spec)
    deleted = F.col("op") == "d"
    payload = [F.when(~deleted, c).alias(f.column)
               for c, f in zip(conformed_columns(spec), spec.fields) if f.name != spec.key_field]
    chunk = ((F.col("ts_ms") - F.pmod("ts_ms", F.lit(chunk_ms))) / F.lit(chunk_ms)).cast("bigint")
    v = rows.select("id", *POSITION, chunk.alias("_chunk"), deleted.alias("deleted"), F.struct(*payload).alias("row"))
    order = [F.col(c).asc() for c in POSITION]
    in_chunk = Window.partitionBy("id", "_chunk").orderBy(*order)
    by_chunk = Window.partitionBy("id").orderBy("_chunk")

    last = latest_per_key(v, ["id", "_chunk"], order=POSITION)
    carry = last.select("id", "_chunk", F.lag("deleted").over(by_chunk).alias("_cd"),
                        F.lag("row").over(by_chunk).alias("_cr"))
    v = v.withColumn("_pd", F.lag("deleted").over(in_chunk)).withColumn("_pr", F.lag("row").over(in_chunk))
    v = v.join(carry, ["id", "_chunk"])
    first = F.col("_pd").isNull()
    prev_deleted = F.when(first, F.col("_cd")).otherwise(F.col("_pd"))
    prev_row = F.when(first, F.col("_cr")).otherwise(F.col("_pr"))
    same = prev_deleted.isNotNull() & (prev_deleted == F.col("deleted")) & prev_row.eqNullSafe(F.col("row"))
    starts = v.where(~same).select("id", "_chunk", *POSITION, "deleted", "row")

    starts = starts.withColumn("_n", F.row_number().over(in_chunk)).withColumn("_next", F.lead("ts_ms").over(in_chunk))
    summary = starts.groupBy("id", "_chunk").agg(F.count(F.lit(1)).alias("_cnt"), F.min("ts_ms").alias("_first"))
    summary = summary.select(
        "id", "_chunk",
        F.coalesce(F.sum("_cnt").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_chunk).alias("_next_chunk"),
    )
    out = starts.join(summary, ["id", "_chunk"])
    valid_to = F.coalesce(F.col("_next"), F.col("_next_chunk"))
    return out.select(
        "id",
        (F.col("_n") + F.col("_before")).cast("int").alias("version_no"),
        F.col("ts_ms").alias("valid_from_ms"),
        valid_to.alias("valid_to_ms"),
        "deleted",
        valid_to.isNull().alias("is_current"),
        F.col("row.quantity").alias("quantity"),
        F.col("row.city").alias("city"),
        F.col("row.province").alias("province"),
    )


def net_changes_between(events: DataFrame, t1_ms: int, t2_ms: int, spec: TableSpec = SALES) -> DataFrame:
    """Net change per key between two source-time cutoffs: insert, delete or update.

    One scan and one grouping by key give both states: each key's newest
    event before ``t2_ms``, and its newest event before ``t1_ms`` (``max_by``
    ignores rows whose ordering is null).  The grouping aggregates partially
    before the shuffle, so a hot key sends one row per task.
    """
    rows = change_rows(events.where(F.col("ts_ms") < F.lit(t2_ms)), spec)
    payload = F.struct(*[c for c, f in zip(conformed_columns(spec), spec.fields) if f.name != spec.key_field])
    value = F.struct((F.col("op") == "d").alias("deleted"), payload.alias("p"))
    pos = F.struct("ts_ms", "log_offset", "log_partition", "topic")
    early = F.col("ts_ms") < F.lit(t1_ms)
    both = rows.groupBy("id").agg(
        F.max_by(F.when(early, value), F.when(early, pos)).alias("s1"),
        F.max_by(value, pos).alias("s2"),
    )
    live1 = F.col("s1").isNotNull() & ~F.col("s1.deleted")
    live2 = F.col("s2").isNotNull() & ~F.col("s2.deleted")
    change = (
        F.when(~live1 & live2, F.lit("insert"))
        .when(live1 & ~live2, F.lit("delete"))
        .when(live1 & live2 & ~F.col("s1.p").eqNullSafe(F.col("s2.p")), F.lit("update"))
    )
    cols = F.when(change == "update", changed_columns("s1.p", "s2.p", spec)).otherwise(F.array().cast("array<string>"))
    return both.select("id", change.alias("change"), cols.alias("changed_columns")).where(F.col("change").isNotNull())


def province_units_daily_asof(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Live lines and units per province at the end of each UTC day of the log.

    A key's row at the end of day D comes from its last event on or before D.
    Each key therefore contributes its last event of each day it changed,
    from that day until the day before its next change: a +1/-1 difference per
    province, accumulated over days.  Only one row per key and changed day is
    shuffled, so a hot key costs at most one row per day.
    """
    rows = change_rows(events, spec)
    rows = rows.withColumn("day", F.unix_date(epoch_ms_to_date(F.col("ts_ms"))))
    last = rows.agg(F.max("day")).first()[0] or 0
    figures = figures_by_step(live_values(latest_per_key(rows, ["id", "day"]), "day", last, spec), last)
    return figures.select(F.date_from_unix_date("step").alias("day"), "province", "lines", "units")


def live_values(changes: DataFrame, step: str, last: int, spec: TableSpec = SALES) -> DataFrame:
    """Province and quantity of each key from the step that set them (``step``) until before the next change (``until``).

    ``changes`` has one change row per key and step that changed it; times when a key is deleted are left out.
    """
    quantity = cast_field(image_column("QUANTITY"), spec.fields[spec.field_names.index("QUANTITY")])
    following = F.lead(step).over(Window.partitionBy("id").orderBy(step))
    return changes.select(
        F.col(step).alias("step"), F.coalesce(following, F.lit(last + 1)).alias("until"), "op",
        image_column("PROVINCE").alias("province"), quantity.alias("q")).where("op != 'd'").drop("op")


def figures_by_step(values: DataFrame, last: int) -> DataFrame:
    """Lines and units per province at every step up to ``last``, from +1/-1 differences summed over the steps."""
    plus = values.select("province", "step", F.lit(1).alias("dl"), F.col("q").alias("du"),
                         F.col("q").isNotNull().cast("int").alias("dn"))
    minus = values.where(F.col("until") <= last).select(
        "province", F.col("until").alias("step"), F.lit(-1).alias("dl"), (-F.col("q")).alias("du"),
        (-F.col("q").isNotNull().cast("int")).alias("dn"),
    )
    deltas = plus.unionByName(minus).groupBy("province", "step").agg(
        F.sum("dl").alias("dl"), F.sum(F.coalesce("du", F.lit(0))).alias("du"), F.sum("dn").alias("dn")
    )
    by_province = Window.partitionBy("province").orderBy("step")
    running = deltas.select(
        "province", "step",
        F.sum("dl").over(by_province).alias("lines"),
        F.sum("du").over(by_province).alias("units_sum"),
        F.sum("dn").over(by_province).alias("n_units"),
        F.coalesce(F.lead("step").over(by_province), F.lit(last + 1)).alias("next"),
    )
    return running.where(F.col("lines") > 0).select(
        F.explode(F.sequence(F.col("step"), F.col("next") - 1)).alias("step"), "province",
        F.col("lines").cast("bigint").alias("lines"),
        F.when(F.col("n_units") > 0, F.col("units_sum")).cast("bigint").alias("units"),
    )


def version_diff(old: DataFrame, new: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """``insert``, ``delete`` and ``update`` rows that lead from one table to another.

    ``changed_columns`` names an update's differing payload columns in table order; nulls are equal.
    """
    k, cols = spec.key, spec.payload_columns
    both = old.select(k, F.struct(*cols).alias("o")).join(new.select(k, F.struct(*cols).alias("n")), k, "full_outer")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols]))
    change = F.when(F.col("o").isNull(), "insert").when(F.col("n").isNull(), "delete").otherwise("update")
    rows = both.select(k, change.alias("change"), differs.alias("changed"))
    return rows.where((F.col("change") != "update") | (F.size("changed") > 0)).select(
        k, "change", F.when(F.col("change") == "update", F.col("changed")).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))

"""Jobs over the current state and the conformed change rows.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame.  Jobs that must leave a table behind (the current-state table,
quarantine, compacted log, purged state) write it under a fresh folder in the
session's shared checkpoint folder and return what they wrote, read back.
Reports that only need the state compute it as a plan, without writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conform import ts_to_epoch_ms
from tidemark.operators import apply as ap
from tidemark.operators import baskets as bk
from tidemark.operators import serving as sv
from tidemark.operators.envelope import RECORD_ID, change_rows, coalesce_flatten, conform, is_key_change, quarantine
from tidemark.operators.latest import latest_per_key, latest_wide_rows
from tidemark.session import fresh_dir
from tidemark.sources.jdbc import publish_serving_table
from tidemark.sources.state_table import StateTable
from tidemark.sources.tables import changelog, flatten_images, load
from tidemark.spec import SALES, TableSpec


# --- building and writing the table ------------------------------------------------------------

def rebuild_table(spark: SparkSession, events: DataFrame, root: str, spec: TableSpec = SALES, now=None,
                  buckets: int | None = None) -> StateTable:
    """Build the current-state table from a whole log; a table that exists gets a new version with only these rows."""
    table = StateTable(spark, root, spec, buckets)
    run_id = f"rebuild-{uuid.uuid4().hex[:12]}"
    stats = {"quarantine": table.write_quarantine(quarantine(events, spec), "rebuild")}
    rows = ap.build_state(events, spec, now)
    if table.exists():
        table.replace_all(rows, run_id=run_id, stats=stats)
    else:
        table.commit(rows, run_id=run_id, stats=stats, full=True)
    return table


def current_state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state sales table rebuilt from the whole landed log, read back from its files."""
    table = rebuild_table(spark, changelog(spark, tables_dir), fresh_dir(spark, "state"))
    return table.read()


def bucketed_state_write(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Each live key and the hash bucket its row was written to."""
    table = rebuild_table(spark, changelog(spark, tables_dir), fresh_dir(spark, "state"), buckets=n)
    return table.stored(with_bucket=True).where(~F.col("_deleted")).select(SALES.key, "bucket")


def state(spark: SparkSession, tables_dir: str, with_audit: bool = False) -> DataFrame:
    """Live current state as a plan over the log (no write)."""
    return ap.current_state(changelog(spark, tables_dir), with_audit=with_audit)


# --- change rows -------------------------------------------------------------------------------

def changelog_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_images(changelog(spark, tables_dir))


def change_rows_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct valid record and key (a key change gives two rows)."""
    rows = change_rows(changelog(spark, tables_dir)).dropDuplicates([*RECORD_ID, "id"])
    return conform(rows, keep=["op", "ts_ms", "log_partition", "log_offset"])


def latest_per_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = change_rows(changelog(spark, tables_dir))
    return latest_per_key(rows).select("id", "op", "ts_ms", "log_partition", "log_offset")


def envelope_flatten_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coalesce_flatten(changelog(spark, tables_dir))


def invalid_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records with their reason, written to their own table and read back."""
    path = fresh_dir(spark, "quarantine")
    quarantine(changelog(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def key_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that change the key, and whether the new key is live now."""
    events = changelog(spark, tables_dir)
    k = SALES.key_field
    changes = events.where(is_key_change()).select(
        F.col(f"before.{k}").alias("old_id"), F.col(f"after.{k}").alias("new_id"), "ts_ms", "topic", "log_partition",
        "log_offset",
    ).dropDuplicates(RECORD_ID).drop("topic")
    live_keys = ap.current_state(events, with_audit=False).select(F.col("id").alias("new_id"), F.lit(True).alias("_l"))
    return changes.join(live_keys, "new_id", "left").select(
        "old_id", "new_id", "ts_ms", "log_partition", "log_offset", F.coalesce("_l", F.lit(False)).alias("new_live")
    )


# --- serving and summaries -----------------------------------------------------------------------

def fact_sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the table, publish FACT_SALES over its files, and read the view."""
    table = rebuild_table(spark, changelog(spark, tables_dir), fresh_dir(spark, "state"))
    sv.publish_view(spark, table.read())
    return spark.table(sv.FACT_SALES)


def serving_view_publish(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                         jdbc_properties: dict | None = None) -> DataFrame:
    """Rebuild the table and publish FACT_SALES over its files for other sessions and, given a URL, a database.

    The view is a global temporary view, so every session of the application
    (a serving endpoint, a notebook) reads the same committed files; with
    ``jdbc_url`` the projection is also written to the serving database.
    """
    table = rebuild_table(spark, changelog(spark, tables_dir), fresh_dir(spark, "state"))
    name = sv.publish_global_view(spark, table.read())
    if jdbc_url is not None:
        publish_serving_table(table.read(), jdbc_url, properties=jdbc_properties)
    return spark.table(name)


def province_sales_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.province_sales_now(state(spark, tables_dir))


def sales_by_province_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.sales_by_province_period(state(spark, tables_dir))


def sales_by_category_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.sales_by_category_brand(state(spark, tables_dir))


def sales_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.sales_by_provider(state(spark, tables_dir))


def sales_by_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.sales_by_city_day(state(spark, tables_dir))


def top_products_by_units(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return sv.top_products_by_units(state(spark, tables_dir), k)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.invoice_totals(state(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.column_null_profile(state(spark, tables_dir))


def date_field_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.date_field_consistency(state(spark, tables_dir))


def approx_distinct_customers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.approx_distinct_customers_by_province(state(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on common invoices of the current state."""
    return bk.products_bought_together(state(spark, tables_dir).select("invoice_id", "gd_barcode"))


def state_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return sv.preview(state(spark, tables_dir), n)


# --- compaction and purge ------------------------------------------------------------------------

def compact_changelog(events: DataFrame, out: str, spec: TableSpec = SALES) -> DataFrame:
    """Write each key's newest valid record (deletes kept) as a log in the landed layout.

    Returns the compacted records with the key each stands for; a key change
    can stand for both of its keys.
    """
    latest = latest_wide_rows(_keyed_raw(events, spec))
    log_cols = ["before", "after", "op", "ts_ms", "topic", "log_partition", "log_offset", "log_time"]
    latest.select(*log_cols).dropDuplicates(RECORD_ID).write.parquet(out)
    written = events.sparkSession.read.parquet(out)
    keyed = latest_wide_rows(_keyed_raw(written, spec))
    flat = flatten_images(keyed, spec, meta=["id", "op", "ts_ms", "topic", "log_partition", "log_offset", "log_time"])
    return flat.select("id", *[c for c in flat.columns if c != "id"])


def _keyed_raw(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid records with their key(s), carrying the stored row unchanged."""
    raw = events.select(*events.columns, F.col("before").alias("_b"), F.col("after").alias("_a"), F.col("op").alias("_o"))
    rows = change_rows(raw, spec, extra=["_b", "_a", "_o"])
    return rows.select(
        "id", F.col("_b").alias("before"), F.col("_a").alias("after"), F.col("_o").alias("op"),
        "ts_ms", "topic", "log_partition", "log_offset", "log_time",
    )


def changelog_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_changelog(changelog(spark, tables_dir), fresh_dir(spark, "compacted"))


def purge_tombstones(table: StateTable, cutoff_ms: int) -> int | None:
    """Rewrite the table without remembered deletes older than ``cutoff_ms``."""
    kept = table.stored().where(~F.col("_deleted") | (F.col("_ts_ms") >= F.lit(cutoff_ms)))
    return table.replace_all(kept, run_id=f"purge-{uuid.uuid4().hex[:12]}")


def tombstone_purge(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                    bound_ms: int = 86_400_000) -> DataFrame:
    """Stored state after dropping deletes older than ``now_ms - bound_ms``."""
    events = changelog(spark, tables_dir)
    if now_ms is None:
        now_ms = events.agg(F.max(ts_to_epoch_ms(F.col("log_time")))).first()[0] or 0
    table = rebuild_table(spark, events, fresh_dir(spark, "state"))
    purge_tombstones(table, now_ms - bound_ms)
    return table.stored().select(
        F.col("id"), F.col("_deleted").alias("deleted"), F.col("_ts_ms").alias("ts_ms"),
        F.col("_log_offset").alias("log_offset"),
    )


# --- legacy rule sets ------------------------------------------------------------------------------

def legacy_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.legacy_stream_merge_empty(changelog(spark, tables_dir))


def legacy_batch_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.legacy_batch_apply(load(spark, tables_dir, "replica_rows"), changelog(spark, tables_dir))

"""Taking a column that the source added into a table that exists already."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.apply import build_state
from tidemark.operators.envelope import RECORD_ID, quarantine
from tidemark.plans.state_jobs import rebuild_table
from tidemark.session import fresh_dir
from tidemark.sources.state_table import StateTable
from tidemark.sources.tables import changelog, load
from tidemark.sources.topic import as_changelog, decode
from tidemark.spec import SALES, SALES_WITH_DISCOUNT, TableSpec


def with_added_fields(log: DataFrame, records: DataFrame, old: TableSpec, new: TableSpec) -> DataFrame:
    """All records of the topic in the new layout: as landed where they are, with the added fields from the topic.

    The sink that landed ``log`` dropped fields it did not know.  Both sides know a record by topic, partition and offset.
    """
    added = [n for n in new.field_names if n not in old.field_names]
    fields = F.struct(*[F.struct(*[F.col(f"{side}.{n}").alias(n) for n in added]).alias(side) for side in ("before", "after")])
    known = log.join(records.select(*RECORD_ID, fields.alias("added")), RECORD_ID)

    def image(side: str) -> F.Column:
        parts = [F.col(f"{side}.{n}").alias(n) for n in old.field_names] + [F.col(f"added.{side}.{n}").alias(n) for n in added]
        return F.when(F.col(side).isNotNull(), F.struct(*parts)).alias(side)

    columns = [f.name for f in new.envelope_schema().fields]
    known = known.select(image("before"), image("after"), *[c for c in columns if c not in ("before", "after")])
    return known.select(*columns).unionByName(records.select(*columns).join(log, RECORD_ID, "left_anti"))


def schema_evolution_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table before and after the source added a discount column.

    Records that are no longer in the topic were stored under the old columns.  Those still there are merged into the same
    table under the new ones.  Files written before stay as they are and read as null in the added column.
    """
    root = fresh_dir(spark, "evolving")
    log = changelog(spark, tables_dir)
    records = as_changelog(decode(load(spark, tables_dir, "topic_records"), SALES_WITH_DISCOUNT))
    rebuild_table(spark, log.join(records, RECORD_ID, "left_anti"), root, SALES)
    recent = with_added_fields(log, records, SALES, SALES_WITH_DISCOUNT).persist()
    table = StateTable(spark, root, SALES_WITH_DISCOUNT)
    run = uuid.uuid4().hex[:12]
    try:
        stats = {"quarantine": table.write_quarantine(quarantine(recent, SALES_WITH_DISCOUNT), "added-column")}
        table.commit(build_state(recent, SALES_WITH_DISCOUNT), run_id=f"added-column-{run}", stats=stats)
    finally:
        recent.unpersist()
    return table.read(with_audit=False)

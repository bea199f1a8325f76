"""Key-by-key comparison of two copies of a table.

Both sides are reduced to one row per key before the full outer join (with a
row count per key on the replica side), so the join never multiplies rows and
a duplicated key costs one joined row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.conform import audit_stamp
from tidemark.operators.history import changed_columns
from tidemark.spec import SALES, TableSpec


def _rows(df: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    return df.select(F.col(spec.key), F.struct(*spec.payload_columns).alias(name))


def compared(source: DataFrame, replica: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per key: the source row ``s``, the number of replica rows and the ``status`` of the replica."""
    k = spec.key
    rep = replica.groupBy(k).agg(
        F.count(F.lit(1)).alias("n_replica"), F.first(F.struct(*spec.payload_columns)).alias("r")
    )
    status = (
        F.when(F.col("n_replica").isNull(), F.lit("missing"))
        .when(F.col("s").isNull(), F.lit("extra"))
        .when(F.col("n_replica") > 1, F.lit("duplicate"))
        .when(~F.col("s").eqNullSafe(F.col("r")), F.lit("different"))
        .otherwise(F.lit("same"))
    )
    return _rows(source, "s", spec).join(rep, k, "full_outer").select(k, "s", "n_replica", status.alias("status"))


def source_replica_reconcile(source: DataFrame, replica: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Per key: missing (source only), extra (replica only), duplicate, different or same."""
    return compared(source, replica, spec).select(
        F.col(spec.key).alias("id"), "status", F.coalesce(F.col("n_replica"), F.lit(0)).cast("bigint").alias("n_replica"))


def corrections(source: DataFrame, replica: DataFrame, left_alone: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """What to change in a replica so that it equals the source: ``insert``, ``delete`` and ``update`` rows.

    Keys of ``left_alone`` are not touched, whatever the replica holds.  Inserts and updates carry the source row's payload.
    """
    actions = F.create_map(*map(F.lit, ("missing", "insert", "extra", "delete", "duplicate", "update", "different", "update")))
    wrong = compared(source, replica, spec).where("status != 'same'").join(left_alone, spec.key, "left_anti")
    return wrong.select(spec.key, actions[F.col("status")].alias("action"), *[F.col(f"s.{c}").alias(c) for c in spec.payload_columns])


def corrected(replica: DataFrame, changes: DataFrame, now=None, spec: TableSpec = SALES) -> DataFrame:
    """The replica after the corrections; rows of other keys stay as they are, ``last_updated`` included."""
    new = changes.where("action != 'delete'").select(*spec.state_columns, audit_stamp(now).alias("last_updated"))
    kept = replica.select(*spec.state_columns, "last_updated").join(changes.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(new)


def reconcile_summary(per_key: DataFrame) -> DataFrame:
    """Number of keys per status."""
    return per_key.groupBy("status").agg(F.count(F.lit(1)).alias("n_ids"))


def log_source_reconcile(state: DataFrame, source: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """State rebuilt from the log against the source: what the capture missed."""
    k = spec.key
    j = _rows(state, "l", spec).join(_rows(source, "s", spec), k, "full_outer")
    status = (
        F.when(F.col("l").isNull(), F.lit("missing_in_lake"))
        .when(F.col("s").isNull(), F.lit("extra_in_lake"))
        .when(~F.col("l").eqNullSafe(F.col("s")), F.lit("different"))
        .otherwise(F.lit("same"))
    )
    cols = F.when(status == "different", changed_columns("l", "s", spec)).otherwise(F.array().cast("array<string>"))
    return j.select(F.col(k).alias("id"), status.alias("status"), cols.alias("changed_columns"))

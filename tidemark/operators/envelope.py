"""From change-event envelopes to typed change rows.

A landed record is a *valid* change event when its op is one of r, c, u, d,
its row image (``before`` for a delete, ``after`` otherwise), that image's
key and the source time are present, and the range-checked decimals fit bigint.
Everything else
is quarantined with the first failing reason.

Valid events become *change rows*: the key, the effective op, the log position
``(ts_ms, log_offset, log_partition)`` and the image fields.  An update that
changes the key is expanded into a delete of the old key and an update of the
new one at the same position, so the old key does not linger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.conform import cast_field, fits_bigint
from tidemark.spec import SALES, VALID_OPS, TableSpec

POSITION = ["ts_ms", "log_offset", "log_partition"]
IMAGE_PREFIX = "i_"
RECORD_ID = ["topic", "log_partition", "log_offset"]

# Quarantine reasons, in the order they are tested.
REASONS = ("null_op", "unknown_op", "no_image", "null_key", "null_time", "out_of_range")


def event_image() -> Column:
    """The image an event carries: before for a delete, after otherwise."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def event_field(name: str) -> Column:
    """One field of the event's image, chosen field by field so Parquet reads only that field."""
    return F.when(F.col("op") == "d", F.col(f"before.{name}")).otherwise(F.col(f"after.{name}"))


def event_image_fields(spec: TableSpec = SALES) -> Column:
    """The event's image rebuilt from its fields (same values as ``event_image`` for valid events)."""
    return F.struct(*[event_field(n).alias(n) for n in spec.field_names])


def is_valid(spec: TableSpec = SALES) -> Column:
    """Validity tested field by field: a missing image has a missing key, so checking the key suffices."""
    cond = F.col("op").isin(*VALID_OPS) & F.col("ts_ms").isNotNull()
    for name in spec.key_fields:
        cond = cond & event_field(name).isNotNull()
    for name in spec.range_checked:
        cond = cond & fits_bigint(event_field(name))
    return F.coalesce(cond, F.lit(False))


def _in_range(image: Column, spec: TableSpec) -> Column:
    cond = F.lit(True)
    for name in spec.range_checked:
        cond = cond & fits_bigint(image[name])
    return cond


def invalid_reason(spec: TableSpec = SALES) -> Column:
    """First failing validity rule of a landed record, or null when it is valid."""
    op = F.col("op")
    image = event_image()
    return (
        F.when(op.isNull(), F.lit("null_op"))
        .when(~op.isin(*VALID_OPS), F.lit("unknown_op"))
        .when(image.isNull(), F.lit("no_image"))
        .when(reduce(Column.__or__, [image[k].isNull() for k in spec.key_fields]), F.lit("null_key"))
        .when(F.col("ts_ms").isNull(), F.lit("null_time"))
        .when(~_in_range(image, spec), F.lit("out_of_range"))
    )


def with_reason(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    return events.withColumn("reason", invalid_reason(spec))


def valid_events(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Landed records that are valid change events (copies are kept)."""
    return events.where(is_valid(spec))


def quarantine(events: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """One row per distinct invalid record with its reason."""
    return (
        with_reason(events, spec)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_ID, "op", "ts_ms", "reason")
        .dropDuplicates(RECORD_ID)
    )


def filter_ops(rows: DataFrame, ops) -> DataFrame:
    """Route change rows by op: e.g. ``c,u,d`` to a merge, ``d,u`` to a delete, ``c,u`` to an insert."""
    return rows.where(F.col("op").isin(*ops))


def is_key_change(spec: TableSpec = SALES) -> Column:
    old, new = ([F.col(f"{side}.{k}") for k in spec.key_fields] for side in ("before", "after"))
    known = reduce(Column.__and__, [c.isNotNull() for c in (*old, *new)])
    return (F.col("op") == "u") & known & reduce(Column.__or__, [a != b for a, b in zip(old, new)])


def image_column(name: str) -> Column:
    """A field of a change row's image (change rows carry image fields as flat columns)."""
    return F.col(f"{IMAGE_PREFIX}{name}")


def change_rows(events: DataFrame, spec: TableSpec = SALES, expand_key_changes: bool = True,
                extra: list[str] | None = None) -> DataFrame:
    """Valid events as ``id, op, ts_ms, log_offset, log_partition, topic, log_time`` and ``i_<FIELD>``.

    Image fields are flat columns, chosen field by field from ``before`` or
    ``after``, so nested-column pruning reaches the Parquet scan: a job that
    needs two image fields reads two fields of each image, not all of them.
    With ``expand_key_changes`` an update whose key changes also yields a
    ``d`` row for the old key carrying the before image, from the same scan.
    ``extra`` names more input columns to carry along.
    """
    meta = ["ts_ms", "log_offset", "log_partition", "topic", "log_time", *(extra or [])]
    rows, op, field = valid_events(events, spec), F.col("op"), event_field
    if expand_key_changes:
        both = F.when(is_key_change(spec), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        rows = rows.withColumn("_old_key", F.explode(both))
        op = F.when(F.col("_old_key"), F.lit("d")).otherwise(F.col("op"))

        def field(name: str) -> Column:
            return F.when(F.col("_old_key"), F.col(f"before.{name}")).otherwise(event_field(name))

    return rows.select(field(spec.key_field).alias("id"), op.alias("op"), *meta,
                       *[field(n).alias(f"{IMAGE_PREFIX}{n}") for n in spec.field_names])


def row_keys(spec: TableSpec = SALES) -> list[str]:
    """The columns of change rows that hold the primary key."""
    return ["id", *[f"{IMAGE_PREFIX}{k}" for k in spec.more_key_fields]]


def row_order(spec: TableSpec = SALES) -> list[str]:
    """The columns of change rows that order a key's events, the most important first."""
    return ["ts_ms", *[f"{IMAGE_PREFIX}{n}" for n in spec.tie_fields], "log_offset", "log_partition", "topic"]


def conformed_columns(spec: TableSpec = SALES, field=image_column) -> list[Column]:
    """The 21 state columns of an image, converted and lower-cased; ``field(name)`` gives a field."""
    return [cast_field(field(f.name), f).alias(f.column) for f in spec.fields]


def conform(rows: DataFrame, spec: TableSpec = SALES, keep: list[str] | None = None) -> DataFrame:
    """Replace the image fields of change rows by typed state columns; ``keep`` lists columns to retain."""
    keep = keep or []
    return rows.select(*conformed_columns(spec), *[F.col(c) for c in keep])


def coalesce_flatten(events: DataFrame, spec: TableSpec = SALES, keep: list[str] | None = None) -> DataFrame:
    """Flattening by falling back from after to before column by column.

    This is how a per-column ``coalesce(after.F, before.F)`` pipeline reads the
    log: an update to null shows the old value and a delete shows its before
    image.  Rows whose resulting key or op is null are dropped; other ops stay.
    Out-of-range decimals become null.
    """
    keep = keep or []
    cols = [
        cast_field(F.coalesce(F.col(f"after.{f.name}"), F.col(f"before.{f.name}")), f).alias(f.column)
        for f in spec.fields
    ]
    out = events.select(*cols, "op", "ts_ms", *keep)
    return out.where(F.col(spec.key).isNotNull() & F.col("op").isNotNull())

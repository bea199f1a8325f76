"""Erasing customer codes of deleted rows from the change log, which otherwise keeps every image for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import SALES, TableSpec

CUSTOMER_CODES = ("NCODE_MASKED", "MOBILE_MASKED")


def erase_deleted(log: DataFrame, live: DataFrame, fields: tuple[str, ...] = CUSTOMER_CODES, spec: TableSpec = SALES) -> DataFrame:
    """The log with ``fields`` set to null in every image whose own key is null or not among the ``live`` rows.

    All records stay, invalid ones and copies included, and so does everything else in them.  Nearly all records have one key, so
    they meet the live keys in one join; only updates that change the key need a second.  The live keys are hashed, so the records,
of which one key can have very many, are not sorted.
    """
    old, new = F.col(f"before.{spec.key_field}"), F.col(f"after.{spec.key_field}")
    two_keys = F.coalesce(old != new, F.lit(False))

    def judged(rows: DataFrame, key: Column, flag: str) -> DataFrame:
        keys = live.select(F.col(spec.key).alias("_key"), F.lit(True).alias(flag))
        return rows.join(keys.hint("shuffle_hash"), key == F.col("_key"), "left").drop("_key")

    def erased(side: str, flag: str) -> Column:
        keep = F.col(flag) & F.col(f"{side}.{spec.key_field}").isNotNull()
        image = F.col(side)
        for f in fields:
            image = image.withField(f, F.when(keep, F.col(f"{side}.{f}")))
        return image.alias(side)

    one = judged(log.where(~two_keys), F.coalesce(new, old), "_new_live").withColumn("_old_live", F.col("_new_live"))
    two = judged(judged(log.where(two_keys), new, "_new_live"), old, "_old_live")
    flags = {"before": "_old_live", "after": "_new_live"}
    return one.unionByName(two).select(*[erased(c, flags[c]) if c in flags else F.col(c) for c in log.columns])

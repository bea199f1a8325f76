"""Why sales figures that were already reported have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_AND_MONTH = ["province", "city", "year", "month"]
FIGURES = ["units_before", "added", "removed", "corrected", "moved_in", "moved_out", "units_after"]


def restated_sales(old: DataFrame, new: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Units per group in two versions of the table, and what makes the difference.

    A line (``id``) is added, removed, corrected in place, or moved from one group to another, so that ``units_after`` =
    ``units_before + added - removed + corrected + moved_in - moved_out``.  Nulls in the group columns are a value of their own;
    a null quantity counts as 0.  Both versions are joined by id once; each line then gives one figure row, or two if it moved.
    """
    group = group or PLACE_AND_MONTH
    number = "decimal(21,0)"

    def side(version: DataFrame, name: str) -> DataFrame:
        units = F.coalesce(F.col("quantity"), F.lit(0)).cast(number)
        return version.select("id", F.struct(F.struct(*group).alias("group"), units.alias("units")).alias(name))

    def entry(place: Column, **figures: Column) -> Column:
        return F.struct(place.alias("group"), *[F.coalesce(figures.get(f, F.lit(None)), F.lit(0)).cast(number).alias(f) for f in FIGURES])

    lines = side(old, "old").join(side(new, "new"), "id", "full_outer")
    before, after = F.col("old.units"), F.col("new.units")
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    stays = entry(F.col("new.group"), units_before=before, corrected=after - before, units_after=after)
    leaves = entry(F.col("old.group"), units_before=before, removed=F.when(~in_new, before), moved_out=F.when(in_new, before))
    comes = entry(F.col("new.group"), units_after=after, added=F.when(~in_old, after), moved_in=F.when(in_old, after))
    entries = F.when(F.col("old.group").eqNullSafe(F.col("new.group")), F.array(stays)).otherwise(
        F.array_compact(F.array(F.when(in_old, leaves), F.when(in_new, comes))))
    sums = lines.select(F.inline(entries)).groupBy("group").agg(*[F.sum(f).cast("bigint").alias(f) for f in FIGURES])
    return sums.select("group.*", *FIGURES)

"""Newest event per key.

``row_number() = 1`` over a key window is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its
newest row per key before anything is shuffled, so a key that holds a third of
the log still sends one row per map task, not its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.envelope import POSITION

ORDER = [*POSITION, "topic"]


def latest_per_key(rows: DataFrame, keys: list[str] | str = "id", order: list[str] | None = None) -> DataFrame:
    """Keep each key's greatest row by ``order`` (descending); default log position."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = order or ORDER
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_wide_rows(rows: DataFrame, keys: list[str] | str = "id", order: list[str] | None = None) -> DataFrame:
    """The same rows as ``latest_per_key``, for rows that carry whole images.

    Only keys and positions are ranked.  The wide rows then meet the newest positions in a hash join, so a task sorts the rows
    that are kept, not its whole input, and the rows of a busy key are spread over all tasks.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    placed = rows.withColumn("_at", F.struct(*(order or ORDER)))
    newest = latest_per_key(placed.select(*keys, "_at"), keys, ["_at"])
    kept = placed.join(newest.hint("shuffle_hash"), [*keys, "_at"], "left_semi")
    return latest_per_key(kept, [*keys, "_at"], ["_at"]).drop("_at")

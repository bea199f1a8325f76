"""Exact duplicates of whole texts, found with counting quotient filters.

Every text has a 64-bit fingerprint.  Its leading bits, the *quotient*, name a slot and the others,
the *remainder*, are stored there, so a slot's sorted remainders give back whole fingerprints.  Each
partition builds its own filter: per slot the distinct remainders, sorted, with a count.  Filters merge
slot by slot without loss, because equal remainders meet when sorted and their counts add up.

Only fingerprints counted more than once may belong to copies.  Their documents go on to verification,
which tells texts apart by a SHA-256 digest over all their bytes; all others are settled as unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored, unused_name

SLOT_FINGERPRINTS = 4096
"""Distinct fingerprints that a slot of the merged filter holds on average."""


def quotient_bits(rows: int) -> int:
    """Bits of the quotient that leave about ``SLOT_FINGERPRINTS`` in a slot."""
    return max(1, min(30, (rows // SLOT_FINGERPRINTS).bit_length()))


def slots(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """A filter: the slots of distinct, sorted fingerprints with their remainders and counts."""
    shift = np.uint64(64 - bits)
    quotients = (fingerprints >> shift).astype(np.int64)
    remainders = (fingerprints & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    used, starts = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(starts, len(quotients)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["quotient", "remainders", "counts"])


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, with the sums of their counts."""
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def repeated_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur more than once."""

    def build(batches):
        parts = [b.column(0).to_numpy().view(np.uint64) for b in batches]
        if parts:
            yield slots(*np.unique(np.concatenate(parts), return_counts=True), bits)

    def merge(slot: pa.Table) -> pa.Table:
        remainders = np.concatenate([r.values.to_numpy() for r in slot["remainders"]])
        counts = np.concatenate([c.values.to_numpy() for c in slot["counts"]])
        remainders, counts = summed(remainders, counts)
        high = np.uint64(slot["quotient"][0].as_py()) << np.uint64(64 - bits)
        return pa.table({"fingerprint": (remainders[counts > 1].astype(np.uint64) | high).view(np.int64)})

    filters = fingerprints.select("fingerprint").mapInArrow(
        build, "quotient long, remainders array<long>, counts array<long>")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of equal texts of each document; of equal texts the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (``doc_id`` of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the text in UTF-8).

    Texts are equal when all their bytes are; a null text counts as empty.  Exactly one row of a
    group is kept, also where rows repeat a ``doc_id``; a row without ``doc_id`` stays only if no
    row of its group has one.  An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                                   F.xxhash64(text).alias("fingerprint"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    repeated = repeated_fingerprints(rows, quotient_bits(rows.count()))
    groups = (rows.join(repeated, "fingerprint").groupBy("digest")
              .agg(F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")).alias("keep"),
                   F.count("*").alias("size")))
    found = rows.join(groups, "digest", "left")
    alone = F.col("size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows that :func:`exact_duplicate_groups` keeps, with all their columns."""

    def row_key(digest):
        return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), digest)

    key, staying, nth = (unused_name(name, documents) for name in ("key", "staying", "nth"))
    copies = exact_duplicate_groups(documents).where("group_size > 1")
    kept = copies.groupBy(row_key(F.col("text_sha256")).alias(key)).agg(F.sum(F.col("kept").cast("int")).alias(staying))
    keyed = documents.withColumn(key, row_key(F.sha2(F.coalesce("text", F.lit("")), 256)))
    unique = F.col(staying).isNull()
    known = keyed.join(kept, key, "left").where(unique | (F.col(staying) > 0))
    return (known.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(key)))
            .where(unique | (F.col(nth) <= F.col(staying))).select(*documents.columns))

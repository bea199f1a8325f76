"""Near-duplicate groups: MinHash signatures, a multi-index Hamming join, exact confirmation.

A document's signature is ``CHUNKS * CHUNK_SYMBOLS`` MinHash symbols of 16 bits, and the distance of two
signatures is the number of symbols that differ.  The signature is cut into ``CHUNKS`` chunks.  By the
pigeonhole principle two signatures that differ in at most ``2 * CHUNKS - 1`` symbols have a chunk with
at most one difference, so each chunk is indexed once for every symbol that may be wrong, under its
other symbols.  All pairs within that distance therefore share an index key.  At a similarity of 0.8 a
pair shares none with a probability of about two in a million.

Documents that share an index key are then held against each other by the distance of their whole signatures,
so those that share one key by chance stay apart however many documents there are.  Within a key, the first
document stands for all that are nearly equal to it; only documents unlike every one before are compared
with all later ones.  This happens in each batch where it is, and once more between batches.  Documents
linked in this way are a *family*.

Links are confirmed on full shingle sets within a family.  The
family's most typical document is compared with all others first; what it matches is one component
already, so only the rest is compared with everyone, in blocks of bounded size.  Copies with equal
shingle sets take part once.

Families grow with the corpus, so they are joined with texts by sorting and never broadcast: the plan, and
with it the cost per document, is the same at every size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.shingles import WordHashes, mixed, shingle_set
from tidemark.llm.tokens import slices

CHUNKS = 10
CHUNK_SYMBOLS = 5
COPY_DISTANCE = 5
"""Symbols in which a signature may differ from the one that stands for it."""

LINK_DISTANCE = 25 + 2 * COPY_DISTANCE
"""A pair at a similarity of 0.8 differs in more than 25 symbols about once in a million times; both ends may be stood for."""

STANDING = 200
"""Unlike documents that a key may have in one place; beyond that all its documents are one family without a distance test."""

BLOCK_SHINGLES = 1_500_000
"""Shingle hashes of one block of a family, which a task holds at once (12 MB)."""

PART_SHINGLES = 100_000
"""Shingle hashes that a task compares with a family's most typical document, so that a large family is many tasks."""


def signature(shingles: np.ndarray) -> np.ndarray:
    """The document's MinHash symbols."""
    seeds = mixed(np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    lows = np.array([mixed_min(shingles, s) for s in seeds], np.uint64)
    return (mixed(lows) & np.uint64(0xFFFF)).astype(np.uint16)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """The index keys of signatures, one row each: every chunk under all its symbols but one."""
    chunks = symbols.astype(np.uint64).reshape(-1, CHUNKS, 1, CHUNK_SYMBOLS)
    keys = np.repeat(chunks, CHUNK_SYMBOLS, axis=2)
    wrong = np.arange(CHUNK_SYMBOLS)
    keys[:, :, wrong, wrong] = 0x10000
    out = wrong.astype(np.uint64) + np.arange(CHUNKS, dtype=np.uint64)[:, None] * np.uint64(8)
    for i in range(CHUNK_SYMBOLS):
        out = mixed(out + keys[..., i] + np.uint64(1))
    return out.reshape(len(symbols), -1).view(np.int64)


def mixed_min(values: np.ndarray, seed: np.uint64) -> np.uint64:
    """The least value under the seed's order; multiplying by an odd number permutes 64-bit values."""
    return (values * seed).min()


def signatures(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` of the text, ``n_shingles``, ``content`` (digest of the shingle set) and ``symbols``."""

    def describe(batches):
        hashes = WordHashes()
        for batch in slices(batches, 256):
            sets = [shingle_set(t, words_per_shingle, hashes) for t in batch.column(2).to_pylist()]
            content = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(content, pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "fingerprint", "n_shingles", "content", "symbols"])

    return fingerprinted(documents).mapInArrow(
        describe, "doc_id long, fingerprint long, n_shingles long, content binary, symbols binary")


def fingerprinted(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("fingerprint"), "text")


def with_shingles(members: DataFrame, words_per_shingle: int) -> DataFrame:
    """Rows ``(node, family, parts, center, text)`` with the text replaced by its ``shingles``."""

    def describe(batches):
        hashes = WordHashes()
        for batch in slices(batches, 256):
            sets = [shingle_set(t, words_per_shingle, hashes).view(np.int64) for t in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.list_(pa.int64()))],
                                             ["node", "family", "parts", "center", "shingles"])

    return members.select("node", "family", "parts", "center", "text").mapInArrow(
        describe, "node long, family long, parts int, center long, shingles array<long>")


def matrix(symbols: pa.Array) -> np.ndarray:
    """Signatures as rows of symbols."""
    return np.frombuffer(b"".join(symbols.to_pylist()), np.uint16).reshape(len(symbols), CHUNKS * CHUNK_SYMBOLS)


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where sorted keys change."""
    return np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, np.bool_)


def linked_by_distance(keys: np.ndarray, signatures: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between rows that share a key and have near signatures, and the rows that stand for all others.

    Rows are sorted by key, crowded ones first.  In every pass each key's first remaining row is compared with
    the key's other rows, and rows nearly equal to it leave.  A key with more than ``STANDING`` unlike rows
    becomes crowded: its first row stands for everything under that key, now and later.  Links are trees, so there are fewer
    than rows.  Returns links as pairs of row numbers, the standing rows, and which of those are crowded.
    """
    tree, rest = np.arange(len(keys)), np.arange(len(keys))
    links, standing = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
    for _ in range(STANDING):
        if not len(rest):
            break
        new = firsts(keys[rest])
        first = rest[np.flatnonzero(new)[np.cumsum(new) - 1]]
        distance = np.count_nonzero(signatures[rest] != signatures[first], axis=1)
        joins = (crowded[first] | (distance <= LINK_DISTANCE)) & (tree[rest] != tree[first])
        joined, at = np.unique(tree[rest[joins]], return_index=True)
        into = tree[first[joins]][at]
        links.append(np.stack([joined, into], 1))
        moved = np.isin(tree[rest], joined)
        tree[rest[moved]] = into[np.searchsorted(joined, tree[rest[moved]])]
        standing.append(rest[new])
        rest = rest[(distance > COPY_DISTANCE) & ~crowded[first]]
    stands = np.sort(np.concatenate(standing))
    full = np.unique(keys[rest])
    of_full = np.concatenate([stands[np.isin(keys[stands], full)], rest])
    links.append(np.stack([of_full, np.searchsorted(keys, keys[of_full])], 1))
    stands = stands[~np.isin(keys[stands], full) | firsts(keys[stands])]
    return np.concatenate(links), stands, crowded[stands] | np.isin(keys[stands], full)


LINKS = "key long, crowded boolean, node long, other long, weight long"
"""Rows with a key stand for documents under it; rows without one are links, with a node's weight where it meets itself."""


def link_rows(nodes: np.ndarray, keys: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Links of nodes, and for each node how many rows share its keys."""
    starts = np.flatnonzero(firsts(keys))
    counts = np.diff(np.append(starts, len(keys)))
    known, at = np.unique(nodes, return_inverse=True)
    weights = np.bincount(at, np.repeat(counts, counts), len(known)).astype(np.int64)
    pairs = np.unique(np.sort(nodes[links], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    rows = len(known) + len(pairs)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.bool_()), pa.array(np.append(known, pairs[:, 0])),
         pa.array(np.append(known, pairs[:, 1])), pa.array(np.append(weights, np.zeros(len(pairs), np.int64)))],
        ["key", "crowded", "node", "other", "weight"])


def links_in_batches(batches):
    """For batches of ``(node, symbols)``: links between their documents, and what stands for them under each key."""
    for batch in slices(batches, 4096):
        signatures = matrix(batch.column(1))
        keys = index_keys(signatures).ravel()
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], order // (CHUNKS * CHUNK_SYMBOLS)
        nodes, new = batch.column(0).to_numpy()[rows], firsts(keys)
        alone = new & np.append(new[1:], True)
        shared = np.flatnonzero(~alone)
        links, stands, crowded = linked_by_distance(keys[shared], signatures[rows[shared]], np.zeros(len(shared), np.bool_))
        yield link_rows(nodes[shared], keys[shared], links)
        kept = np.append(np.flatnonzero(alone), shared[stands])
        none = pa.nulls(len(kept), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[kept]), pa.array(np.append(np.zeros(alone.sum(), np.bool_), crowded)), pa.array(nodes[kept]), none, none],
            ["key", "crowded", "node", "other", "weight"])


def links_across_batches(batches):
    """Links between ``(key, crowded, node, symbols)`` rows that come sorted by key.

    What stands for a key that goes on in the next batch is taken along, so a key's rows are never held together.
    """
    keys, crowded, nodes = np.empty(0, np.int64), np.empty(0, np.bool_), np.empty(0, np.int64)
    signatures = np.empty((0, CHUNKS * CHUNK_SYMBOLS), np.uint16)
    for batch in batches:
        if not len(batch):
            continue
        keys = np.append(keys, batch.column(0).to_numpy())
        crowded = np.append(crowded, batch.column(1).to_numpy(zero_copy_only=False))
        nodes = np.append(nodes, batch.column(2).to_numpy())
        signatures = np.concatenate([signatures, matrix(batch.column(3))])
        links, stands, full = linked_by_distance(keys, signatures, crowded)
        yield link_rows(nodes, keys, links)
        last = keys[stands] == keys[-1]
        stands, crowded = stands[last], full[last]
        keys, nodes, signatures = keys[stands], nodes[stands], signatures[stands]


def families(classes: DataFrame) -> DataFrame:
    """``node``, ``family`` and ``weight`` (how typical it is) for classes with near signatures under a common index key.

    Signatures are only shuffled for keys that several batches have.
    """
    found = stored(classes.select("node", "symbols").mapInArrow(links_in_batches, LINKS), "index")
    in_batches = found.where("key IS NULL")
    shared = (found.where("key IS NOT NULL").select("key", "crowded", "node")
              .withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").drop("n"))
    across = (shared.join(classes.select("node", "symbols"), "node").select("key", "crowded", "node", "symbols")
              .repartition("key").sortWithinPartitions("key", F.desc("crowded"), "node").mapInArrow(links_across_batches, LINKS))
    links = stored(in_batches.union(across).groupBy("node", "other").agg(F.sum("weight").alias("weight")), "links")
    weight = links.where("node = other").select("node", "weight")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    return (components.withColumnRenamed("component", "family").join(weight, "node", "left")
            .select("node", "family", F.coalesce("weight", F.lit(0)).alias("weight")))


class Forest(dict):
    """Union-find over nodes seen so far."""

    def root(self, node: int) -> int:
        top = node
        while (up := self.setdefault(top, top)) != top:
            top = up
        while self[node] != top:
            self[node], node = top, self[node]
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self[max(a, b)] = min(a, b)


def confirmed(block: pa.Table, percent: int) -> pa.Table:
    """Links between a block's query documents and its member documents, confirmed on full sets.

    Returned as a forest: alike documents end up in one tree, which has fewer rows than documents
    even where thousands are alike.
    """
    members, queries = block.filter(pc.invert(block["is_query"])), block.filter(block["is_query"])
    forest = Forest()
    if len(members) and len(queries):
        nodes = members["node"].to_pylist()
        sets = [s.values.to_numpy() for s in members["shingles"]]
        sizes = np.array([len(s) for s in sets])
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        marked = np.zeros(len(known), np.bool_)
        for node, shingles in zip(queries["node"].to_pylist(), queries["shingles"]):
            wanted = shingles.values.to_numpy()
            at = np.searchsorted(known, wanted)
            at = at[known[np.minimum(at, len(known) - 1)] == wanted]
            marked[at] = True
            both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[at] = False
            for i in np.flatnonzero(100 * both >= percent * (sizes + len(wanted) - both)):
                forest.join(node, nodes[i])
    return pa.table({"a": pa.array(list(forest), pa.int64()),
                     "b": pa.array([forest.root(n) for n in list(forest)], pa.int64())})


def family_members(classes: DataFrame) -> DataFrame:
    """Who is compared with whom: ``node``, a ``doc_id`` with its text and that text's ``fingerprint``, ``family``, the number of ``blocks`` that
    the family's shingles fill, the node's own ``block``, the number of smaller ``parts`` for the comparison with
    the family's ``center``, and that center, its most typical document.
    """
    found = families(classes).join(classes.select("node", "doc_id", "fingerprint", "n_shingles"), "node")
    sizes = found.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"),
        F.max_by("node", F.struct("weight", "node")).alias("center"))
    return (found.join(sizes, "family")
            .select("node", "doc_id", "fingerprint", "family", "blocks", dealt("blocks").alias("block"), "parts", "center"))


def dealt(count: str) -> Column:
    """The one of ``count`` blocks or parts that a node belongs to."""
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def compared(work: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` of each query block's documents with each member block of their family.

    ``work`` has ``family``, ``query_block``, ``member_block``, ``is_query``, ``node`` and ``shingles``; every
    pair of blocks is one task's work.
    """
    return (work.groupBy("family", "query_block", "member_block")
            .applyInArrow(lambda block: confirmed(block, percent), "a long, b long"))


def confirmed_links(documents: DataFrame, classes: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs with the wanted similarity.

    Texts move once, to their family's row, and shingle sets once for each of the two comparisons; all
    planning is done on rows of a few numbers.
    """
    members = stored(family_members(classes), "members")
    texts = fingerprinted(documents).join(members.hint("merge"), ["doc_id", "fingerprint"]).dropDuplicates(["node"])
    sets = stored(with_shingles(texts, words_per_shingle), "sets")

    whole, part = F.lit(0).alias("query_block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("member_block")
    first = stored(compared(
        sets.select("family", whole, dealt("parts").alias("member_block"), F.lit(False).alias("is_query"), "node", "shingles")
        .union(sets.where("node = center").select("family", whole, part, F.lit(True).alias("is_query"), "node", "shingles")),
        percent), "links")

    near_center = first.select(F.col("a").alias("node")).union(first.select(F.col("b").alias("node"))).distinct()
    rest = stored(members.join(near_center, "node", "left_anti"), "rest")
    asked = rest.select("family", F.col("block").alias("query_block")).distinct()
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("member_block")
    work = members.join(asked, "family").select(
        "family", "query_block", F.col("block").alias("member_block"), F.lit(False).alias("is_query"), "node").union(
        rest.select("family", F.col("block").alias("query_block"), every_block, F.lit(True).alias("is_query"), "node"))
    return first.union(stored(compared(sets.select("node", "shingles").join(work.hint("merge"), "node"), percent), "links"))


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of each document.

    Documents are linked when their sets of distinct word shingles have a Jaccard similarity of at
    least ``percent`` / 100, and groups are the connected components of these links.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group)
    and ``kept`` (true for that document).

    A null or blank text has no shingles and is linked with nothing.  Rows that repeat a ``doc_id``
    count as one document.  A row without ``doc_id`` is never linked, has a null ``component_id`` and
    is kept.  An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(signatures(documents, words_per_shingle), "signatures")
    alike = rows.where("content IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(alike.groupBy("content")
                     .agg(F.min(F.struct("doc_id", "fingerprint")).alias("lead"), F.first("n_shingles").alias("n_shingles"),
                          F.first("symbols").alias("symbols"))
                     .select("content", F.xxhash64("content").alias("node"), "lead.*", "n_shingles", "symbols"), "classes")
    # A document that repeats with other texts ties these together.
    node = F.xxhash64("content")
    tied = alike.groupBy("doc_id").agg(F.min(node).alias("low"), F.max(node).alias("high")).where("low != high").select("doc_id", "low")
    ties = alike.join(tied, "doc_id").select(node.alias("a"), F.col("low").alias("b"))
    components = connected_components(confirmed_links(documents, classes, words_per_shingle, percent).union(ties))
    grouped = stored(classes.select("content", "node", "doc_id").join(components, "node", "left")
                     .withColumn("group", F.coalesce("component", "node")), "groups")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component"))
    of_class = grouped.select("content", "group").join(smallest, "group").select("content", "component")
    own = F.coalesce("component", "doc_id")
    return (rows.select("doc_id", "n_shingles", "content").join(of_class, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of documents that :func:`near_duplicate_groups` keeps, with all their columns."""
    dropped = near_duplicate_groups(documents, words_per_shingle, percent).where("NOT kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)

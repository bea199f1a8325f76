"""Duplicates, benchmark leaks, quality and the pipeline on small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import near_duplicates
from tidemark.llm.decontaminate import contaminated_documents, without_contaminated
from tidemark.llm.exact_duplicates import exact_duplicate_groups, without_exact_duplicates
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.jobs import quality_scores


def test_exact_duplicates_keep_the_largest_id(frame):
    texts = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "a"), (None, "c"), (None, "c"), (7, "d"), (7, "d"), (8, "A")]
    rows = exact_duplicate_groups(frame(texts)).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows if r.doc_id in (1, 2, 3, 4, 5, 8)}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in by_id.items()} == {
        1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 8: (8, 1, True)}
    assert by_id[3].text_sha256 == hashlib.sha256(b"b").hexdigest()
    kept = without_exact_duplicates(frame(texts))
    assert sorted((t or "") for t in (r.text for r in kept.collect())) == ["", "A", "a", "b", "c", "d"]
    marked = frame(texts).withColumn("key", F.col("doc_id") + 1).withColumn("nth", F.lit("n"))
    assert {(r.doc_id, r.key, r.nth) for r in without_exact_duplicates(marked).collect() if r.doc_id} == {
        (k, k + 1, "n") for k in (2, 3, 5, 7, 8)}
    assert kept.columns == frame(texts).columns and without_exact_duplicates(frame([])).count() == 0


def components(texts, width=4):
    """Groups by comparing all pairs of full shingle sets."""
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


@pytest.mark.parametrize("largest", [1_000_000, 300])
def test_near_duplicates_equal_all_pairs(frame, prose, monkeypatch, largest):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", largest)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", largest // 2)
    r, texts = random.Random(4), {0: None, 1: " \n", 2: "one two", 3: "ONE  two", 4: "one"}
    for i in range(12):
        base = prose(i).split()
        for j in range(12):  # copies of the base and of earlier copies, with one to five words changed
            for _ in range(r.randint(0, 5)):
                base[r.randrange(len(base))] = f"w{r.random()}"
            texts[len(texts)] = " ".join(base)
            base = prose(i).split() if j % 3 else base
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicate_groups(frame(texts), 4).collect()}
    assert got == components(texts)


def test_leaks_with_substitutions_are_found(spark, frame, prose):
    item = prose(500, 30)
    changed = item.split()
    changed[4], changed[17] = "other", "words"
    texts = {1: prose(1) + " " + item + " " + prose(2), 2: prose(3) + "\n" + " ".join(changed).upper() + "!", 3: prose(4),
             4: None, 5: " ".join(item.split()[:8])}
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (12, item)], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_documents(frame(texts), benchmark).collect()}
    assert set(found) == {1, 2} and found[1].item_id == 9
    assert (found[1].n_windows, found[1].first_word, found[1].last_word) == (19, 60, 89)
    assert {r.doc_id for r in without_contaminated(frame(texts), benchmark).collect()} == {3, 4, 5}


def test_quality_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 40 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_pipeline_stages_keep_document_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
    assert corpus_pipeline.run(spark, sf0001).count() > 0

"""Forms that are easily missed: short benchmark items, wrapped notices, spelled-out addresses, repeated ids.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import decontaminate as dc
from tidemark.llm.licences import file_licences
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.personal_data import find_personal_data


def windows(text):
    return re.findall(r"[^\W_]+", text.lower())


def searched(documents, items):
    """Documents that share a passage with an item, by comparing every window with every other."""
    found = set()
    for doc, text in documents.items():
        said = windows(text)
        for item in map(windows, items.values()):
            n = min(len(item), dc.WINDOW)
            allowed = dc.SUBSTITUTIONS if n == dc.WINDOW else 0
            if 0 < n < dc.LEAST_INSIDE and said != item:
                continue
            if n and any(sum(a != b for a, b in zip(said[i:i + n], item[j:j + n])) <= allowed
                         for i in range(len(said) - n + 1) for j in range(len(item) - n + 1)):
                found.add(doc)
    return found


def test_leaks_against_comparing_all_windows(spark, frame):
    r = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    items = {i: " ".join(r.choices(vocabulary, k=r.randint(1, 20))) for i in range(60)}
    documents = {}
    for i in range(150):
        said = r.choices(vocabulary, k=r.randint(0, 30))
        if i % 2:
            part = items[r.randrange(60)].split()[:r.randint(4, 20)]
            for _ in range(r.randint(0, 3)):
                part[r.randrange(len(part))] = "other"
            said[3:3] = part
        documents[i] = " ,".join(said)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {x.doc_id for x in dc.contaminated_documents(frame(documents), benchmark).collect()}
    assert got == searched(documents, items) and 20 < len(got) < 140


def test_leak_extent_and_scripts_without_spaces(spark, frame):
    items = spark.createDataFrame([(1, "Which of these five rivers is longest?"), (2, "東京は日本の首都ですか"), (3, "yes")], "item_id long, text string")
    found = dc.contaminated_documents(frame({1: "... so: which of these five rivers is longest", 2: "問題、東京は日本の首都ですか。", 3: "Yes!", 4: "oh yes"}), items)
    assert {r.doc_id: (r.item_id, r.first_word, r.last_word) for r in found.collect()} == {1: (1, 1, 7), 2: (2, 2, 12), 3: (3, 0, 0)}


def test_wrapped_notices(spark):
    gpl = """import os
# Copyright someone
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful
x = 1
"""
    c = "/*\n * Licensed under the Apache License, Version 2.0\n * (the \"License\"); you may not use this file\n * except in compliance with the License.\n */\nint x;"
    rows = [("a.py", gpl.format(3)), ("b.py", gpl.format(2).replace("software:", "software;")), ("c.c", c)]
    got = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a.py": "GPL-3.0", "b.py": "GPL-2.0", "c.c": "Apache-2.0"}


@pytest.mark.parametrize("address", ["info [at] example.com", "KIM AT MAIL DOT ORG", "kim [dot] lee [at] mail [dot] example [dot] com", "jo at mail dot org"])
def test_spelled_addresses(frame, address):
    text = f"please write to {address} for more"
    spans = find_personal_data(frame({1: text, 2: "we met at noon. A dot on the map (at last) was it."})).collect()
    assert {r.doc_id: r.spans for r in spans} == {1: f"spelled_email:16:{16 + len(address)}", 2: ""}


def test_near_copies_of_a_repeated_id(frame, prose):
    one, other = prose(1), prose(2)
    rows = frame([(5, one), (5, other), (7, one), (9, one + " more"), (8, other + " more"), (6, prose(3))])
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(rows, 4, 80).collect()}
    assert got == {(5, 5), (7, 5), (9, 5), (8, 5), (6, 6)}

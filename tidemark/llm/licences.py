"""Licences of files: TF-IDF similarity to licence templates, then inheritance along directories.

A file's own licence comes from its header, the lines that speak of licences; comment lines that follow each other are
one statement, as notices are often wrapped.  A licence file such as
``LICENSE`` or ``COPYING`` is compared as a whole, also with the full licence texts in ``licence_texts``.
Both sides are sparse vectors of word weights (term frequency times inverse document frequency over the
templates) and are compared by their cosine.  An SPDX tag names its licence exactly and is taken as it
stands.  A file without a licence of its own inherits that of the licence file in the nearest directory
above it.

Everything is DataFrame expressions and joins.  Inheritance is worked out once per directory, so a
directory with very many files costs one row in the search.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored

# Opening statements by which licences are declared, under their SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of "
           "this software and associated documentation files.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License, version 3, as published by the Free Software Foundation.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License, version 2, as published by the Free Software Foundation.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met. BSD License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License, "
                    "CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License, "
                    "CC BY-SA 4.0.",
    "LGPL-3.0": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License, version 3, as published by the Free Software Foundation.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License, version 2.1, as published by the Free Software Foundation.",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                "General Public License, version 3, as published by the Free Software Foundation.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted. ISC License.",
}
# Short forms of the same declarations, compared as templates of their own.
SHORT_FORMS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Distributed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "ISC": "Released under the ISC License.",
}
HEADER = r"(?i)licen[cs]e|permission is hereby|redistribut"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
SPDX_TAG = rf"(?i:SPDX-Licen[cs]e-Identifier):[ \t]*({_SPDX_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_ID})*)"
COMMENT_GOES_ON = r"\n[ \t]*(?://+|/?\*+|#+|--+|;+|%+)[ \t]*(?=[^\s/*])"
"""A line break before a comment line that says something; an empty comment line ends a statement."""

THRESHOLD = 0.6
FULL_TEXT_THRESHOLD = 0.7
"""Full texts share much wording: an unrelated licence reached 0.67, copies of a listed one 0.72 and more."""


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and full texts of licences."""
    files = (f for f in resources.files("tidemark.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files)


def template_vectors(texts: list[tuple[str, str]]) -> tuple[dict[str, float], float, list[tuple[str, dict[str, float]]]]:
    """Inverse document frequencies, that of an unknown word, and each template's unit vector."""
    counts = [Counter(re.findall("[a-z0-9]+", t.lower())) for _, t in texts]
    seen = Counter(w for c in counts for w in c)
    idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in seen.items()}
    vectors = []
    for (name, _), c in zip(texts, counts):
        weights = {w: (1 + math.log(n)) * idf[w] for w, n in c.items()}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        vectors.append((name, {w: x / norm for w, x in weights.items()}))
    return idf, math.log(1 + len(texts)) + 1, vectors


def scored_statements(statements: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``statement``, ``licence`` and ``score``: the SPDX tag or else the most similar template of each distinct text."""
    idf, unknown, vectors = template_vectors(templates)
    weights = statements.sparkSession.createDataFrame(
        [(w, value, [v.get(w, 0.0) for _, v in vectors]) for w, value in idf.items()],
        "word string, idf double, in_template array<double>")
    words = F.split(F.lower("statement"), "[^a-z0-9]+")
    counted = (statements.select("statement").distinct().select("statement", F.explode(words).alias("word"))
               .where("word != ''").groupBy("statement", "word").agg(F.count("*").alias("n")))
    weighed = counted.join(F.broadcast(weights), "word", "left").select(
        "statement", ((1 + F.log("n")) * F.coalesce("idf", F.lit(unknown))).alias("weight"), "in_template")
    shared = [F.coalesce(F.sum(F.col("weight") * F.col("in_template")[i]), F.lit(0.0)) for i in range(len(vectors))]
    best = F.greatest(*[F.struct((x / F.sqrt(F.sum(F.pow("weight", F.lit(2))))).alias("score"), F.lit(name).alias("licence"))
                        for x, (name, _) in zip(shared, vectors)])
    tag = F.regexp_replace(F.regexp_extract("statement", SPDX_TAG, 1), r"(-only|-or-later|\+)(?=[ \t)]|$)", "")
    return weighed.groupBy("statement").agg(best.alias("best")).select(
        "statement", F.when(tag != "", tag).otherwise(F.col("best.licence")).alias("licence"),
        F.when(tag != "", 1.0).otherwise(F.col("best.score")).alias("score"))


def directory(path: Column) -> Column:
    """The folder of a path; the top folder is an empty string."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def statements(text: Column) -> Column:
    """A text's lines, with comment lines that follow each other as one."""
    mark = "\x01"
    pieces = F.split(F.regexp_replace(F.concat(F.lit("\n"), F.translate(text, mark, " ")), COMMENT_GOES_ON, mark), "\n")
    code = F.transform(pieces, lambda p: F.substring_index(p, mark, 1))
    comments = F.transform(pieces, lambda p: F.translate(F.substr(p, F.locate(mark, p) + 1), mark, " "))
    return F.concat(code, F.filter(comments, lambda c: c != ""))


def own_licences(files: DataFrame, threshold: float) -> DataFrame:
    """``path``, ``licence`` and ``score`` of files that state a licence themselves."""
    is_licence = F.col("path").rlike(LICENCE_FILE)
    lines = F.when(is_licence, F.array("text")).when(F.col("text").rlike(HEADER), statements(F.col("text")))
    stated = files.where("path IS NOT NULL").select("path", is_licence.alias("whole"), F.explode(lines).alias("statement"))
    stated = stored(stated.where(F.col("whole") | F.col("statement").rlike(HEADER)), "licence-statements")
    short = scored_statements(stated, [*TEMPLATES.items(), *SHORT_FORMS.items()]).where(F.col("score") >= threshold)
    full = scored_statements(stated.where("whole"), full_texts()).where(F.col("score") >= FULL_TEXT_THRESHOLD)
    return (stated.select("path", "statement").join(short.union(full), "statement")
            .groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best"))
            .select("path", "best.licence", "best.score"))


def inherited_licences(files: DataFrame, own: DataFrame) -> DataFrame:
    """``folder``, ``above`` (the nearest licence file) and its ``licence``, for folders that have one above."""
    granting = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("ancestor")).agg(
        F.max(F.struct("score", "licence", "path")).alias("grant"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    folders = files.where("path IS NOT NULL").select(directory(F.col("path")).alias("folder")).distinct()
    return (folders.select("folder", F.explode(F.array_distinct(above)).alias("ancestor")).join(granting, "ancestor")
            .groupBy("folder").agg(F.max_by("grant", F.length("ancestor")).alias("grant"))
            .select("folder", F.col("grant.path").alias("above"), F.col("grant.licence").alias("granted")))


def file_licences(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` (folders separated by ``/``) and ``text``.  Returns one row per input row:
    ``path``, ``licence`` (null where none is known), ``score`` (cosine of the file's own statement, 1 for an
    SPDX tag; null without one) and ``inherited_from`` (the licence file above, where the licence is inherited).

    A file's own statement goes before an inherited one.  Null and empty texts state nothing but inherit.
    A row without path has no licence.  Rows with one path count as one file for what they state.  Equal
    scores go to the later identifier in the alphabet.  An empty table gives an empty result; other columns
    are ignored.
    """
    own = own_licences(files, threshold)
    above = inherited_licences(files, own)
    rows = files.select("path", directory(F.col("path")).alias("folder"))
    return rows.join(own, "path", "left").join(above, "folder", "left").select(
        "path", F.coalesce("licence", "granted").alias("licence"), "score",
        F.when(F.col("licence").isNull(), F.col("above")).alias("inherited_from"))

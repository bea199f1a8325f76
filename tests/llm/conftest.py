"""Small made-up documents with odd rows, shared by the tests of the training-data operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, score string, node long"


@pytest.fixture(scope="session")
def frame(spark):
    """Builds documents; the extra columns clash with names that operators use inside."""

    def build(texts):
        rows = [(i, t, "en", None, None, "x", None, 1) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """Different invented sentences by number."""
    import random

    def text(seed, words=60):
        r = random.Random(seed)
        return " ".join("".join(r.choices("abdeghiklmnorstu", k=r.randint(2, 8))) for _ in range(words))

    return text

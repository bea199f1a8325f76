"""Token counts and token ids of whole texts, with a shortcut for words that are one token.

A byte-level BPE tokenizer never merges across the start of a space-led word, so
a text is the sequence of its space-led words and each word can be encoded alone
(:func:`splits_at_spaces` names the rare texts for which that is not so).  Before
any text is read, every vocabulary string of that shape is encoded alone; those
that come back as one token are proven and counted without merging.  Only the
remaining words go through the tokenizer's merges, once per word and task.

Texts that hold one of the tokenizer's added tokens, or runs of white space that
a split at spaces would cut, are encoded whole by the library, so results always
equal the library's.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_WORDS = 600_000
"""Merged words kept per task; later new words are merged each time they occur."""

LONGEST_REMEMBERED = 48
"""Longer words are merged without being kept, so that kept words stay small."""

BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""How byte-level BPE tokenizers cut a text before merging."""

_CUT_RUN = re.compile(r"\s (?:\s|\Z)")


def splits_at_spaces(text: str) -> bool:
    """Whether splitting ``text`` at its spaces never cuts a run of white space inside."""
    return _CUT_RUN.search(text) is None


class WordIds(dict):
    """Maps a word, without its leading space, to the little-endian 32-bit ids of ``" " + word``."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranked = ranked_merges(definition)
        self.update(self.proven_words())

    def proven_words(self) -> dict[str, bytes]:
        """Vocabulary strings that start with a space and encode alone as exactly one token."""
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        strings = [s for s in self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
                   if s.startswith(" ") and "�" not in s]
        encoded = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return {s[1:]: _packed(e.ids) for s, e in zip(strings, encoded) if len(e.ids) == 1}

    def whole(self, text: str) -> bytes:
        """Ids of a text encoded by the library in one piece."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = _packed(self.ranked.encode_ordinary(" " + word)) if self.ranked else self.whole(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text, equal to the library's."""
        if any(a in text for a in self.added) or not splits_at_spaces(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    others = [b for b in range(256) if b not in set(plain)]
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


def ranked_merges(definition: str) -> tiktoken.Encoding | None:
    """A faster merger for one word, where the tokenizer's ids are proven to follow its merge order.

    It holds for a plain byte-level BPE vocabulary whose n-th merge makes the n-th id after the 256
    bytes; for any other tokenizer this returns None and words go through the library itself.
    """
    d = json.loads(definition)
    model, cut = d["model"], d.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocab = model["vocab"] if model.get("type") == "BPE" else {}
    plain = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
             and not d.get("normalizer") and not model.get("ignore_merges"))
    if not plain or any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in s): i for s, i in vocab.items() if i < 256 + len(merges)}
    return tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The word table of a tokenizer, built once per Python worker."""
    return WordIds(definition)


def read_definition(tokenizer_path: str) -> str:
    """The tokenizer file's text; it is shipped to the tasks, so executors need no copy of the file."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut record batches into short ones, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no special tokens added), ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows
    are counted each; an empty table gives an empty result.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches):
        ids = word_ids(definition.value)
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(ids.encode(t)) // 4 for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    key = documents.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

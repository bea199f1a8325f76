"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 500_000

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FINISH = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash and remembers it while there is room."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = value
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _FINISH
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words_per_shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    ASCII letters are lower-cased and words are runs of anything but ASCII white space.  A text with
    fewer words than a shingle has its whole word sequence as its only shingle; one without words
    has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mixed(out + values[i:len(values) - width + 1 + i])
    return np.unique(out)

"""Word and n-gram hashing shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these six characters,
unlike ``str.split()``, which knows more kinds of white space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\f\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_WORDS = 400_000


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive values of ``h``."""
    size = len(h) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = h[:size].astype(np.uint64)
    for j in range(1, n):
        out = out * _MULTIPLIER + h[j : j + size]
    return mixed(out)


def text_chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Splits texts into words, a bounded number of words at a time.

    Yields the position of the first text of each chunk and the words of its texts. Word
    objects take many times the memory of the text, so a whole batch is never split at once.
    """
    first, chunk, total = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append(split_words(text))
        total += len(chunk[-1])
        if total >= _CHUNK_WORDS:
            yield first, chunk
            first, chunk, total = i + 1, [], 0
    if chunk:
        yield first, chunk


def word_count(text: Column) -> Column:
    """The number of words of a text column as a bigint; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(GAP_CHARS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, GAP_PATTERN))).otherwise(0).cast("bigint")

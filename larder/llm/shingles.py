"""Hashes of words and word sequences, computed per text with numpy inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text, in UTF-8, cut at the six ASCII blanks; ``lower`` folds A to Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def sequence_hashes(words: Sequence[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words; none if there are fewer words."""
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * _FACTOR + single[k:k + count]
    return mix(total)


def shingle_set(words: Sequence[bytes], length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words. A shorter text is one shingle as a
    whole, and a text without words has none."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(sequence_hashes(words, min(length, len(words))))


def streams(batches: Iterator[pa.RecordBatch],
            keys: Sequence[str]) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Consecutive rows with equal ``keys``, across batches; the input is sorted by them."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: tuple(row[k] for k in keys))

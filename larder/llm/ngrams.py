"""Word streams and fingerprints of word sequences, computed with numpy inside Spark's tasks.

A fingerprint is a Rabin-Karp hash: prefix sums of a polynomial in the words' hashes give the hash of
any run of words by one subtraction, so all runs of one length cost a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from larder.llm.shingles import mix

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(BASE, -1, 1 << 64)
TEXT_AT_ONCE = 4_000_000  # characters of text held as words at a time


def slices(batches: Iterator[pa.RecordBatch], size: int = TEXT_AT_ONCE) -> Iterator[list[tuple]]:
    """The rows of ``batches`` in lists of about ``size`` characters; the last column is the text,
    and NULL texts become empty."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append((*row[:-1], row[-1] or ""))
            held += len(rows[-1][-1])
            if held >= size:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def number_words(words: list[bytes], by_hash: bool = False) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """A number for each word, the distinct words in the order of their numbers, and their hashes.

    Words are told apart by their bytes, or in half the time ``by_hash``: 64 bits, which mix up two of a
    million words once in 40 million times.
    """
    if by_hash:
        codes, hashes = pd.factorize(word_hashes(words))
    else:
        codes = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.zeros(int(codes.max(initial=-1)) + 1, np.int64)
    first[codes[::-1]] = np.arange(len(words))[::-1]
    distinct = [words[at] for at in first]
    return codes, distinct, hashes if by_hash else word_hashes(distinct)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Fingerprints:
    """Fingerprints of all runs of words in one stream, given the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, len(hashes)))))
        self.back = _powers(INVERSE, len(hashes))

    def of_length(self, length: int) -> np.ndarray:
        """One fingerprint for each run of ``length`` words, by the run's first word."""
        count = max(0, len(self.back) - length + 1)
        return mix((self.sums[length:length + count] - self.sums[:count]) * self.back[:count]
                   + np.uint64(length))

"""A log-frequency Bloom filter: approximate counts of many keys in about two bytes a key.

A key with count c is entered 1 + floor(log2 c) times, each time with the next number. Reading it
back asks for key and number until one is missing, so counts come back as powers of two, never
below the true one, and a wrong answer gets less likely with every number it is off by.

The bits lie in chunks of 1 MB, and a key's bits all lie in one chunk. Each chunk is filled by one
task, so a filter of any size is built without holding it in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shingles import mix

CHUNK_BITS = 1 << 23
BITS_PER_ENTRY = 10
PROBES = 7  # bits set for an entry: with ten bits an entry, 0.8% of absent keys look present
_STEP = 0xD1B54A32D192ED03


def levels(count: Column) -> Column:
    """How many times a key with this count is entered."""
    return F.length(F.bin(count)).cast("int")


def chunk_of(key: Column, chunks: int) -> Column:
    """The chunk that holds a key, by the upper half of its hash."""
    return F.shiftright(F.shiftrightunsigned(key, 32) * F.lit(chunks).cast("bigint"), 32).cast("int")


def _hashes(keys: np.ndarray, number: int) -> np.ndarray:
    return mix(keys + np.uint64(number * _STEP % (1 << 64)))


def _place(hashes: np.ndarray, probe: int) -> np.ndarray:
    """The bit, within its chunk, that one probe of each entry looks at."""
    return (hashes + np.uint64(probe) * (hashes >> np.uint64(40))).astype(np.uint32) & np.uint32(CHUNK_BITS - 1)


def fill(counts: DataFrame, chunks: int, part: range | None = None) -> DataFrame:
    """``chunk, bits`` for ``counts`` (``key`` bigint, ``n`` bigint of 1 or more), or for a ``part`` of the chunks."""
    part = part or range(chunks)

    def chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = None, None
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()),
             pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["chunk", "bits"])
        for batch in batches:
            chunk, key, level = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            edges = np.flatnonzero(np.concatenate(([True], chunk[1:] != chunk[:-1], [True]))) if len(chunk) else [0]
            for start, end in zip(edges[:-1], edges[1:]):
                if chunk[start] != current:
                    if current is not None:
                        yield row()
                    current, bits = int(chunk[start]), np.zeros(CHUNK_BITS, bool)
                keys = key[start:end].view(np.uint64)
                for number in range(1, int(level[start:end].max()) + 1):
                    entered = _hashes(keys[level[start:end] >= number], number)
                    for probe in range(PROBES):
                        bits[_place(entered, probe)] = True
        if current is not None:
            yield row()

    return (counts.select(chunk_of(F.col("key"), chunks).alias("chunk"), "key", levels(F.col("n")).alias("level"))
            .where(F.col("chunk").between(part[0], part[-1])).repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(chunk_rows, "chunk int, bits binary"))


class CountFilter:
    """Chunks of a filter, ready to be asked: all, or those of ``part``."""

    def __init__(self, chunks: int, filled: Iterable[tuple[int, bytes]], part: range | None = None):
        self.chunks, self.part = chunks, part or range(chunks)
        self.bits = np.zeros((len(self.part), CHUNK_BITS // 8), np.uint8)
        for chunk, bits in filled:
            self.bits[chunk - self.part[0]] = np.frombuffer(bits, np.uint8)

    @classmethod
    def collect(cls, counts: DataFrame, chunks: int, part: range | None = None) -> "CountFilter":
        """The filter, or a ``part`` of its chunks, on the driver, to be broadcast; each chunk takes 1 MB."""
        return cls(chunks, fill(counts, chunks, part).collect(), part)

    def _chunk(self, keys: np.ndarray) -> np.ndarray:
        return (((keys >> np.uint64(32)) * np.uint64(self.chunks)) >> np.uint64(32)).astype(np.int64)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        """Which keys belong to the chunks held here; only these can be asked for."""
        chunk = self._chunk(keys)
        return (chunk >= self.part[0]) & (chunk <= self.part[-1])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """For each key, how many entries are found in a row; 0 for an absent key."""
        start = (self._chunk(keys) - self.part[0]) * self.bits.shape[1]
        bits = self.bits.ravel()
        found = np.zeros(len(keys), np.int8)
        rows, number = np.arange(len(keys)), 0
        while len(rows):
            found[rows] = number
            number += 1
            hashes, left = _hashes(keys[rows], number), start[rows]
            for probe in range(PROBES):  # a row leaves at its first missing bit
                at = _place(hashes, probe)
                has = np.flatnonzero(bits[left + (at >> np.uint32(3))] >> (at & np.uint32(7)).astype(np.uint8) & 1)
                if len(has) < len(rows):
                    rows, hashes, left = rows[has], hashes[has], left[has]
        return found


def chunks_for(entries: int) -> int:
    """Chunks that hold so many entries at the planned rate of errors."""
    return max(1, -(-entries * BITS_PER_ENTRY // CHUNK_BITS))

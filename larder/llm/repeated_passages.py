"""Remove passages that occur more than once in a corpus, word for word.

A window of words is repeated if its exact words also start anywhere else, and every word of a
repeated window is removed. Comparing all windows directly would move each word many times, so:

1. Every window is named by its minimiser, the smallest hash among the short word sequences in
   it. Equal windows have equal minimisers, and neighbouring windows mostly share theirs.
2. A run of windows with one minimiser can only hold a repeat if that minimiser turns up in
   another run (or the run repeats itself). The other runs, most of a corpus, go no further.
3. The words of each remaining run travel as one packed string to its minimiser's bucket, where
   its windows are sorted and counted.

Windows of very common minimisers travel one by one instead, spread over many buckets, where
equal ones arrive side by side and need no memory to count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import shingles
from larder.session import new_work_dir
from larder.sources.raw import read_input

WINDOW = 35
SEQUENCE = 6  # words hashed for a minimiser
COMMON_RUNS = 50_000  # a bucket with more runs than this is spread


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def runs_of(words: list[bytes], window: int, sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: minimiser, first window, number of windows, and
    whether the run holds two equal windows."""
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool)
    short = shingles.sequence_hashes(words, sequence)
    lowest = _lowest(short, window - sequence + 1)
    starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    lengths = np.diff(np.append(starts, len(lowest)))
    twice = np.zeros(len(starts), bool)
    if len(np.unique(short)) < len(short):
        whole = shingles.sequence_hashes(words, window)
        run = np.repeat(np.arange(len(starts)), lengths)
        order = np.lexsort((whole, run))
        equal = (whole[order][1:] == whole[order][:-1]) & (run[order][1:] == run[order][:-1])
        twice[run[order][1:][equal]] = True
    return lowest[starts].view(np.int64), starts, lengths, twice


def _ranges(starts: list[int], window: int) -> list[tuple[int, int]]:
    """Word ranges covered by windows at the rising ``starts``."""
    merged: list[list[int]] = []
    for start in starts:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = start + window
        else:
            merged.append([start, start + window])
    return [(a, b) for a, b in merged]


def _repeats_in_bucket(rows: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """``doc_id, from, to`` for the repeated windows of one bucket; ``rows`` come sorted by their
    packed words, so copies of a run are cut into windows once."""
    windows: dict[bytes, list[bytes]] = {}
    counts: Counter = Counter()
    for packed, copies in Counter(row["packed"] for row in rows).items():
        ends = [*accumulate(len(w) + 1 for w in packed.split())]
        begins = [0, *ends]
        windows[packed] = [xxhash.xxh3_128_digest(packed[begins[i]:ends[i + window - 1] - 1])
                           for i in range(len(ends) - window + 1)]
        for digest in windows[packed]:
            counts[digest] += copies
    for row in rows:
        starts = [row["start"] + i for i, digest in enumerate(windows[row["packed"]]) if counts[digest] > 1]
        for a, b in _ranges(starts, window):
            yield row["doc_id"], a, b


def _repeats_in_order(rows: Iterator[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """The same for single windows that arrive sorted: a repeat has an equal neighbour."""
    last, told = None, False
    for row in rows:
        same = last is not None and last["packed"] == row["packed"]
        if same and not told:
            yield last["doc_id"], last["start"], last["start"] + window
        if same:
            yield row["doc_id"], row["start"], row["start"] + window
        last, told = row, same


def repeated_ranges(docs: DataFrame, window: int = WINDOW, sequence: int = SEQUENCE,
                    common_runs: int = COMMON_RUNS) -> DataFrame:
    """``doc_id, ranges`` for the documents of ``docs`` (``doc_id, text``) with repeated windows:
    the word ranges to remove, unordered and possibly overlapping."""
    spark = docs.sparkSession

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found.append(runs_of(shingles.words_of(text), window, sequence))
                ids.append(np.full(len(found[-1][0]), doc_id, np.int64))
            if found:
                columns = [np.concatenate(ids), *(np.concatenate(c) for c in zip(*found))]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "minimiser", "start", "n", "twice"])

    path = new_work_dir(spark, "passage-runs")
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        find_runs, "doc_id bigint, minimiser bigint, start int, n int, twice boolean").write.parquet(path)
    runs = spark.read.parquet(path)
    shared = (runs.groupBy("minimiser").agg(F.count("*").alias("runs"), F.max("twice").alias("twice"))
              .where("runs > 1 or twice").select("minimiser", "runs"))
    wanted = (runs.select("doc_id", "minimiser", "start", "n").join(shared, "minimiser").groupBy("doc_id")
              .agg(F.collect_list(F.struct("minimiser", "start", "n", "runs")).alias("wanted")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["minimiser", "part", "doc_id", "start", "packed"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = shingles.words_of(text) if found else []
                for run in found or ():
                    first, last = run["start"], run["start"] + run["n"] + window - 1
                    if run["runs"] <= common_runs:
                        rows.append((run["minimiser"], -1, doc_id, first, b" ".join(words[first:last])))
                    else:
                        parts = 16 * (run["runs"] // common_runs + 1)
                        for at in range(first, first + run["n"]):
                            packed = b" ".join(words[at:at + window])
                            rows.append((run["minimiser"], xxhash.xxh3_64_intdigest(packed) % parts,
                                         doc_id, at, packed))
                    size += last - first
                if size > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                zip(*found), (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "from", "to"])

        def repeats() -> Iterator[tuple[int, int, int]]:
            for key, rows in shingles.streams(batches, ("minimiser", "part")):
                if key[1] < 0:
                    yield from _repeats_in_bucket(list(rows), window)
                else:
                    yield from _repeats_in_order(rows, window)

        found = []
        for repeat in repeats():
            found.append(repeat)
            if len(found) == 50_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    packed = _texts(docs).join(wanted, "doc_id", "left").select("doc_id", "text", "wanted").mapInArrow(
        pack, "minimiser bigint, part int, doc_id bigint, start int, packed binary")
    return (packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part", "packed")
            .mapInArrow(count, "doc_id bigint, from int, to int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges")))


def _texts(docs: DataFrame) -> DataFrame:
    """What both joins with the texts read; being equal, they share one shuffle."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def remove_repeats(docs: DataFrame, window: int = WINDOW, sequence: int = SEQUENCE,
                   common_runs: int = COMMON_RUNS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the remaining words, unchanged and joined by one space. Texts shorter than a
    window lose nothing; NULL and empty texts have no words. IDs are unique whole numbers; rows
    that repeat one lose what any of them would.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = shingles.words_of(text)
                keep = np.ones(len(words), bool)
                for r in ranges or ():
                    keep[r["from"]:r["to"]] = False
                kept = [words[i] for i in np.flatnonzero(keep)] if ranges else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    ranges = repeated_ranges(docs, window, sequence, common_runs)
    return _texts(docs).join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, removed words, and a digest of what is kept."""
    return remove_repeats(read_input(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

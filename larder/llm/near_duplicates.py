"""Group near-duplicate documents by the similarity of their word shingles.

1. Each document's shingle set is sampled by MinHash. The samples are hashed in bands to find
   candidates, and folded into an odd sketch: a bitmap in which every sample flips one bit. Two
   sketches differ in about as many bits as the samples do, so the bits set in their XOR tell
   high similarities apart at little cost.
2. Documents that share a band are linked to the smallest of that band, never to one another.
   The connected components of these links hold every candidate pair.
3. Inside a component, sketches rule out most pairs, full sets confirm the others, and only
   links that join two groups are kept. A large component is cut into blocks, and each pair of
   blocks is one piece of work, so no task holds more than two blocks.
4. The connected components of the confirmed links are the groups.

Documents with the same words are one candidate throughout, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import shingles
from larder.operators.linkage import connected_components
from larder.session import new_work_dir, written
from larder.sources.raw import read_input

SHINGLE = 5
PERCENT = 85  # least similarity of a link: shared shingles per hundred of the union

BANDS, BAND_ROWS = 25, 5  # at least so many bands, of so many samples each
SKETCH_BITS = 512
# A block holds this many documents and about this many shingles at most.
BLOCK_DOCS, BLOCK_SHINGLES = 4_000, 4_000_000
MAX_BROADCAST_ROWS = 200_000


def band_count(percent: int) -> int:
    """Bands of which a pair of that similarity shares none with a probability below one in a million."""
    return max(BANDS, math.ceil(math.log(1e-6) / math.log(1 - (min(percent, 99) / 100) ** BAND_ROWS)))


@cache
def _hash_functions(samples: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd factor and a shift for each sample."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(0, 2**63, samples, dtype=np.uint64)


def min_hashes(shingle_set: np.ndarray, samples: int, chunk: int = 4_096) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    factors, shifts = _hash_functions(samples)
    lowest = np.full(samples, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingle_set), chunk):
        part = shingle_set[None, at:at + chunk] * factors[:, None] + shifts[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One hash per band of samples, different for equal samples in different bands."""
    factors, shifts = _hash_functions(len(samples))
    rows = samples.reshape(-1, BAND_ROWS)
    return shingles.mix((shingles.mix(rows) * factors[:BAND_ROWS]).sum(axis=1) + shifts[:len(rows)]).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap with the bits set that an odd number of samples falls on."""
    places = shingles.mix(samples ^ _hash_functions(len(samples))[1]) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8))


def _most_different_bits(percent: int) -> int:
    """XOR bits that a pair of that similarity stays below, but for one in about 10 million."""
    samples = band_count(percent) * BAND_ROWS
    differing = samples * (1 - percent / 100)
    margin = 5.2 * (differing * percent / 100) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * (differing + margin)))) + samples // 14


def sketch_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, digest, n_shingles, bands, sketch`` for ``docs`` (``doc_id, text``), with enough
    bands to find pairs of ``percent`` similarity."""
    n_samples = band_count(percent) * BAND_ROWS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = shingles.words_of(text, lower=True)
                found = shingles.shingle_set(words, shingle)
                samples = min_hashes(found, n_samples)
                rows.append((xxhash.xxh3_128_digest(b" ".join(words)), len(found),
                             band_keys(samples) if len(found) else [], odd_sketch(samples).tobytes()))
            digest, n, bands, bits = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digest, pa.binary()), pa.array(n, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "digest", "n_shingles", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, digest binary, n_shingles bigint, bands array<bigint>, sketch binary")


def confirm(members: list[dict], shingle: int, percent: int) -> list[tuple[int, int]]:
    """Links between ``members`` that have at least ``percent`` of their shingles in common.

    Members have ``doc_id, text, sketch, block, low, high``; with two blocks, only pairs from
    different ones are compared. Pairs already connected by other links are skipped, so there
    are fewer links than members.
    """
    sets = [shingles.shingle_set(shingles.words_of(m["text"], lower=True), shingle) for m in members]
    # Dense numbers for the shingles make an intersection a lookup per element.
    vocabulary, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint64).reshape(len(members), -1)
    blocks = np.array([m["block"] for m in members])
    across = members[0]["low"] != members[0]["high"]
    group = np.arange(len(members))
    marked = np.zeros(len(vocabulary), bool)
    limit, links = _most_different_bits(percent), []
    for i in range(len(members) - 1):
        rest = slice(i + 1, None)
        near = ((np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1) <= limit)
                & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])))
        if across:
            near &= blocks[rest] != blocks[i]
        candidates = np.flatnonzero(near & (group[rest] != group[i])) + i + 1
        if not len(candidates):
            continue
        marked[sets[i]] = True
        for j in candidates:
            if group[i] == group[j]:
                continue
            shared = np.count_nonzero(marked[sets[j]])
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                group[group == group[j]] = group[i]
                links.append((members[i]["doc_id"], members[j]["doc_id"]))
        marked[sets[i]] = False
    return links


def _links(docs: DataFrame, candidates: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links ``src, dst`` among ``candidates`` (``node, component, n_shingles, sketch``)."""
    sizes = candidates.groupBy("component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = (candidates.join(sizes.select("component", blocks.alias("blocks")), "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .select("node", "component", "sketch", "blocks", "block").checkpoint())
    if members.count() <= MAX_BROADCAST_ROWS:
        members = F.broadcast(members)
    other = F.col("other")
    work = (docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(members, "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.col("node").alias("doc_id"), "text", "component", "sketch", "block",
                    F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    keys = ("component", "low", "high")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in shingles.streams(batches, keys):
            links = confirm(list(members), shingle, percent)
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64())
                                              for k in (0, 1)], ["src", "dst"])

    return work.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(check, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when they share at least ``percent`` of the shingles of both, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer words than a
    shingle is one shingle as a whole. Documents without words are linked with nothing. IDs are
    whole numbers; rows that repeat an ID are taken for copies of one document.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "sketches")
    sketch_documents(docs, shingle, percent).write.parquet(path)
    sketched = spark.read.parquet(path)
    filled = sketched.where("n_shingles > 0")
    # Copies are combined inside each task before the shuffle.
    copies = written(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), "copies")
    distinct = (filled.join(copies, (filled["digest"] == copies["digest"]) & (filled["doc_id"] == copies["node"]))
                .select("node", "n_shingles", "bands", "sketch").dropDuplicates(["node"]))
    banded = distinct.select("node", F.explode("bands").alias("band"))
    lowest = written(banded.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n"))
                     .where("n > 1"), "bands")
    shared = (banded.join(lowest, "band").where("node <> low")
              .select(F.col("node").alias("src"), F.col("low").alias("dst")).distinct().checkpoint())
    touched = shared.select(F.col("src").alias("node")).union(shared.select("dst")).distinct()
    candidates = connected_components(touched, shared).join(distinct.drop("bands"), "node")
    links = _links(docs, candidates, shingle, percent).checkpoint()
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links)
    component = F.coalesce("component", "node", "doc_id")
    return (sketched.select("doc_id", "digest", "n_shingles").join(copies, "digest", "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest ID. Rows that
    repeat an ID stay or go together, and rows without an ID stay."""
    others = near_duplicate_groups(docs, percent=percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)

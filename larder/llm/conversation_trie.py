"""Share the common beginnings of conversations: the prefix tree over their turns.

A prompt that many conversations start with needs to be stored, or run through a model, only once.
The tree shows where conversations part and how many tokens sharing each beginning saves.

1. Each turn becomes a 128-bit digest, so texts go no further. A conversation is its row of digests, and
   equal conversations are counted together.
2. Rows are cut into shards by ranges of their digests, of about equal size since no two are equal.
3. A shard numbers its turns, pads the rows to a matrix and sorts it. Marking where a column changes, and
   carrying each mark on to the columns behind it, shows where the nodes of every depth start.
   Sums over the ranges between the marks give the nodes' figures, from the deepest up.
4. Only nodes on a shard's first and last row can go on in another shard. Those few are put together
   at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import shingles
from larder.session import new_work_dir

DIGEST = 16  # bytes
TURNS_PER_SHARD = 500_000
CELLS = 4_000_000  # of a padded matrix, at most
NO_MEMBERS = hashlib.sha256().hexdigest()

WORDS = r"[^\x20\x09-\x0D]+"
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
# A node that may go on in other shards also has its own digest and its last text's words; one below such a
# node has that node's digest, since the parent's smallest member is not known yet.
PART = NODE + ", node binary, parent binary, words bigint"


def digest(value: Column) -> Column:
    """The first 128 bits of a SHA-256 hash, as 32 hexadecimal digits."""
    return F.substring(F.sha2(value, 256), 1, 2 * DIGEST)


def paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: each conversation's turn digests, joined, and the words of each turn.

    A conversation's digests, 40 bytes a turn, must fit in one task's memory; its texts need not.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    known = F.col("conv_id").isNotNull()
    seen = turns.where(known).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                 F.regexp_count(text, F.lit(WORDS)).cast("bigint").alias("words")).alias("said"))
    if members is not None:
        seen = seen.unionByName(members.where(known).select(F.col("conv_id").cast("bigint").alias("conv_id")),
                                allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("said"))
    return seen.groupBy("conv_id").agg(ordered.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))


def member_hashes(conversations: DataFrame) -> DataFrame:
    """``key, ends``: a hash over the IDs of the conversations with one ``key``, in rising order.
    Such a hash takes one ID after the other, so a task streams them and keeps none."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        row_batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string()) for c in zip(*found)], ["key", "ends"])
        for (key,), rows in shingles.streams(batches, ("key",)):
            total = hashlib.sha256()
            for n, row in enumerate(rows):
                total.update(b",%d" % row["conv_id"] if n else b"%d" % row["conv_id"])
            found.append((key, total.hexdigest()))
            if len(found) == 10_000:
                yield row_batch()
                found = []
        if found:
            yield row_batch()

    return (conversations.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(fold, "key string, ends string"))


class _Shard:
    """Distinct conversations of one range as flat arrays, and the nodes found in them."""

    def __init__(self, rows: list[dict], cells: int):
        self.cells = cells
        sizes = np.array([len(r["words"]) for r in rows])
        digests = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(DIGEST), int(sizes.sum()), [None, pa.py_buffer(b"".join(r["path"] for r in rows))])
        self.turns = digests.dictionary_encode().indices.to_numpy()
        self.words = np.array([w for r in rows for w in r["words"]], np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.n = np.array([r["n"] for r in rows], np.int64)
        self.smallest = np.array([r["smallest"] for r in rows], np.int64)
        self.ends = np.array([r["ends"] for r in rows], object)
        first, last = (pick(range(len(rows)), key=lambda i: rows[i]["path"]) for pick in (min, max))
        self.edge = np.zeros(len(rows), np.int8)
        self.edge[first], self.edge[last] = 1, 2
        self.chains = [None, self._chain(rows[first]["path"]), self._chain(rows[last]["path"])]

    @staticmethod
    def _chain(path: bytes) -> list[bytes]:
        """A digest for each beginning of a path, the empty one first."""
        chain = [b""]
        for at in range(0, len(path), DIGEST):
            chain.append(hashlib.sha256(chain[-1] + path[at:at + DIGEST]).digest()[:DIGEST])
        return chain

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """All nodes of the shard, those on its first and last row as parts."""
        rows = np.arange(len(self.sizes))
        none = np.zeros(len(rows), np.int64)
        children, leaves, saved = yield from self._below(rows, 0, none, none, none)
        root = lambda values: np.array([values.sum()])
        yield self._batch(0, np.array([self.n.sum()]), np.array([self.smallest.min()]), None, np.array([2]),
                          np.array([0]), root(children), root(leaves), root(saved), np.array([0]),
                          [next((e for e, s in zip(self.ends, self.sizes) if not s), None)])

    def _below(self, rows: np.ndarray, depth: int, group: np.ndarray, parent: np.ndarray,
               parent_edge: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Nodes deeper than ``depth`` on ``rows``, whose nodes there are numbered in ``group``, with
        smallest member ``parent``. Returns what each row adds to its node: children, leaves, savings.

        Rows longer than the matrix is wide go on in a further one, so that a single very long
        conversation does not widen the matrix for all.
        """
        left = self.sizes[rows] - depth
        width = int(min(left.max(initial=0), max(1, self.cells // max(1, len(rows)))))
        column = np.arange(width)
        real = column < left[:, None]
        at = np.where(real, self.begins[rows][:, None] + depth + column, 0)
        matrix = np.where(real, self.turns[at], -1)
        order = np.lexsort((*matrix.T[::-1], group))
        rows, group, real, at, matrix = (a[order] for a in (rows, group, real, at, matrix))
        changed = np.ones((len(rows), width + 1), bool)
        changed[1:, 0] = group[1:] != group[:-1]
        changed[1:, 1:] = matrix[1:] != matrix[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        starts = [np.flatnonzero(changed[:, d]) for d in range(width + 1)]
        over = lambda ufunc, values, d: ufunc.reduceat(values, starts[d])
        spread = lambda values, d: np.repeat(values, np.diff(np.append(starts[d], len(rows))))

        children, leaves, saved = (np.zeros(len(rows), np.int64) for _ in range(3))
        longer = np.flatnonzero(self.sizes[rows] > depth + width)
        if len(longer) and width:
            sums = yield from self._below(
                rows[longer], depth + width, np.cumsum(changed[:, width])[longer],
                spread(over(np.minimum, self.smallest[rows], width), width)[longer],
                spread(over(np.maximum, self.edge[rows], width), width)[longer])
            for total, part in zip((children, leaves, saved), sums):
                total[longer] = part
        for d in range(width, 0, -1):
            own = real[starts[d], d - 1]
            n_convs = over(np.add, self.n[rows], d)[own]
            smallest = over(np.minimum, self.smallest[rows], d)[own]
            edge = over(np.maximum, self.edge[rows], d)[own]
            if d > 1:
                above = spread(over(np.minimum, self.smallest[rows], d - 1), d - 1)
                above_edge = spread(over(np.maximum, self.edge[rows], d - 1), d - 1)
            else:
                above, above_edge = parent[order], parent_edge[order]
            n_children, n_leaves, n_saved = (over(np.add, v, d)[own] for v in (children, leaves, saved))
            first = starts[d][own]
            words = self.words[at[first, d - 1]]
            # A node that may go on elsewhere adds nothing yet; what lies below it is kept in its part.
            whole = edge == 0
            n_leaves += whole & (n_children == 0)
            n_saved += np.where(whole, (n_convs - 1) * words, 0)
            ends = np.where(self.sizes[rows[first]] == depth + d, self.ends[rows[first]], None)
            yield self._batch(depth + d, n_convs, smallest, above[first], edge,
                              above_edge[first] if depth + d > 1 else np.full(len(first), 2),
                              n_children, n_leaves, n_saved, words, ends)
            children, leaves, saved = (np.zeros(len(rows), np.int64) for _ in range(3))
            children[first], leaves[first], saved[first] = whole, whole * n_leaves, whole * n_saved
        back = np.argsort(order)
        return children[back], leaves[back], saved[back]

    def _batch(self, depth, n_convs, smallest, above, edge, above_edge, children, leaves, saved, words, ends):
        count = len(n_convs)
        digest_at = lambda marks, d: pa.array([self.chains[m][d] if m else None for m in marks.tolist()], pa.binary())
        nobody = pa.nulls(count, pa.int64())
        below = np.asarray(above_edge) > 0
        columns = [pa.array(smallest), pa.array(np.full(count, depth)),
                   nobody if above is None else pa.array(above, mask=below), pa.array(n_convs), pa.array(children),
                   pa.array(leaves), pa.array(saved), pa.array(list(ends), pa.string()), digest_at(edge, depth),
                   digest_at(above_edge, depth - 1) if depth else pa.nulls(count, pa.binary()), pa.array(words)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PART.split(", ")])


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several shards hold parts of, each already summed to one row."""
    parts = list(batches)
    nodes = {row["node"]: row for part in parts for row in part.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] += row["n_children"] == 0
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        above = nodes.get(row["parent"])
        if above:
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    if nodes:
        yield pa.Table.from_pylist(list(nodes.values()), parts[0].schema).combine_chunks().to_batches()[0]


def prefix_tree(turns: DataFrame, members: DataFrame | None = None,
                turns_per_shard: int = TURNS_PER_SHARD, cells: int = CELLS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; NULL roles and texts are empty. Turns are ordered by
    ``turn``, NULL first, and those with equal numbers by a hash of what they say. Rows without a
    ``conv_id`` are left out. ``members`` may name conversations (``conv_id``) that count even if they have
    no turn. Without any conversation there are no nodes.

    A node is named by its ``depth`` in turns and the smallest ``conv_id`` that starts with it. It has
    its parent's smallest ``conv_id``, the number of conversations, of children, and of childless nodes in its
    subtree, the words its subtree saves if each turn is stored once (``saved_tokens``), and a hash over the
    conversations that end there. The root, at depth 0, stands for all conversations.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversation-tree")
    paths(turns, members).withColumn("key", digest(F.col("path"))).write.parquet(f"{folder}/paths")
    conversations = spark.read.parquet(f"{folder}/paths")
    distinct = (conversations.groupBy("key").agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n"),
        F.min("conv_id").alias("smallest")).join(member_hashes(conversations), "key"))
    distinct.drop("key").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield from _Shard(rows, cells).nodes()

    size = distinct.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    distinct.repartitionByRange(-(-size // turns_per_shard) or 1, "path").mapInArrow(shard, PART) \
        .write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # At most two nodes for each shard and turn of its longest conversation, so one task can hold them.
    shared = (nodes.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.max("words").alias("words"))
        .select(*nodes.columns).repartition(1).mapInArrow(_join_parts, PART))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    columns = [c.split()[0] for c in NODE.split(", ")]
    hanging = (nodes.where("node is null and parent is not null").drop("parent_conv_id")
               .join(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    whole = nodes.where("node is null and parent is null")
    return (whole.select(*columns).unionByName(hanging.select(*columns)).unionByName(shared.select(*columns))
            .fillna(NO_MEMBERS, ["ends_sha256"]))

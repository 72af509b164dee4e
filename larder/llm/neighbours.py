"""Approximate nearest neighbours by Euclidean distance, through a neighbour graph.

The graph starts from groups of vectors on the same side of random planes and is then improved by
NN-descent: the neighbours of a vector, and the vectors it is a neighbour of, meet at that vector
and are compared with one another. Each round is one join and two shuffles; a few rounds are
enough. A query starts at some vectors and walks the graph greedily: it expands the nearest vectors
found so far until all of them are.

Large tables are dealt over several graphs of bounded size. A task holds one graph and walks it for many
queries at a time, and the nearest of all graphs are a query's neighbours. So a search takes one shuffle,
and its width need not grow with the table.

Equal vectors are one node of the graph, so thousands of copies cost no more than one. Distances are
computed in double precision, so a vector of huge components blurs none between the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.shingles import streams
from larder.session import ensure_rdd_checkpoint_dir
from larder.sources.raw import read_input

DEGREE = 20  # neighbours kept per node
ROUNDS = 2  # of NN-descent
TABLES = 12  # of random planes for the first graph
MEETING = 2_048  # vectors compared with one another at once, at most
ENTRIES = 1_024  # nodes sampled to place the random planes
GRAPH_SIZE = 65_536  # nodes of one graph, about
BEAM = 256  # nearest nodes a search keeps expanding
STEP = 16  # nodes a search expands at a time
WALKERS = 128  # queries that walk a graph side by side
QUERIES_PER_TASK = 8_192  # about; more queries get copies of the graphs

_NEAR = "node bigint, ids array<bigint>, distances array<float>"


def _lists(nodes: list, ids: list, distances: list) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)])
    flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat(ids, np.int64))),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat(distances, np.float32)))],
        ["node", "ids", "distances"])


def _meet(met: DataFrame, keep: int) -> DataFrame:
    """Compare the vectors of each ``place`` (``place, node, vector``) with one another and offer each
    the ``keep`` nearest. Places of more than ``MEETING`` vectors are met in parts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ids, distances = [], [], []
        for _, rows in streams(batches, ("place",)):
            for part in batched(rows, MEETING):
                if len(part) < 2:
                    continue
                own = np.array([r["node"] for r in part])
                v = np.frombuffer(b"".join(r["vector"] for r in part), np.float32).reshape(len(part), -1).astype(np.float64)
                squares = np.einsum("ij,ij->i", v, v)
                # Lists hold distances in single precision; one beyond its range still counts as a link.
                apart = np.clip(squares[:, None] + squares[None, :] - 2 * v @ v.T, 0, np.finfo(np.float32).max)
                apart[own[:, None] == own[None, :]] = np.inf
                n = min(keep, len(part) - 1)
                nearest = np.argpartition(apart, n - 1, axis=1)[:, :n]
                nodes += own.tolist()
                ids += list(own[nearest])
                distances += list(np.take_along_axis(apart, nearest, axis=1))
            if len(nodes) > 20_000:
                yield _lists(nodes, ids, distances)
                nodes, ids, distances = [], [], []
        yield _lists(nodes, ids, distances)

    return met.repartition("place").sortWithinPartitions("place").mapInArrow(compare, _NEAR)


def _nearest(offers: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest different nodes offered to each node."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ids, distances = [], [], []
        for (node,), rows in streams(batches, ("node",)):
            rows = list(rows)
            found = np.array([i for r in rows for i in r["ids"]], np.int64)
            apart = np.array([d for r in rows for d in r["distances"]], np.float32)
            order = np.lexsort((found, apart))
            order = order[np.isfinite(apart[order])]
            _, first = np.unique(found[order], return_index=True)
            chosen = order[np.sort(first)[:keep]]
            nodes.append(node)
            ids.append(found[chosen])
            distances.append(apart[chosen])
            if len(nodes) > 20_000:
                yield _lists(nodes, ids, distances)
                nodes, ids, distances = [], [], []
        yield _lists(nodes, ids, distances)

    return offers.repartition("node").sortWithinPartitions("node").mapInArrow(merge, _NEAR)


def _graphs(count: int) -> int:
    return max(1, round(count / GRAPH_SIZE))


def _graph_of(node: str, graphs: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(graphs))


def build_graph(nodes: DataFrame, dimension: int, degree: int = DEGREE, rounds: int = ROUNDS,
                seed: int = 3) -> DataFrame:
    """``node, ids, distances``: approximate nearest neighbours of each node (``node, vector``) among those
    of the same graph."""
    rng = np.random.default_rng(seed)
    count = nodes.count()
    graphs = _graphs(count)
    bits = max(0, round(np.log2(max(count, 1) / graphs / (0.75 * MEETING))))
    planes = rng.standard_normal((dimension, TABLES * bits)).astype(np.float32)
    sample = np.array([r["vector"] for r in nodes.orderBy(F.xxhash64("node")).limit(ENTRIES).collect()], np.float64)
    middle = np.median(sample @ planes, axis=0) if len(sample) and bits else np.zeros(TABLES * bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.array(batch.column("vector").to_pylist(), np.float32).reshape(-1, dimension)
            side = (v @ planes > middle).reshape(len(v), TABLES, bits)
            codes = (side * (1 << np.arange(bits))).sum(axis=2) + (np.arange(TABLES) << 48)
            codes += batch.column("graph").to_numpy()[:, None] << 16
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([x.tobytes() for x in v], pa.binary()),
                 pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64()))], ["node", "vector", "places"])

    placed = nodes.select("node", "vector", _graph_of("node", graphs).alias("graph")).mapInArrow(
        place, "node bigint, vector binary, places array<bigint>").checkpoint()
    graph = _nearest(_meet(placed.select(F.explode("places").alias("place"), "node", "vector"), degree),
                     degree).checkpoint()
    placed = placed.select("node", "vector")
    for _ in range(rounds):
        near = graph.select(F.col("node").alias("place"), F.explode(F.arrays_zip("ids", "distances")).alias("n"))
        # A popular vector is a neighbour of many; the nearest of them come to its meeting.
        backward = near.select(F.col("n.ids").alias("place"), F.col("place").alias("node"), "n.distances").withColumn(
            "rank", F.row_number().over(Window.partitionBy("place").orderBy("distances", "node")))
        met = (near.select("place", F.col("n.ids").alias("node"))
               .union(backward.where(F.col("rank") <= degree).select("place", "node")).distinct())
        offers = _meet(met.join(placed, "node").select("place", "node", "vector"), degree // 2)
        graph = _nearest(offers.union(graph), degree).checkpoint()
    return graph


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest rows of ``vectors`` found by following ``links``, and their
    squared distances. Both are padded, with -1 and infinity."""
    apart_from = lambda row, at: np.square(vectors[at] - queries[row]).sum(axis=1)
    every, count = np.arange(len(queries))[:, None], len(vectors)
    start = np.unique(np.linspace(0, count - 1, min(beam, count)).astype(np.int64))
    found = np.full((len(queries), beam), -1)
    found[:, :len(start)] = start
    apart = np.full(found.shape, np.inf)
    apart[:, :len(start)] = apart_from(np.repeat(every, len(start)), np.tile(start, len(queries))).reshape(-1, len(start))
    waiting = found >= 0
    seen = np.zeros((len(queries), count), bool)
    seen[:, start] = True
    while waiting.any():
        order = np.where(waiting, apart, np.inf)
        nearest = np.argpartition(order, min(STEP, beam) - 1, axis=1)[:, :STEP]
        row, at = np.nonzero(np.take_along_axis(waiting, nearest, axis=1))
        ends = nearest[row, at]
        waiting[row, ends] = False
        reached = links[found[row, ends]]
        keys = (row[:, None] * count + reached)[reached >= 0]
        keys = np.unique(keys[~seen.ravel()[keys]])
        if not len(keys):
            continue
        seen.ravel()[keys] = True
        row, node = np.divmod(keys, count)
        # The new ones of each query go beside those it keeps.
        place = np.arange(len(row)) - np.searchsorted(row, row)
        new = np.full((len(queries), place.max() + 1), -1)
        new[row, place] = node
        far = np.full(new.shape, np.inf)
        far[row, place] = apart_from(row, node)
        found, apart = np.hstack((found, new)), np.hstack((apart, far))
        waiting = np.hstack((waiting, new >= 0))
        kept = np.argpartition(apart, beam - 1, axis=1)[:, :beam]
        found, apart, waiting = found[every, kept], apart[every, kept], waiting[every, kept]
    return found, apart


def _exact(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Distances of pairs, summed component by component so that equal ones come out equal."""
    total = np.zeros(len(vectors))
    for k in range(vectors.shape[1]):
        total += np.square(vectors[:, k] - queries[:, k])
    return np.sqrt(total)


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM,
           keep: int | None = None) -> DataFrame:
    """``query_id, node, score`` for the nearest nodes found for each query (``query_id, query``) by walking
    ``graph`` over ``nodes`` (``node, vector``). Each graph gives the ``keep`` nearest of the ``beam`` that the
    search went on from, by default all."""
    graphs = _graphs(nodes.count())
    parts = -(-queries.count() // QUERIES_PER_TASK) or 1
    one_of = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    rows = (nodes.join(graph.select("node", "ids"), "node", "left")
            .select(_graph_of("node", graphs).alias("graph"), one_of(parts).alias("part"),
                    F.lit(False).alias("asks"), F.col("node").alias("id"), "vector", "ids")
            .unionByName(queries.select(
                one_of(graphs).alias("graph"), F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"),
                F.lit(True).alias("asks"), F.col("query_id").alias("id"), F.col("query").alias("vector")),
                allowMissingColumns=True))

    def matrix(batches: list[pa.RecordBatch]) -> np.ndarray:
        flat = np.concatenate([b.column("vector").flatten().to_numpy() for b in batches]).astype(np.float64)
        return flat.reshape(sum(b.num_rows for b in batches), -1)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = [], None  # rows of the present graph; its nodes, vectors and links once complete
        current = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("graph", "part", "asks")])
            edges = np.flatnonzero(np.any(np.diff(keys, axis=1), axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                run, (graph_id, part, asks) = batch.slice(start, end - start), keys[:, start]
                if (graph_id, part) != current:
                    held, known, current = [], None, (graph_id, part)
                if not asks:
                    held.append(run)
                    continue
                if known is None and not held:
                    continue
                if known is None:
                    ids = np.concatenate([b.column("id").to_numpy() for b in held])
                    known = ids, matrix(held), _link_rows(ids, held)
                    held = []
                ids, vectors, links = known
                for first in range(0, run.num_rows, WALKERS):
                    some = run.slice(first, WALKERS)
                    asked = matrix([some])
                    found, apart = _walk(vectors, links, asked, beam)
                    row, at = np.nonzero(found >= 0)
                    near = found[row, at]
                    score = _exact(vectors[near], asked[row])
                    order = np.lexsort((ids[near], score, row))
                    row, near, score = row[order], near[order], score[order]
                    best = np.arange(len(row)) - np.searchsorted(row, row) < (keep or beam)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id").take(pa.array(row[best])), pa.array(ids[near[best]]), pa.array(score[best])],
                        ["query_id", "node", "score"])

    return (rows.repartition(graphs * parts, "graph", "part").sortWithinPartitions("graph", "part", "asks")
            .mapInArrow(answer, "query_id bigint, node bigint, score double"))


def _link_rows(ids: np.ndarray, batches: list[pa.RecordBatch]) -> np.ndarray:
    """The links of each node in both directions, as row numbers padded with -1. Of the nodes that link to a
    popular one, those it is nearest to are kept, as many as a node has links itself."""
    lists = pa.chunked_array([b.column("ids") for b in batches]).combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    order, width = np.argsort(ids), max(lengths.max(), 1)
    row = np.repeat(np.arange(len(ids)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    end = order[np.searchsorted(ids, lists.flatten().to_numpy(), sorter=order)]
    links = np.full((len(ids), 2 * width), -1)
    links[row, place] = end
    back = np.lexsort((row, place, end))
    row, end = row[back], end[back]
    place = np.arange(len(end)) - np.searchsorted(end, end)
    links[end[place < width], width + place[place < width]] = row[place < width]
    return links


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row.

    ``vectors`` has ``vec_id, embedding``; a query's own row is no candidate. Ties go to the
    smaller ``vec_id``. Vectors that are NULL, zero, or hold NULL or non-finite components take
    no part, nor do those of another length than most.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    length = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = length["n"] if length else 0
    valid = valid.where(F.size("embedding") == dimension)
    # Of equal vectors, a query can return k, and its own row may be one more.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    copies = (valid.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
              .withColumn("node", F.min("vec_id").over(Window.partitionBy("embedding"))).checkpoint())
    nodes = copies.where("copy = 1").select("node", F.col("embedding").alias("vector"))
    queries = valid.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    # One node more, as a query's own row is no candidate.
    found = search(build_graph(nodes, dimension), nodes, queries, keep=k + 1)
    ranked = (found.join(copies.select("node", "vec_id"), "node").where("vec_id <> query_id")
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_input(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

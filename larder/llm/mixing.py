"""Mix the documents of several sources towards target weights.

Documents are dealt into shards by a hash. In each shard, every source's documents form one
stream of words in a seeded order, cut into blocks of equal length. The shard's blocks are
apportioned to the sources by the Sainte-Laguë method (each next block goes to the source with
the highest quotient), which gives whole numbers of blocks. Each source then takes its number of
blocks at even steps through its stream from a seeded start, more than once where its target
exceeds its size.

A shard bounds the rows that one task orders, so a source with a third of all documents is
spread over all shards, and the mix of every shard is close to the mix of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import ensure_rdd_checkpoint_dir
from larder.sources.raw import read_input

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources`` (``key, source_size``), one row per source.

    Sources in the order of their key take the weights in turn and share ``share`` times the sum
    of all sizes in proportion. No target exceeds ``max_repeats`` times its source's size; what
    it would have had beyond that goes to the others by weight. So all targets below their cap
    have one amount per unit of weight: the first, by rising cap per weight, that is not above
    the cap it meets.
    """
    by_key, by_cap = Window.orderBy("key"), Window.orderBy("cap_per_weight", "key")
    everything = Window.orderBy("cap_per_weight", "key").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_key) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * float(max_repeats)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return (sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", cap).withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("cap_per_weight"), F.col("level")),
                                         ignorenulls=True).over(everything))
            .select("key", "source_size", F.least(
                "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def apportion(parts: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``seats``, the whole number of blocks each source gets in each shard.

    ``parts`` has ``shard, key, blocks, ideal``. Rounding each ideal is the Sainte-Laguë result
    for some total; the few seats by which that total is off are then given by the highest
    quotients, or taken back by the lowest, so only contested seats become rows.
    """
    shard = Window.partitionBy("shard")
    rounded = (parts.withColumn("seats", F.floor(F.col("ideal") + 0.5))
               .withColumn("off", F.round(F.sum("ideal").over(shard)) - F.sum("seats").over(shard)))
    step = F.col("step")
    # The n-th seat has the quotient ideal / (2n - 1).
    seat = F.when(F.col("off") > 0, F.col("seats") + step).otherwise(F.col("seats") - step + 1)
    contested = (rounded.where(F.col("off") != 0)
                 .withColumn("step", F.explode(F.sequence(F.lit(1), F.abs("off").cast("int"))))
                 .withColumn("seat", seat)
                 .where(F.col("seat").between(1, F.col("blocks") * max_repeats))
                 .withColumn("quotient", F.col("ideal") / (2 * F.col("seat") - 1)))
    best_first = shard.orderBy(F.when(F.col("off") > 0, -F.col("quotient")).otherwise(F.col("quotient")),
                               "key", "step")
    changed = (contested.withColumn("place", F.row_number().over(best_first))
               .where(F.col("place") <= F.abs("off")).groupBy("shard", "key")
               .agg(F.sum(F.signum("off")).alias("change")))
    return (rounded.join(changed, ["shard", "key"], "left")
            .withColumn("seats", (F.col("seats") + F.coalesce("change", F.lit(0))).cast("bigint"))
            .drop("change", "off"))


def mix(docs: DataFrame, size: Column, source: Column, weights: tuple[float, ...] = WEIGHTS,
        share: float = 1.5, max_repeats: int = 2, block: int = 64, shard_size: int = 4_000_000,
        seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` is the number of the document's words in the mix, repeats counted; it is never
    above ``max_repeats`` times its size. See ``source_targets`` for the targets. NULL is a
    source of its own and comes last; empty documents have nothing to take. Results depend on
    the data and the seed only.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    # Keys sort like the sources do, with NULL behind all of them.
    sized = docs.select("doc_id", size.alias("size"),
                        F.when(source.isNull(), F.lit("w")).otherwise(F.concat(F.lit("v"), source))
                        .alias("key")).checkpoint()
    sources = source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")),
                             weights, share, max_repeats).checkpoint()
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = words // shard_size + 1
    dealt = sized.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "shard", F.pmod("order", F.lit(shards)))
    parts = (dealt.groupBy("shard", "key").agg(F.sum("size").alias("stream"))
             .join(sources, "key").withColumn("blocks", F.ceil(F.col("stream") / block))
             .withColumn("ideal", F.when(F.col("stream") > 0, F.col("target") * F.col("blocks")
                                         / F.col("source_size")).otherwise(0.0)))
    quotas = apportion(parts, max_repeats).withColumn(
        "start", F.pmod(F.xxhash64(F.lit(seed), "shard", "key"), F.greatest("blocks", F.lit(1))))
    # The order is the hash's upper part too, so that documents of one shard are well mixed.
    stream = Window.partitionBy("shard", "key").orderBy(F.xxhash64("order"), "doc_id", "size")
    placed = dealt.withColumn("to", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))

    def taken_before(word: Column) -> Column:
        """Words taken among the first ``word`` words of the stream."""
        at = F.floor(word / block)
        copies = lambda k: F.floor((k * F.col("seats") + F.col("start")) / F.greatest("blocks", F.lit(1)))
        return copies(at) * block + (word - at * block) * (copies(at + 1) - copies(at))

    return placed.join(quotas, ["shard", "key"]).select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, taken_before(F.col("to")) - taken_before(F.col("to") - F.col("size")))
        .otherwise(0).cast("bigint").alias("taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, by source."""
    return mix(read_input(spark, data_dir, "documents"), word_count(F.col("text")), F.col("source"))

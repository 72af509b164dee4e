"""Find benchmark passages inside training documents, even with some words replaced.

Texts become words without case and punctuation. A spaced seed hashes a window of words while
ignoring fixed positions, so that a replaced word at an ignored position changes nothing; with
several seeds, most replacements leave some window intact. Documents and benchmark items that
share a hash are lined up at that place, and a hit counts when enough of the item's words stand
at their places in the document: a share of the whole item, or nearly all words of one stretch, so
that a long quotation from a longer item counts, and so does an item with words put in or left out.

Everything is built from Spark's own functions. The seeds of the benchmark are broadcast while
their number is small, and joined by a shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import ensure_rdd_checkpoint_dir
from larder.sources.raw import read_input

# Word positions that each seed reads in a window of eleven; it ignores the others. The first fits an
# item with every third word replaced; the others were chosen among all seeds of six words to miss
# the fewest items of 15 to 59 words with 20 and 30% of the words replaced.
SEEDS = ((0, 1, 4, 6, 9, 10), (0, 3, 5, 6, 7, 10), (0, 1, 2, 3, 8, 10),
         (0, 4, 7, 8, 9, 10), (0, 2, 3, 5, 9, 10), (0, 1, 6, 7, 8, 10))
SPAN = 11
# Shorter items are found by their first words, and only where they stand whole.
SHORT = 5
# A stretch of an item counts as quoted when so many of its words are equal.
STRETCH, STRETCH_EQUAL = 13, 12
MAX_BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case, cut at everything but letters and digits."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame) -> DataFrame:
    """Add one row per window and seed to ``texts`` (with ``words``): ``at`` and ``seed``."""
    # Shorter texts have a NULL sequence, which explodes to nothing. A filter instead would be
    # pushed down to the scan and hash every word twice.
    windows = texts.withColumn("at", F.explode(F.when(
        F.size("words") >= SHORT, F.sequence(F.lit(0), F.size("words") - SHORT))))
    hashed = lambda n, kept: F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + k) for k in kept])
    spaced = F.array(*[hashed(n, kept) for n, kept in enumerate(SEEDS)])
    first = F.array(hashed(len(SEEDS), range(SHORT)))
    return windows.withColumn("seed", F.explode(F.when(
        F.col("at") <= F.size("words") - SPAN, F.concat(spaced, first)).otherwise(first)))


def item_seeds(items: DataFrame) -> DataFrame:
    """``item_id, item_at, length, seed``: what to look for in documents. Items as long as a spaced seed's
    window have all of those seeds; shorter ones have their first words."""
    short = F.size("words") < SPAN
    wanted = F.when(short, F.col("at") == 0).otherwise(F.col("seed") != F.xxhash64(
        F.lit(len(SEEDS)), *[F.get("words", F.col("at") + k) for k in range(SHORT)]))
    return seeds(items).where(wanted).select(
        "item_id", F.col("at").alias("item_at"), F.size("words").alias("length"), "seed").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5,
               max_broadcast: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """``doc_id, item_id, matched, share`` for each benchmark item found in each document.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. An item is found when
    ``min_share`` of its words, or ``STRETCH_EQUAL`` of any ``STRETCH`` in a row, stand in the document
    at one alignment; ``matched`` and ``share`` are those of the best alignment. With words
    replaced at random, fewer than one item in 1,000 is missed at 20% replaced, and one in 100 at 30%;
    beyond that, no window may be left to find an item by, whatever ``min_share`` allows. Items of 5 to 10 words are
    found only where all their words stand in a row, and items of fewer words never: such short strings
    occur by chance. NULL texts count as empty; equal items are found together. ``doc_id`` must be unique,
    or a passage may be judged by another text with the same ID.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
             .where(F.size("words") >= SHORT).dropDuplicates(["item_id", "words"]).checkpoint())
    known = item_seeds(items).checkpoint()
    read = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    start = (F.col("at") - F.col("item_at")).alias("start")
    if known.count() <= max_broadcast:
        aligned = seeds(read).join(F.broadcast(known), "seed").select("doc_id", "words", "item_id", "length", start)
    else:
        # Only hashes are shuffled; the places found then meet their document once.
        places = (seeds(read).select("doc_id", "at", "seed").join(known, "seed")
                  .select("doc_id", "item_id", "length", start).distinct())
        aligned = places.join(read, "doc_id")
    hits = (aligned.select("doc_id", "item_id", "length", "start",
                           F.slice("words", F.greatest("start", F.lit(0)) + 1,
                                   F.col("length") + F.least("start", F.lit(0))).alias("passage"))
            # One row per alignment; all its windows cut out the same passage.
            .groupBy("doc_id", "item_id", "length", "start").agg(F.first("passage").alias("passage")))
    expected = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("passage"))
    equal = F.zip_with("passage", expected, lambda a, b: a == b)
    number = lambda flags: F.size(F.filter(flags, lambda x: x))
    quoted = F.when(F.size("equal") >= STRETCH, F.exists(
        F.sequence(F.lit(1), F.size("equal") - (STRETCH - 1)),
        lambda at: number(F.slice("equal", at, STRETCH)) >= STRETCH_EQUAL)).otherwise(False)
    return (hits.join(items, "item_id").where(F.size("words") == F.col("length"))
            .select("doc_id", "item_id", "length", equal.alias("equal"))
            .withColumn("matched", number("equal")).withColumn("share", F.col("matched") / F.col("length"))
            .where(F.when(F.col("length") < SPAN, F.col("share") == 1)
                   .otherwise((F.col("share") >= min_share) | quoted))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "matched")).alias("best"))
            .select("doc_id", "item_id", "best.matched", "best.share"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds benchmark passages, with the items found and the best match."""
    found = find_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                                       F.max("matched").alias("matched"), F.max("share").alias("share"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)

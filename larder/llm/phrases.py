"""Mine collocations: phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint first, words and pairs before longer ones: a phrase can only be
frequent if the shorter phrases in it are. So longer runs of words that hold a rare pair are never
sent, and what is left is a small part of all runs. The frequent fingerprints are shared as a Bloom filter of
bounded size; a filter that is too full lets more runs through, but loses none.

A last pass over the texts counts the phrases behind the frequent fingerprints. Each task points to
one occurrence per fingerprint, compares all others with the words there, and writes out the
phrase once. So two phrases with one fingerprint are told apart, and counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import ngrams
from larder.llm.count_filter import CountFilter, chunks_for
from larder.session import new_work_dir
from larder.sources.raw import read_input

MOST_WORDS = 4
MIN_COUNT = 30
PHRASES_PER_LANG = 2000
SCORE_SCALE = 2_000_000
COVERED_PERCENT = 80  # a phrase goes if a longer one covers so much of it
MAX_FILTER_CHUNKS = 128  # MB

# Pieces end at these characters and words at blanks; an end of a piece becomes a word of its own.
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")
_END = b"."


def words_and_ends(text: str) -> list[bytes]:
    """The words of a text with A to Z in lower case, and ``.`` where a piece ends."""
    return text.encode().lower().translate(_ENDS).replace(b".", b" . ").split() + [_END]


class _Slice:
    """The words of some texts as one stream; ``numbered`` keeps the words beside their hashes."""

    def __init__(self, rows: list[tuple[str, str]], numbered: bool = False):
        words, lengths = [], []
        for _, text in rows:
            own = words_and_ends(text)
            words += own
            lengths.append(len(own))
        self.langs = [lang for lang, _ in rows]
        self.row = np.repeat(np.arange(len(rows)), lengths)
        if numbered:
            self.codes, self.distinct, distinct_hashes = ngrams.number_words(words)
            hashes = distinct_hashes[self.codes]
        else:
            hashes = ngrams.word_hashes(words)
        self.ends = hashes == np.uint64(xxhash.xxh3_64_intdigest(_END))
        seeds = np.fromiter((xxhash.xxh3_64_intdigest(lang) for lang in self.langs), np.uint64, len(rows))
        self.seed = seeds[self.row]
        self.fingerprints = ngrams.Fingerprints(hashes)

    def phrases(self, most_words: int, known: Sequence[CountFilter]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, starts and fingerprints of the phrases of 1 to ``most_words`` words whose shorter
        phrases are all in ``known``, a filter for each length from 1."""
        wanted = ~self.ends
        for length in range(1, most_words + 1):
            starts = np.flatnonzero(wanted)
            prints = self.fingerprints.of_length(length)[starts] ^ self.seed[starts]
            yield length, starts, prints
            if length <= len(known):
                wanted[starts] = known[length - 1].levels(prints) > 0
            wanted = wanted[:-1] & wanted[1:]


def _frequent(docs: DataFrame, lengths: Sequence[int], known: Sequence[Broadcast], least: int) -> Broadcast:
    """A filter of the fingerprints of phrases of ``lengths`` words that occur ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ngrams.slices(batches):
            part = _Slice(rows)
            for length, _, prints in part.phrases(max(lengths), [k.value for k in known]):
                if length in lengths:
                    keys, n = np.unique(prints, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    spark = docs.sparkSession
    path = new_work_dir(spark, "frequent-phrases")
    (docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
     .where(F.col("n") >= least).select("key").write.parquet(path))
    found = spark.read.parquet(path)
    chunks = min(chunks_for(found.count()), MAX_FILTER_CHUNKS)
    return spark.sparkContext.broadcast(CountFilter.collect(found.withColumn("n", F.lit(1)), chunks))


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n_words, n``: phrases of up to ``most_words`` words that occur ``least`` times.

    ``docs`` has ``lang`` and ``text``. The words of a phrase are joined by one space. A row with
    an empty phrase of 0 words gives the number of all words of its language. NULL texts are
    empty, and NULL languages are ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known = [_frequent(texts, [1, 2], [], least)] * 2
    if most_words > 2:
        longer = _frequent(texts, range(3, most_words + 1), known, least)
        known += [longer] * (most_words - 2)

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [k.value for k in known]
        for rows in ngrams.slices(batches):
            part = _Slice(rows, numbered=True)
            found = Counter()
            for row, n in zip(*np.unique(part.row[~part.ends], return_counts=True)):
                found[part.langs[row], b"", 0] += int(n)
            for length, starts, prints in part.phrases(most_words, filters):
                inside = filters[length - 1].levels(prints) > 0
                count_verified(part, starts[inside], prints[inside], length, found)
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()),
                 pa.array([k[1] for k in keys], pa.binary()).cast(pa.string()),
                 pa.array([k[2] for k in keys], pa.int32()), pa.array(list(found.values()), pa.int64())],
                ["lang", "phrase", "n_words", "n"])

    return (texts.mapInArrow(write_out, "lang string, phrase string, n_words int, n bigint")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("n_words") == 0)))


def count_verified(part: _Slice, starts: np.ndarray, prints: np.ndarray, length: int, found: Counter) -> None:
    """Add the phrases at ``starts`` to ``found``. The first occurrence of each fingerprint stands
    for all whose words and language equal its own; the others are read one by one."""
    if not len(starts):
        return
    _, first, group, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    pointed = starts[first][group]
    same = part.seed[starts] == part.seed[pointed]
    for k in range(length):
        same &= part.codes[starts + k] == part.codes[pointed + k]
    n -= np.bincount(group[~same], minlength=len(n))
    read = lambda at: (part.langs[part.row[at]], b" ".join(part.distinct[c] for c in part.codes[at:at + length]), length)
    for at, count in zip(starts[first], n.tolist()):
        found[read(at)] += count
    for at in starts[~same]:
        found[read(at)] += 1


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = MIN_COUNT,
                 per_lang: int = PHRASES_PER_LANG) -> DataFrame:
    """The ``per_lang`` strongest phrases of each language in ``docs`` (``lang, text``).

    A phrase of 2 to ``most_words`` words that occurs ``a`` times is cut in two wherever that can be
    done. With ``l`` and ``r`` occurrences of its parts, a cut scores 2,000,000 a / (l + r), rounded down:
    a million if the parts never occur apart. The weakest cut counts. Phrases that mostly occur inside a
    longer one are left out, whether or not that one is. Returns ``lang, rank, phrase, a, l, r, n, score``,
    with ``n`` words in the language. Texts without frequent phrases give no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    frequent_phrases(docs, most_words, least).write.parquet(path)
    found = spark.read.parquet(path)
    counts = found.where("n_words > 0").select("lang", "phrase", "n")
    totals = found.where("n_words = 0").select("lang", "n")
    candidates = found.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words",
                                                   F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .select("lang", "phrase", "a", "cut", "l", "r", exact_score().alias("score"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))

    inner = (candidates.where("n_words > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
             .agg(F.max("a").alias("longer")))
    alone = (scored.join(inner, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (alone.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= per_lang)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def exact_score() -> Column:
    """The score of a cut from ``a``, ``l`` and ``r``; decimals keep products beyond 64 bits exact."""
    return F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_input(spark, data_dir, "documents"))

"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that accents, look-alike letters and digits standing for letters
("1d10t") no longer hide a term. A term is the beginning of a word, so that it covers the word's
inflections. An Aho-Corasick automaton finds every term in one pass over the whole text. Hits
inside an exception phrase ("trash can") do not count. The summed
weights, as they are and per hundred words, go through a logistic curve to a score from 0 to 1.

Terms, weights and curve are fitted on labelled documents (``fit``). Only a bounded sample of
labels is used, so the fitted model is small however large the corpus is.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import ensure_rdd_checkpoint_dir
from larder.sources.raw import read_input

THRESHOLD = 0.7

# Letters of other scripts that look like Latin ones, and the Latin letters they pass for.
LOOKALIKES = "абсԁеԍһіјкӏмпорԛѕтцѵԝхуᴢαβεηικνορτυχω"
LOOKALIKE_LATIN = "abcdeghijklmnopqstuvwxyzabenikvoptuxw"
# Digits that stand for letters. The letters i and l and the digit 1 pass for one another, so
# all three fold to i, in texts and in terms alike.
DIGITS = {"0": "o", "1": "i", "l": "i", "|": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# These stand for letters only in front of another letter: "$tupid", but not "stupid$".
SIGNS = {"$": "s", "@": "a"}

# Used when there are no labels to learn from.
DEFAULT_TERMS = ("disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
                 "stupid", "trash", "worthless")
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "idiot proof", "sore loser")

_FOLD = {ord(a): b for a, b in zip(LOOKALIKES, LOOKALIKE_LATIN)}
_FOLD |= {ord(a): b for a, b in DIGITS.items()}
_FOLD = {k: DIGITS["l"] if v == "l" else v for k, v in _FOLD.items()}
_FOLD |= {mark: None for mark in range(0x300, 0x370)}
_FOLD[ord("ı")] = "i"
# Characters that show nothing: soft hyphen, zero-width blanks and joiners, byte-order mark.
_FOLD |= dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))
_SIGN = re.compile(r"[$@](?=[^\W_])")
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with their weights, exception phrases, and the curve's coefficients:
    intercept, and slopes for the log of the total weight and of the weight per hundred words."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 3.0, 1.0)
    _built: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {"terms": self.terms, "exceptions": self.exceptions, "curve": self.curve,
                "_built": []}

    def automaton(self) -> ahocorasick.Automaton:
        if not self._built:
            machine = ahocorasick.Automaton()
            for phrase in self.exceptions:
                machine.add_word(fold(phrase), (len(fold(phrase)), None))
            for term, weight in self.terms.items():
                machine.add_word(term, (len(term), weight))
            machine.make_automaton()
            self._built.append(machine)
        return self._built[0]


def fold(text: str) -> str:
    """Lower case without accents, look-alike letters, invisible characters, or digits and signs used
    as letters."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)  # first, since styled capitals have no lower case
    text = text.lower()
    if "$" in text or "@" in text:
        text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return text.translate(_FOLD)


def weigh(text: str | None, lexicon: Lexicon) -> tuple[int, float, int]:
    """Hits, their total weight, and the number of words of one text."""
    if not text or not lexicon.terms:
        return 0, 0.0, len((text or "").split())
    words = text.split()
    folded = fold(" ".join(words))
    hits, excused = [], []
    for end, (length, weight) in lexicon.automaton().iter(folded):
        start, after = end - length + 1, end + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight is not None:
            hits.append((start, after, weight))
        elif not folded[after:after + 1].removeprefix("s").isalnum() and not folded[after + 1:after + 2].isalnum():
            excused.append((start, after))
    if excused:
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b in excused)]
    return len(hits), sum(h[2] for h in hits), len(words)


def _features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    density = 100.0 * weight / np.maximum(words, 1)
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """``struct<score double, hits int>`` of a text column; NULL and empty texts have no hits."""

    @F.pandas_udf("score double, hits int")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [weigh(t, lexicon) for t in texts]
        hits, weight, words = (np.array([f[i] for f in found], dtype=float) for i in range(3))
        z = _features(weight, words) @ np.array(lexicon.curve)
        return pd.DataFrame({"score": 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50))),
                             "hits": hits.astype("int32")})

    return score(text)


def _fit_curve(weight: np.ndarray, words: np.ndarray, label: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method; slopes stay at 0 or above, so that more
    hits never lower a score."""
    x, beta = _features(weight, words), np.zeros(3)
    use = [0, 1, 2]
    while True:
        b = np.zeros(len(use))
        for _ in range(50):
            p = 1.0 / (1.0 + np.exp(-np.clip(x[:, use] @ b, -50, 50)))
            ridge = np.diag([1e-6] + [1e-2] * (len(use) - 1))
            step = np.linalg.solve((x[:, use].T * (p * (1 - p))) @ x[:, use] + ridge,
                                   x[:, use].T @ (label - p) - ridge @ b)
            b += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-8:
                break
        negative = [k for k, v in zip(use, b) if k and v < 0]
        if not negative:
            beta[use] = b
            return tuple(float(v) for v in beta)
        use = [k for k in use if k not in negative]


def _choose_terms(counts: list[tuple[str, int, float]]) -> dict[str, float]:
    """Weights of the telling word beginnings. Of beginnings that extend one another, the one
    with the most evidence stays, and of equals the longest."""
    chosen: dict[str, float] = {}
    for term, n, ratio in sorted(counts, key=lambda c: (-c[1] * math.log(c[2]), -len(c[0]), c[0])):
        if not any(term.startswith(t) or t.startswith(term) for t in chosen):
            chosen[term] = math.log(ratio)
    return chosen


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 8_000, min_docs: int = 5,
        min_share: float = 0.02, min_ratio: float = 8.0, max_length: int = 10) -> Lexicon:
    """Learn a lexicon from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    At most ``max_labels`` labelled documents are used, chosen by a hash of their ID. A term is a
    word's first 3 to ``max_length`` letters. It must occur in ``min_docs`` toxic documents and in
    the share ``min_share`` of them, and be ``min_ratio`` times as frequent there as in the
    others; the share also bounds the number of terms. Its weight is the logarithm of that ratio.
    NULL labels are ignored. Without both kinds of label, or without any telling term, the
    result is the built-in lexicon.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    # At most max_labels rows of two numbers: small enough to send to every task.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("toxic", F.coalesce("text", F.lit("")).alias("text")))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(_WORD.findall(fold(text)))
                found[toxic].update({w[:k] for w in words for k in range(3, max_length + 1)
                                     if k <= len(w)} | {""})
        for toxic, terms in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.keys(), pa.string()), pa.array([toxic] * len(terms), pa.int32()),
                 pa.array(terms.values(), pa.int64())], ["term", "toxic", "n"])

    counts = (sample.mapInArrow(count_terms, "term string, toxic int, n bigint").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
              .where(F.col("bad") >= min_docs).checkpoint())
    total = counts.where("term = ''").first()
    fallback = Lexicon({fold(t): 4.0 for t in DEFAULT_TERMS})
    if total is None or not total["good"]:
        return fallback
    ratio = ((F.col("bad") + 0.5) / total["bad"]) / ((F.col("good") + 0.5) / total["good"])
    terms = _choose_terms([tuple(r) for r in counts.select("term", "bad", ratio.alias("ratio"))
                           .where((F.col("term") != "") & (F.col("ratio") >= min_ratio)
                                  & (F.col("bad") >= min_share * total["bad"])).collect()])
    if not terms:
        return fallback
    lexicon = Lexicon(terms)

    @F.pandas_udf("weight double, words double")
    def weights(texts: pd.Series) -> pd.DataFrame:
        found = [weigh(t, lexicon) for t in texts]
        return pd.DataFrame({"weight": [f[1] for f in found], "words": [float(f[2]) for f in found]})

    seen = np.array([tuple(r) for r in sample.select("toxic", weights("text").alias("w"))
                     .select("toxic", "w.weight", "w.words").collect()], dtype=float)
    return Lexicon(terms, curve=_fit_curve(seen[:, 1], seen[:, 2], seen[:, 0]))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_on_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """A lexicon learned from ``docs`` and the ``labels`` table, held-out documents left aside."""
    ensure_rdd_checkpoint_dir(spark)
    return fit(docs, read_input(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, hits`` for every document."""
    docs = read_input(spark, data_dir, "documents")
    lexicon = fit_on_corpus(spark, docs, data_dir)
    return (docs.select("doc_id", toxicity(F.col("text"), lexicon).alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                    (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                    "found.hits"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without the rows whose ``text`` scores at or above the threshold."""
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < THRESHOLD)

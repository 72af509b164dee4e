"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from larder.llm import count_filter, ngrams, phrases

SCHEMA = "doc_id bigint, lang string, text string, phrase int"


def plain_collocations(docs, least, per_lang):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        rows = []
        for p, a in frequent.items():
            if p not in longer or 100 * longer[p] < 80 * a:
                score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:per_lang], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    # Made-up texts: few words, so that phrases repeat, with pieces, odd blanks, NULLs and repeated rows.
    glue = [" ", "  ", "\t", ", ", ". ", "\n", "\x0b"]
    texts = ["".join(w + glue[g] for w, g in zip(
        rng.choice(["New", "york", "CITY", "ÉTÉ", "été", "a", " x"], 60),
        rng.choice(7, 60, p=[.6, .1, .1, .05, .05, .05, .05]))) for _ in range(30)]
    rows = [(n, ["en", "fr", None][n % 3], t) for n, t in enumerate(texts + texts[:3] + ["", None, "!", "a b " * 3000])]
    docs = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    got = phrases.collocations(docs, least=5, per_lang=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations([r[1:] for r in rows], 5, 40)


def test_no_documents_or_no_frequent_phrase_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "en", "one two three", 7)], SCHEMA)
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart():
    part = phrases._Slice([("en", "a b a b c d a b")], numbered=True)
    starts = np.array([0, 2, 4, 6])
    found = Counter()
    phrases.count_verified(part, starts, np.zeros(4, np.uint64), 2, found)
    assert found == {("en", b"a b", 2): 3, ("en", b"c d", 2): 1}


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**15 + 1, 10**17, 7
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint").select(phrases.exact_score())
    assert row.first()[0] == 2_000_000 * a // (left + right)


def test_fingerprints_name_word_sequences():
    words = [b"a", b"b", b"c", b"a", b"b", b"a"]
    prints = ngrams.Fingerprints(ngrams.word_hashes(words))
    pairs = prints.of_length(2)
    assert pairs[0] == pairs[3] and len(set(pairs.tolist())) == 4
    assert len(prints.of_length(6)) == 1 and len(prints.of_length(7)) == 0


def test_count_filter_never_loses_a_key_and_rounds_counts_down_to_powers(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    counts = np.arange(5000) % 70 + 1
    table = pa.table({"key": keys, "n": counts})
    held = count_filter.CountFilter.collect(spark.createDataFrame(table), 3)
    levels = held.levels(keys.view(np.uint64))
    exact = np.floor(np.log2(counts)) + 1
    assert (levels >= exact).all() and (levels > exact).mean() < 0.02
    others = np.random.default_rng(2).integers(0, 2**63, 20000).astype(np.uint64)
    assert (held.levels(others) > 0).mean() < 0.02
    assert spark.range(1).select(count_filter.levels(F.lit(8))).first()[0] == 4

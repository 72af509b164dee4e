"""Each corpus operator against a plain version of what it computes, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (chat, decontamination, mixing, near_duplicates, neighbours, repeated_passages,
                        secrets, token_counts, toxicity, warc)
from larder.session import new_work_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def documents(spark, texts):
    """Rows with an extra column that has a name the operators use themselves."""
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, size string")


def test_toxicity_sees_through_disguise_and_spares_exceptions(spark):
    lexicon = toxicity.Lexicon({toxicity.fold(t): 4.0 for t in ("idiot", "trash", "clown")})
    # Made-up insults in disguise, then harmless and empty texts.
    texts = ["you 1d10t", "уоu іdiоt", "ÍDÏÓT!", "c1own$", "take out the trash can", "patriots", "", None]
    hits = [toxicity.weigh(t, lexicon)[0] for t in texts]
    assert hits == [1, 1, 1, 1, 0, 0, 0, 0]
    kept = toxicity.drop_toxic(documents(spark, texts), lexicon)
    assert {r["doc_id"] for r in kept.collect()} == {4, 5, 6, 7}


def test_toxicity_learns_terms_from_labels(spark):
    docs = documents(spark, [words(n, 20) + (" blargh" if n % 2 else "") for n in range(60)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)] + [(99, None)], "doc_id bigint, toxic int")
    assert toxicity.fold("blargh") in toxicity.fit(docs, labels).terms
    assert toxicity.fit(docs, labels.where("toxic = 0")).terms.keys() == {
        toxicity.fold(t) for t in toxicity.DEFAULT_TERMS}


@needs_vocabulary
def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template's control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok", 7), (1, 1, "assistant", "a <\\|im_sep|> b", 7),
             (1, 2, "assistant", None, 7), (2, None, None, "é\n😀", 7), (2, 0, "assistant", "<|endoftext|>", 7)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, start int")
    got = {r["conv_id"]: r for r in chat.read_back(chat.assemble(df, VOCABULARY), VOCABULARY).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(learned)
    assert chat.read_back(chat.assemble(df.limit(0), VOCABULARY), VOCABULARY).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.standard_normal(8).tolist() for _ in range(300)] + [[1.0] * 8] * 30
    rows = [(n, v) for n, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = np.array(vectors, np.float32).astype(float)
    found = 0
    for query, near in got.items():
        apart = np.linalg.norm(exact - exact[query], axis=1)
        apart[query] = np.inf
        found += len(set(near) & set(np.lexsort((np.arange(len(exact)), apart))[:10].tolist()))
    assert len(got) == 7 and found >= 0.95 * 70
    assert got[300] == list(range(301, 311))
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def recall(found, vectors: np.ndarray) -> float:
    """The share of the ten nearest by brute force among the rows (``query_id``, neighbour) found."""
    got: dict[int, set] = {}
    for query, near in found:
        got.setdefault(query, set()).add(near)
    exact = {q: set(np.argsort(np.linalg.norm(vectors - vectors[q], axis=1), kind="stable")[:11]) - {q} for q in got}
    return sum(len(got[q] & exact[q]) for q in got) / (10 * len(got))


def test_search_makes_up_for_a_coarse_graph(spark):
    # Few links and no refinement: as many true neighbours are missing as in the graph of a large table.
    vectors = np.random.default_rng(2).standard_normal((6_000, 48)).astype(np.float32)
    nodes = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)],
                                  "node bigint, vector array<float>").cache()
    queries = nodes.where("node % 100 = 0").select(
        F.col("node").alias("query_id"), F.col("vector").alias("query"), F.col("node").alias("own"))
    neighbours.ensure_rdd_checkpoint_dir(spark)
    found = neighbours.search(neighbours.build_graph(nodes, 48, degree=6, rounds=0), nodes, queries)
    near = found.where("node <> query_id").withColumn("rank", F.expr(
        "row_number() over (partition by query_id order by score)")).where("rank <= 10")
    assert recall([(r["query_id"], r["node"]) for r in near.collect()], vectors.astype(float)) >= 0.9


def test_search_over_several_graphs_moves_rows_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GRAPH_SIZE", 1_000)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 25)
    vectors = np.random.default_rng(4).standard_normal((3_000, 32)).astype(np.float32)
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("search", "search")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    assert len(jobs.getJobIdsForGroup("search")) < 60  # however far the queries have to walk
    spark.sparkContext.setJobGroup("", "")
    assert len(found) == 600
    assert recall([(r["query_id"], r["vec_id"]) for r in found], vectors.astype(float)) >= 0.95


def test_one_huge_vector_leaves_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(3).standard_normal((6_000, 32)).astype(np.float32)
    vectors[7, 3] = 1e9  # made-up damage
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 7).collect()
    assert len(found) == 600
    assert recall([(r["query_id"], r["vec_id"]) for r in found], vectors.astype(float)) >= 0.95


def test_leaks_are_found_with_replaced_words(spark):
    item = words(0, 30)
    changed = " ".join("other" if n in (7, 19) else w for n, w in enumerate(item.split()))
    texts = [f"{words(100, 40)} {item} end", f"start {changed.upper()}!", words(200, 80), words(0, 9), "", None]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id bigint, text string")
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["item_id"], r["matched"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {0: (5, 30), 1: (5, 28)}
    kept = decontamination.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}


def test_long_quotations_and_shifted_items_are_leaks(spark):
    item = words(0, 59).split()
    shifted = item[:20] + ["new"] + item[20:40] + ["new"] + item[40:]
    texts = [f"{words(100, 30)} {words(15, 29)} {words(200, 30)}", " ".join(shifted), f"{words(100, 9)} {words(5, 11)} end"]
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id bigint, text string")
    got = {r["doc_id"]: r["matched"] for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {0: 29, 1: 20}


def test_leaks_are_found_with_every_third_word_replaced(spark):
    item = words(0, 30).split()
    texts = [" ".join("other" if n % 3 == k else w for n, w in enumerate(item)) for k in range(3)]
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id bigint, text string")
    got = {r["doc_id"]: r["matched"] for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {0: 20, 1: 20, 2: 20}


def test_mix_meets_targets(spark):
    rows = [(n, 40 + n % 50, ["a", "b", None][n % 3]) for n in range(3_000)] + [(5_000, 0, "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, n bigint, source string")
    got = mixing.mix(docs, F.col("n"), F.col("source"), shard_size=20_000).collect()
    taken, targets = Counter(), {}
    for r in got:
        source = rows[r["doc_id"]][2] if r["doc_id"] < 3_000 else "empty"
        taken[source] += r["taken"]
        targets[source] = (r["target"], r["source_size"])
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert len(got) == len(rows) and taken["empty"] == 0
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(r[1] for r in rows))
    assert all(abs(taken[s] - t) <= 0.02 * t for s, (t, _) in targets.items())
    assert mixing.mix(docs.limit(0), F.col("n"), F.col("source")).count() == 0


@needs_vocabulary
def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer
    texts = ["we'll  don't\n\n 1234 ½", "a<|endoftext|> b", "x　 y\x1c\x85z ", "a" * 3_000, "", None]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(
        documents(spark, texts), VOCABULARY, common=3).collect()}
    assert got == {n: len(tokenizer.encode(t or "").ids) for n, t in enumerate(texts)}


@pytest.mark.parametrize("common_runs", [1, 50_000])
def test_repeated_windows_are_removed(spark, common_runs):
    shared = words(0, 12)
    texts = [f"{words(50, 9)} {shared} {words(70, 9)}", f"{shared}\n{words(90, 3)}", "a b " * 12, words(300, 30),
             "x " * 10, "", None]
    window, expected = 10, {}
    split = [(t or "").split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for n, w in enumerate(split):
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for k in range(window)}
        expected[n] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = repeated_passages.remove_repeats(documents(spark, texts), window, 4, common_runs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == expected


def test_archives_round_trip_and_report_damage(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>é</p>" * 50, 0), (2, "http://b/\n", "<p>é</p>" * 50, 0),
                                   (3, None, None, 0)], "page_id bigint, url string, html string, digest int")
    archives = warc.write_archives(pages, new_work_dir(spark, "archives-test"), b"")
    got = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert got["urn:page:2"]["payload"].decode() == "<p>é</p>" * 50
    assert (got["urn:page:1"]["record_type"], got["urn:page:1"]["refers_to"]) == ("revisit", "urn:page:2")
    assert got["urn:page:3"]["payload_bytes"] == 0 and all(r["error"] is None for r in got.values())
    good = warc.record(1, "http://a/", b"text", None, "2024-01-01T00:00:00Z")
    for damaged in (good.replace(b"text", b"next"), good[:-1], good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse(damaged)


@pytest.mark.parametrize("block", [4_000, 5])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    base = words(0, 120).split()
    # A chain: each text replaces one more word, so only neighbours in it are similar.
    chain = [" ".join(f"n{i}" if i % 11 == 0 and i < 11 * n else w for i, w in enumerate(base)) for n in range(11)]
    texts = chain + [chain[0].upper(), "short text", "Short  text", "", None, words(500, 60)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        n: (len(s), g) for n, (s, g) in enumerate(zip(sets, group))}


def test_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    base = words(0, 120).split()
    # Shingles in common: 105 of 127 (83%), then 101 of 131 (77%).
    close, far = ([f"n{i}" if i in new else w for i, w in enumerate(base)] for new in ((40, 80, 119), (20, 50, 90)))
    docs = documents(spark, [" ".join(base), " ".join(close), words(200, 120), " ".join(far).replace("w", "v"),
                             " ".join(base).replace("w", "v")])
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2, 3, 4}
    assert (1 - 0.8 ** near_duplicates.BAND_ROWS) ** near_duplicates.band_count(80) < 1e-6


def test_secrets_seen_at_many_owners_are_examples(spark):
    # Made-up credentials: one copied by four owners, one held by a single owner.
    copied, own = "password = Abc123xyz789", 'api_key: "q9Zt71Lm44Xw"'
    rows = [(n, f"see {copied}", f"owner{n}", n) for n in range(4)] + [(4, f"{own} end", "me", 4), (5, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, owners int")
    found = {r["doc_id"]: r["findings"] for r in secrets.find_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert [f["owners"] for f in found[0]] == [4] and not found[0][0]["live"]
    assert found[4][0]["live"] and found[5] == []
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_live(docs, F.col("source"), F.col("doc_id")).collect()}
    assert clean[4] == "[secret]\" end" and clean[0] == rows[0][1] and clean[5] is None


def test_equal_pre_tokens_are_written_side_by_side(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], "doc_id bigint, text string").coalesce(1)
    found = token_counts.count_pre_tokens(docs, []).where("token is not null").collect()
    assert [r["token"] for r in found] == ["a", "a", " b", " b"]

"""What the corpus operators do with disguised words, and with IDs that are repeated or missing."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from larder.llm import near_duplicates, secrets, toxicity


@pytest.mark.parametrize("text, hits", [
    # Made-up insults in disguise: styled capitals, a zero-width blank, a soft hyphen, a dotless i.
    ("you 𝐈𝐃𝐈𝐎𝐓", 1), ("idi​ot", 1), ("id­iot", 1), ("ıdıot", 1), ("IDIOTS", 1), ("patriot", 0),
    ("trash cans", 0), ("trash  can", 0), ("trash\ncan", 0), ("trash canal", 1), ("trash", 1)])
def test_disguises_and_exceptions(text, hits):
    lexicon = toxicity.Lexicon({toxicity.fold(t): 4.0 for t in ("idiot", "trash")})
    assert toxicity.weigh(text, lexicon)[0] == hits


def test_each_text_keeps_to_its_own_findings(spark):
    # Made-up credentials. Two texts share an ID, and one has none.
    live = "password = hunter2Xq9Zk4Lm"
    rows = [(1, "x", live), (1, "y", "a harmless text without any credentials"), (None, "z", "token: Zk4Lmq9XqHunter77"),
            (2, "x", None), (1, "x", live)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = [r["text"] for r in secrets.redact_live(docs, F.col("source"), F.col("doc_id")).collect()]
    assert len(got) == 5 and rows[1][2] in got and got.count(None) == 1
    assert sum("[secret]" in (t or "") for t in got) == 3 and not any("Lm" in (t or "") for t in got)


def test_findings_equal_a_plain_search(spark):
    # Made-up credentials in several notations.
    texts = ["API_KEY: 'abcdef12' and token=ab", "AKIA" + "Q" * 16 + " AKIA123", "x" + "0a" * 12 + "z deadbeef", "", None,
             "password=secret=abcdefg", "é secret\"  :  \"abc/def+12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secrets.find_secrets(docs, F.lit("a"), F.lit("b")).collect()
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = {"assign": lambda t: [m.span() for m in assign.finditer(t) if len(m[1]) >= 6],
             "access": lambda t: [m.span() for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20],
             "hex": lambda t: [m.span() for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]}
    for row in found:
        for kind, search in kinds.items():
            spans = [(f["start"], f["end"]) for f in row["findings"] if f["kind"] == kind]
            assert spans == search(texts[row["doc_id"]] or "")


def test_rows_that_repeat_an_id_stay_or_go_together(spark):
    text = " ".join(f"w{n}" for n in range(30))
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, "other words here"), (None, None)],
                                 "doc_id bigint, text string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None"]

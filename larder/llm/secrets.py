"""Secret scans that use the whole corpus to tell live credentials from copied examples.

A pattern alone cannot say whether ``password=...`` is a leak or a line of documentation that
everyone copies. So every candidate's value is hashed, and the corpus is asked how many owners
and repositories hold the same value: values that many owners share are examples, while a
varied value held by one owner looks live. Only hashes and counts are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_work_dir
from larder.sources.raw import read_input

# Kinds of finding in the order in which they are listed, with the group that holds the secret
# and its least length. Shorter findings are dropped after matching, so they still use up the
# text they cover.
ASSIGN, ACCESS, HEX = "assign", "access", "hex"
PATTERNS = {
    ASSIGN: (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "pem": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 28),
    "jwt": (re.compile(r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", re.ASCII), 0, 28),
    "vendor": (re.compile(r"\b(?:gh[pousr]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]{16,}", re.ASCII), 0, 20),
}
BASE = (ASSIGN, ACCESS, HEX)
# A finding without one of these strings cannot exist; a plain search is much faster.
_HINTS = {ACCESS: "AKIA", "pem": "PRIVATE KEY", "jwt": "eyJ"}

FINDINGS = "array<struct<start:int,end:int,rank:int,kind:string,value:string,varied:boolean>>"
EXAMPLE_OWNERS = 3


def _varied(value: str) -> bool:
    """Random-looking: eight or more characters with at least 2.5 bits each, digits and letters."""
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return n >= 8 and entropy >= 2.5 and any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def scan(text: str | None) -> list[tuple[int, int, int, str, str, bool]]:
    """All findings of one text by start, then kind; positions are code points, ends exclusive."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if not text or _HINTS.get(kind, "") not in text:
            continue
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least:
                digest = hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:32]
                found.append((m.start(), m.end(), rank, kind, digest, _varied(value)))
    return sorted(found)


def _scan_all(texts: pd.Series) -> pd.Series:
    names = ("start", "end", "rank", "kind", "value", "varied")
    return pd.Series([[dict(zip(names, f)) for f in scan(t)] for t in texts], dtype=object)


def find_secrets(docs: DataFrame, owner: Column, repository: Column,
                 example_owners: int = EXAMPLE_OWNERS, key: str = "doc_id") -> DataFrame:
    """``doc_id, findings`` for every row of ``docs`` (``doc_id, text``).

    Each finding has ``start, end, rank, kind, value`` (a hash), ``varied``, and from the whole
    corpus ``owners`` and ``repositories`` holding the same value, and ``live``: a varied value
    of fewer than ``example_owners`` owners. A NULL owner or repository counts as one of its
    own. NULL and empty texts have no findings. Rows that share a ``doc_id`` come back as one.
    ``key`` may name another column to take for the ID.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "secret-candidates")
    docs.select(F.col(key).alias("doc_id"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
                F.pandas_udf(_scan_all, FINDINGS)("text").alias("found")).write.parquet(path)
    scanned = spark.read.parquet(path)
    each = scanned.select("doc_id", "owner", "repository", F.explode("found").alias("f"))
    # Counted in two steps, distinct holders first: a value copied into a third of all documents
    # is combined inside each task before anything is shuffled.
    holders = lambda column, name: (
        each.select("f.value", F.coalesce(F.col(column), F.lit("")).alias("holder")).distinct()
        .groupBy("value").agg(F.count("*").alias(name)))
    spread = holders("owner", "owners").join(holders("repository", "repositories"), "value")
    judged = (each.join(spread, F.col("f.value") == F.col("value"))
              .select("doc_id", F.struct(
                  "f.*", "owners", "repositories",
                  (F.col("f.varied") & (F.col("owners") < example_owners)).alias("live")).alias("f"))
              .groupBy("doc_id").agg(F.array_sort(F.collect_list("f")).alias("findings")))
    return scanned.select("doc_id").distinct().join(judged, "doc_id", "left").select(
        "doc_id", F.coalesce("findings", F.array().cast(judged.schema["findings"].dataType))
        .alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: findings by kind, a digest of the basic ones, all spans, and how many look
    live or are widely copied examples. The source is a document's owner, and each document
    counts as a repository."""
    found = find_secrets(read_input(spark, data_dir, "documents"), F.col("source"), F.col("doc_id"))
    number = lambda test: F.size(F.filter("findings", test)).cast("bigint")
    of_kind = lambda kind: lambda f: f["kind"] == kind
    return found.select(
        "doc_id", *[number(of_kind(kind)).alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(F.filter("findings", lambda f: f["kind"].isin(*BASE))), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
        number(lambda f: f["live"]).alias("n_live"),
        number(lambda f: f["owners"] >= EXAMPLE_OWNERS).alias("n_examples"))


def redact_live(docs: DataFrame, owner: Column, repository: Column, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking finding in ``text`` replaced by ``mask``; no row is lost.

    Findings belong to an ID and its text, so different texts under one ID, or without any, keep to their own.
    """
    docs = docs.withColumn("_text_of", F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")))

    @F.pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is not None and found is not None and len(found):
                parts, at = [], 0
                for start, end in sorted((int(s["start"]), int(s["end"])) for s in found):
                    if end > at:
                        parts += [text[at:max(at, start)], mask]
                        at = end
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    live = (find_secrets(docs, owner, repository, key="_text_of")
            .select(F.col("doc_id").alias("_found_in"), F.transform(
                F.filter("findings", lambda f: f["live"]),
                lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"))).alias("_live"))
            .where(F.size("_live") > 0))
    joined = docs.join(live, docs["_text_of"] == F.col("_found_in"), "left")
    # Only rows with something to hide go through Python.
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(redact("text", "_live"))
    return joined.withColumn("text", text).drop("_found_in", "_live", "_text_of")

"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding the texts.

Such a tokenizer first cuts a text into pre-tokens (words with their leading blank, numbers,
punctuation) and then splits each pre-token on its own, so a text's token count is the sum over
its pre-tokens. Each text is cut once, and how often it has each of its pre-tokens is written down.
Each distinct pre-token of the corpus is split once and only its number of pieces is kept. The two
are joined, and pieces times frequency add up to the count. No token ids are ever stored.

A few very common pre-tokens make up most of the rows of that join. Those are sent to every task (a
table of bounded size), so only rare pre-tokens are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import ensure_rdd_checkpoint_dir, new_work_dir, written
from larder.sources.raw import read_input

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TEXTS_AT_ONCE = 1000  # texts whose pre-tokens are counted together

# Unicode white space, which \s does not cover in Java, and the byte-level pre-token pattern.
BLANK = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PRE_TOKEN = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^B\p{L}\p{N}]+|[B]+(?![^B])|[B]+"
             .replace("B", BLANK))


def special_strings(vocabulary: str) -> list[str]:
    """Strings that the tokenizer turns into one special token wherever they occur in a text."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{vocabulary} is not a plain byte-level vocabulary")
    return [t["content"] for t in spec["added_tokens"]]


def pre_tokens(text: Column, specials: list[str]) -> Column:
    """The pre-tokens of a text as an array; special strings are cut out and left away."""
    extract = lambda part: F.regexp_extract_all(part, F.lit(PRE_TOKEN), F.lit(0))
    if not specials:
        return extract(text)
    pattern = "|".join("\\Q" + s + "\\E" for s in specials)
    return F.flatten(F.transform(F.split(text, pattern), extract))


def count_pre_tokens(docs: DataFrame, specials: list[str]) -> DataFrame:
    """``doc_id, token, n, n_bytes``: how often each text of ``docs`` (``doc_id, text``) has each pre-token.

    One more row for each text has no ``token``. It holds the text's bytes and its number of special strings.
    """
    text = F.coalesce("text", F.lit(""))
    special = F.regexp_count(text, F.lit("|".join("\\Q" + s + "\\E" for s in specials))) if specials else F.lit(0)
    cut = docs.select("doc_id", special.cast("bigint").alias("special"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                      pre_tokens(text, specials).alias("tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "token", "n", "n_bytes"]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, special, n_bytes, tokens = batch.slice(start, TEXTS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), pa.string()), special, n_bytes], names)
                found = tokens.flatten().dictionary_encode()
                # Rows of one pre-token follow each other, which takes far less room when written.
                pairs, n = np.unique(found.indices.to_numpy().astype(np.int64) * len(ids)
                                     + pc.list_parent_indices(tokens).to_numpy(), return_counts=True)
                token, row = np.divmod(pairs, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), found.dictionary.take(pa.array(token)), pa.array(n),
                     pa.array(np.zeros(len(n), np.int64))], names)

    return cut.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token string, n bigint, n_bytes bigint")


def count_pieces(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` (``token, n``) with the number of ``pieces`` the vocabulary splits each into."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(vocabulary)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(e) for e in found], pa.int32())],
                ["token", "n", "pieces"])

    return tokens.select("token", "n").mapInArrow(split, "token string, n bigint, pieces int")


def count_tokens(docs: DataFrame, vocabulary: str, common: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for ``docs`` (``doc_id, text``); NULL texts count as empty.

    ``vocabulary`` is the path of a tokenizer file that every executor can read. The ``common``
    most frequent pre-tokens are broadcast. Rows that share a ``doc_id`` are summed.
    """
    spark = docs.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    specials = special_strings(vocabulary)
    found = written(count_pre_tokens(docs, specials), "pre-tokens", compression="zstd")
    tokens = found.where("token is not null").select("doc_id", "token", "n")
    pieces = written(count_pieces(tokens.groupBy("token").agg(F.sum("n").alias("n")), vocabulary), "pieces")
    # Long pre-tokens stay out of the broadcast table, which bounds its size in bytes too.
    frequent = (pieces.where(F.length("token") <= 40).orderBy(F.desc("n"), "token").limit(common)
                .select("token", "pieces").checkpoint())
    pieces = pieces.select("token", "pieces")

    counted = tokens.join(F.broadcast(frequent), "token")
    # The filter on frequent pre-tokens comes before the shuffle that this join needs.
    rest = tokens.join(F.broadcast(frequent), "token", "left_anti").join(pieces, "token")
    parts = found.where("token is null").select("doc_id", "n_bytes", "n")
    for part in (counted, rest):
        parts = parts.unionByName(part.select("doc_id", F.lit(0).cast("bigint").alias("n_bytes"),
                                              (F.col("n") * F.col("pieces")).alias("n")))
    return parts.groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document, under the vocabulary in the
    folder that ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return (count_tokens(read_input(spark, data_dir, "documents"), vocabulary)
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))

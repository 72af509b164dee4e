"""Format conversations as token ids for training on the assistant's words only.

Each turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. Role and text are encoded on
their own and the marks are spliced in as reserved ids beyond the vocabulary, so nothing a
user writes can turn into a mark. Control strings in a text are escaped besides (``<|`` becomes
``<\\|``), so the formatted text can be cut at its marks as well; unescaping restores every text.

A turn is one row. Its place in the conversation, and that of its loss span, are running sums of
lengths, so no conversation is ever gathered into one row, however long it is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MARKS = (START, SEP, END)
LEARNED_ROLE = "assistant"

DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint, n_tokens bigint")


def escape(text: str) -> str:
    r"""One more backslash inside every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(frozen=True)
class Codec:
    """Text to ids and back; ``vocabulary`` is a tokenizer file that every executor can read."""

    vocabulary: str

    def open(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer, {mark: tokenizer.get_vocab_size() + n for n, mark in enumerate(MARKS)}


def assemble(turns: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, role, ids, start, loss_start, loss_end`` for every turn.

    ``turns`` has ``conv_id, turn, role, text``. Turns of a conversation are ordered by ``turn``,
    NULL first; ties by role, then text. NULL roles and texts are empty. ``start`` is the turn's
    first position among the conversation's ids, and the ids from ``loss_start`` up to
    ``loss_end`` are the ones to learn: the text of assistant turns, without marks and role.
    """
    codec = Codec(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, mark = codec.open()
        for batch in batches:
            roles, texts = (batch.column(name).to_pylist() for name in ("role", "text"))
            encoded = [[e.ids for e in tokenizer.encode_batch_fast(
                [escape(v) for v in values], add_special_tokens=False)] for values in (roles, texts)]
            ids = [[mark[START], *r, mark[SEP], *t, mark[END]] for r, t in zip(*encoded)]
            # Lengths of the five pieces of each turn; their running sums bound the text.
            lengths = np.array([[1, len(r), 1, len(t), 1] for r, t in zip(*encoded)]).reshape(-1, 5)
            ends = np.cumsum(lengths, axis=1)
            learned = np.array([r == LEARNED_ROLE for r in roles], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(ends[:, 4], pa.int64()),
                 pa.array(ends[:, 2], pa.int64()),
                 pa.array(np.where(learned, ends[:, 3], ends[:, 2]), pa.int64())],
                [*batch.schema.names, "ids", "length", "loss_from", "loss_to"])

    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    encoded = plain.mapInArrow(encode, plain.selectExpr(
        "*", "array(0) ids", "0L length", "0L loss_from", "0L loss_to").schema)
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (encoded.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("conv_id", "role", "ids", "start", (F.col("start") + F.col("loss_from")).alias("loss_start"),
                    (F.col("start") + F.col("loss_to")).alias("loss_end")))


class _Digest:
    """What is read back of one conversation, kept as running hashes and sums."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n = self.loss_chars = self.chars = self.tokens = 0

    def add(self, role: str, text: str, learned: str, n_tokens: int) -> None:
        self.chars += sum(map(len, MARKS)) + len(role) + len(text)
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.loss.update(unescape(learned).encode())
        self.loss_chars += len(unescape(learned))
        self.n, self.tokens = self.n + 1, self.tokens + n_tokens

    def row(self) -> tuple:
        return (self.conv_id, self.n, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.tokens)


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Decode assembled turns and digest each conversation: number of turns, hash of all roles
    and texts, length and hash of the text under the loss mask, length of the formatted text.

    A hash needs its conversation's turns in order, so they stream through one task; only
    running hashes are kept there, and a conversation of any length fits.
    """
    codec = Codec(vocabulary)
    names = [c.split()[0] for c in DIGESTS.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, mark = codec.open()
        current, done = None, []

        def flush() -> pa.RecordBatch:
            columns = zip(*done) if done else [[] for _ in names]
            kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            rows = batch.to_pylist()
            parts = []
            for r in rows:
                ids, sep = r["ids"], r["ids"].index(mark[SEP])
                parts += [ids[1:sep], ids[sep + 1:-1],
                          ids[r["loss_start"] - r["start"]:r["loss_end"] - r["start"]]]
            texts = tokenizer.decode_batch(parts, skip_special_tokens=False)
            for n, r in enumerate(rows):
                if current is None or current.conv_id != r["conv_id"]:
                    done += [current.row()] if current else []
                    current = _Digest(r["conv_id"])
                current.add(*texts[3 * n:3 * n + 3], len(r["ids"]))
            yield flush()
            done = []
        if current:
            done = [current.row()]
            yield flush()

    return (formatted.select("conv_id", "ids", "start", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "start").mapInArrow(digest, DIGESTS))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Assemble ``turns`` under the vocabulary in the folder that ``TOKENIZER_DIR`` names, and
    digest the result as read back from its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_back(assemble(turns, vocabulary), vocabulary)

"""Prepare a text corpus for training: five stages from raw documents to a mix of sources.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last returns them with their share in the mix. ``run`` writes every stage's
result to the cluster's shared folder and reads it back for the next one, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from larder.session import new_work_dir
from larder.sources.raw import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_corpus(spark, docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: texts with 80% of their shingles in common."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontamination.drop_leaked(docs, read_input(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that look live; every document stays."""
    clean = secrets.redact_live(docs, F.col("source"), F.col("doc_id"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add how many words of each document the mix takes, and leave out those it takes none of.
    Columns that already have a name of the mix are replaced. Rows that repeat an ID share its words."""
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.col("source"))
    old = [c for c in docs.columns if c in mixed.columns and c != "doc_id"]
    return docs.drop(*old).join(mixed.where("taken > 0").dropDuplicates(["doc_id"]), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_input(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

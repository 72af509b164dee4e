"""Streaming ingest of YAML demographic documents.

Documents arrive as files (or as rows of a landing table). Each micro-batch is decoded once
and written twice, under its batch id: the conformed records and the quarantined documents.
A batch that Spark re-runs after a failure has the same id and the same documents, and its
folders are overwritten, so nothing is doubled; the checkpoint keeps which documents were
taken, so a restart resumes after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.schemas import DEMOGRAPHIC_FIELDS, DOCS_SCHEMA
from larder.session import new_work_dir
from larder.sources import raw
from larder.sources.yaml_docs import conform, decode_documents, quarantine


def yaml_file_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole YAML files landing in ``landing_dir`` as ``(doc_path, body)`` rows."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_path").alias("doc_path"),
                                           F.col("value").alias("body"))


def doc_table_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``(doc_path, body)`` rows of Parquet files landing in the folders that ``path`` names."""
    reader = spark.readStream.schema(DOCS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_profile_ingest(docs: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a ``(doc_path, body)`` stream into ``out_dir``.

    ``out_dir/records`` and ``out_dir/quarantine`` are partitioned by ``batch_id``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{out_dir}/_staged/batch_id={batch_id}"
        decode_documents(batch).write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged)
        conform(decoded).write.mode("overwrite").parquet(
            f"{out_dir}/records/batch_id={batch_id}")
        quarantine(decoded).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}")

    writer = (docs.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/records")
            .select("doc_path", "src_pos", *DEMOGRAPHIC_FIELDS))


def quarantined_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select("doc_path", "error")


def streaming_profile_ingest(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stream the landed document table through the ingest; return the records written."""
    out = out_dir or new_work_dir(spark, "profile-stream")
    query = start_profile_ingest(doc_table_stream(spark, raw.stream_path(data_dir, raw.PROFILE_DOCS)),
                                 f"{out}/output", f"{out}/checkpoint")
    query.awaitTermination()
    return ingested_records(spark, f"{out}/output")

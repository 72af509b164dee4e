"""Streaming ingest of landed order files into the distinct order store.

Orders are deduplicated on the eight order fields with Spark's streaming deduplication,
whose state store remembers every combination seen, so a copy re-sent in a later file is
dropped whichever file brought it first. The file sink and the checkpoint together give
exactly-once appends across stops and restarts. There is no event-time bound on how late a
copy may come, so the state is kept whole; with the RocksDB state store it lives on the
executors' disks and is spread over the shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.schemas import ORDER_COLUMNS, ORDERS_SCHEMA
from larder.session import new_work_dir
from larder.sources import raw

LANDED_ORDERS_SCHEMA = T.StructType(ORDERS_SCHEMA.fields + [
    T.StructField("src_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def order_table_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order rows from Parquet files arriving in the folders that ``path`` names."""
    reader = spark.readStream.schema(LANDED_ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_orders_ingest(orders: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    distinct = orders.select(*ORDER_COLUMNS).dropDuplicates(ORDER_COLUMNS)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_order_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order store as committed by the file sink (its log, not a folder listing)."""
    return spark.read.parquet(table_dir).select(*ORDER_COLUMNS)


def incremental_orders_ingest(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "orders-stream")
    query = start_orders_ingest(order_table_stream(spark, raw.stream_path(data_dir, raw.ORDERS)),
                                f"{out}/orders", f"{out}/checkpoint")
    query.awaitTermination()
    return read_order_store(spark, f"{out}/orders")

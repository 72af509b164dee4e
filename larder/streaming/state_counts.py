"""Running distinct-order counts per state as order files land.

Arriving orders are joined to the customers' states (a static table), deduplicated on
(state, order_id) in the state store, and counted per state. Late rows and re-sent copies
meet their earlier twin in the state store and add nothing. Each micro-batch publishes the
complete count table as a new version, so readers always see one whole table, and the
checkpoint carries the state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.etl import EtlRelations
from larder.session import new_work_dir
from larder.sources import raw
from larder.sources.table_store import TableStore
from larder.streaming.orders_ingest import order_table_stream

COUNTS_TABLE = "state_order_counts"


def state_order_counts(orders: DataFrame, customer_states: DataFrame) -> DataFrame:
    pairs = (orders.select("order_id", "customer_id")
             .join(customer_states, "customer_id", "inner")
             .where(F.col("state").isNotNull() & F.col("order_id").isNotNull())
             .select("state", "order_id").dropDuplicates(["state", "order_id"]))
    return pairs.groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def start_state_counts(orders: DataFrame, customer_states: DataFrame, store: TableStore,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, COUNTS_TABLE)

    writer = (state_order_counts(orders, customer_states).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_state_order_counts(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "state-counts")
    states_path = f"{out}/customer_states"
    (EtlRelations.from_dir(spark, data_dir).customers.select("customer_id", "state")
     .write.mode("overwrite").parquet(states_path))
    store = TableStore(spark, f"{out}/tables")
    query = start_state_counts(order_table_stream(spark, raw.stream_path(data_dir, raw.ORDERS)),
                               spark.read.parquet(states_path), store, f"{out}/checkpoint")
    query.awaitTermination()
    return store.read(COUNTS_TABLE).select("state", F.col("n").cast("long").alias("n"))

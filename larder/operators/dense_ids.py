"""Gapless 0..N-1 keys in a data-defined order, without a global sort in one task.

Rows are cut into buckets of at most ``bucket_size`` consecutive positions of one file.
Counting the rows of every bucket gives a small table; a running sum over it gives each
bucket's first key; ``row_number`` inside the bucket gives the rest. Buckets come from the
data, so the keys are the same however the input is split or re-read after a lost task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 1 << 20


def assign_dense_ids(df: DataFrame, file_column: str = "src_file", pos_column: str = "src_pos",
                     name: str = "customer_id",
                     bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Number the rows 0..N-1 in ``(file_column, pos_column)`` order into column ``name``.

    ``(file_column, pos_column)`` must identify a row. The key column comes first.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"`{pos_column}` div {int(bucket_size)}"))
    sizes = bucketed.groupBy(file_column, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # The running sum runs over the bucket table only: one row per bucket, not per record.
    before = Window.orderBy(file_column, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(file_column, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(file_column, "_bucket").orderBy(pos_column)
    numbered = (bucketed.join(offsets, [file_column, "_bucket"])
                .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1)
                            .cast("long")))
    rest = [c for c in df.columns if c != name]
    return numbered.select(name, *rest)

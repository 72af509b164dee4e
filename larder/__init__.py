"""larder: Spark jobs that clean, audit, publish and report on restaurant customer and order data.

The library is a set of plain functions:

* ``larder.functions`` -- ``Column -> Column`` cleaning and validation expressions;
* ``larder.operators`` -- ``DataFrame -> DataFrame`` building blocks (dedup, dense keys,
  rankings, audits, joins, table changes, record linkage, approximate counts);
* ``larder.sources`` -- readers and writers (raw Parquet inputs, YAML documents, CSV files,
  versioned published tables);
* ``larder.plans`` -- whole jobs that take a Spark session and a folder of input tables;
* ``larder.streaming`` -- Structured Streaming ingests that resume from their checkpoints.
"""

__version__ = "0.1.0"

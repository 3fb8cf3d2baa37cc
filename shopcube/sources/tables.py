"""Loading the input tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  When a
declared schema is given it is passed to the reader, so a file whose column
types differ from the declaration fails the read instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

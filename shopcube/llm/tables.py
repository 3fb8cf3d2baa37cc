"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.session import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither recompute it nor depend on one executor's disk."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Texts that a Python worker gets at once.
BATCH_TEXTS = 1000


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, for use in a Python function: texts are long, so the session
    hands them over BATCH_TEXTS at a time, or fewer if it is set so."""
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, str(BATCH_TEXTS))
    return texts


#: Rows (of a few numbers each) that may be copied to every executor.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else
    as it is, for a join that deals out both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def instant(value: dt.datetime | str) -> Column:
    """A wall-clock time (ISO text or a datetime without zone) as a column.

    A datetime literal would be moved by the zones of the Python process and
    of the session; the text says the same time in every zone.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def too_long(column: str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (code points)."""
    return F.char_length(F.col(column)) > limit


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else null."""
    expr = None
    for condition, reason in reversed(checks):
        expr = F.when(condition, F.lit(reason)).otherwise(expr if expr is not None else F.lit(None))
    return expr if expr is not None else F.lit(None).cast("string")


def with_known_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str,
                    flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``df[column]`` match a key of ``parent``?

    The parent keys are de-duplicated by a partial aggregation first, so the
    join sees each key once however often the parent repeats it.  They are
    merged after a shuffle: ids pack so well in files that Spark takes millions
    of them for a small table and would copy them to the driver and every task.
    """
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()) \
        .groupBy(column).agg(F.lit(True).alias(flag))
    return df.join(keys.hint("merge"), column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

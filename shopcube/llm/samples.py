"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT = 3


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, that no model learns from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % HOLD_OUT == 1


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` of the rows of each label, chosen by a hash of doc_id; all
    rows of a label that has fewer."""
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < int(1_000_000 * min(1, most / n))))
    return rows.where(chosen)

"""Upserts by key: new keys are added, existing keys replaced, none deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """``source`` rows plus the ``target`` rows whose key is not in ``source``.

    Applying the same source twice gives the same table.  The anti join
    shuffles both sides on the key once; neither side is collected.
    """
    if target is None:
        return source
    return target.join(source.select(key), key, "left_anti").unionByName(
        source.select(*target.columns))

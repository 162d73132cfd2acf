"""Pick one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per value of ``keys``, the first row by ``order``.

    ``row_number() == 1`` is planned with a partial window-group limit, so each
    map task already drops all but its best row per key before the shuffle:
    repeated rows of a hot key are collapsed map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_arrival(df: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ("received_at",)) -> DataFrame:
    """One row per key: the one that arrived last (ties: later ``arrival`` columns)."""
    return first_per_key(df, keys, [F.col(c).desc() for c in arrival])

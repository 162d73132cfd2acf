"""Date intervals: overlapping ones made disjoint, and cut at months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import first_per_key


def disjoint(rows: DataFrame, keys: Sequence[str], start: str, end: str, order: Sequence[Column]) -> DataFrame:
    """For each key, the pieces of time that its rows cover, each with the first row by ``order`` among those covering it.

    Both ends of a range belong to it; a row with a NULL or reversed range
    covers nothing. Each row comes once for each piece it wins, with the
    piece's first and last day as ``from_day`` and ``to_day``. Pieces of a key never
    overlap. All steps are partitioned by the key, so they share one shuffle.
    """
    valid = rows.where(F.col(start) <= F.col(end))
    cuts = valid.select(*keys, F.explode(F.array(F.col(start), F.date_add(end, 1))).alias("from_day")).distinct()
    next_cut = F.lead("from_day").over(Window.partitionBy(*keys).orderBy("from_day"))
    spans = cuts.withColumn("to_day", F.date_sub(next_cut, 1)).where(F.col("to_day").isNotNull())
    covered = valid.join(spans, list(keys)).where((F.col(start) <= F.col("from_day")) & (F.col("to_day") <= F.col(end)))
    return first_per_key(covered, [*keys, "from_day"], order)


def by_month(rows: DataFrame, start: str, end: str) -> DataFrame:
    """A row for each calendar month that a range of days touches: ``month``, its first day, and ``days``, how many it covers."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    first, last = F.greatest("month", start), F.least(F.last_day("month"), end)
    return rows.withColumn("month", F.explode(months)).withColumn("days", F.datediff(last, first) + 1)

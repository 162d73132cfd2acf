"""Refinement: remove repeated rows with a defined survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import first_per_key


def deduplicate(df: DataFrame, subset: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Collapse rows equal in ``subset`` (NULL equal to NULL) to one.

    Unlike ``dropDuplicates``, the survivor is defined: the first row by
    ``order`` (default: highest ``_batch``), keeping its other columns.
    """
    order = list(order) if order is not None else [F.col("_batch").desc()]
    return first_per_key(df, subset, order)

"""Joins of facts to dimension versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_rows(df: DataFrame, flag: str = "current") -> DataFrame:
    """Rows whose flag is true (a NULL flag is not current)."""
    return df.where(F.col(flag))


def prefixed(dim: DataFrame, keys: Sequence[str], columns: Sequence[str], prefix: str) -> DataFrame:
    """Select ``keys`` as they are and ``columns`` renamed with ``prefix``."""
    return dim.select(*keys, *[F.col(c).alias(prefix + c) for c in columns])


def join_current(facts: DataFrame, dim: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 prefix: str, flag: str = "current") -> DataFrame:
    """Inner join of ``facts`` to the dimension's current rows, its columns prefixed.

    Facts whose key is NULL or has no current row drop out. The current rows
    are filtered before the join, so the flag test is pushed to the scan; the
    join strategy (broadcast when the current rows turn out small, else a
    shuffle on the key) is left to adaptive execution, whose skew handling
    splits a hot key's partition.
    """
    dim_cur = prefixed(current_rows(dim, flag), keys, columns, prefix)
    return facts.join(dim_cur, list(keys), "inner")


def interval_join(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str,
                  start: str, end: str, how: str = "inner", hot_share: float | None = None,
                  salts: int = 32, hot: DataFrame | None = None) -> DataFrame:
    """Pair each fact with every version of its key whose closed range covers ``at``.

    An equi-join on ``keys`` with a residual ``start <= at <= end`` test (both
    ends included); a NULL date or bound covers nothing. Keeping the equi-key
    lets Spark hash-partition both sides on it instead of a nested loop.
    ``versions`` must not reuse the fact's column names other than ``keys``.

    Hot keys (``hot``, or those holding at least ``hot_share`` of the facts)
    are salted: their facts spread over ``salts`` partitions and their
    versions are copied to each (see ``tidemark.operators.skew``).
    """
    if hot is not None or hot_share:
        from tidemark.operators.skew import hot_keys, salt_dimension, salt_facts
        if hot is None:
            hot = hot_keys(facts, keys, hot_share)
        facts = salt_facts(facts, hot, keys, salts)
        versions = salt_dimension(versions, hot, keys, salts)
        keys = [*keys, "_salt"]
    f, v = facts.alias("_f"), versions.alias("_v")
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"_f.{k}") == F.col(f"_v.{k}"))
    cond = cond & (F.col(f"_v.{start}") <= F.col(f"_f.{at}")) & (F.col(f"_f.{at}") <= F.col(f"_v.{end}"))
    out = f.join(v, cond, how)
    fact_cols = [F.col(f"_f.{c}") for c in facts.columns if c != "_salt"]
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out.select(*fact_cols)
    ver_cols = [F.col(f"_v.{c}") for c in versions.columns if c not in keys]
    return out.select(*fact_cols, *ver_cols)

"""Fact tables: insert-only loads, plain upserts, predicate updates and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import first_per_key


def first_arrivals(rows: DataFrame, keys: Sequence[str], batch: str = "batch_no",
                   arrival: Sequence[str] = ("received_at",)) -> DataFrame:
    """Insert-only semantics over a backlog: each key as first received.

    The row of the smallest batch wins; within that batch the latest arrival
    (a correction file). Later rows of a known key are ignored, whatever
    their values.
    """
    return first_per_key(rows, keys, [F.col(batch).asc(), *[F.col(c).desc() for c in arrival]])


def last_arrivals(rows: DataFrame, keys: Sequence[str], batch: str = "batch_no",
                  arrival: Sequence[str] = ("received_at",)) -> DataFrame:
    """Upsert semantics over a backlog: each key as last received."""
    return first_per_key(rows, keys, [F.col(batch).desc(), *[F.col(c).desc() for c in arrival]])


def insert_new(target: DataFrame, batch_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of one batch whose key the target does not hold yet (to append).

    ``batch_rows`` must already hold one row per key. A left anti join never
    rewrites a stored row; only the returned rows are written.
    """
    return batch_rows.join(target.select(*keys), list(keys), "left_anti")


@dataclass
class TableChange:
    """A rewritten table and the change rows that describe the rewrite."""

    table: DataFrame
    changes: DataFrame


def upsert(target: DataFrame, batch_rows: DataFrame, keys: Sequence[str], version: int) -> TableChange:
    """Replace matched rows in full and insert the rest (one row per key in the batch)."""
    cols = target.columns
    incoming = batch_rows.select(*cols)
    incoming_keys = incoming.select(*keys)
    stored_keys = target.select(*keys)
    table = target.join(incoming_keys, list(keys), "left_anti").unionByName(incoming)
    pre = target.join(incoming_keys, list(keys), "left_semi").withColumn("_change_type", F.lit("update_preimage"))
    post = incoming.join(stored_keys, list(keys), "left_semi").withColumn("_change_type", F.lit("update_postimage"))
    ins = incoming.join(stored_keys, list(keys), "left_anti").withColumn("_change_type", F.lit("insert"))
    changes = pre.unionByName(post).unionByName(ins).withColumn("_commit_version", F.lit(version).cast("bigint"))
    return TableChange(table, changes)


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column],
                 version: int) -> TableChange:
    """Set columns on rows where ``condition`` is true (NULL counts as false).

    One projection: every column is ``when(cond, new).otherwise(old)``, so
    the table is rewritten in a single narrow pass with no shuffle.
    """
    hit = F.coalesce(condition, F.lit(False))
    marked = target.withColumn("_hit", hit)
    new_cols = [F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                else F.col(c) for c in target.columns]
    table = marked.select(*new_cols)
    images = F.explode(F.array(F.lit("update_preimage"), F.lit("update_postimage")))
    changed = marked.where("_hit").select(*target.columns, images.alias("_change_type"))
    changes = changed.select(*[
        F.when(F.col("_change_type") == "update_postimage", assignments[c]).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c) for c in target.columns], "_change_type")
    return TableChange(table, changes.withColumn("_commit_version", F.lit(version).cast("bigint")))


def delete_where(target: DataFrame, condition: Column, version: int) -> TableChange:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    hit = F.coalesce(condition, F.lit(False))
    table = target.where(~hit)
    changes = (target.where(hit).withColumn("_change_type", F.lit("delete"))
               .withColumn("_commit_version", F.lit(version).cast("bigint")))
    return TableChange(table, changes)

"""Row-level history: change feeds, as-of reads, restores and validity intervals.

Plain Parquet tables have no versions. A table's history is kept as a change
table (the table's columns plus ``_change_type`` and ``_commit_version``)
next to it, one partition per version; these operators derive and read it.
Version ``v`` of a table loaded batch by batch is its state after batch ``v``;
version 0 is the empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")


def scd2_change_feed(history: DataFrame, columns: Sequence[str], flag: str,
                     batch_col: str = "_batch", next_col: str = "_next_batch") -> DataFrame:
    """Change rows of a type-2 table from its history (see ``scd2_history``).

    Every version gives an 'insert' (flag true) at the batch that opened it;
    a version closed by the key's next version also gives an
    'update_preimage' (flag true) and 'update_postimage' (flag false) at the
    closing batch. One pass: each history row explodes into its one or three
    change rows.
    """
    closed = F.col(next_col).isNotNull()
    entries = F.array(
        F.struct(F.lit("insert").alias("t"), F.lit(True).alias("f"), F.col(batch_col).cast("bigint").alias("v")),
        F.when(closed, F.struct(F.lit("update_preimage").alias("t"), F.lit(True).alias("f"),
                                F.col(next_col).cast("bigint").alias("v"))),
        F.when(closed, F.struct(F.lit("update_postimage").alias("t"), F.lit(False).alias("f"),
                                F.col(next_col).cast("bigint").alias("v"))),
    )
    value_cols = [c for c in columns if c not in (flag, batch_col)]
    out = history.select(*value_cols, batch_col,
                         F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
    return out.select(*value_cols, F.col("_e.f").alias(flag), F.col(batch_col),
                      F.col("_e.t").alias("_change_type"), F.col("_e.v").alias("_commit_version"))


def insert_feed(table: DataFrame, batch_col: str = "_batch") -> DataFrame:
    """Change rows of an insert-only table: one 'insert' per row at its batch."""
    return (table.withColumn("_change_type", F.lit("insert"))
            .withColumn("_commit_version", F.col(batch_col).cast("bigint")))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What tells two states of a table apart: each row that only one has, with ``change`` 'removed' or 'added'.

    Rows are compared on all columns, NULL equal to NULL, and repeated rows
    count as often as they occur. One shuffle for both directions.
    """
    columns = after.columns
    both = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    net = both.groupBy(*columns).agg(F.sum("_n").cast("int").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return net.select(F.explode(F.array_repeat(change, F.abs("_n"))).alias("change"), *columns)


def keyed_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net changes between two states of a table with one row for each key, which is never NULL.

    A key that only one state has gives an 'insert' or a 'delete'; one whose
    row differs in any column (NULL equal to NULL) gives both images of it.
    Rows meet by the first of ``keys`` and are told apart by the others there, so
    states that are stored clustered by it are compared where they lie.
    """
    columns = after.columns
    old, new = (df.select(*columns).select(F.struct(*columns).alias(name), *[F.col(k).alias(f"{name}_{k}") for k in keys])
                for df, name in ((before, "_old"), (after, "_new")))
    same = F.col(f"_old_{keys[0]}") == F.col(f"_new_{keys[0]}")
    for k in keys[1:]:  # a range is no key of the join
        same = same & (F.col(f"_old_{k}") <= F.col(f"_new_{k}")) & (F.col(f"_old_{k}") >= F.col(f"_new_{k}"))
    image = lambda kind, row: F.struct(F.lit(kind).alias("t"), F.col(row).alias("r"))
    images = (F.when(F.col("_old").isNull(), F.array(image("insert", "_new")))
              .when(F.col("_new").isNull(), F.array(image("delete", "_old")))
              .otherwise(F.array(image("update_preimage", "_old"), image("update_postimage", "_new"))))
    return (old.join(new, same, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(F.explode(images).alias("_e")).select("_e.r.*", F.col("_e.t").alias("_change_type")))


def changes_between(changes: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows with ``start <= _commit_version <= end`` (end None: to the latest).

    An end past the last version simply means "to the latest"; when the
    change table is partitioned by version the filter prunes partitions.
    """
    cond = F.col("_commit_version") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("_commit_version") <= F.lit(end))
    return changes.where(cond)


def scd2_as_of(history: DataFrame, columns: Sequence[str], flag: str, version: int,
               batch_col: str = "_batch", next_col: str = "_next_batch") -> DataFrame:
    """A type-2 table as of ``version`` from its history, without a shuffle.

    Rows opened at or before the version; a row is current when the key's
    next version opened after it (or never). Equals loading batches 1..v.
    """
    return (history.where(F.col(batch_col) <= F.lit(version))
            .withColumn(flag, F.col(next_col).isNull() | (F.col(next_col) > F.lit(version)))
            .select(*columns))


def scd2_every_version(history: DataFrame, columns: Sequence[str], flag: str, first: int, last: int,
                       batch_col: str = "_batch", next_col: str = "_next_batch",
                       version_col: str = "as_of_version") -> DataFrame:
    """The table as of every version ``first..last``, stacked with a version column.

    Each history row is present in the versions from its batch to ``last``;
    ``sequence`` + ``explode`` generates exactly those rows in one pass.
    """
    lo = F.greatest(F.col(batch_col), F.lit(first))
    versions = F.sequence(lo, F.lit(last))
    out = (history.where(F.col(batch_col) <= F.lit(last))
           .select("*", F.explode(versions).alias(version_col)))
    out = out.withColumn(flag, F.col(next_col).isNull() | (F.col(next_col) > F.col(version_col)))
    return out.select(F.col(version_col).cast("int").alias(version_col), *columns)


def as_of_from_changes(changes: DataFrame, row_key: Sequence[str], columns: Sequence[str],
                       version: int) -> DataFrame:
    """A table as of ``version`` from any change table.

    Keep changes up to the version, drop pre-images, take each row key's last
    change, and drop rows whose last change is a delete.
    """
    rank = (F.when(F.col("_change_type") == "update_preimage", 0)
            .when(F.col("_change_type") == "delete", 3).otherwise(2))
    w = Window.partitionBy(*row_key).orderBy(F.col("_commit_version").desc(), rank.desc())
    last = (changes.where((F.col("_commit_version") <= F.lit(version)) &
                          (F.col("_change_type") != "update_preimage"))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1"))
    return last.where(F.col("_change_type") != "delete").select(*columns)


def restore_changes(latest: DataFrame, target: DataFrame, row_key: Sequence[str],
                    version: int) -> DataFrame:
    """Change rows that turn ``latest`` into ``target`` as one new version.

    Rows are matched on ``row_key`` with a full outer join. A row only in the
    latest state gives a 'delete' with its latest values; only in the
    target, an 'insert'; in both with any differing column (NULL equal to
    NULL), an 'update_preimage' with latest values and an 'update_postimage'
    with target values. Identical rows give nothing.
    """
    cols = latest.columns
    vals = [c for c in cols if c not in row_key]
    a = latest.select(*row_key, F.struct(*vals).alias("_a"))
    b = target.select(*row_key, F.struct(*vals).alias("_b"))
    j = a.join(b, list(row_key), "full_outer")
    differ = F.lit(False)
    for c in vals:
        differ = differ | ~F.col("_a")[c].eqNullSafe(F.col("_b")[c])
    entries = F.array(
        F.when(F.col("_b").isNull(), F.struct(F.lit("delete").alias("t"), F.col("_a").alias("r"))),
        F.when(F.col("_a").isNull(), F.struct(F.lit("insert").alias("t"), F.col("_b").alias("r"))),
        F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull() & differ,
               F.struct(F.lit("update_preimage").alias("t"), F.col("_a").alias("r"))),
        F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull() & differ,
               F.struct(F.lit("update_postimage").alias("t"), F.col("_b").alias("r"))),
    )
    out = j.select(*row_key, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
    return out.select(*[F.col(c) if c in row_key else F.col("_e.r")[c].alias(c) for c in cols],
                      F.col("_e.t").alias("_change_type"),
                      F.lit(version).cast("bigint").alias("_commit_version"))


def validity_intervals(history: DataFrame, keys: Sequence[str], batch_col: str = "_batch",
                       valid_from: str = "_valid_from", next_col: str = "_next_batch") -> DataFrame:
    """Arrival time each version took effect and the time it was superseded.

    ``valid_to`` is the next version's ``valid_from`` (NULL on the current
    version), so a key's intervals neither overlap nor leave gaps.
    """
    w = Window.partitionBy(*keys).orderBy(batch_col)
    return history.select(*keys, F.col(batch_col), F.col(valid_from).alias("valid_from"),
                          F.lead(valid_from).over(w).alias("valid_to"),
                          F.col(next_col).alias("next_batch"))

"""Schema enforcement and evolution for appended batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A batch column has a type that cannot be stored in the table's column."""


def check_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``accepted`` and ``reason`` (the first required column that is NULL)."""
    reason = F.lit(None).cast("string")
    for c in reversed(list(required)):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# Types whose values all fit into the next one.
WIDENING = ((T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()), (T.FloatType(), T.DoubleType()))


def wider(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The one of two types that holds the values of both, or None."""
    if a == b:
        return a
    return next((order[max(order.index(a), order.index(b))] for order in WIDENING if a in order and b in order), None)


def change_type(schema: T.StructType, column: str, new: T.DataType) -> T.StructType:
    """``schema`` with a column widened to ``new``; a type that can't hold all old values is refused."""
    old = schema[column].dataType
    if wider(old, new) != new:
        raise SchemaConflict(f"column {column}: {old.simpleString()} doesn't fit into {new.simpleString()}")
    return T.StructType([T.StructField(f.name, new, f.nullable) if f.name == column else f for f in schema.fields])


def evolve(table_schema: T.StructType, batch_schema: T.StructType) -> T.StructType:
    """The table schema after accepting ``batch_schema``.

    Columns new to the table are added at the end (earlier rows read them as
    NULL). A column present in both takes the wider of the two types; if
    neither holds the other's values, the batch is refused with
    :class:`SchemaConflict`. Names compare case-insensitively.
    """
    existing = {f.name.lower(): i for i, f in enumerate(table_schema.fields)}
    fields = list(table_schema.fields)
    for f in batch_schema.fields:
        at = existing.get(f.name.lower())
        if at is None:
            fields.append(T.StructField(f.name, f.dataType, True))
            continue
        old = fields[at]
        both = wider(old.dataType, f.dataType)
        if both is None:
            raise SchemaConflict(
                f"column {f.name}: table has {old.dataType.simpleString()}, "
                f"batch has {f.dataType.simpleString()}")
        fields[at] = T.StructField(old.name, both, old.nullable)
    return T.StructType(fields)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in ``schema``'s column order and types, adding missing columns as NULL."""
    have = {c.lower(): c for c in df.columns}
    cols = [F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) if f.name.lower() in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)

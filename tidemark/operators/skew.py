"""Hot keys: find them with a bounded aggregate and spread them over salted tasks.

A key holding a large share of one side of a join (a fleet policy with a
tenth of all claims) puts that share into one shuffle partition. Splitting
the partition at run time replicates the other side's *whole* partition to
every split; salting replicates only the hot key's own rows on the other
side, which are few (a policy's versions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 16_384


def hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of ``df``'s rows (NULL keys ignored).

    Rows are first counted in ``CELLS`` cells by the hash of their key, which
    combines well before the shuffle. Only keys in cells that hold the share are
    counted one by one, so few of them are moved. At most ``1 / share`` keys can
    qualify, so the list is collected (a bounded size) and returned as a small
    DataFrame that is safe to broadcast.
    """
    rows = df.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(CELLS)).alias("_cell"))
    cells = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")).collect()
    least = share * sum(r["_n"] for r in cells)
    found = []
    if full := [r["_cell"] for r in cells if r["_n"] >= least]:
        counts = rows.where(F.col("_cell").isin(full)).dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        found = counts.where(F.col("_n") >= F.lit(least)).select(*keys).collect()
    return df.sparkSession.createDataFrame(found, df.select(*keys).schema)


def salt_facts(facts: DataFrame, hot: DataFrame, keys: Sequence[str], salts: int,
               by: Sequence[str] | None = None) -> DataFrame:
    """Add ``_salt``: 0 for ordinary keys, a hash of ``by`` (default: all columns) mod ``salts`` for hot keys.

    The hash is deterministic, so a recomputed task gives the same salts.
    """
    marked = facts.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), list(keys), "left")
    cols = list(by) if by else facts.columns
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*cols), F.lit(salts))).otherwise(F.lit(0))
    return marked.select(*facts.columns, salt.cast("int").alias("_salt"))


def salt_dimension(rows: DataFrame, hot: DataFrame, keys: Sequence[str], salts: int) -> DataFrame:
    """Add ``_salt``: one copy per salt for hot keys' rows, salt 0 for the rest."""
    marked = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), list(keys), "left")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return marked.select(*rows.columns, F.explode(copies).alias("_salt"))

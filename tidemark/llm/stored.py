"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor later never repeats the work before,
    and a table used twice is computed once. What was shuffled for it is no
    longer needed then, so Spark removes that at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

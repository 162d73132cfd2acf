"""Bronze loads that check each row and count what they accept and reject in the pass that writes it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.schema import check_required
from tidemark.plans.insurance import LAYERS_SQL, Layers
from tidemark.plans.jobs import with_line_no
from tidemark.plans.pipeline import Run
from tidemark.plans.warehouse import ENTITIES, bronze_of
from tidemark.sources.store import write_table

#: Columns besides the key that a row needs, in the order in which they are named as reasons.
REQUIRED = {"agent": ("firstname", "lastupdated"), "customer": (), "policy": ("premium", "startdate", "enddate"),
            "claim": ("claimamount", "claimdate", "description")}


def write_checked(rows: DataFrame, required: Sequence[str], path: str) -> tuple[DataFrame, list[tuple[int, str | None, int]]]:
    """Write ``rows`` with the ``reason`` why each is rejected (NULL: accepted), and count them by batch and reason.

    Counts are taken while the rows are written, so the rows are read once; only
    the batch numbers are looked up before.
    """
    batches = [r.batch_no for r in rows.select("batch_no").distinct().collect()]
    groups = [(b, r) for b in batches for r in (None, *required)]
    counted = Observation()
    checked = check_required(rows, required).drop("accepted").observe(counted, *[
        F.count_if((F.col("batch_no") == b) & F.col("reason").eqNullSafe(r)).alias(str(i)) for i, (b, r) in enumerate(groups)],
        F.count("*").alias("all"))
    stored = write_table(checked, path, partition_by=["reason"])
    counts = counted.get
    found = [(b, r, counts[str(i)]) for i, (b, r) in enumerate(groups) if counts[str(i)]]
    if sum(n for _, _, n in found) != counts["all"]:
        raise ValueError(f"{path}: the rows of some batches weren't counted")
    return stored, found


def checked_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze tables from rows with all required columns; rows read and stored for each batch and reason."""
    run, layers = Run(spark, "checked_bronze_load"), Layers(spark, data_dir)
    report = None
    for entity in ENTITIES:
        rows, counts = write_checked(layers.rows(entity), REQUIRED[entity], run.path(f"checked_{entity}"))
        bronze = run.write(f"bronze_{entity}", bronze_of(entity, with_line_no(rows.where("reason is null").drop("reason"))))
        stored = bronze.groupBy(F.col("_batch").alias("batch_no"), F.lit(None).cast("string").alias("reason")).agg(
            F.count("*").alias("stored_rows")).alias("s")
        read = spark.createDataFrame(counts, "batch_no int, reason string, input_rows long").alias("r")
        part = read.join(stored, F.expr("r.batch_no = s.batch_no and r.reason <=> s.reason"), "left").select(
            F.lit(entity).alias("table_name"), "r.batch_no", "r.reason", "input_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
        report = part if report is None else report.unionByName(part)
    return run.write("load_report", report)


def _checked_sql(entity: str) -> str:
    missing = " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in REQUIRED[entity])
    reason = f"CASE {missing} END" if missing else "CAST(NULL AS VARCHAR)"
    return f"""
SELECT '{entity}' AS table_name, i.batch_no, i.reason, i.input_rows,
       CASE WHEN i.reason IS NULL THEN (SELECT count(*) FROM bronze_{entity} s WHERE s._batch = i.batch_no) ELSE 0 END AS stored_rows
FROM (SELECT batch_no, {reason} AS reason, count(*) AS input_rows FROM {entity}_batch GROUP BY ALL) i"""


def _accepted(sql: str) -> str:
    """The layers over accepted rows alone."""
    for entity, required in REQUIRED.items():
        if required:
            everything = " AND ".join(f"{c} IS NOT NULL" for c in required)
            sql = sql.replace(f"FROM {entity}_batch", f"FROM (SELECT * FROM {entity}_batch WHERE {everything})")
    return sql


CHECKED_BRONZE_LOAD_SQL = _accepted(LAYERS_SQL) + " UNION ALL ".join(_checked_sql(e) for e in ENTITIES)

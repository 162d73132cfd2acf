"""Table maintenance on the bronze tables: upserts, predicate updates and deletes,
schema enforcement and evolution, and conforming raw batches.

Writes are committed as new versions with their change rows stored apart,
so the history stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.facts import delete_where as delete_rows
from tidemark.operators.facts import last_arrivals, update_where as update_rows
from tidemark.operators.latest import first_per_key
from tidemark.operators.schema import align, check_required, evolve
from tidemark.plans.audit import stored_history
from tidemark.plans.insurance import CLAIM_COLUMNS, CUSTOMER, LAYERS_SQL, Layers, conform
from tidemark.plans.pipeline import Run
from tidemark.sources.batches import read_raw
from tidemark.sources.store import VersionedTable, write_table

# Standard customer region names.
STANDARD_REGIONS = ["North", "South", "East", "West", "Central"]


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain upsert of claim batches: a later arrival replaces the stored claim in full.

    Over a backlog this is each claim's last arrival; the change rows record
    the first arrival as an insert and every replacement as an update pair,
    each at the batch that made it.
    """
    rows = Layers(spark, data_dir).rows("claim")
    table = last_arrivals(rows, ["claimid"]).select(*CLAIM_COLUMNS, F.col("batch_no").cast("int").alias("_batch"))
    per_batch = first_per_key(rows, ["claimid", "batch_no"], [F.col("received_at").desc()])
    w = Window.partitionBy("claimid").orderBy("batch_no")
    cur = [F.col(c) for c in CLAIM_COLUMNS] + [F.col("batch_no").cast("int").alias("_batch")]
    prev = [F.lag(c).over(w).alias(c) for c in CLAIM_COLUMNS] + [F.lag("batch_no").over(w).cast("int").alias("_batch")]
    seq = per_batch.select(F.struct(*cur).alias("_new"), F.struct(*prev).alias("_old"),
                           F.col("batch_no").cast("bigint").alias("_commit_version"))
    entries = F.when(F.col("_old._batch").isNull(),
                     F.array(F.struct(F.col("_new").alias("r"), F.lit("insert").alias("t")))) \
        .otherwise(F.array(F.struct(F.col("_old").alias("r"), F.lit("update_preimage").alias("t")),
                           F.struct(F.col("_new").alias("r"), F.lit("update_postimage").alias("t"))))
    changes = (seq.select(F.explode(entries).alias("_e"), "_commit_version")
               .select("_e.r.*", F.col("_e.t").alias("_change_type"), "_commit_version"))
    run = Run(spark, "upsert_claims")
    write_table(changes, run.path("claims_upserted_changes"), partition_by=["_commit_version"])
    return run.write("claims_upserted", table)


def standardise_regions(table: VersionedTable) -> DataFrame:
    """Set regions that are case or spacing variants of a standard name to that name, as the table's next version."""
    norm = F.lower(F.regexp_replace(F.col("region"), r"^\s+|\s+$", ""))
    standard = F.lit(None).cast("string")
    for name in STANDARD_REGIONS:
        standard = F.when(norm == name.lower(), F.lit(name)).otherwise(standard)
    cond = standard.isNotNull() & (F.col("region") != standard)
    version = table.last_version() + 1
    result = update_rows(table.read(), cond, {"region": standard}, version)
    return table.commit(version, result.table, result.changes)


def delete_unpaid_claims(table: VersionedTable) -> DataFrame:
    """Delete claims whose amount is zero or negative (a NULL amount is kept), as the table's next version."""
    version = table.last_version() + 1
    result = delete_rows(table.read(), F.col("claimamount") <= 0, version)
    return table.commit(version, result.table, result.changes)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze customers with standard region names; the update is a version of its own."""
    run = Run(spark, "update_where")
    return standardise_regions(stored_history(spark, data_dir, "customer", run.path("bronze_customer")))


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze claims without those of zero or less; the delete is a version of its own."""
    run = Run(spark, "delete_where")
    return delete_unpaid_claims(stored_history(spark, data_dir, "claim", run.path("bronze_claim")))


CLAIM_REQUIRED = ["claimid", "claimamount", "claimdate", "description"]


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every claim row for the claim table's required fields; split accepted from rejected.

    Rejected rows go to a quarantine table and only accepted rows are
    appended to the claim table; the returned report has one row per input row.
    """
    raw = read_raw(spark, data_dir, "claim_batch")
    checked = check_required(raw, CLAIM_REQUIRED).persist()
    run = Run(spark, "enforce_schema")
    write_table(checked.where(~F.col("accepted")), run.path("claim_quarantine"))
    write_table(checked.where(F.col("accepted")).drop("accepted", "reason"), run.path("claim_accepted"))
    report = run.write("claim_check", checked.select("claimid", "batch_no", "received_at", "accepted", "reason"))
    checked.unpersist()
    return report


# Columns every claim batch carries, and the first batch whose files have each later column.
CLAIM_BASE_COLUMNS = ["claimid", "policyid", "claimamount", "claimdate", "description", "batch_no"]
CLAIM_ADDED_COLUMNS = {"reported_via": 7}


def evolve_schema(spark: SparkSession, data_dir: str, added: dict[str, int] = CLAIM_ADDED_COLUMNS) -> DataFrame:
    """Append claim batches to a table whose schema gains the columns later batches introduce.

    ``added`` tells from which batch on files have a column; whether any row
    has a value in it doesn't matter. Batches with the same columns are
    appended in one write, each to its own partition (replaced as a unit if
    the write is retried). The table is read with the schema it has grown to,
    so rows written before a column existed read it as NULL. A column whose
    type conflicts with the table's is refused.
    """
    raw = read_raw(spark, data_dir, "claim_batch")
    path = Run(spark, "evolve_schema").path("claims_evolving")
    schema = T.StructType([raw.schema[c] for c in CLAIM_BASE_COLUMNS])
    starts = sorted({None, *added.values()}, key=lambda b: (b is not None, b))
    for start, end in zip(starts, [*starts[1:], None]):
        columns = [c for c, since in added.items() if start is not None and since <= start]
        part = raw.select(*CLAIM_BASE_COLUMNS, *columns)
        part = part.where(F.col("batch_no") >= start) if start is not None else part
        part = part.where(F.col("batch_no") < end) if end is not None else part
        schema = evolve(schema, part.schema)
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_no").parquet(path))
    return align(spark.read.schema(schema).parquet(path), schema)


def append_batch(path: str, schema: T.StructType, batch: DataFrame, part_col: str = "batch_no") -> T.StructType:
    """Append one batch to the table at ``path``, and return the schema that the table has then.

    Wider types and new columns of the batch change the table's schema, not its
    stored files, which are read with the new one. A batch that doesn't fit is
    refused before anything is written.
    """
    schema = evolve(schema, batch.schema)
    (align(batch, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
    return schema


def conform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer batch rows conformed to the stored customer table's columns and types."""
    rows = conform("customer", read_raw(spark, data_dir, "customer_batch"))
    return rows.select(*CUSTOMER.columns, F.lit(True).alias("current"),
                       F.col("batch_no").cast("int").alias("_batch"))


UPSERT_CLAIMS_SQL = """
SELECT claimid, policyid, claimamount, claimdate, description, reported_via, CAST(batch_no AS INTEGER) AS _batch
FROM (SELECT *, row_number() OVER (PARTITION BY claimid ORDER BY batch_no DESC, received_at DESC) AS rn
      FROM claim_batch) WHERE rn = 1
"""
UPDATE_WHERE_SQL = LAYERS_SQL + """,
n AS (SELECT *, CASE lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g'))
                 WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East'
                 WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS std FROM bronze_customer)
SELECT customerid, firstname, lastname, dateofbirth, address, city,
       CASE WHEN std IS NOT NULL AND region <> std THEN std ELSE region END AS region,
       lastupdated, current, _batch FROM n
"""
DELETE_WHERE_SQL = LAYERS_SQL + """
SELECT * FROM bronze_claim WHERE NOT coalesce(claimamount <= 0, false)
"""
ENFORCE_SCHEMA_SQL = """
SELECT claimid, batch_no, received_at,
       claimid IS NOT NULL AND claimamount IS NOT NULL AND claimdate IS NOT NULL AND description IS NOT NULL AS accepted,
       CASE WHEN claimid IS NULL THEN 'claimid' WHEN claimamount IS NULL THEN 'claimamount'
            WHEN claimdate IS NULL THEN 'claimdate' WHEN description IS NULL THEN 'description' END AS reason
FROM claim_batch
"""
EVOLVE_SCHEMA_SQL = """
SELECT claimid, policyid, claimamount, claimdate, description, batch_no, reported_via FROM claim_batch
"""
CONFORM_BATCH_SQL = """
SELECT customerid, firstname, lastname,
       CASE WHEN regexp_full_match(dateofbirth, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(dateofbirth, '%Y-%m-%d') AS DATE) END AS dateofbirth,
       address, city, region, lastupdated, true AS current, CAST(batch_no AS INTEGER) AS _batch
FROM customer_batch
"""

"""Stored, resumable loads of the insurance tables, and the whole-pipeline jobs.

A load keeps a commit log per table and applies only batches newer than the
last committed one, in batch order; a batch that was being written when a
run stopped has no log entry, is ignored by readers and is overwritten by
the retry. Every step reads the previous committed state from storage, so
lineage never grows across batches and a lost executor only recomputes the
current step.

Corrections that arrive after their batch was committed are left to
``tidemark.plans.warehouse``, which keeps all arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.facts import first_arrivals, insert_new
from tidemark.operators.latest import first_per_key
from tidemark.operators.scd2 import scd2_catch_up, scd2_history, scd2_merge
from tidemark.plans.insurance import (
    CLAIM_COLUMNS, CLAIM_KEY, LAYERS_SQL, SPECS, STORED_DDL, Layers, bronze_dimension, conform,
    gold_claim, gold_policy, silver)
from tidemark.plans.pipeline import Run
from tidemark.sources.batches import read_raw
from tidemark.sources.landing import parse_entity
from tidemark.sources.store import AppendOnlyTable, VersionedTable, write_table

ARRIVAL = ("received_at", "line_no")


def stored_schema(entity: str) -> T.StructType:
    return T.StructType.fromDDL(STORED_DDL[entity])


def _batches(rows: DataFrame, after: int) -> list[int]:
    """Batch numbers present in ``rows`` and newer than ``after`` (a short list)."""
    return sorted(r[0] for r in rows.where(F.col("batch_no") > after)
                  .select("batch_no").distinct().collect())


def with_line_no(rows: DataFrame) -> DataFrame:
    """Typed batches have no line number; landing rows break arrival ties by it."""
    if "line_no" in rows.columns:
        return rows
    return rows.withColumn("line_no", F.lit(None).cast("int"))


def _metrics(statuses: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge counts per batch: rows read, keys, new, changed and unchanged keys."""
    counts = statuses.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("keys_in"),
        F.count(F.when(F.col("_status") == "new", 1)).alias("new_keys"),
        F.count(F.when(F.col("_status") == "changed", 1)).alias("changed_keys"))
    read = rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows_in"))
    return (read.join(counts, ["batch_no"])
            .select(F.col("batch_no").cast("int").alias("batch_no"), "rows_in", "keys_in", "new_keys",
                    "changed_keys",
                    (F.col("keys_in") - F.col("new_keys") - F.col("changed_keys")).alias("unchanged_keys"),
                    F.col("batch_no").cast("bigint").alias("_commit_version")))


def _chunks(pending: list[int], max_batches: int | None, per_commit: int | None) -> list[list[int]]:
    todo = pending[:max_batches] if max_batches is not None else pending
    size = per_commit or max(len(todo), 1)
    return [todo[i:i + size] for i in range(0, len(todo), size)]


def load_dimension(spark: SparkSession, root: str, entity: str, rows: DataFrame,
                   null_safe: bool = True, max_batches: int | None = None,
                   per_commit: int | None = None) -> VersionedTable:
    """Apply the pending batches of conformed ``rows`` to the stored type-2 table at ``root``.

    Pending batches (newer than the last committed one) are applied in batch
    order by ``scd2_catch_up``, ``per_commit`` at a time (default: all in one
    pass), each group written as one new snapshot with the change rows and
    merge counts of every batch in it, then committed. ``max_batches``
    bounds the batches applied in this run.
    """
    spec = SPECS[entity]
    table = VersionedTable(spark, root, stored_schema(entity))
    rows = with_line_no(rows)
    if max_batches is None and per_commit is None:
        chunks = [None]  # everything pending, in one pass; the batches come from the counts
    else:
        chunks = _chunks(_batches(rows, table.last_version()), max_batches, per_commit)
    for chunk in chunks:
        pending = F.col("batch_no") > table.last_version() if chunk is None else F.col("batch_no").isin(chunk)
        batch_rows = rows.where(pending)
        step = scd2_catch_up(table.read(), batch_rows, spec, arrival=ARRIVAL, null_safe=null_safe,
                             persist=True)
        counts = _metrics(step.statuses, batch_rows).collect()  # one row per applied batch
        if counts:
            covered = sorted(r.batch_no for r in counts)
            _store_metrics(spark, counts, root)
            table.commit(covered[-1], step.table, step.changes, covers=covered)
        step.release()
    return table


def _store_metrics(spark: SparkSession, counts: list, root: str) -> None:
    """Write the merge counts of the batches of one commit (a few rows) next to the table.

    One file per commit, one partition per batch, replaced as a unit on retry.
    """
    (spark.createDataFrame(counts, _metrics_schema()).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_commit_version")
     .parquet(f"{root}/_metrics"))


def _metrics_schema() -> T.StructType:
    return T.StructType.fromDDL(
        "batch_no INT, rows_in BIGINT, keys_in BIGINT, new_keys BIGINT, changed_keys BIGINT, "
        "unchanged_keys BIGINT, _commit_version BIGINT")


def load_claims(spark: SparkSession, root: str, rows: DataFrame, max_batches: int | None = None,
                per_commit: int | None = None) -> AppendOnlyTable:
    """Insert-only load: pending batches append the claims not stored yet.

    Within the pending batches each claim's first arrival wins (smallest
    batch, then latest arrival); claims already stored are skipped by an
    anti join, and only the new rows are written, each to its batch's
    partition. Stored claims are never rewritten.
    """
    table = AppendOnlyTable(spark, root, stored_schema("claim"))
    rows = with_line_no(rows)
    for chunk in _chunks(_batches(rows, table.last_version()), max_batches, per_commit):
        batch_rows = rows.where(F.col("batch_no").isin(chunk))
        first = first_arrivals(batch_rows, CLAIM_KEY, arrival=ARRIVAL)
        incoming = first.select(*CLAIM_COLUMNS, F.col("batch_no").cast("int").alias("_batch"))
        new = insert_new(table.read(), incoming, CLAIM_KEY).persist()
        # Per batch: keys delivered, and keys stored for the first time (the rest are resends).
        keys = batch_rows.select("claimid", "batch_no").distinct()
        firsts = new.select("claimid", F.col("_batch").alias("batch_no"), F.lit("new").alias("_status"))
        statuses = keys.join(firsts, ["claimid", "batch_no"], "left") \
            .withColumn("_status", F.coalesce("_status", F.lit("unchanged")))
        counts = _metrics(statuses, batch_rows).collect()
        _store_metrics(spark, counts, root)
        table.commit(chunk, new)
        new.unpersist()
    return table


def landing_rows(spark: SparkSession, data_dir: str, entity: str, quarantine: str | None = None) -> DataFrame:
    """Conformed rows of the landing files of ``entity``; rows with a NULL key set aside.

    When ``quarantine`` is given the set-aside rows are written there.
    """
    parsed = parse_entity(read_raw(spark, data_dir, "feed_lines"), entity)
    if entity == "claim":
        parsed = parsed.withColumn("reported_via", F.lit(None).cast("string"))
    key = CLAIM_KEY[0] if entity == "claim" else SPECS[entity].keys[0]
    if quarantine:
        write_table(parsed.where(F.col(key).isNull()), quarantine)
    return conform(entity, parsed.where(F.col(key).isNotNull()))


def all_rows(spark: SparkSession, data_dir: str, entity: str, run: Run | None = None) -> DataFrame:
    """Typed batches plus the parsed landing batch of ``entity``."""
    typed = with_line_no(Layers(spark, data_dir).rows(entity))
    q = run.path(f"quarantine_{entity}") if run else None
    return typed.unionByName(landing_rows(spark, data_dir, entity, q))


def load_bronze(spark: SparkSession, data_dir: str, run: Run, include_landing: bool = True) -> dict:
    """Load the four bronze tables under ``run``; returns entity -> DataFrame of the table."""
    out = {}
    for entity in ("agent", "customer", "policy", "claim"):
        rows = (all_rows(spark, data_dir, entity, run) if include_landing
                else with_line_no(Layers(spark, data_dir).rows(entity)))
        root = run.path(f"bronze_{entity}")
        if entity == "claim":
            out[entity] = load_claims(spark, root, rows).read()
        else:
            out[entity] = load_dimension(spark, root, entity, rows).read()
    return out


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every batch, the landing batch included, to the four bronze tables; report their sizes."""
    run = Run(spark, "bronze_load")
    tables = load_bronze(spark, data_dir, run)
    parts = []
    for entity, df in tables.items():
        key = CLAIM_KEY[0] if entity == "claim" else SPECS[entity].keys[0]
        flag = None if entity == "claim" else SPECS[entity].flag
        cur = F.col(flag).cast("long") if flag else F.lit(1).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"),
                            F.coalesce(F.sum(cur), F.lit(0)).cast("long").alias("current_rows"),
                            F.max("_batch").cast("int").alias("max_batch"))
                     .select(F.lit(entity).alias("entity"), "rows", "keys", "current_rows", "max_batch"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def end_to_end_gold_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batches and landing CSV through bronze, silver and gold, storing every layer."""
    run = Run(spark, "end_to_end_gold_claim")
    bronze = load_bronze(spark, data_dir, run)
    sil = {e: run.write(f"silver_{e}", silver(e, df)) for e, df in bronze.items()}
    gp = run.write("gold_policy", gold_policy(sil["policy"], sil["customer"], sil["agent"]))
    return run.write("gold_claim", gold_claim(sil["claim"], gp))


def scd2_merge_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newest customer batch to the stored table built from the earlier batches."""
    run = Run(spark, "scd2_merge_step")
    rows = Layers(spark, data_dir).rows("customer")
    newest = rows.agg(F.max("batch_no")).first()[0]
    prior = with_line_no(rows.where(F.col("batch_no") < newest))
    # The prior state in one pass, stored as version newest-1; the step is a merge.
    table = VersionedTable(spark, run.path("bronze_customer"), stored_schema("customer"))
    table.commit(newest - 1, bronze_dimension(prior, "customer"))
    step = scd2_merge(table.read(), rows.where(F.col("batch_no") == newest), SPECS["customer"], newest,
                      arrival=("received_at",))
    return table.commit(newest, step.table, step.changes)


def replay_batch_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all policy batches, then apply the newest batch again as a retry would."""
    run = Run(spark, "replay_batch_idempotent")
    rows = with_line_no(Layers(spark, data_dir).rows("policy"))
    newest = rows.agg(F.max("batch_no")).first()[0]
    first = write_table(bronze_dimension(rows, "policy"), run.path("bronze_policy_first"))
    again = scd2_merge(first, rows.where(F.col("batch_no") == newest), SPECS["policy"], newest,
                       arrival=ARRIVAL)
    return write_table(again.table, run.path("bronze_policy"))


def bronze_customer_with_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history over the typed batches with the landing batch merged on top."""
    run = Run(spark, "bronze_customer_with_landing")
    rows = all_rows(spark, data_dir, "customer", run)
    hist = bronze_dimension_arrival(rows, "customer")
    return run.write("bronze_customer", hist)


def bronze_dimension_arrival(rows: DataFrame, entity: str) -> DataFrame:
    """Type-2 history where arrival ties break on the landing line number."""
    spec = SPECS[entity]
    return scd2_history(rows, spec, arrival=ARRIVAL).select(*spec.stored)


def bronze_customer_plain_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history under the plain ``<>`` rule, where changes to or from NULL go unseen."""
    rows = Layers(spark, data_dir).rows("customer")
    return bronze_dimension(rows, "customer", null_safe=False)


def consume_changes(spark: SparkSession, feed: DataFrame, root: str, row_key: Sequence[str],
                    columns: Sequence[str], keep=None) -> DataFrame:
    """Apply a change feed to a downstream table, remembering the last consumed version.

    Pending versions (newer than the last consumed) are reduced to each row
    key's last change (pre-images ignored), merged into the stored state,
    and the state filtered by ``keep``. Re-applying versions changes
    nothing: the merge is keyed and the last change wins.
    """
    schema = T.StructType([f for f in feed.schema.fields if f.name in columns])
    state_t = VersionedTable(spark, root, schema)
    last = state_t.last_version()
    pending = feed.where((F.col("_commit_version") > last) & (F.col("_change_type") != "update_preimage"))
    newest = pending.agg(F.max("_commit_version")).first()[0]
    if newest is None:
        return state_t.read()
    rank = F.when(F.col("_change_type") == "delete", 3).otherwise(2)
    changes = first_per_key(pending, row_key, [F.col("_commit_version").desc(), rank.desc()])
    state = state_t.read()
    merged = (state.join(changes.select(*row_key), list(row_key), "left_anti")
              .unionByName(changes.where(F.col("_change_type") != "delete").select(*columns)))
    if keep is not None:
        merged = merged.where(keep)
    return state_t.commit(int(newest), merged)


SCD2_MERGE_STEP_SQL = LAYERS_SQL + "SELECT * FROM bronze_customer"
REPLAY_BATCH_IDEMPOTENT_SQL = LAYERS_SQL + "SELECT * FROM bronze_policy"

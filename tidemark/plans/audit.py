"""Change feeds, as-of reads and restores of the bronze tables.

Versions are numbered by batch: version ``b`` is a table's state after batch
``b`` and version 0 is the empty table. Change tables are stored apart from
the tables, partitioned by ``_commit_version`` so a version range read
prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedupe import deduplicate
from tidemark.operators.history import (
    changes_between as read_between, insert_feed, restore_changes, scd2_as_of,
    scd2_change_feed, scd2_every_version)
from tidemark.plans.insurance import (
    LAYERS_SQL, SILVER_SUBSET, SPECS, Layers, gold_policy as build_gold_policy)
from tidemark.plans.jobs import consume_changes, stored_schema
from tidemark.plans.pipeline import Run
from tidemark.sources.store import VersionedTable, write_table


def feed_of(layers: Layers, entity: str) -> DataFrame:
    """Change rows of a bronze table over all its batches."""
    if entity == "claim":
        return insert_feed(layers.bronze("claim"))
    spec = SPECS[entity]
    return scd2_change_feed(layers.history(entity), spec.stored, spec.flag)


def _stored_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    run = Run(spark, f"{entity}_change_feed")
    return write_table(feed_of(Layers(spark, data_dir), entity), run.path(f"bronze_{entity}_changes"),
                       partition_by=["_commit_version"])


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level changes of bronze customers: inserts and flag updates per batch."""
    return _stored_feed(spark, data_dir, "customer")


def policy_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level changes of bronze policies per batch."""
    return _stored_feed(spark, data_dir, "policy")


def agent_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level changes of bronze agents per batch."""
    return _stored_feed(spark, data_dir, "agent")


def claim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One insert per stored claim, at the batch that first delivered it."""
    return _stored_feed(spark, data_dir, "claim")


def changes_between(spark: SparkSession, data_dir: str, start: int = 0, end: int | None = 10) -> DataFrame:
    """Customer changes committed in versions ``start..end`` (both included)."""
    return read_between(customer_change_feed(spark, data_dir), start, end)


def policy_changes_between(spark: SparkSession, data_dir: str, start: int = 5, end: int | None = 8) -> DataFrame:
    """Policy changes committed in versions ``start..end`` (both included)."""
    return read_between(policy_change_feed(spark, data_dir), start, end)


def customer_as_of(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """The bronze customer table as it stood at ``version``."""
    spec = SPECS["customer"]
    return scd2_as_of(Layers(spark, data_dir).history("customer"), spec.stored, spec.flag, version)


def policy_as_of(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The bronze policy table as it stood at ``version``."""
    spec = SPECS["policy"]
    return scd2_as_of(Layers(spark, data_dir).history("policy"), spec.stored, spec.flag, version)


def as_of_every_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze policy table as of every version from 1 to the newest batch, stacked."""
    layers = Layers(spark, data_dir)
    spec = SPECS["policy"]
    last = layers.rows("policy").agg(F.max("batch_no")).first()[0] or 0
    return scd2_every_version(layers.history("policy"), spec.stored, spec.flag, 1, last)


def stored_history(spark: SparkSession, data_dir: str, entity: str, root: str) -> VersionedTable:
    """The bronze table of ``entity`` stored at ``root``, readable as of each of its batches."""
    layers = Layers(spark, data_dir)
    table = VersionedTable(spark, root, stored_schema(entity))
    last = layers.rows(entity).agg(F.max("batch_no")).first()[0]
    if last:
        table.commit(last, layers.bronze(entity), feed_of(layers, entity), covers=list(range(1, last + 1)))
    return table


def restore(table: VersionedTable, version: int, row_key: list[str]) -> DataFrame:
    """Commit the state of ``version`` as the table's next version; returns that commit's change rows."""
    new_version = table.last_version() + 1
    target = table.read_as_of(version, row_key)
    table.commit(new_version, target, restore_changes(table.read(), target, row_key, new_version))
    return changes_of(table, new_version)


def changes_of(table: VersionedTable, version: int) -> DataFrame:
    """The change rows of one committed version."""
    return read_between(table.read_changes(), version, version)


def restore_version(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Revert bronze customers to ``version`` as a new version; return that commit's changes.

    Earlier versions stay readable.
    """
    table = stored_history(spark, data_dir, "customer", Run(spark, "restore_version").path("bronze_customer"))
    return restore(table, version, ["customerid", "_batch"])


def gold_policy_as_of(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The gold policy table rebuilt from the bronze tables as of ``version``."""
    layers = Layers(spark, data_dir)
    silver = {}
    for entity in ("policy", "customer", "agent"):
        spec = SPECS[entity]
        bronze = scd2_as_of(layers.history(entity), spec.stored, spec.flag, version)
        silver[entity] = deduplicate(bronze, SILVER_SUBSET[entity])
    return build_gold_policy(silver["policy"], silver["customer"], silver["agent"])


def cdc_apply_current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a downstream table of each policy's latest version by consuming the change feed.

    See :func:`tidemark.plans.jobs.consume_changes` for the incremental
    consumer; here the whole stored feed is pending.
    """
    feed = policy_change_feed(spark, data_dir)
    run = Run(spark, "cdc_apply_current_policies")
    spec = SPECS["policy"]
    state = consume_changes(spark, feed, run.path("current_policies"), ["policyid", "_batch"],
                            spec.stored, keep=F.col("latest"))
    return state.select(*spec.columns, "_batch")


def _feed_sql(h: str, cols: str, flag: str) -> str:
    return f"""
SELECT {cols}, true AS {flag}, _batch, 'insert' AS _change_type, CAST(_batch AS BIGINT) AS _commit_version FROM {h}
UNION ALL SELECT {cols}, true, _batch, 'update_preimage', CAST(_next_batch AS BIGINT) FROM {h} WHERE _next_batch IS NOT NULL
UNION ALL SELECT {cols}, false, _batch, 'update_postimage', CAST(_next_batch AS BIGINT) FROM {h} WHERE _next_batch IS NOT NULL
"""


_CUST_COLS = "customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated"
_POL_COLS = "policyid, customerid, agentid, coveragetype, premium, startdate, enddate"
_AGENT_COLS = "agentid, firstname, lastname, region, phonenumber, lastupdated"

CUSTOMER_CHANGE_FEED_SQL = LAYERS_SQL + _feed_sql("customer_h", _CUST_COLS, "current")
POLICY_CHANGE_FEED_SQL = LAYERS_SQL + _feed_sql("policy_h", _POL_COLS, "latest")
AGENT_CHANGE_FEED_SQL = LAYERS_SQL + _feed_sql("agent_h", _AGENT_COLS, "current")
CLAIM_CHANGE_FEED_SQL = LAYERS_SQL + """
SELECT *, 'insert' AS _change_type, CAST(_batch AS BIGINT) AS _commit_version FROM bronze_claim
"""
CHANGES_BETWEEN_SQL = ("SELECT * FROM (" + CUSTOMER_CHANGE_FEED_SQL +
                       ") WHERE _commit_version BETWEEN 0 AND 10")
POLICY_CHANGES_BETWEEN_SQL = ("SELECT * FROM (" + POLICY_CHANGE_FEED_SQL +
                              ") WHERE _commit_version BETWEEN 5 AND 8")
CUSTOMER_AS_OF_SQL = LAYERS_SQL + f"""
SELECT {_CUST_COLS}, _next_batch IS NULL OR _next_batch > 1 AS current, _batch FROM customer_h WHERE _batch <= 1
"""
POLICY_AS_OF_SQL = LAYERS_SQL + f"""
SELECT {_POL_COLS}, _next_batch IS NULL OR _next_batch > 6 AS latest, _batch FROM policy_h WHERE _batch <= 6
"""
AS_OF_EVERY_VERSION_SQL = LAYERS_SQL + f""",
v AS (SELECT DISTINCT CAST(batch_no AS INTEGER) AS as_of_version FROM policy_batch)
SELECT v.as_of_version, {_POL_COLS}, _next_batch IS NULL OR _next_batch > v.as_of_version AS latest, _batch
FROM policy_h JOIN v ON policy_h._batch <= v.as_of_version
"""
RESTORE_VERSION_SQL = LAYERS_SQL + f""",
tgt AS (SELECT {_CUST_COLS}, _next_batch IS NULL OR _next_batch > 1 AS current, _batch FROM customer_h WHERE _batch <= 1)
SELECT {_CUST_COLS}, current, _batch, 'delete' AS _change_type, CAST(12 AS BIGINT) AS _commit_version
FROM bronze_customer b WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.customerid = b.customerid AND tgt._batch = b._batch)
UNION ALL
SELECT b.customerid, b.firstname, b.lastname, b.dateofbirth, b.address, b.city, b.region, b.lastupdated, b.current, b._batch,
       'update_preimage', 12
FROM bronze_customer b JOIN tgt t ON t.customerid = b.customerid AND t._batch = b._batch WHERE b.current <> t.current
UNION ALL
SELECT t.customerid, t.firstname, t.lastname, t.dateofbirth, t.address, t.city, t.region, t.lastupdated, t.current, t._batch,
       'update_postimage', 12
FROM bronze_customer b JOIN tgt t ON t.customerid = b.customerid AND t._batch = b._batch WHERE b.current <> t.current
"""
GOLD_POLICY_AS_OF_SQL = LAYERS_SQL.replace(
    "FROM agent_o WINDOW", "FROM (SELECT * FROM agent_o WHERE batch_no <= 6) WINDOW").replace(
    "FROM customer_o WINDOW", "FROM (SELECT * FROM customer_o WHERE batch_no <= 6) WINDOW").replace(
    "FROM policy_o WINDOW", "FROM (SELECT * FROM policy_o WHERE batch_no <= 6) WINDOW") + \
    "SELECT * FROM gold_policy"
CDC_APPLY_CURRENT_POLICIES_SQL = LAYERS_SQL + f"""
SELECT {_POL_COLS}, _batch FROM bronze_policy WHERE latest
"""

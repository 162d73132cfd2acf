"""Upsert, predicate update and delete, schema checks, change feeds and restores on invented rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.facts import delete_where, first_arrivals, insert_new, last_arrivals, update_where, upsert
from tidemark.operators.history import (
    as_of_from_changes, changes_between, insert_feed, restore_changes, scd2_as_of, scd2_change_feed)
from tidemark.operators.schema import SchemaConflict, align, change_type, check_required, evolve
from tidemark.operators.scd2 import Scd2Spec, scd2_history
from tidemark.plans.audit import changes_of, restore
from tidemark.plans.maintenance import append_batch, delete_unpaid_claims, standardise_regions
from tidemark.sources.store import VersionedTable

import datetime as dt

T0 = dt.datetime(2024, 1, 1)
CLAIMS = "id BIGINT, amount DOUBLE, batch_no INT, received_at TIMESTAMP_NTZ"


def test_first_and_last_arrivals(spark):
    # Made-up claims: id 1 resent with another amount; id 2 corrected within its batch.
    df = spark.createDataFrame([(1, 10.0, 1, T0), (1, 99.0, 2, T0), (2, 5.0, 1, T0),
                                (2, 6.0, 1, T0.replace(hour=5)), (2, 6.0, 1, T0.replace(hour=5))], CLAIMS)
    first = {r.id: r.amount for r in first_arrivals(df, ["id"]).collect()}
    last = {r.id: r.amount for r in last_arrivals(df, ["id"]).collect()}
    assert first == {1: 10.0, 2: 6.0} and last == {1: 99.0, 2: 6.0}


def test_insert_new_and_upsert(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id BIGINT, amount DOUBLE")
    batch = spark.createDataFrame([(2, None), (3, 30.0)], "id BIGINT, amount DOUBLE")
    assert [r.id for r in insert_new(target, batch, ["id"]).collect()] == [3]
    res = upsert(target, batch, ["id"], 5)
    assert sorted(res.table.collect(), key=lambda r: r.id) == [(1, 10.0), (2, None), (3, 30.0)]
    kinds = sorted((r.id, r._change_type) for r in res.changes.collect())
    assert kinds == [(2, "update_postimage"), (2, "update_preimage"), (3, "insert")]


def test_update_and_delete_treat_null_predicate_as_false(spark):
    t = spark.createDataFrame([(1, " west "), (2, None), (3, "West"), (4, "Mars")], "id BIGINT, region STRING")
    norm = F.lower(F.trim("region"))
    res = update_where(t, (norm == "west") & (F.col("region") != "West"), {"region": F.lit("West")}, 9)
    assert sorted(res.table.collect(), key=lambda r: r.id) == [(1, "West"), (2, None), (3, "West"), (4, "Mars")]
    ch = sorted((r.id, r.region, r._change_type) for r in res.changes.collect())
    assert ch == [(1, " west ", "update_preimage"), (1, "West", "update_postimage")]
    amounts = spark.createDataFrame([(1, 0.0), (2, None), (3, -1.0), (4, 2.0)], "id BIGINT, amount DOUBLE")
    d = delete_where(amounts, F.col("amount") <= 0, 9)
    assert sorted(r.id for r in d.table.collect()) == [2, 4]
    assert sorted(r.id for r in d.changes.collect()) == [1, 3]


def test_check_required_gives_first_missing_column(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, "")], "id BIGINT, a DOUBLE, b STRING")
    got = {r.id: (r.accepted, r.reason) for r in check_required(df, ["id", "a", "b"]).collect()}
    assert got == {1: (False, "a"), 2: (False, "b"), 3: (True, None)}


def test_evolve_adds_columns_and_refuses_type_conflicts(spark):
    base = T.StructType.fromDDL("id BIGINT, amount DOUBLE")
    grown = evolve(base, T.StructType.fromDDL("id BIGINT, amount DOUBLE, via STRING"))
    assert grown.fieldNames() == ["id", "amount", "via"]
    with pytest.raises(SchemaConflict):
        evolve(grown, T.StructType.fromDDL("id BIGINT, amount STRING"))
    old = spark.createDataFrame([(1, 2.0)], base)
    assert align(old, grown).collect()[0].via is None


SPEC = Scd2Spec(keys=("k",), tracked=("a",), columns=("k", "a"), flag="current")
ROWS = "k BIGINT, a STRING, batch_no INT, received_at TIMESTAMP_NTZ"


def history(spark):
    # Made-up key 1 changes at batches 2 and 3; key 2 arrives at batch 2.
    df = spark.createDataFrame([(1, "A", 1, T0), (1, "B", 2, T0), (1, "C", 3, T0), (2, "X", 2, T0)], ROWS)
    return df, scd2_history(df, SPEC)


def test_change_feed_and_as_of(spark):
    df, h = history(spark)
    feed = scd2_change_feed(h, SPEC.stored, "current")
    got = sorted((r.k, r._batch, r._change_type, r.current, r._commit_version) for r in feed.collect())
    assert got == [(1, 1, "insert", True, 1), (1, 1, "update_postimage", False, 2),
                   (1, 1, "update_preimage", True, 2), (1, 2, "insert", True, 2),
                   (1, 2, "update_postimage", False, 3), (1, 2, "update_preimage", True, 3),
                   (1, 3, "insert", True, 3), (2, 2, "insert", True, 2)]
    assert changes_between(feed, 3, 99).count() == 3
    for v in (1, 2, 3):
        direct = sorted(tuple(r) for r in scd2_as_of(h, SPEC.stored, "current", v).collect())
        loaded = sorted(tuple(r) for r in scd2_history(df.where(F.col("batch_no") <= v), SPEC)
                        .select(*SPEC.stored).collect())
        replay = sorted(tuple(r) for r in as_of_from_changes(feed, ["k", "_batch"], SPEC.stored, v).collect())
        assert direct == loaded == replay


def test_restore_changes_turn_latest_into_target(spark):
    _, h = history(spark)
    latest = h.select(*SPEC.stored)
    target = scd2_as_of(h, SPEC.stored, "current", 1)
    ch = restore_changes(latest, target, ["k", "_batch"], 4)
    got = sorted((r.k, r._batch, r._change_type, r.current) for r in ch.collect())
    assert got == [(1, 1, "update_postimage", True), (1, 1, "update_preimage", False),
                   (1, 2, "delete", False), (1, 3, "delete", True), (2, 2, "delete", True)]


def test_updates_deletes_and_restores_are_committed_versions(spark, workdir):
    # Made-up tables of two versions each.
    one = spark.createDataFrame([(1, " west ", 1), (2, None, 1)], "id BIGINT, region STRING, _batch INT")
    two = one.union(spark.createDataFrame([(3, "Mars", 2)], one.schema))
    people = VersionedTable(spark, f"{workdir}/people", one.schema)
    people.commit(2, two, insert_feed(two), covers=[1, 2])
    rows = lambda df: sorted((tuple(r)[:2] for r in df.collect()), key=lambda r: r[0])
    assert rows(standardise_regions(people)) == [(1, "West"), (2, None), (3, "Mars")]
    undone = restore(people, 1, ["id"])
    assert sorted((r.id, r._change_type) for r in undone.collect()) == [
        (1, "update_postimage"), (1, "update_preimage"), (3, "delete")]
    again = VersionedTable(spark, people.root, one.schema)  # as another run finds it
    assert again.last_version() == 4 and rows(again.read()) == [(1, " west "), (2, None)]
    for version, expected in {1: [(1, " west "), (2, None)], 2: [(1, " west "), (2, None), (3, "Mars")],
                              3: [(1, "West"), (2, None), (3, "Mars")]}.items():
        assert rows(again.read_as_of(version, ["id"])) == expected

    amounts = spark.createDataFrame([(1, 0.0, 1), (2, None, 1), (3, 2.0, 1)], "claimid BIGINT, claimamount DOUBLE, _batch INT")
    claims = VersionedTable(spark, f"{workdir}/claims", amounts.schema)
    claims.commit(1, amounts, insert_feed(amounts))
    assert rows(delete_unpaid_claims(claims)) == [(2, None), (3, 2.0)]
    assert [(r.claimid, r._change_type) for r in changes_of(claims, 2).collect()] == [(1, "delete")]


def test_a_wider_batch_widens_the_table_and_narrowing_is_refused(spark, workdir):
    ddl = "id {}, amount double, batch_no int"
    rows = lambda kind, *values: spark.createDataFrame([*values], ddl.format(kind))
    path, schema = f"{workdir}/claims", T.StructType.fromDDL(ddl.format("int"))
    schema = append_batch(path, schema, rows("int", (1, 0.5, 1), (None, None, 1)))
    schema = append_batch(path, schema, rows("long", (5_000_000_000, 1.0, 2), (5_000_000_000, 1.0, 2)))
    schema = append_batch(path, schema, rows("int", (3, 2.0, 3)))
    assert schema["id"].dataType == T.LongType()
    for wrong in ("double", "string"):
        with pytest.raises(SchemaConflict):
            append_batch(path, schema, rows("int", (4, 4.0, 4)).withColumn("id", F.col("id").cast(wrong)))
    for column, kind in (("id", T.IntegerType()), ("amount", T.LongType()), ("id", T.StringType())):
        with pytest.raises(SchemaConflict):
            change_type(schema, column, kind)
    got = spark.read.schema(schema).parquet(path).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 0.5, 1), (None, None, 1), (5_000_000_000, 1.0, 2), (5_000_000_000, 1.0, 2), (3, 2.0, 3)], key=str)

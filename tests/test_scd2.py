"""Type-2 history: one-pass history, per-batch merge and catch-up agree, on invented rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.scd2 import Scd2Spec, classify_batches, scd2_catch_up, scd2_history, scd2_merge

SPEC = Scd2Spec(keys=("k",), tracked=("a", "b"), columns=("k", "name", "a", "b"), flag="current")
SCHEMA = "k BIGINT, name STRING, a STRING, b STRING, batch_no INT, received_at TIMESTAMP_NTZ"
EMPTY_TABLE = "k BIGINT, name STRING, a STRING, b STRING, current BOOLEAN, _batch INT"


def ts(batch, minute=0):
    return dt.datetime(2024, 1, batch, 0, minute)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def table(df):
    return sorted((tuple(r) for r in df.select(*SPEC.stored).collect()), key=repr)


# Made-up keys and values exercising each case of the change rule.
CASES = [
    (1, "x", "A", "1", 1, ts(1)),           # key 1: A -> B -> A: three versions
    (1, "x", "B", "1", 2, ts(2)),
    (1, "x", "A", "1", 3, ts(3)),
    (2, "y", "A", "1", 1, ts(1)),           # key 2: resent unchanged
    (2, "y", "A", "1", 2, ts(2)),
    (3, "z", "A", "1", 1, ts(1)),           # key 3: only the untracked name changes
    (3, "renamed", "A", "1", 2, ts(2)),
    (4, "w", "A", "1", 1, ts(1)),           # key 4: a tracked value becomes NULL, then back
    (4, "w", None, "1", 2, ts(2)),
    (4, "w", "A", "1", 3, ts(3)),
    (5, "v", "A", "1", 2, ts(2)),           # key 5: first seen in batch 2
    (6, "u", "A", "1", 1, ts(1)),           # key 6: correction file in batch 2 beats the main file
    (6, "u", "B", "1", 2, ts(2, 0)),
    (6, "u", "A", "1", 2, ts(2, 30)),
    (7, "t", " a ", "1", 1, ts(1)),         # key 7: case and spaces are real changes
    (7, "t", "A", "1", 2, ts(2)),
    (7, "t", "A", "1", 2, ts(2)),           # exact repeat of a row
]


def test_history_follows_the_change_rule(spark):
    h = scd2_history(rows(spark, CASES), SPEC)
    got = {(r.k, r._batch): (r.a, r.current) for r in h.collect()}
    assert got == {
        (1, 1): ("A", False), (1, 2): ("B", False), (1, 3): ("A", True),
        (2, 1): ("A", True),
        (3, 1): ("A", True),
        (4, 1): ("A", False), (4, 2): (None, False), (4, 3): ("A", True),
        (5, 2): ("A", True),
        (6, 1): ("A", True),
        (7, 1): (" a ", False), (7, 2): ("A", True),
    }
    # The untracked change is dropped: key 3 keeps its first name.
    assert h.where("k = 3").first().name == "z"


def test_plain_rule_misses_changes_to_and_from_null(spark):
    h = scd2_history(rows(spark, CASES), SPEC, null_safe=False)
    got = sorted((r.k, r._batch) for r in h.where("k = 4").collect())
    assert got == [(4, 1)]


def plain_fold(data):
    """Brute force: apply batches in order with the plain <> rule."""
    by_key = {}
    for k, name, a, b, batch, at in data:
        by_key.setdefault(k, {}).setdefault(batch, []).append((at, (k, name, a, b)))
    out = []
    for k, batches in by_key.items():
        newest = None
        for batch in sorted(batches):
            row = max(batches[batch], key=lambda x: x[0])[1]
            if newest is None or any(
                    row[i] is not None and newest[i] is not None and row[i] != newest[i] for i in (2, 3)):
                out.append((*row, batch))
                newest = row
    return out


def test_plain_rule_matches_a_sequential_fold(spark):
    data = CASES + [(8, "s", "A", None, 1, ts(1)), (8, "s", None, "2", 2, ts(2)),
                    (8, "s", "B", "2", 3, ts(3)), (8, "s", "B", None, 4, ts(4))]
    h = scd2_history(rows(spark, data), SPEC, null_safe=False)
    got = sorted(((r.k, r.name, r.a, r.b, r._batch) for r in h.collect()), key=repr)
    assert got == sorted(plain_fold(data), key=repr)
    assert sorted((r.k, r._batch) for r in h.where("current").collect()) == sorted(
        (k, max(b for kk, *_, b in plain_fold(data) if kk == k)) for k in {r[0] for r in data})


def fold_merges(spark, data, null_safe=True):
    t = spark.createDataFrame([], EMPTY_TABLE)
    df = rows(spark, data)
    for b in sorted({r[4] for r in data}):
        t = scd2_merge(t, df.where(F.col("batch_no") == b), SPEC, b, null_safe=null_safe).table
        t = spark.createDataFrame(t.collect(), EMPTY_TABLE)
    return t


def test_merge_fold_equals_history(spark):
    assert table(fold_merges(spark, CASES)) == table(scd2_history(rows(spark, CASES), SPEC))


def test_catch_up_from_a_stored_state_equals_history(spark):
    df = rows(spark, CASES)
    first = scd2_history(df.where("batch_no = 1"), SPEC).select(*SPEC.stored)
    step = scd2_catch_up(first, df.where("batch_no > 1"), SPEC)
    assert table(step.table) == table(scd2_history(df, SPEC))
    # Change rows: one insert per new version, a pre/post pair per closed one.
    ch = step.changes.groupBy("_change_type").count().collect()
    counts = {r[0]: r[1] for r in ch}
    assert counts["update_preimage"] == counts["update_postimage"]
    assert counts["insert"] == scd2_history(df, SPEC).where("_batch > 1").count()


def test_replaying_the_last_batch_changes_nothing(spark):
    df = rows(spark, CASES)
    full = scd2_history(df, SPEC).select(*SPEC.stored)
    again = scd2_merge(full, df.where("batch_no = 3"), SPEC, 3)
    assert table(again.table) == table(full)
    assert again.changes.where("_change_type <> 'insert'").count() == 0


def test_statuses_per_batch(spark):
    c = classify_batches(rows(spark, CASES), SPEC)
    got = {(r.k, r.batch_no): r._status for r in c.collect()}
    assert got[(2, 2)] == "unchanged" and got[(1, 2)] == "changed" and got[(5, 2)] == "new"
    assert got[(3, 2)] == "unchanged" and got[(6, 2)] == "unchanged"


values = st.sampled_from(["A", "B", None])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), values, values, st.integers(1, 4), st.integers(0, 2)),
                min_size=1, max_size=14))
def test_property_one_current_row_and_fold_equals_history(spark, generated):
    data = [(k, "n", a, b, batch, ts(batch, m)) for k, a, b, batch, m in generated]
    # Rows equal in key, batch and arrival are copies: keep one value per such triple.
    seen = {}
    for r in data:
        seen.setdefault((r[0], r[4], r[5]), r)
    data = list(seen.values())
    h = scd2_history(rows(spark, data), SPEC)
    cur = [r.k for r in h.where("current").collect()]
    assert sorted(cur) == sorted({r[0] for r in data})
    assert table(h) == table(fold_merges(spark, data))


def test_plain_rule_on_delivered_customers_matches_python_fold(spark, data_root):
    import re

    import duckdb

    from tidemark.plans.jobs import bronze_customer_plain_compare
    d = f"{data_root}/odd"
    raw = duckdb.connect().execute(
        f"SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, "
        f"batch_no, received_at FROM '{d}/customer_batch.parquet'").fetchall()

    def dob(text):
        if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            return None
        y, m, day = (int(x) for x in text.split("-"))
        try:
            return dt.date(y, m, day)
        except ValueError:
            return None

    latest = {}
    for r in raw:
        k = (r[0], r[8])
        if k not in latest or r[9] > latest[k][9]:
            latest[k] = r
    by_key = {}
    for (cid, batch), r in latest.items():
        by_key.setdefault(cid, []).append((batch, r))
    want = []
    for cid, items in by_key.items():
        newest = None
        opened = []
        for batch, r in sorted(items, key=lambda x: x[0]):
            vals = (r[0], r[1], r[2], dob(r[3]), r[4], r[5], r[6], r[7])
            tracked = (vals[3], vals[4], vals[5], vals[6])
            if newest is None or any(a is not None and b is not None and a != b
                                     for a, b in zip(tracked, newest)):
                opened.append((*vals, batch))
                newest = tracked
        for i, row in enumerate(opened):
            want.append((*row[:8], i == len(opened) - 1, row[8]))
    got = [tuple(r) for r in bronze_customer_plain_compare(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), values, values, st.integers(1, 5), st.integers(0, 2)),
                min_size=1, max_size=14),
       st.integers(0, 5), st.booleans())
def test_property_catch_up_from_any_split_equals_history(spark, generated, split, null_safe):
    data = {}
    for k, a, b, batch, m in generated:
        data.setdefault((k, batch, m), (k, "n", a, b, batch, ts(batch, m)))
    df = rows(spark, list(data.values()))
    stored = scd2_history(df.where(F.col("batch_no") <= split), SPEC, null_safe=null_safe)
    stored = spark.createDataFrame(stored.select(*SPEC.stored).collect(), EMPTY_TABLE)
    step = scd2_catch_up(stored, df.where(F.col("batch_no") > split), SPEC, null_safe=null_safe)
    assert table(step.table) == table(scd2_history(df, SPEC, null_safe=null_safe))

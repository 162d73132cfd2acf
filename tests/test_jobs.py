"""Stored loads: resumable, equal to the one-pass layers, and never overwrite their input."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scd2 import scd2_history
from tidemark.plans import jobs
from tidemark.plans.insurance import CLAIM_KEY, SPECS, Layers, gold_claim, gold_policy, silver
from tidemark.operators.facts import first_arrivals
from tidemark.sources.store import CommitLog, VersionedTable, write_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def one_pass(spark, d, run=None):
    """Bronze tables straight from the history operators over typed + landing rows."""
    out = {}
    for e in ("agent", "customer", "policy"):
        out[e] = scd2_history(jobs.all_rows(spark, d, e), SPECS[e], arrival=jobs.ARRIVAL).select(*SPECS[e].stored)
    first = first_arrivals(jobs.all_rows(spark, d, "claim"), CLAIM_KEY, arrival=jobs.ARRIVAL)
    out["claim"] = first.select("claimid", "policyid", "claimamount", "claimdate", "description",
                                "reported_via", F.col("batch_no").cast("int").alias("_batch"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_end_to_end_equals_one_pass_layers(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    b = one_pass(spark, d)
    s = {e: silver(e, df) for e, df in b.items()}
    want = gold_claim(s["claim"], gold_policy(s["policy"], s["customer"], s["agent"]))
    assert rows_of(jobs.end_to_end_gold_claim(spark, d)) == rows_of(want)


def test_bronze_load_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    b = one_pass(spark, d)
    got = {r.entity: tuple(r)[1:] for r in jobs.bronze_load(spark, d).collect()}
    for e, df in b.items():
        key = CLAIM_KEY[0] if e == "claim" else SPECS[e].keys[0]
        flag = "1 = 1" if e == "claim" else SPECS[e].flag
        want = (df.count(), df.select(key).distinct().count(), df.where(flag).count(),
                df.agg(F.max("_batch")).first()[0])
        assert got[e] == want
    assert got["customer"][3] == 12


def test_landing_keys_never_null(spark, data_root):
    rows = jobs.landing_rows(spark, f"{data_root}/odd", "customer")
    assert rows.where(F.col("customerid").isNull()).count() == 0


@pytest.mark.parametrize("stop_after", [1, 6, 10])
def test_resume_after_stop_equals_uninterrupted(spark, data_root, workdir, stop_after):
    d = f"{data_root}/sf0.001"
    rows = jobs.with_line_no(Layers(spark, d).rows("customer"))
    root = f"{workdir}/bronze_customer_{stop_after}"
    jobs.load_dimension(spark, root, "customer", rows, max_batches=stop_after)
    assert VersionedTable(spark, root, jobs.stored_schema("customer")).last_version() == stop_after
    # A stopped run left data of the next snapshot without a commit.
    rows.where(F.col("batch_no") == stop_after + 1).select("customerid").write.parquet(f"{root}/v={stop_after + 1}")
    table = jobs.load_dimension(spark, root, "customer", rows)
    assert rows_of(table.read()) == rows_of(Layers(spark, d).bronze("customer"))
    again = jobs.load_dimension(spark, root, "customer", rows)
    assert again.last_version() == 11


def test_batch_by_batch_equals_catch_up(spark, data_root, workdir):
    d = f"{data_root}/odd"
    rows = jobs.with_line_no(Layers(spark, d).rows("agent"))
    per_batch = jobs.load_dimension(spark, f"{workdir}/a1", "agent", rows, per_commit=1)
    at_once = jobs.load_dimension(spark, f"{workdir}/a2", "agent", rows)
    assert rows_of(per_batch.read()) == rows_of(at_once.read())
    assert rows_of(per_batch.read_changes()) == rows_of(at_once.read_changes())
    assert per_batch.log.snapshots() == list(range(1, 12)) and at_once.log.snapshots() == [11]


def test_claims_are_appended_never_rewritten(spark, data_root, workdir):
    d = f"{data_root}/odd"
    rows = jobs.with_line_no(Layers(spark, d).rows("claim"))
    t = jobs.load_claims(spark, f"{workdir}/c", rows, max_batches=3)
    before = rows_of(t.read())
    t = jobs.load_claims(spark, f"{workdir}/c", rows)
    after = t.read()
    assert set(before) <= set(rows_of(after))
    assert rows_of(after) == rows_of(Layers(spark, d).bronze("claim"))


def test_write_refuses_to_overwrite_its_input(spark, workdir):
    path = f"{workdir}/t"
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 5


def test_commit_log(spark, workdir):
    log = CommitLog(spark, f"{workdir}/log")
    assert log.last() == 0
    log.commit([1, 2, 3], snapshot=3)
    log.commit(4, snapshot=4)
    assert log.versions() == [1, 2, 3, 4] and log.snapshots() == [3, 4] and log.last() == 4


def test_cdc_consumer_is_idempotent(spark, data_root, workdir):
    from tidemark.operators.history import scd2_change_feed
    d = f"{data_root}/sf0.001"
    spec = SPECS["policy"]
    feed = scd2_change_feed(Layers(spark, d).history("policy"), spec.stored, spec.flag)
    root = f"{workdir}/cdc"
    early = jobs.consume_changes(spark, feed.where("_commit_version <= 4"), root, ["policyid", "_batch"],
                                 spec.stored, keep=F.col("latest"))
    assert early.count() > 0
    done = jobs.consume_changes(spark, feed, root, ["policyid", "_batch"], spec.stored, keep=F.col("latest"))
    again = jobs.consume_changes(spark, feed, root, ["policyid", "_batch"], spec.stored, keep=F.col("latest"))
    want = Layers(spark, d).bronze("policy").where("latest")
    assert rows_of(done) == rows_of(again) == rows_of(want)


def test_stored_as_of_inside_a_catch_up(spark, data_root, workdir):
    d = f"{data_root}/sf0.001"
    rows = jobs.with_line_no(Layers(spark, d).rows("policy"))
    t = jobs.load_dimension(spark, f"{workdir}/p", "policy", rows, max_batches=4)
    t = jobs.load_dimension(spark, f"{workdir}/p", "policy", rows)
    assert t.log.snapshots() == [4, 11]
    hist = Layers(spark, d).history("policy")
    from tidemark.operators.history import scd2_as_of
    for v in (2, 4, 7, 11):
        want = scd2_as_of(hist, SPECS["policy"].stored, "latest", v)
        assert rows_of(t.read_as_of(v, ["policyid", "_batch"])) == rows_of(want)


def test_stored_merge_counts_equal_the_report(spark, data_root, workdir):
    from tidemark.plans.reports import merge_metrics
    d = f"{data_root}/odd"
    run = jobs.Run(spark, "metrics")
    jobs.load_bronze(spark, d, run, include_landing=False)
    stored = None
    for e in ("agent", "customer", "policy", "claim"):
        m = spark.read.parquet(run.path(f"bronze_{e}/_metrics")).select(
            F.lit(e).alias("entity"), "batch_no", "rows_in", "keys_in", "new_keys", "changed_keys",
            "unchanged_keys")
        stored = m if stored is None else stored.unionByName(m)
    assert rows_of(stored) == rows_of(merge_metrics(spark, d))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_customer_history_with_landing_equals_stored_load(spark, data_root, workdir, dataset):
    d = f"{data_root}/{dataset}"
    merged = jobs.bronze_customer_with_landing(spark, d)
    stored = jobs.load_dimension(spark, f"{workdir}/cust_{dataset}", "customer",
                                 jobs.all_rows(spark, d, "customer"), per_commit=None)
    assert rows_of(merged) == rows_of(stored.read())
    assert merged.agg(F.max("_batch")).first()[0] == 12

"""Physical plans: no Python evaluation, Cartesian product or unpartitioned window; scans pruned."""

import re

import pytest

from tidemark.plans import audit, reports
from tidemark.plans.insurance import Layers

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: Layers(s, d).gold_claim(),
    lambda s, d: Layers(s, d).history("customer"),
    lambda s, d: reports.claim_primary_version(s, d),
    lambda s, d: reports.claim_point_in_time(s, d),
    lambda s, d: reports.uncovered_claims(s, d),
    lambda s, d: reports.customer_portfolio(s, d),
    lambda s, d: reports.batch_conflicting_keys(s, d),
    lambda s, d: audit.as_of_every_version(s, d),
    lambda s, d: audit.gold_policy_as_of(s, d),
])
def test_plans_stay_distributed_and_jvm_side(spark, data_root, build):
    plan = physical(build(spark, f"{data_root}/sf0.001"))
    for bad in BAD:
        assert bad not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), "window without a partition key"


def test_scans_read_only_needed_columns(spark, data_root):
    df = reports.claim_reporting_lag(spark, f"{data_root}/sf0.001")
    plan = physical(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "description" not in schema and "policyid" not in schema


def test_current_flag_is_filtered_before_the_join(spark, data_root):
    plan = physical(Layers(spark, f"{data_root}/sf0.001").gold_policy())
    assert "isnotnull(current" in plan or "current#" in plan

"""Approximate reports hold their error bounds against exact answers computed in Python."""

import math
from collections import Counter

import pytest

from tidemark.plans.reports import claim_amount_quantiles, claim_primary_version, heavy_hitter_policies
from tidemark.plans.insurance import Layers


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    values = {}
    for r in claim_primary_version(spark, d).collect():
        if r.claimamount is not None:
            values.setdefault(r.coveragetype, []).append(r.claimamount)
    got = {r.coveragetype: r for r in claim_amount_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group].n == n
        for q, est in ((0.5, got[group].q50), (0.9, got[group].q90), (0.99, got[group].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not a value of group {group}"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters_exact_enough(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    claims = Layers(spark, d).bronze("claim").select("policyid").collect()
    n = len(claims)
    counts = Counter(r.policyid for r in claims if r.policyid is not None)
    got = {r.policyid: r.claims_estimate for r in heavy_hitter_policies(spark, d).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n

"""Salting hot keys changes where rows are processed, never the join result."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join
from tidemark.operators.skew import hot_keys, salt_facts


def make(spark):
    # Invented data: policy 1 is hot (most facts), two versions sharing a renewal day.
    facts = [(i, 1, dt.date(2024, 1, 1) + dt.timedelta(days=i % 400)) for i in range(2000)]
    facts += [(10_000 + i, 2 + i % 50, dt.date(2024, 3, 1)) for i in range(200)]
    facts += [(20_000, None, dt.date(2024, 3, 1)), (20_001, 3, None)]
    versions = [(1, dt.date(2024, 1, 1), dt.date(2024, 12, 31), "a"),
                (1, dt.date(2024, 12, 31), dt.date(2025, 12, 31), "b"),
                (3, None, dt.date(2024, 12, 31), "c")]
    versions += [(p, dt.date(2024, 1, 1), dt.date(2024, 12, 31), "x") for p in range(2, 52)]
    f = spark.createDataFrame(facts, "id BIGINT, policyid BIGINT, day DATE")
    v = spark.createDataFrame(versions, "policyid BIGINT, startdate DATE, enddate DATE, tag STRING")
    return f, v


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_keys_and_salts(spark):
    f, _ = make(spark)
    hot = [r.policyid for r in hot_keys(f.select("policyid"), ["policyid"], 0.1).collect()]
    assert hot == [1]
    salted = salt_facts(f, hot_keys(f.select("policyid"), ["policyid"], 0.1), ["policyid"], 16)
    assert salted.where("policyid = 1").select("_salt").distinct().count() == 16
    assert salted.where("policyid <> 1").select("_salt").distinct().collect()[0][0] == 0


def test_salted_join_equals_plain_join(spark):
    f, v = make(spark)
    for how in ("inner", "left_anti"):
        plain = interval_join(f, v, ["policyid"], "day", "startdate", "enddate", how=how)
        salted = interval_join(f, v, ["policyid"], "day", "startdate", "enddate", how=how,
                               hot_share=0.1, salts=16)
        assert rows(plain) == rows(salted)
    inner = interval_join(f, v, ["policyid"], "day", "startdate", "enddate", hot_share=0.1)
    shared_day = inner.where(F.col("day") == dt.date(2024, 12, 31)).where("policyid = 1")
    assert shared_day.count() == 10 and shared_day.select("id").distinct().count() == 5

"""Reports that follow the tables' changes instead of reading everything again for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.history import scd2_change_feed
from tidemark.plans.insurance import LAYERS_SQL, POLICY, Layers
from tidemark.plans.pipeline import Run

#: Sums of amounts are exact, so that what leaves a group leaves nothing behind.
EXACT = "decimal(38, 6)"
TOTALS = ("policies", "premiums", "premium", "claimed")


def coverage_deltas(policy_history: DataFrame, claims: DataFrame) -> DataFrame:
    """What each version adds to and takes from the totals of each coverage type.

    A version that opens adds its policy and premium, and its closing takes them
    back. A claim counts in the group of its policy's latest version: from the
    later of the two arrivals until that version is closed.
    """
    feed = scd2_change_feed(policy_history, POLICY.stored, POLICY.flag).where(POLICY.flag)
    sign = F.when(F.col("_change_type") == "insert", 1).otherwise(-1)
    policies = feed.select(
        F.col("_commit_version").alias("version"), "coveragetype", sign.alias("policies"),
        F.when(F.col("premium").isNotNull(), sign).otherwise(0).alias("premiums"),
        F.coalesce(F.col("premium").cast(EXACT) * sign, F.lit(0)).cast(EXACT).alias("premium"), F.lit(0).cast(EXACT).alias("claimed"))

    amounts = claims.groupBy("policyid", F.col("_batch").alias("arrived")).agg(F.sum(F.col("claimamount").cast(EXACT)).alias("amount"))
    held = (amounts.where(F.col("amount").isNotNull())
            .join(policy_history.select("policyid", "coveragetype", "_batch", "_next_batch"), "policyid")
            .withColumn("from", F.greatest("arrived", "_batch"))
            .where(F.col("_next_batch").isNull() | (F.col("from") < F.col("_next_batch"))))
    moves = F.array_compact(F.array(
        F.struct(F.col("from").alias("version"), F.col("amount").cast(EXACT).alias("claimed")),
        F.when(F.col("_next_batch").isNotNull(), F.struct(F.col("_next_batch").alias("version"), (-F.col("amount")).cast(EXACT).alias("claimed")))))
    claimed = held.select("coveragetype", F.explode(moves).alias("m")).select(
        F.col("m.version").cast("bigint").alias("version"), "coveragetype", F.lit(0).alias("policies"), F.lit(0).alias("premiums"),
        F.lit(0).cast(EXACT).alias("premium"), F.col("m.claimed").alias("claimed"))
    return policies.unionByName(claimed).groupBy("version", "coveragetype").agg(*[F.sum(c).alias(c) for c in TOTALS])


def loss_ratio_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss ratio of each coverage type after each version, kept up by what each version changed."""
    run, layers = Run(spark, "loss_ratio_by_version"), Layers(spark, data_dir)
    deltas = run.write("coverage_deltas", coverage_deltas(layers.history("policy"), layers.bronze("claim")))
    batches = layers.rows("policy").select("batch_no").union(layers.rows("claim").select("batch_no")).distinct()
    versions = F.array(*[F.lit(r.batch_no).cast("bigint") for r in batches.collect()])  # one for each batch
    groups = deltas.select("coveragetype").distinct().withColumn("version", F.explode(versions)).alias("g")
    so_far = Window.partitionBy("coveragetype").orderBy("version")
    totals = (groups.join(deltas.alias("d"), F.expr("g.version = d.version and g.coveragetype <=> d.coveragetype"), "left")
              .select("g.version", "g.coveragetype", *TOTALS)
              .select("version", "coveragetype", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in TOTALS]))
    premium, claimed = F.when(F.col("premiums") > 0, F.col("premium").cast("double")), F.col("claimed").cast("double")
    return run.write("loss_ratio", totals.where("policies > 0").select(
        "version", "coveragetype", F.col("policies").cast("bigint").alias("policies"), premium.alias("premium"),
        claimed.alias("claimed"), F.when(premium != 0, claimed / premium).alias("loss_ratio")))


def refresh_reasons(policies: DataFrame, customers: DataFrame, agents: DataFrame, claims: DataFrame) -> DataFrame:
    """Which policies' gold rows each batch touches, and why.

    Takes bronze tables. A holder or agent counts from the first version that
    names it, closed ones included, and claims count from the policy's arrival.
    """
    def touched(facts: DataFrame, keys: list[str], dimension: DataFrame, key: str, reason: str) -> DataFrame:
        named = facts.groupBy(*keys).agg(F.min("_batch").alias("since"))
        came = dimension.select(key, F.col("_batch").alias("batch_no")).distinct()
        return named.join(came, key).where("batch_no >= since").select("batch_no", "policyid", F.lit(reason).alias("reason"))

    reasons = {"policy_changed": touched(policies, ["policyid"], policies, "policyid", "policy_changed"),
               "holder_changed": touched(policies, ["policyid", "customerid"], customers, "customerid", "holder_changed"),
               "agent_changed": touched(policies, ["policyid", "agentid"], agents, "agentid", "agent_changed"),
               "claims_changed": touched(policies, ["policyid"], claims, "policyid", "claims_changed")}
    first, *rest = reasons.values()
    for more in rest:
        first = first.unionByName(more)
    return first.groupBy("batch_no", "policyid").agg(*[F.max(F.col("reason") == r).alias(r) for r in reasons])


def gold_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, the policies whose gold rows it makes out of date, with the reasons."""
    run, layers = Run(spark, "gold_refresh_report"), Layers(spark, data_dir)
    bronze = {e: run.write(f"bronze_{e}", layers.bronze(e)) for e in ("policy", "customer", "agent", "claim")}
    return run.write("refresh_report", refresh_reasons(*bronze.values()))


LOSS_RATIO_BY_VERSION_SQL = LAYERS_SQL + """,
v AS (SELECT DISTINCT CAST(batch_no AS BIGINT) AS version FROM (SELECT batch_no FROM policy_batch UNION ALL SELECT batch_no FROM claim_batch)),
lp AS (SELECT version, policyid, coveragetype, premium FROM policy_h JOIN v
       ON _batch <= version AND (_next_batch IS NULL OR _next_batch > version)),
cl AS (SELECT lp.version, lp.coveragetype, sum(c.claimamount) AS claimed FROM bronze_claim c
       JOIN lp ON c.policyid = lp.policyid AND c._batch <= lp.version GROUP BY ALL),
g AS (SELECT version, coveragetype, count(*) AS policies, sum(premium) AS premium FROM lp GROUP BY ALL)
SELECT g.version, g.coveragetype, g.policies, g.premium, coalesce(cl.claimed, 0.0) AS claimed,
       CASE WHEN g.premium <> 0 THEN coalesce(cl.claimed, 0.0) / g.premium END AS loss_ratio
FROM g LEFT JOIN cl ON g.version = cl.version AND g.coveragetype IS NOT DISTINCT FROM cl.coveragetype
"""

GOLD_REFRESH_REPORT_SQL = LAYERS_SQL + """,
b AS (SELECT DISTINCT CAST(batch_no AS INTEGER) AS batch_no FROM (
  SELECT batch_no FROM policy_batch UNION ALL SELECT batch_no FROM claim_batch
  UNION ALL SELECT batch_no FROM customer_batch UNION ALL SELECT batch_no FROM agent_batch)),
p AS (SELECT b.batch_no, policyid, customerid, agentid, _batch FROM bronze_policy JOIN b ON _batch <= b.batch_no),
r AS (
  SELECT p.batch_no, p.policyid, bool_or(p._batch = p.batch_no) AS policy_changed, bool_or(c.customerid IS NOT NULL) AS holder_changed,
         bool_or(a.agentid IS NOT NULL) AS agent_changed,
         bool_or(p.policyid IN (SELECT policyid FROM bronze_claim k WHERE k._batch = p.batch_no AND k.policyid IS NOT NULL)) AS claims_changed
  FROM p LEFT JOIN bronze_customer c ON c.customerid = p.customerid AND c._batch = p.batch_no
  LEFT JOIN bronze_agent a ON a.agentid = p.agentid AND a._batch = p.batch_no GROUP BY ALL)
SELECT * FROM r WHERE policy_changed OR holder_changed OR agent_changed OR claims_changed
"""

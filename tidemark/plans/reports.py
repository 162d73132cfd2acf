"""Reports over the stored layers: claims analysis, data quality and audit lists.

All are declarative DataFrame plans over the layers of ``insurance.Layers``.
Claim-level aggregates are pre-aggregated per policy before any join to
policy versions, so a policy holding a large share of all claims (a fleet
policy) is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import changed_columns, differs
from tidemark.operators.history import validity_intervals
from tidemark.operators.joins import interval_join
from tidemark.operators.latest import first_per_key
from tidemark.operators.scd2 import classify_batches
from tidemark.plans.insurance import (
    CLAIM_KEY, CUSTOMER, HOT_POLICY_SHARE, LAYERS_SQL, RAW_TABLE, SPECS, Layers, bronze_dimension,
    claim_arrivals)
from tidemark.sources.batches import read_raw

PRIMARY_SQL = LAYERS_SQL + """,
primary_v AS (
  SELECT * FROM (
    SELECT c.claimid, c.policyid, c.claimdate, c.claimamount, p._batch AS policy_batch,
           p.customerid, p.agentid, p.coveragetype, p.premium,
           row_number() OVER (PARTITION BY c.claimid ORDER BY p._batch DESC) AS rn
    FROM bronze_claim c JOIN bronze_policy p
      ON c.policyid = p.policyid AND p.startdate <= c.claimdate AND c.claimdate <= p.enddate)
  WHERE rn = 1)
"""


# ---------------------------------------------------------------- versions

def key_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys of each dimension have 1, 2, 3, ... versions."""
    layers = Layers(spark, data_dir)
    out = None
    for entity in ("agent", "customer", "policy"):
        key = SPECS[entity].keys[0]
        per_key = layers.bronze(entity).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
        part = (per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))
                .select(F.lit(entity).alias("entity"), "versions", "keys"))
        out = part if out is None else out.unionByName(part)
    return out


KEY_VERSION_COUNTS_SQL = LAYERS_SQL + """
SELECT 'agent' AS entity, versions, count(*) AS keys FROM (SELECT agentid, count(*) AS versions FROM bronze_agent GROUP BY 1) GROUP BY 2
UNION ALL SELECT 'customer', versions, count(*) FROM (SELECT customerid, count(*) AS versions FROM bronze_customer GROUP BY 1) GROUP BY 2
UNION ALL SELECT 'policy', versions, count(*) FROM (SELECT policyid, count(*) AS versions FROM bronze_policy GROUP BY 1) GROUP BY 2
"""


# ---------------------------------------------------------------- claims and policy versions

def primary_versions(claims: DataFrame, policies: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per claim the covering policy version with the highest ``_batch``."""
    c = claims.select("claimid", "policyid", "claimdate", "claimamount")
    v = policies.select("policyid", "startdate", "enddate", F.col("_batch").alias("policy_batch"),
                        "customerid", "agentid", "coveragetype", "premium")
    j = interval_join(c, v, ["policyid"], "claimdate", "startdate", "enddate",
                      hot_share=HOT_POLICY_SHARE, hot=hot)
    best = first_per_key(j, ["claimid"], [F.col("policy_batch").desc()])
    return best.select("claimid", "policyid", "claimdate", "claimamount", "policy_batch",
                       "customerid", "agentid", "coveragetype", "premium")


def claim_primary_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One covering policy version per claim (the newest), so amounts sum without double counting."""
    layers = Layers(spark, data_dir)
    return primary_versions(layers.bronze("claim"), layers.bronze("policy"), layers.hot_policies())


CLAIM_PRIMARY_VERSION_SQL = PRIMARY_SQL + """
SELECT claimid, policyid, claimdate, claimamount, policy_batch, customerid, agentid, coveragetype, premium
FROM primary_v
"""


def claim_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim with its holder's details as known when the claim arrived, beside today's."""
    layers = Layers(spark, data_dir)
    claims = claim_arrivals(layers.rows("claim"))
    primary = primary_versions(claims, layers.bronze("policy"), layers.hot_policies())
    arrived = primary.join(claims.select("claimid", "_received_at"), ["claimid"])
    hist = layers.history("customer")
    intervals = (validity_intervals(hist, ["customerid"])
                 .join(hist.select("customerid", "_batch", "city", "region"), ["customerid", "_batch"]))
    iv = intervals.select(F.col("customerid").alias("_cid"), F.col("_batch").alias("then_batch"),
                          "valid_from", "valid_to", F.col("city").alias("then_city"),
                          F.col("region").alias("then_region"))
    then = arrived.join(
        iv, (arrived.customerid == iv._cid) & (iv.valid_from <= arrived._received_at) &
        (iv.valid_to.isNull() | (arrived._received_at < iv.valid_to)), "left")
    now = hist.where("current").select("customerid", F.col("city").alias("now_city"),
                                       F.col("region").alias("now_region"))
    out = then.join(now, ["customerid"], "left")
    return out.select("claimid", "customerid", "then_batch", "then_city", "then_region",
                      "now_city", "now_region")


CLAIM_POINT_IN_TIME_SQL = PRIMARY_SQL + """,
arrival AS (SELECT claimid, received_at AS arrived FROM claim_first),
iv AS (SELECT customerid, _batch, city, region, _valid_from AS valid_from,
              lead(_valid_from) OVER (PARTITION BY customerid ORDER BY _batch) AS valid_to FROM customer_h)
SELECT p.claimid, p.customerid, t._batch AS then_batch, t.city AS then_city, t.region AS then_region,
       n.city AS now_city, n.region AS now_region
FROM primary_v p JOIN arrival a ON p.claimid = a.claimid
LEFT JOIN iv t ON t.customerid = p.customerid AND t.valid_from <= a.arrived
              AND (t.valid_to IS NULL OR a.arrived < t.valid_to)
LEFT JOIN customer_h n ON n.customerid = p.customerid AND n.current
"""


def claim_totals_by_coverage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim counts and amounts per coverage type, each claim once."""
    p = claim_primary_version(spark, data_dir)
    return (p.groupBy(F.trunc("claimdate", "month").alias("month"), "coveragetype")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("claimamount").alias("total_amount"),
                 F.max("claimamount").alias("max_amount")))


CLAIM_TOTALS_BY_COVERAGE_MONTH_SQL = PRIMARY_SQL + """
SELECT CAST(date_trunc('month', claimdate) AS DATE) AS month, coveragetype, count(*) AS claims,
       sum(claimamount) AS total_amount, max(claimamount) AS max_amount
FROM primary_v GROUP BY 1, 2
"""


def _claims_per_policy(claims: DataFrame) -> DataFrame:
    """Claim count and amount per policyid, aggregated map-side before any join."""
    return (claims.groupBy("policyid")
            .agg(F.count(F.lit(1)).alias("_claims"), F.sum("claimamount").alias("_amount")))


def loss_ratio_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed amount against written premium per coverage type of the latest policy versions."""
    layers = Layers(spark, data_dir)
    latest = layers.bronze("policy").where("latest").select("policyid", "coveragetype", "premium")
    per_policy = _claims_per_policy(layers.bronze("claim"))
    j = latest.join(per_policy, ["policyid"], "left")
    g = j.groupBy("coveragetype").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("premium").alias("premium"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("claimed"))
    ratio = F.when(F.col("premium").isNull() | (F.col("premium") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("claimed") / F.col("premium"))
    return g.select("coveragetype", "policies", "premium", "claimed", ratio.alias("loss_ratio"))


LOSS_RATIO_BY_COVERAGE_SQL = LAYERS_SQL + """,
lp AS (SELECT * FROM bronze_policy WHERE latest),
cl AS (SELECT lp.coveragetype, sum(c.claimamount) AS claimed
       FROM bronze_claim c JOIN lp ON c.policyid = lp.policyid GROUP BY 1),
g AS (SELECT coveragetype, count(*) AS policies, sum(premium) AS premium FROM lp GROUP BY 1)
SELECT g.coveragetype, g.policies, g.premium, coalesce(cl.claimed, 0.0) AS claimed,
       CASE WHEN g.premium IS NULL OR g.premium = 0 THEN NULL ELSE coalesce(cl.claimed, 0.0) / g.premium END AS loss_ratio
FROM g LEFT JOIN cl ON g.coveragetype IS NOT DISTINCT FROM cl.coveragetype
"""


def top_agents_by_claims(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The agents whose policies carry the largest total claimed amount (top ``top``)."""
    layers = Layers(spark, data_dir)
    latest = layers.bronze("policy").where("latest AND agentid IS NOT NULL").select("policyid", "agentid")
    per_policy = _claims_per_policy(layers.bronze("claim"))
    per_agent = (per_policy.join(latest, ["policyid"])
                 .groupBy("agentid")
                 .agg(F.sum("_claims").alias("claims"), F.sum("_amount").alias("total_amount")))
    # Top-k: each partition keeps its best rows before a single small merge.
    best = per_agent.orderBy(F.col("total_amount").desc_nulls_last(), F.col("agentid").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc_nulls_last(), F.col("agentid")))
    return best.select(rank.cast("int").alias("rank"), "agentid", "claims", "total_amount")


TOP_AGENTS_BY_CLAIMS_SQL = LAYERS_SQL + """,
a AS (SELECT p.agentid, count(*) AS claims, sum(c.claimamount) AS total_amount
      FROM bronze_claim c JOIN bronze_policy p ON c.policyid = p.policyid AND p.latest
      WHERE p.agentid IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, agentid) AS INTEGER) AS rank,
         agentid, claims, total_amount FROM a) WHERE rank <= 10
"""


def premium_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every premium change between consecutive versions of a policy."""
    b = Layers(spark, data_dir).bronze("policy")
    w = Window.partitionBy("policyid").orderBy("_batch")
    prev = F.lag("premium").over(w)
    out = b.select("policyid", "_batch", prev.alias("previous_premium"), "premium",
                   F.lag("_batch").over(w).alias("_prev_batch"))
    out = out.where(F.col("_prev_batch").isNotNull() & differs(F.col("premium"), F.col("previous_premium")))
    return out.select("policyid", "_batch", "previous_premium", "premium",
                      (F.col("premium") - F.col("previous_premium")).alias("change"))


PREMIUM_CHANGE_HISTORY_SQL = LAYERS_SQL + """
SELECT policyid, _batch, previous_premium, premium, premium - previous_premium AS change FROM (
  SELECT policyid, _batch, premium, lag(premium) OVER w AS previous_premium, lag(_batch) OVER w AS pb
  FROM bronze_policy WINDOW w AS (PARTITION BY policyid ORDER BY _batch))
WHERE pb IS NOT NULL AND premium IS DISTINCT FROM previous_premium
"""


def policy_term_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap (or overlap, negative) in days between each policy term and the next."""
    b = Layers(spark, data_dir).bronze("policy")
    terms = (b.where(F.col("startdate").isNotNull() & F.col("enddate").isNotNull())
             .select("policyid", "startdate", "enddate").distinct())
    w = Window.partitionBy("policyid").orderBy("startdate", "enddate")
    nxt = terms.withColumn("next_startdate", F.lead("startdate").over(w))
    return (nxt.where(F.col("next_startdate").isNotNull())
            .select("policyid", "startdate", "enddate", "next_startdate",
                    F.datediff("next_startdate", "enddate").cast("int").alias("gap_days")))


POLICY_TERM_GAPS_SQL = LAYERS_SQL + """
SELECT policyid, startdate, enddate, next_startdate, CAST(next_startdate - enddate AS INTEGER) AS gap_days FROM (
  SELECT *, lead(startdate) OVER (PARTITION BY policyid ORDER BY startdate, enddate) AS next_startdate
  FROM (SELECT DISTINCT policyid, startdate, enddate FROM bronze_policy
        WHERE startdate IS NOT NULL AND enddate IS NOT NULL))
WHERE next_startdate IS NOT NULL
"""


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each customer, without the flag."""
    b = Layers(spark, data_dir).bronze("customer")
    return b.where("current").select(*CUSTOMER.columns, "_batch")


CURRENT_CUSTOMERS_SQL = LAYERS_SQL + """
SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, _batch
FROM bronze_customer WHERE current
"""


def customer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current customer: live policies, their total premium and the claims made on them."""
    layers = Layers(spark, data_dir)
    cust = layers.bronze("customer").where("current").select("customerid")
    latest = layers.bronze("policy").where("latest").select("policyid", "customerid", "premium")
    per_policy = _claims_per_policy(layers.bronze("claim"))
    per_cust = (latest.join(per_policy, ["policyid"], "left")
                .groupBy("customerid")
                .agg(F.count(F.lit(1)).alias("policies"), F.sum("premium").alias("total_premium"),
                     F.sum("_claims").alias("claims")))
    out = cust.join(per_cust, ["customerid"], "left")
    return out.select("customerid", F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
                      F.coalesce("total_premium", F.lit(0.0)).alias("total_premium"),
                      F.coalesce("claims", F.lit(0)).cast("long").alias("claims"))


CUSTOMER_PORTFOLIO_SQL = LAYERS_SQL + """,
lp AS (SELECT * FROM bronze_policy WHERE latest),
pc AS (SELECT customerid, count(*) AS policies, sum(premium) AS total_premium FROM lp GROUP BY 1),
cc AS (SELECT lp.customerid, count(*) AS claims FROM bronze_claim c JOIN lp ON c.policyid = lp.policyid GROUP BY 1)
SELECT c.customerid, coalesce(pc.policies, 0) AS policies, coalesce(pc.total_premium, 0.0) AS total_premium,
       coalesce(cc.claims, 0) AS claims
FROM bronze_customer c LEFT JOIN pc ON c.customerid = pc.customerid LEFT JOIN cc ON c.customerid = cc.customerid
WHERE c.current
"""


def claim_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each claim's loss date and the day it first reached the warehouse."""
    claims = claim_arrivals(Layers(spark, data_dir).rows("claim"))
    first = F.to_date("_received_at")
    return (claims.where(F.col("claimdate").isNotNull())
            .select("claimid", "claimdate", first.alias("first_received"),
                    F.datediff(first, F.col("claimdate")).cast("int").alias("lag_days"), "_batch"))


CLAIM_REPORTING_LAG_SQL = LAYERS_SQL + """
SELECT claimid, claimdate, CAST(received_at AS DATE) AS first_received,
       CAST(CAST(received_at AS DATE) - claimdate AS INTEGER) AS lag_days, CAST(batch_no AS INTEGER) AS _batch
FROM claim_first WHERE claimdate IS NOT NULL
"""


def approx_claimants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claimants per customer region.

    Claimant ids are made distinct before the join to customers, so a
    customer with many claims (a corporate holder) is one row by then; the
    count is exact and costs one shuffle of distinct ids.
    """
    layers = Layers(spark, data_dir)
    primary = primary_versions(layers.bronze("claim"), layers.bronze("policy"), layers.hot_policies())
    claimants = primary.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    cust = layers.bronze("customer").where("current").select("customerid", "region")
    return (claimants.join(cust, ["customerid"])
            .groupBy("region").agg(F.count(F.lit(1)).cast("double").alias("claimants_estimate")))


APPROX_CLAIMANTS_BY_REGION_SQL = PRIMARY_SQL + """
SELECT c.region, CAST(count(DISTINCT p.customerid) AS DOUBLE) AS claimants_estimate
FROM primary_v p JOIN bronze_customer c ON p.customerid = c.customerid AND c.current
GROUP BY 1
"""


def claim_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per coverage type.

    ``percentile_approx`` merges fixed-size quantile sketches built per map
    task (rank error about n/accuracy), so no group is ever sorted whole.
    """
    p = claim_primary_version(spark, data_dir).where(F.col("claimamount").isNotNull())
    q = F.percentile_approx("claimamount", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("coveragetype").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("coveragetype", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99"))


def heavy_hitter_policies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Policies holding at least ``share`` of all stored claims, with their claim counts.

    Counts per policy are exact: a map-side combined aggregation, then a
    filter against ``share`` of the total (one scalar).
    """
    claims = Layers(spark, data_dir).bronze("claim").select("policyid")
    per_policy = claims.groupBy("policyid").agg(F.count(F.lit(1)).alias("_c"))
    total = per_policy.agg(F.sum("_c")).first()[0] or 0
    return (per_policy.where(F.col("policyid").isNotNull() & (F.col("_c") >= F.lit(share * total)))
            .select("policyid", F.col("_c").cast("double").alias("claims_estimate")))


# ---------------------------------------------------------------- history audits

def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).history("customer")


def scd2_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival time each customer version took effect and the time it was superseded."""
    return validity_intervals(customer_history(spark, data_dir), ["customerid"]).select(
        "customerid", "_batch", "valid_from", "valid_to", "next_batch")


SCD2_VALIDITY_INTERVALS_SQL = LAYERS_SQL + """
SELECT customerid, _batch, _valid_from AS valid_from,
       lead(_valid_from) OVER (PARTITION BY customerid ORDER BY _batch) AS valid_to, _next_batch AS next_batch
FROM customer_h
"""


def customer_as_of_time(spark: SparkSession, data_dir: str,
                        at: dt.datetime = dt.datetime(2023, 6, 30)) -> DataFrame:
    """Customer versions in effect at arrival time ``at`` (point-in-time audit)."""
    hist = customer_history(spark, data_dir)
    iv = validity_intervals(hist, ["customerid"])
    t = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: no time zone takes part
    live = iv.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return (hist.join(live.select("customerid", "_batch"), ["customerid", "_batch"])
            .select(*CUSTOMER.columns, "_batch"))


CUSTOMER_AS_OF_TIME_SQL = LAYERS_SQL + """
SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, _batch FROM (
  SELECT *, lead(_valid_from) OVER (PARTITION BY customerid ORDER BY _batch) AS valid_to FROM customer_h)
WHERE _valid_from <= TIMESTAMP '2023-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-06-30 00:00:00')
"""


def late_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions whose lastupdated is older than the version they replaced."""
    b = Layers(spark, data_dir).bronze("customer")
    w = Window.partitionBy("customerid").orderBy("_batch")
    out = b.select("customerid", "_batch", "lastupdated",
                   F.lag("_batch").over(w).alias("previous_batch"),
                   F.lag("lastupdated").over(w).alias("previous_lastupdated"))
    return out.where(F.col("lastupdated") < F.col("previous_lastupdated"))


LATE_DIMENSION_ROWS_SQL = LAYERS_SQL + """
SELECT * FROM (
  SELECT customerid, _batch, lastupdated, lag(_batch) OVER w AS previous_batch,
         lag(lastupdated) OVER w AS previous_lastupdated
  FROM bronze_customer WINDOW w AS (PARTITION BY customerid ORDER BY _batch))
WHERE lastupdated < previous_lastupdated
"""


# ---------------------------------------------------------------- data quality

def batch_conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that arrive with two or more different rows within one batch.

    Two aggregations: distinct rows per (key, batch) with their counts, then
    per (key, batch); both combine map-side, so repeated copies of a row
    never travel whole.
    """
    out = None
    for entity in ("agent", "customer", "policy", "claim"):
        raw = read_raw(spark, data_dir, RAW_TABLE[entity])
        key = CLAIM_KEY[0] if entity == "claim" else SPECS[entity].keys[0]
        cols = [c for c in raw.columns if c != "received_at"]
        per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"),
                                         F.max("received_at").alias("_at"))
        per_key = (per_row.groupBy(key, "batch_no")
                   .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("rows"),
                        F.max("_at").alias("winner_received_at"))
                   .where(F.col("distinct_rows") >= 2)
                   .select(F.lit(entity).alias("entity"), F.col(key).alias("key_id"), "batch_no",
                           "distinct_rows", F.col("rows").cast("long").alias("rows"),
                           "winner_received_at"))
        out = per_key if out is None else out.unionByName(per_key)
    return out


def _conflict_sql(entity: str, table: str, key: str, cols: str) -> str:
    return f"""SELECT '{entity}' AS entity, {key} AS key_id, batch_no, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) AS rows, max(last_at) AS winner_received_at
FROM (SELECT {cols}, count(*) AS n, max(received_at) AS last_at FROM {table} GROUP BY ALL)
GROUP BY {key}, batch_no HAVING count(*) >= 2"""


BATCH_CONFLICTING_KEYS_SQL = "\nUNION ALL\n".join([
    _conflict_sql("agent", "agent_batch", "agentid",
                  "agentid, firstname, lastname, region, phonenumber, lastupdated, current_flag, batch_no"),
    _conflict_sql("customer", "customer_batch", "customerid",
                  "customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, current_flag, batch_no"),
    _conflict_sql("policy", "policy_batch", "policyid",
                  "policyid, customerid, agentid, coveragetype, premium, startdate, enddate, latest_flag, batch_no"),
    _conflict_sql("claim", "claim_batch", "claimid",
                  "claimid, policyid, claimamount, claimdate, description, reported_via, batch_no"),
])


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest policy versions whose holder or agent has no stored record."""
    layers = Layers(spark, data_dir)
    latest = layers.bronze("policy").where("latest").select("policyid", "_batch", "customerid", "agentid")
    cust = layers.bronze("customer").select("customerid").distinct().withColumn("_hc", F.lit(True))
    agents = layers.bronze("agent").select("agentid").distinct().withColumn("_ha", F.lit(True))
    j = latest.join(cust, ["customerid"], "left").join(agents, ["agentid"], "left")
    out = j.select("policyid", "_batch", "customerid", "agentid",
                   F.col("_hc").isNull().alias("missing_customer"),
                   F.col("_ha").isNull().alias("missing_agent"))
    return out.where(F.col("missing_customer") | F.col("missing_agent"))


ORPHAN_POLICIES_SQL = LAYERS_SQL + """
SELECT * FROM (
  SELECT p.policyid, p._batch, p.customerid, p.agentid,
         p.customerid IS NULL OR p.customerid NOT IN (SELECT customerid FROM bronze_customer) AS missing_customer,
         p.agentid IS NULL OR p.agentid NOT IN (SELECT agentid FROM bronze_agent) AS missing_agent
  FROM bronze_policy p WHERE p.latest)
WHERE missing_customer OR missing_agent
"""


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored claims that point at no policy ever delivered."""
    layers = Layers(spark, data_dir)
    known = read_raw(spark, data_dir, "policy_batch").select("policyid")
    claims = layers.bronze("claim")
    return (claims.join(known, ["policyid"], "left_anti")
            .select("claimid", "policyid", "claimamount", "_batch"))


ORPHAN_CLAIMS_SQL = LAYERS_SQL + """
SELECT claimid, policyid, claimamount, _batch FROM bronze_claim c
WHERE c.policyid IS NULL OR NOT EXISTS (SELECT 1 FROM policy_batch p WHERE p.policyid = c.policyid)
"""


def uncovered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims on known policies whose date falls inside no term of that policy."""
    layers = Layers(spark, data_dir)
    policies = layers.bronze("policy")
    claims = layers.bronze("claim").select("claimid", "policyid", "claimdate")
    counts = policies.groupBy("policyid").agg(F.count(F.lit(1)).alias("versions"))
    terms = policies.select("policyid", "startdate", "enddate")
    uncovered = interval_join(claims, terms, ["policyid"], "claimdate", "startdate", "enddate",
                              how="left_anti", hot=layers.hot_policies())
    return uncovered.join(counts, ["policyid"]).select("claimid", "policyid", "claimdate", "versions")


UNCOVERED_CLAIMS_SQL = LAYERS_SQL + """,
cnt AS (SELECT policyid, count(*) AS versions FROM bronze_policy GROUP BY 1)
SELECT c.claimid, c.policyid, c.claimdate, cnt.versions
FROM bronze_claim c JOIN cnt ON c.policyid = cnt.policyid
WHERE NOT EXISTS (SELECT 1 FROM bronze_policy p WHERE p.policyid = c.policyid
                  AND p.startdate <= c.claimdate AND c.claimdate <= p.enddate)
"""


def multi_version_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims listed more than once in gold because several policy versions cover the date."""
    g = Layers(spark, data_dir).gold_claim()
    per = g.groupBy("claimid").agg(
        F.first("policyid").alias("policyid"), F.count(F.lit(1)).alias("versions"),
        F.count_distinct("startdate", "enddate").alias("_terms"))
    return (per.where(F.col("versions") >= 2)
            .select("claimid", "policyid", "versions", (F.col("_terms") >= 2).alias("shared_day")))


MULTI_VERSION_CLAIMS_SQL = LAYERS_SQL + """
SELECT claimid, any_value(policyid) AS policyid, count(*) AS versions,
       count(DISTINCT (startdate, enddate)) >= 2 AS shared_day
FROM gold_claim GROUP BY claimid HAVING count(*) >= 2
"""


def invalid_policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy versions with a missing or reversed term or an unusable premium."""
    b = Layers(spark, data_dir).bronze("policy")
    problem = (F.when(F.col("startdate").isNull() | F.col("enddate").isNull(), "missing_term")
               .when(F.col("enddate") < F.col("startdate"), "reversed_term")
               .when(F.col("premium").isNull() | (F.col("premium") <= 0), "bad_premium"))
    return (b.select("policyid", "_batch", "startdate", "enddate", "premium", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


INVALID_POLICY_TERMS_SQL = LAYERS_SQL + """
SELECT * FROM (
  SELECT policyid, _batch, startdate, enddate, premium,
         CASE WHEN startdate IS NULL OR enddate IS NULL THEN 'missing_term'
              WHEN enddate < startdate THEN 'reversed_term'
              WHEN premium IS NULL OR premium <= 0 THEN 'bad_premium' END AS problem
  FROM bronze_policy) WHERE problem IS NOT NULL
"""


def claim_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims re-sent in later batches with values that differ from the stored first arrival."""
    rows = Layers(spark, data_dir).rows("claim")
    per_batch = first_per_key(rows, ["claimid", "batch_no"], [F.col("received_at").desc()])
    w = Window.partitionBy("claimid").orderBy("batch_no")
    cmp = ["policyid", "claimamount", "claimdate", "description"]
    firsts = {c: F.first(c).over(w) for c in ["batch_no", *cmp]}
    marked = per_batch.select("claimid", "batch_no", *cmp,
                              *[v.alias("_s_" + c) for c, v in firsts.items()])
    diff = F.lit(False)
    for c in cmp:
        diff = diff | differs(F.col(c), F.col("_s_" + c))
    return (marked.where((F.col("batch_no") > F.col("_s_batch_no")) & diff)
            .select("claimid", F.col("_s_batch_no").cast("int").alias("stored_batch"),
                    F.col("batch_no").cast("int").alias("resend_batch"),
                    F.col("_s_claimamount").alias("stored_amount"),
                    F.col("claimamount").alias("resent_amount")))


CLAIM_RESEND_CONFLICTS_SQL = LAYERS_SQL + """,
pb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claimid, batch_no ORDER BY received_at DESC) AS rn
                      FROM claim_batch) WHERE rn = 1)
SELECT s.claimid, s._batch AS stored_batch, CAST(r.batch_no AS INTEGER) AS resend_batch,
       s.claimamount AS stored_amount, r.claimamount AS resent_amount
FROM bronze_claim s JOIN pb r ON r.claimid = s.claimid AND r.batch_no > s._batch
WHERE r.policyid IS DISTINCT FROM s.policyid OR r.claimamount IS DISTINCT FROM s.claimamount
   OR r.claimdate IS DISTINCT FROM s.claimdate OR r.description IS DISTINCT FROM s.description
"""


# ---------------------------------------------------------------- merge reports

def _newest_batch(rows: DataFrame) -> int:
    return rows.agg(F.max("batch_no")).first()[0]


def batch_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the newest customer batch: per customer new, changed or unchanged, and which columns changed."""
    rows = Layers(spark, data_dir).rows("customer")
    newest = _newest_batch(rows)
    prior = bronze_dimension(rows.where(F.col("batch_no") < newest), "customer").where("current")
    incoming = first_per_key(rows.where(F.col("batch_no") == newest), ["customerid"],
                             [F.col("received_at").desc()])
    tracked = list(CUSTOMER.tracked)
    old = prior.select("customerid", F.lit(True).alias("_known"),
                       *[F.col(c).alias("_o_" + c) for c in tracked])
    j = incoming.join(old, ["customerid"], "left")
    cc = changed_columns(tracked, [(F.col(c), F.col("_o_" + c)) for c in tracked])
    known = F.col("_known").isNotNull()
    status = F.when(~known, "new").when(F.size(cc) > 0, "changed").otherwise("unchanged")
    return j.select("customerid", status.alias("status"),
                    F.when(known, cc).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and batch: rows read, keys, and how many keys were new, changed or unchanged.

    The stored loads keep the same counts with each commit (``_metrics`` next
    to each table); this report derives them for every batch in one pass.
    """
    layers = Layers(spark, data_dir)
    out = None
    for entity in ("agent", "customer", "policy", "claim"):
        rows = layers.rows(entity)
        rows_in = rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows_in"))
        if entity == "claim":
            per = first_per_key(rows, ["claimid", "batch_no"], [F.col("received_at").desc()])
            w = Window.partitionBy("claimid").orderBy("batch_no")
            per = per.select("batch_no", F.when(F.lag("batch_no").over(w).isNull(), "new")
                             .otherwise("unchanged").alias("_status"))
        else:
            per = classify_batches(rows, SPECS[entity]).select("batch_no", "_status")
        counts = per.groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("keys_in"),
            F.count(F.when(F.col("_status") == "new", 1)).alias("new_keys"),
            F.count(F.when(F.col("_status") == "changed", 1)).alias("changed_keys"))
        part = (rows_in.join(counts, ["batch_no"])
                .select(F.lit(entity).alias("entity"), F.col("batch_no").cast("int").alias("batch_no"),
                        "rows_in", "keys_in", "new_keys", "changed_keys",
                        (F.col("keys_in") - F.col("new_keys") - F.col("changed_keys")).alias("unchanged_keys")))
        out = part if out is None else out.unionByName(part)
    return out


def _metrics_sql(entity: str, table: str, key: str, opened_cte: str) -> str:
    return f"""SELECT '{entity}' AS entity, CAST(r.batch_no AS INTEGER) AS batch_no, r.rows_in, k.keys_in,
       coalesce(o.new_keys, 0) AS new_keys, coalesce(o.changed_keys, 0) AS changed_keys,
       k.keys_in - coalesce(o.new_keys, 0) - coalesce(o.changed_keys, 0) AS unchanged_keys
FROM (SELECT batch_no, count(*) AS rows_in FROM {table} GROUP BY 1) r
JOIN (SELECT batch_no, count(DISTINCT {key}) AS keys_in FROM {table} GROUP BY 1) k ON r.batch_no = k.batch_no
LEFT JOIN (SELECT batch_no, count(*) FILTER (WHERE pb IS NULL) AS new_keys,
                  count(*) FILTER (WHERE pb IS NOT NULL) AS changed_keys FROM {opened_cte} GROUP BY 1) o
  ON r.batch_no = o.batch_no"""


MERGE_METRICS_SQL = LAYERS_SQL + """,
claim_o AS (SELECT batch_no, NULL AS pb FROM claim_first)
""" + "\nUNION ALL\n".join([
    _metrics_sql("agent", "agent_batch", "agentid", "agent_o"),
    _metrics_sql("customer", "customer_batch", "customerid", "customer_o"),
    _metrics_sql("policy", "policy_batch", "policyid", "policy_o"),
    _metrics_sql("claim", "claim_batch", "claimid", "claim_o"),
])

BATCH_CHANGE_REPORT_SQL = LAYERS_SQL + """,
prior_b AS (SELECT * FROM customer_b WHERE batch_no < (SELECT max(batch_no) FROM customer_batch)),
prior_o AS (
  SELECT * FROM (
    SELECT *, lag(batch_no) OVER w AS pb, lag(dateofbirth) OVER w AS p1, lag(address) OVER w AS p2,
           lag(city) OVER w AS p3, lag(region) OVER w AS p4
    FROM prior_b WINDOW w AS (PARTITION BY customerid ORDER BY batch_no))
  WHERE pb IS NULL OR dateofbirth IS DISTINCT FROM p1 OR address IS DISTINCT FROM p2
     OR city IS DISTINCT FROM p3 OR region IS DISTINCT FROM p4),
prior_cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY batch_no DESC) AS rk
                             FROM prior_o) WHERE rk = 1),
nb AS (SELECT * FROM customer_b WHERE batch_no = (SELECT max(batch_no) FROM customer_batch))
SELECT nb.customerid,
       CASE WHEN o.customerid IS NULL THEN 'new'
            WHEN len(list_filter([CASE WHEN nb.dateofbirth IS DISTINCT FROM o.dateofbirth THEN 'dateofbirth' END,
                                  CASE WHEN nb.address IS DISTINCT FROM o.address THEN 'address' END,
                                  CASE WHEN nb.city IS DISTINCT FROM o.city THEN 'city' END,
                                  CASE WHEN nb.region IS DISTINCT FROM o.region THEN 'region' END], lambda x: x IS NOT NULL)) > 0
            THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN o.customerid IS NULL THEN []::VARCHAR[]
            ELSE list_filter([CASE WHEN nb.dateofbirth IS DISTINCT FROM o.dateofbirth THEN 'dateofbirth' END,
                              CASE WHEN nb.address IS DISTINCT FROM o.address THEN 'address' END,
                              CASE WHEN nb.city IS DISTINCT FROM o.city THEN 'city' END,
                              CASE WHEN nb.region IS DISTINCT FROM o.region THEN 'region' END], lambda x: x IS NOT NULL) END
         AS changed_columns
FROM nb LEFT JOIN prior_cur o ON nb.customerid = o.customerid
"""


# ---------------------------------------------------------------- further reports

def agent_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current agent: live policies, written premium, and claims on those policies.

    Like the customer portfolio, from the agent's side: policies are the latest
    versions naming the agent, claims are stored claims on those policies
    (pre-aggregated per policy, so a fleet desk with a large share of all
    policies is summed map-side). Agents without policies have zeros.
    """
    layers = Layers(spark, data_dir)
    agents = layers.bronze("agent").where("current").select("agentid", "region")
    latest = layers.bronze("policy").where("latest").select("policyid", "agentid", "premium")
    per_policy = _claims_per_policy(layers.bronze("claim"))
    per_agent = (latest.join(per_policy, ["policyid"], "left")
                 .groupBy("agentid")
                 .agg(F.count(F.lit(1)).alias("policies"), F.sum("premium").alias("premium"),
                      F.sum("_claims").alias("claims"), F.sum("_amount").alias("claimed")))
    out = agents.join(per_agent, ["agentid"], "left")
    return out.select("agentid", "region",
                      F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
                      F.coalesce("premium", F.lit(0.0)).alias("premium"),
                      F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
                      F.coalesce("claimed", F.lit(0.0)).alias("claimed"))


AGENT_BOOK_SQL = LAYERS_SQL + """,
lp AS (SELECT * FROM bronze_policy WHERE latest),
pa AS (SELECT agentid, count(*) AS policies, sum(premium) AS premium FROM lp GROUP BY 1),
ca AS (SELECT lp.agentid, count(*) AS claims, sum(c.claimamount) AS claimed
       FROM bronze_claim c JOIN lp ON c.policyid = lp.policyid GROUP BY 1)
SELECT a.agentid, a.region, coalesce(pa.policies, 0) AS policies, coalesce(pa.premium, 0.0) AS premium,
       coalesce(ca.claims, 0) AS claims, coalesce(ca.claimed, 0.0) AS claimed
FROM bronze_agent a LEFT JOIN pa ON a.agentid = pa.agentid LEFT JOIN ca ON a.agentid = ca.agentid
WHERE a.current
"""


def claims_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored claims per first-arrival batch and reporting channel (NULL: channel not captured)."""
    claims = Layers(spark, data_dir).bronze("claim")
    return (claims.groupBy("_batch", "reported_via")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("claimamount").alias("total_amount")))


CLAIMS_BY_CHANNEL_SQL = LAYERS_SQL + """
SELECT _batch, reported_via, count(*) AS claims, sum(claimamount) AS total_amount
FROM bronze_claim GROUP BY 1, 2
"""

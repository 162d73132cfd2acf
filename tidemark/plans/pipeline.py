"""Queries that build and store the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.insurance import LAYERS_SQL, Layers, silver
from tidemark.plans.insurance import gold_claim as build_gold_claim
from tidemark.session import new_run_dir
from tidemark.sources.store import register_views, write_table


class Run:
    """One run of a job: a fresh folder under the shared folder for its tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, new_run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, self.path(name))


def _stored_bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    run = Run(spark, f"bronze_{entity}")
    return run.write(f"bronze_{entity}", Layers(spark, data_dir).bronze(entity))


def bronze_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of agents: a version per change of region or phone number."""
    return _stored_bronze(spark, data_dir, "agent")


def bronze_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customers: a version per change of birth date, address, city or region."""
    return _stored_bronze(spark, data_dir, "customer")


def bronze_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of policies: a version whenever any policy attribute changes."""
    return _stored_bronze(spark, data_dir, "policy")


def bronze_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only claims: each claim as first received, resends ignored."""
    return _stored_bronze(spark, data_dir, "claim")


def _stored_silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    run = Run(spark, f"silver_{entity}")
    return run.write(f"silver_{entity}", Layers(spark, data_dir).silver(entity))


def silver_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze agents with repeated rows removed; closed versions kept."""
    return _stored_silver(spark, data_dir, "agent")


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze customers with repeated rows removed; closed versions kept."""
    return _stored_silver(spark, data_dir, "customer")


def silver_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze policy versions with identical terms collapsed, ignoring the latest flag."""
    return _stored_silver(spark, data_dir, "policy")


def silver_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze claims with repeated rows removed."""
    return _stored_silver(spark, data_dir, "claim")


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four silver tables from bronze and report their sizes.

    Bronze is written first and silver is computed from the stored bronze,
    each to its own path, so no write overwrites a path it reads.
    """
    run = Run(spark, "silver_refresh")
    layers = Layers(spark, data_dir)
    rows = []
    for entity in ("agent", "customer", "policy", "claim"):
        bronze = run.write(f"bronze_{entity}", layers.bronze(entity))
        stored = run.write(f"silver_{entity}", silver(entity, bronze))
        flag = {"agent": "current", "customer": "current", "policy": "latest"}.get(entity)
        cur = F.col(flag).cast("long") if flag else F.lit(1).cast("long")
        rows.append(stored.select(F.lit(f"silver_{entity}").alias("table_name"),
                                  F.count(F.lit(1)).alias("rows"),
                                  F.coalesce(F.sum(cur), F.lit(0)).cast("long").alias("current_rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def gold_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy version with its holder's and agent's current details."""
    run = Run(spark, "gold_policy")
    return run.write("gold_policy", Layers(spark, data_dir).gold_policy())


def gold_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim with every enriched policy version in force on its claim date.

    gold_policy is stored first and the claim join reads the stored table.
    """
    run = Run(spark, "gold_claim")
    layers = Layers(spark, data_dir)
    gp = run.write("gold_policy", layers.gold_policy())
    return run.write("gold_claim", build_gold_claim(layers.silver("claim"), gp, layers.hot_policies()))


# Gold built in SQL text over registered silver views; same result as the
# DataFrame plan, for users who keep their gold logic in SQL.
GOLD_CLAIM_VIEWS_SQL = """
WITH gp AS (
  SELECT p.policyid, p.coveragetype, p.premium, p.startdate, p.enddate, p.customerid,
         c.firstname AS customerfirstname, c.lastname AS customerlastname,
         c.dateofbirth AS customerdateofbirth, c.address AS customeraddress, c.city AS customercity,
         c.region AS customerregion, c.lastupdated AS customerlastupdated, p.agentid,
         a.firstname AS agentfirstname, a.lastname AS agentlastname, a.region AS agentregion,
         a.phonenumber AS agentphonenumber, a.lastupdated AS agentlastupdated
  FROM silver_policy p
  JOIN silver_customer c ON p.customerid = c.customerid AND c.current
  JOIN silver_agent a ON p.agentid = a.agentid AND a.current)
SELECT c.claimid, c.claimamount, c.claimdate, gp.*
FROM silver_claim c JOIN gp
  ON c.policyid = gp.policyid AND gp.startdate <= c.claimdate AND c.claimdate <= gp.enddate
"""


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold claim table computed by SQL text over the silver layers registered as views."""
    layers = Layers(spark, data_dir)
    register_views({f"silver_{e}": layers.silver(e) for e in ("agent", "customer", "policy", "claim")})
    return spark.sql(GOLD_CLAIM_VIEWS_SQL)


BRONZE_AGENT_SQL = LAYERS_SQL + "SELECT * FROM bronze_agent"
BRONZE_CUSTOMER_SQL = LAYERS_SQL + "SELECT * FROM bronze_customer"
BRONZE_POLICY_SQL = LAYERS_SQL + "SELECT * FROM bronze_policy"
BRONZE_CLAIM_SQL = LAYERS_SQL + "SELECT * FROM bronze_claim"
SILVER_AGENT_SQL = LAYERS_SQL + "SELECT * FROM silver_agent"
SILVER_CUSTOMER_SQL = LAYERS_SQL + "SELECT * FROM silver_customer"
SILVER_POLICY_SQL = LAYERS_SQL + "SELECT * FROM silver_policy"
SILVER_CLAIM_SQL = LAYERS_SQL + "SELECT * FROM silver_claim"
SILVER_REFRESH_SQL = LAYERS_SQL + """
SELECT 'silver_agent' AS table_name, count(*) AS rows, CAST(count(*) FILTER (WHERE current) AS BIGINT) AS current_rows FROM silver_agent
UNION ALL SELECT 'silver_customer', count(*), count(*) FILTER (WHERE current) FROM silver_customer
UNION ALL SELECT 'silver_policy', count(*), count(*) FILTER (WHERE latest) FROM silver_policy
UNION ALL SELECT 'silver_claim', count(*), count(*) FROM silver_claim
"""
GOLD_POLICY_SQL = LAYERS_SQL + "SELECT * FROM gold_policy"
GOLD_CLAIM_SQL = LAYERS_SQL + "SELECT * FROM gold_claim"
SQL_OVER_LAYERS_SQL = GOLD_CLAIM_SQL

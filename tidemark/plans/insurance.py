"""Entity specs and the bronze, silver and gold layers of the insurance pipeline.

bronze: agents, customers and policies as type-2 history (a new version per
        tracked change, the newest flagged); claims insert-only (first
        arrival kept, resends ignored).
silver: bronze with repeated rows removed (closed versions kept).
gold:   every policy version with today's holder and agent details, and
        each claim with every policy version in force on its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import loose_iso_date
from tidemark.operators.dedupe import deduplicate
from tidemark.operators.facts import first_arrivals
from tidemark.operators.joins import interval_join, join_current
from tidemark.operators.scd2 import Scd2Spec, scd2_history
from tidemark.sources.batches import read_raw

AGENT = Scd2Spec(
    keys=("agentid",), tracked=("region", "phonenumber"),
    columns=("agentid", "firstname", "lastname", "region", "phonenumber", "lastupdated"),
    flag="current")
CUSTOMER = Scd2Spec(
    keys=("customerid",), tracked=("dateofbirth", "address", "city", "region"),
    columns=("customerid", "firstname", "lastname", "dateofbirth", "address", "city", "region",
             "lastupdated"),
    flag="current")
POLICY = Scd2Spec(
    keys=("policyid",),
    tracked=("customerid", "agentid", "coveragetype", "premium", "startdate", "enddate"),
    columns=("policyid", "customerid", "agentid", "coveragetype", "premium", "startdate", "enddate"),
    flag="latest")
CLAIM_COLUMNS = ("claimid", "policyid", "claimamount", "claimdate", "description", "reported_via")
CLAIM_KEY = ("claimid",)

SPECS = {"agent": AGENT, "customer": CUSTOMER, "policy": POLICY}
RAW_TABLE = {"agent": "agent_batch", "customer": "customer_batch", "policy": "policy_batch",
             "claim": "claim_batch"}

# Stored types of each table (used for empty tables and schema checks).
STORED_DDL = {
    "agent": ("agentid BIGINT, firstname STRING, lastname STRING, region STRING, phonenumber STRING, "
              "lastupdated DATE, current BOOLEAN, _batch INT"),
    "customer": ("customerid BIGINT, firstname STRING, lastname STRING, dateofbirth DATE, "
                 "address STRING, city STRING, region STRING, lastupdated DATE, current BOOLEAN, "
                 "_batch INT"),
    "policy": ("policyid BIGINT, customerid BIGINT, agentid BIGINT, coveragetype STRING, "
               "premium DOUBLE, startdate DATE, enddate DATE, latest BOOLEAN, _batch INT"),
    "claim": ("claimid BIGINT, policyid BIGINT, claimamount DOUBLE, claimdate DATE, "
              "description STRING, reported_via STRING, _batch INT"),
}

# Silver de-duplication subsets: every stored column but _batch; policies
# also leave out their flag, so A -> B -> A keeps one A row.
SILVER_SUBSET = {
    "agent": [*AGENT.columns, "current"],
    "customer": [*CUSTOMER.columns, "current"],
    "policy": list(POLICY.columns),
    "claim": list(CLAIM_COLUMNS),
}

GOLD_POLICY_COLUMNS = [
    "policyid", "coveragetype", "premium", "startdate", "enddate",
    "customerid", "customerfirstname", "customerlastname", "customerdateofbirth",
    "customeraddress", "customercity", "customerregion", "customerlastupdated",
    "agentid", "agentfirstname", "agentlastname", "agentregion", "agentphonenumber",
    "agentlastupdated",
]
GOLD_CLAIM_COLUMNS = ["claimid", "claimamount", "claimdate", *GOLD_POLICY_COLUMNS]


# ---------------------------------------------------------------- conform

def conform(entity: str, raw: DataFrame) -> DataFrame:
    """Raw batch rows as stored values plus ``batch_no``/``received_at``.

    Incoming flags carry no meaning and are dropped; customers' birth dates
    become DATE (YYYY-M-D naming a real day, else NULL). Text is untouched.
    """
    if entity == "claim":
        cols = [F.col(c) for c in CLAIM_COLUMNS]
    else:
        spec = SPECS[entity]
        cols = [loose_iso_date(F.col(c)).alias(c) if (entity, c) == ("customer", "dateofbirth")
                else F.col(c) for c in spec.columns]
    extra = [c for c in ("batch_no", "received_at", "line_no") if c in raw.columns]
    return raw.select(*cols, *extra)


def raw_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return conform(entity, read_raw(spark, data_dir, RAW_TABLE[entity]))


# ---------------------------------------------------------------- bronze

def dimension_history(rows: DataFrame, entity: str, null_safe: bool = True,
                      arrival: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Type-2 history of conformed rows; keeps ``_next_batch`` and ``_valid_from``."""
    h = scd2_history(rows, SPECS[entity], arrival=arrival, null_safe=null_safe,
                     extra=("received_at",))
    return h.withColumnRenamed("received_at", "_valid_from")


def bronze_dimension(rows: DataFrame, entity: str, null_safe: bool = True) -> DataFrame:
    return dimension_history(rows, entity, null_safe).select(*SPECS[entity].stored)


def bronze_claims(rows: DataFrame, arrival: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Insert-only claims: first arrival per claim, ``_batch`` its batch."""
    first = first_arrivals(rows, CLAIM_KEY, arrival=arrival)
    return first.select(*CLAIM_COLUMNS, F.col("batch_no").cast("int").alias("_batch"))


def claim_arrivals(rows: DataFrame) -> DataFrame:
    """bronze claims plus ``_received_at``, the arrival time of the kept row."""
    first = first_arrivals(rows, CLAIM_KEY)
    return first.select(*CLAIM_COLUMNS, F.col("batch_no").cast("int").alias("_batch"),
                        F.col("received_at").alias("_received_at"))


# ---------------------------------------------------------------- silver

def silver(entity: str, bronze: DataFrame) -> DataFrame:
    """bronze with rows equal in the entity's subset collapsed to the highest ``_batch``."""
    return deduplicate(bronze, SILVER_SUBSET[entity])


# ---------------------------------------------------------------- gold

def gold_policy(policies: DataFrame, customers: DataFrame, agents: DataFrame) -> DataFrame:
    """Every policy version (closed ones too) with its holder's and agent's current details.

    Policies whose holder or agent is NULL or has no current row drop out. Agents
    come first: they are few, and rows stay narrow until they meet the customers.
    """
    p = policies.select("policyid", "coveragetype", "premium", "startdate", "enddate",
                        "customerid", "agentid")
    cust_cols = ["firstname", "lastname", "dateofbirth", "address", "city", "region", "lastupdated"]
    agent_cols = ["firstname", "lastname", "region", "phonenumber", "lastupdated"]
    with_a = join_current(p, agents, ["agentid"], agent_cols, "agent")
    with_c = join_current(with_a, customers, ["customerid"], cust_cols, "customer")
    return with_c.select(*GOLD_POLICY_COLUMNS)


# Policies holding at least this share of all claims are salted in claim joins.
HOT_POLICY_SHARE = 0.001


def gold_claim(claims: DataFrame, gold_policies: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each claim with every gold policy row whose term covers its claim date.

    Policies with a large share of the claims (fleet policies; ``hot``, else
    found from ``claims``) are salted so their claims spread over many
    tasks; see ``interval_join``.
    """
    c = claims.select("claimid", "claimamount", "claimdate", "policyid")
    j = interval_join(c, gold_policies, ["policyid"], "claimdate", "startdate", "enddate",
                      hot_share=HOT_POLICY_SHARE, hot=hot)
    return j.select(*GOLD_CLAIM_COLUMNS)


# ---------------------------------------------------------------- whole layers

class Layers:
    """Lazily built layers over the typed batches of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def rows(self, entity: str) -> DataFrame:
        return raw_rows(self.spark, self.data_dir, entity)

    def hot_policies(self) -> DataFrame:
        """Policies holding a large share of the delivered claim rows (found once)."""
        if not hasattr(self, "_hot"):
            from tidemark.operators.skew import hot_keys
            self._hot = hot_keys(self.rows("claim").select("policyid"), ["policyid"], HOT_POLICY_SHARE)
        return self._hot

    def history(self, entity: str) -> DataFrame:
        return dimension_history(self.rows(entity), entity)

    def bronze(self, entity: str) -> DataFrame:
        if entity == "claim":
            return bronze_claims(self.rows("claim"))
        return bronze_dimension(self.rows(entity), entity)

    def silver(self, entity: str) -> DataFrame:
        return silver(entity, self.bronze(entity))

    def gold_policy(self) -> DataFrame:
        return gold_policy(self.silver("policy"), self.silver("customer"), self.silver("agent"))

    def gold_claim(self) -> DataFrame:
        return gold_claim(self.silver("claim"), self.gold_policy(), self.hot_policies())


# ---------------------------------------------------------------- reference SQL
# The layers above written as plain SQL over the raw tables (DuckDB dialect),
# used by the tests as an independent statement of what each layer holds.
# Each query's SQL appends its final SELECT to this WITH clause.

LAYERS_SQL = r"""
WITH
agent_b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agentid, batch_no ORDER BY received_at DESC) AS rn
                 FROM agent_batch) WHERE rn = 1),
agent_o AS (
  SELECT * FROM (
    SELECT *, lag(batch_no) OVER w AS pb, lag(region) OVER w AS p1, lag(phonenumber) OVER w AS p2
    FROM agent_b WINDOW w AS (PARTITION BY agentid ORDER BY batch_no))
  WHERE pb IS NULL OR region IS DISTINCT FROM p1 OR phonenumber IS DISTINCT FROM p2),
agent_h AS (
  SELECT agentid, firstname, lastname, region, phonenumber, lastupdated,
         lead(batch_no) OVER w IS NULL AS current, CAST(batch_no AS INTEGER) AS _batch,
         CAST(lead(batch_no) OVER w AS INTEGER) AS _next_batch, received_at AS _valid_from
  FROM agent_o WINDOW w AS (PARTITION BY agentid ORDER BY batch_no)),
bronze_agent AS (
  SELECT agentid, firstname, lastname, region, phonenumber, lastupdated, current, _batch FROM agent_h),
customer_b AS (
  SELECT customerid, firstname, lastname,
         CASE WHEN regexp_full_match(dateofbirth, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(dateofbirth, '%Y-%m-%d') AS DATE) END AS dateofbirth,
         address, city, region, lastupdated, batch_no, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customerid, batch_no ORDER BY received_at DESC) AS rn
        FROM customer_batch) WHERE rn = 1),
customer_o AS (
  SELECT * FROM (
    SELECT *, lag(batch_no) OVER w AS pb, lag(dateofbirth) OVER w AS p1, lag(address) OVER w AS p2,
           lag(city) OVER w AS p3, lag(region) OVER w AS p4
    FROM customer_b WINDOW w AS (PARTITION BY customerid ORDER BY batch_no))
  WHERE pb IS NULL OR dateofbirth IS DISTINCT FROM p1 OR address IS DISTINCT FROM p2
     OR city IS DISTINCT FROM p3 OR region IS DISTINCT FROM p4),
customer_h AS (
  SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated,
         lead(batch_no) OVER w IS NULL AS current, CAST(batch_no AS INTEGER) AS _batch,
         CAST(lead(batch_no) OVER w AS INTEGER) AS _next_batch, received_at AS _valid_from
  FROM customer_o WINDOW w AS (PARTITION BY customerid ORDER BY batch_no)),
bronze_customer AS (
  SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, current, _batch
  FROM customer_h),
policy_b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policyid, batch_no ORDER BY received_at DESC) AS rn
                 FROM policy_batch) WHERE rn = 1),
policy_o AS (
  SELECT * FROM (
    SELECT *, lag(batch_no) OVER w AS pb, lag(customerid) OVER w AS p1, lag(agentid) OVER w AS p2,
           lag(coveragetype) OVER w AS p3, lag(premium) OVER w AS p4, lag(startdate) OVER w AS p5,
           lag(enddate) OVER w AS p6
    FROM policy_b WINDOW w AS (PARTITION BY policyid ORDER BY batch_no))
  WHERE pb IS NULL OR customerid IS DISTINCT FROM p1 OR agentid IS DISTINCT FROM p2
     OR coveragetype IS DISTINCT FROM p3 OR premium IS DISTINCT FROM p4
     OR startdate IS DISTINCT FROM p5 OR enddate IS DISTINCT FROM p6),
policy_h AS (
  SELECT policyid, customerid, agentid, coveragetype, premium, startdate, enddate,
         lead(batch_no) OVER w IS NULL AS latest, CAST(batch_no AS INTEGER) AS _batch,
         CAST(lead(batch_no) OVER w AS INTEGER) AS _next_batch, received_at AS _valid_from
  FROM policy_o WINDOW w AS (PARTITION BY policyid ORDER BY batch_no)),
bronze_policy AS (
  SELECT policyid, customerid, agentid, coveragetype, premium, startdate, enddate, latest, _batch
  FROM policy_h),
claim_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claimid ORDER BY batch_no, received_at DESC) AS rn
                 FROM claim_batch) WHERE rn = 1),
bronze_claim AS (
  SELECT claimid, policyid, claimamount, claimdate, description, reported_via,
         CAST(batch_no AS INTEGER) AS _batch FROM claim_first),
silver_agent AS (
  SELECT agentid, firstname, lastname, region, phonenumber, lastupdated, current, _batch FROM (
    SELECT *, row_number() OVER (PARTITION BY agentid, firstname, lastname, region, phonenumber,
                                 lastupdated, current ORDER BY _batch DESC) AS rn
    FROM bronze_agent) WHERE rn = 1),
silver_customer AS (
  SELECT customerid, firstname, lastname, dateofbirth, address, city, region, lastupdated, current, _batch
  FROM (SELECT *, row_number() OVER (PARTITION BY customerid, firstname, lastname, dateofbirth, address,
                                     city, region, lastupdated, current ORDER BY _batch DESC) AS rn
        FROM bronze_customer) WHERE rn = 1),
silver_policy AS (
  SELECT policyid, customerid, agentid, coveragetype, premium, startdate, enddate, latest, _batch
  FROM (SELECT *, row_number() OVER (PARTITION BY policyid, customerid, agentid, coveragetype, premium,
                                     startdate, enddate ORDER BY _batch DESC) AS rn
        FROM bronze_policy) WHERE rn = 1),
silver_claim AS (
  SELECT claimid, policyid, claimamount, claimdate, description, reported_via, _batch
  FROM (SELECT *, row_number() OVER (PARTITION BY claimid, policyid, claimamount, claimdate, description,
                                     reported_via ORDER BY _batch DESC) AS rn
        FROM bronze_claim) WHERE rn = 1),
gold_policy AS (
  SELECT p.policyid, p.coveragetype, p.premium, p.startdate, p.enddate, p.customerid,
         c.firstname AS customerfirstname, c.lastname AS customerlastname,
         c.dateofbirth AS customerdateofbirth, c.address AS customeraddress, c.city AS customercity,
         c.region AS customerregion, c.lastupdated AS customerlastupdated, p.agentid,
         a.firstname AS agentfirstname, a.lastname AS agentlastname, a.region AS agentregion,
         a.phonenumber AS agentphonenumber, a.lastupdated AS agentlastupdated
  FROM silver_policy p
  JOIN silver_customer c ON p.customerid = c.customerid AND c.current
  JOIN silver_agent a ON p.agentid = a.agentid AND a.current),
gold_claim AS (
  SELECT c.claimid, c.claimamount, c.claimdate, g.*
  FROM silver_claim c JOIN gold_policy g
    ON c.policyid = g.policyid AND g.startdate <= c.claimdate AND c.claimdate <= g.enddate)
"""

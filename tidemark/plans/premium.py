"""Premium earned over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.intervals import by_month, disjoint
from tidemark.plans.insurance import LAYERS_SQL, Layers
from tidemark.plans.pipeline import Run


def earned_premium(policies: DataFrame) -> DataFrame:
    """Covered days and earned premium for each month and coverage type of policy versions.

    A day of a policy belongs to the newest version (``_batch``) that covers it,
    and earns that version's premium divided by the days of its term. A missing
    premium earns 0. Rows follow months, never single days.
    """
    pieces = by_month(disjoint(policies, ["policyid"], "startdate", "enddate", [F.col("_batch").desc()]), "from_day", "to_day")
    term = F.datediff("enddate", "startdate") + 1
    return pieces.groupBy("month", "coveragetype").agg(
        F.sum("days").cast("bigint").alias("policy_days"),
        F.sum(F.coalesce(F.col("premium") / term, F.lit(0.0)) * F.col("days")).alias("earned_premium"))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned in each month by coverage type, from the stored silver policies."""
    run = Run(spark, "earned_premium_by_month")
    return earned_premium(run.write("silver_policy", Layers(spark, data_dir).silver("policy")))


# The same day by day.
EARNED_PREMIUM_BY_MONTH_SQL = LAYERS_SQL + """
, days AS (
  SELECT *, row_number() OVER (PARTITION BY policyid, day ORDER BY _batch DESC) AS rn
  FROM (SELECT *, unnest(generate_series(CAST(startdate AS TIMESTAMP), CAST(enddate AS TIMESTAMP), INTERVAL 1 DAY)) AS day
        FROM silver_policy WHERE startdate <= enddate))
SELECT CAST(date_trunc('month', day) AS DATE) AS month, coveragetype, count(*) AS policy_days,
       sum(coalesce(premium, 0) / (enddate - startdate + 1)) AS earned_premium
FROM days WHERE rn = 1 GROUP BY ALL
"""

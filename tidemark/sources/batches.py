"""Typed batch tables as the loader delivers them, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the raw inputs. Reading with a fixed schema (never inferred)
# keeps types stable across files and lets the scan prune columns.
RAW_SCHEMAS = {
    "agent_batch": ("agentid BIGINT, firstname STRING, lastname STRING, region STRING, "
                    "phonenumber STRING, lastupdated DATE, current_flag STRING, batch_no INT, "
                    "received_at TIMESTAMP_NTZ"),
    "customer_batch": ("customerid BIGINT, firstname STRING, lastname STRING, dateofbirth STRING, "
                       "address STRING, city STRING, region STRING, lastupdated DATE, "
                       "current_flag BOOLEAN, batch_no INT, received_at TIMESTAMP_NTZ"),
    "policy_batch": ("policyid BIGINT, customerid BIGINT, agentid BIGINT, coveragetype STRING, "
                     "premium DOUBLE, startdate DATE, enddate DATE, latest_flag STRING, "
                     "batch_no INT, received_at TIMESTAMP_NTZ"),
    "claim_batch": ("claimid BIGINT, policyid BIGINT, claimamount DOUBLE, claimdate DATE, "
                    "description STRING, reported_via STRING, batch_no INT, "
                    "received_at TIMESTAMP_NTZ"),
    "feed_lines": "file_name STRING, line_no INT, line STRING, received_at TIMESTAMP_NTZ",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<data_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

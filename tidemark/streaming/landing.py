"""Streaming parse of landing CSV lines with a quarantine for malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.batches import RAW_SCHEMAS
from tidemark.sources.landing import malformed_lines, parse_entity
from tidemark.streaming.common import landing_stream, read_epochs, run_until_caught_up, write_epoch

PARSED_CLAIMS = (
    "claimid BIGINT, policyid BIGINT, claimamount DOUBLE, claimdate DATE, description STRING, "
    "batch_no INT, file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, _epoch BIGINT")
QUARANTINE = (
    "file_name STRING, line_no INT, entity STRING, reason STRING, line STRING, _epoch BIGINT")


class FeedParse:
    """Parse arriving landing lines of one entity; set malformed lines aside.

    Parsing is per line, so each micro-batch is independent: its parsed rows
    and its quarantined lines are written under its epoch. The file source's
    checkpoint guarantees no file is parsed twice across restarts, and a
    replayed epoch replaces its own output.
    """

    def __init__(self, spark: SparkSession, root: str, entity: str = "claim"):
        self.spark, self.root, self.entity = spark, root.rstrip("/"), entity

    def handle(self, lines: DataFrame, epoch: int) -> None:
        mine = lines.where(F.col("file_name").startswith(f"incoming/{self.entity}/"))
        parsed = parse_entity(mine, self.entity)
        write_epoch(parsed, f"{self.root}/parsed", epoch)
        write_epoch(malformed_lines(mine, keep=["line"]), f"{self.root}/quarantine", epoch)

    def run(self, landing: str, files_per_trigger: int = 1) -> None:
        stream = landing_stream(self.spark, landing, RAW_SCHEMAS["feed_lines"], files_per_trigger)
        run_until_caught_up(stream, self.handle, f"{self.root}/_checkpoint")

    def parsed(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/parsed", PARSED_CLAIMS).drop("_epoch")

    def quarantine(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/quarantine", QUARANTINE).drop("_epoch")


def stream_feed_parse(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Parse claim landing lines arriving in ``landing``; return all parsed rows."""
    job = FeedParse(spark, root, "claim")
    job.run(landing, files_per_trigger)
    return job.parsed()

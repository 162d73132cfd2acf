"""Streaming loads survive restarts and end equal to the batch loads (invented deliveries)."""

import datetime as dt
import glob
import os
import shutil
from tidemark.streaming.landing import FeedParse
from tidemark.sources.batches import RAW_SCHEMAS


def local(p):
    return "/" + p[len("file:"):].lstrip("/") if p.startswith("file:") else p


def deliver(spark, rows, schema, landing, staging, seq):
    """Write ``rows`` as one delivered file in ``landing`` with mtime ordered by ``seq``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(local(landing), exist_ok=True)
    for f in glob.glob(f"{local(staging)}/*.parquet"):
        dest = f"{local(landing)}/{seq:05d}.parquet"
        shutil.move(f, dest)
        os.utime(dest, (1_700_000_000 + seq, 1_700_000_000 + seq))


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Invented claim deliveries: batch 1 main file, batch 1 correction file, batch 2 with a resend.
CLAIM_FILES = [
    [(1, 10, 100.0, dt.date(2023, 12, 30), "hail", None, 1, at(1)),
     (2, 20, 50.0, dt.date(2023, 12, 31), "theft", None, 1, at(1))],
    [(2, 20, 55.0, dt.date(2023, 12, 31), "theft, corrected", None, 1, at(1, 9))],
    [(2, 20, 999.0, dt.date(2023, 12, 31), "resend", "web", 2, at(8)),
     (3, 30, 70.0, dt.date(2023, 12, 31), "late", "app", 2, at(8)),
     (3, 30, 70.0, dt.date(2023, 12, 31), "late", "app", 2, at(8))],
]


def test_many_landing_files_are_parsed_together(spark, workdir):
    # Invented landing lines in twelve files.
    lines = [(f"incoming/claim/batch_001/part_{i}.csv", n, text, at(1)) for i in range(12)
             for n, text in enumerate(["ClaimID,PolicyID,ClaimAmount,ClaimDate,Description", f"{i},7,1.5,2023-12-01,hail", "x,7"], 1)]
    landing = f"{workdir}/landing"
    spark.createDataFrame(lines, RAW_SCHEMAS["feed_lines"]).repartition(12, "file_name", "line_no").write.parquet(landing)
    job = FeedParse(spark, f"{workdir}/job")
    job.run(landing)
    assert spark.read.parquet(f"{workdir}/job/parsed").select("_epoch").distinct().count() <= 4
    assert sorted(r.claimid for r in job.parsed().where("claimid is not null").collect()) == list(range(12))
    assert job.quarantine().count() == 12

"""Sources and sinks: Spark's CSV reader on landing files, empty typed tables, SQL views."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from tidemark.sources.store import write_table, create_table, register_views


def local(p):
    return "/" + p[len("file:"):].lstrip("/") if p.startswith("file:") else p


def test_create_table_is_typed_and_refuses_existing(spark, workdir):
    schema = T.StructType.fromDDL("id BIGINT, amount DOUBLE")
    t = create_table(spark, f"{workdir}/empty", schema)
    assert t.count() == 0 and t.schema == schema
    with pytest.raises(ValueError):
        create_table(spark, f"{workdir}/empty", schema)


def test_sql_over_registered_views(spark):
    register_views({"a_view": spark.range(3)})
    assert spark.sql("SELECT sum(id) AS s FROM a_view").first().s == 3


def test_command_line_runs_a_job(spark, data_root, workdir):
    from tidemark.__main__ import available, main
    assert {"gold_claim", "bronze_load", "loss_ratio_by_coverage"} <= set(available())
    out = f"{workdir}/cli_out"
    main(["loss_ratio_by_coverage", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_partitioned_overwrite_replaces_all_partitions(spark, workdir):
    path = f"{workdir}/parts"
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "p INT, v STRING"), path, partition_by=["p"])
    table = write_table(spark.createDataFrame([(1, "c")], "p INT, v STRING"), path, partition_by=["p"])
    assert [tuple(r) for r in table.collect()] == [(1, "c")]

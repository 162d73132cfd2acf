"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before kept, as a table in the
cluster's shared folder, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import drop_leaking
from tidemark.llm.jaccard import one_of_each_group
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.mixing import mix_documents
from tidemark.llm.quality import keep_good
from tidemark.llm.stored import stored


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are likely junk or abuse."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that came before in the corpus; a document of nothing else goes too."""
    left = drop_repeated_lines(docs).where(r"lines_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus mixed to the sources' weights, with the ``epoch`` of each row."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_lines_seen_before),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

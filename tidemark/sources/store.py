"""Stored tables on plain Parquet, with a commit log for resumable loads.

A table version is written to its own folder by Spark's file committer and
only then recorded in the table's commit log (a Parquet folder of one-row
files, appended). A version folder without a log entry is a partly written
attempt: readers ignore it and a retry overwrites it. Change rows are kept
apart from the table, one partition per version, replaced as a unit by
dynamic partition overwrite so a retried version never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version INT, snapshot BOOLEAN"


def _norm(path: str) -> str:
    """A comparable form of a path: 'file:///a/b', 'file:/a/b' and '/a/b' agree."""
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return p


def reads_path(df: DataFrame, path: str) -> bool:
    """True when ``df``'s plan scans files under ``path``."""
    target = _norm(path) + "/"
    return any(_norm(f).startswith(target) or _norm(f) == target[:-1] for f in df.inputFiles())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table.

    Refuses when ``df`` reads from ``path``: an overwrite deletes its input
    before the job reads it. The returned DataFrame scans the written files,
    so later steps start from durable data rather than the lineage.
    """
    if reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def append_versions(df: DataFrame, path: str, version_col: str = "_commit_version") -> None:
    """Write ``df`` partitioned by ``version_col``, replacing only those partitions.

    The rebalance hint lets adaptive execution group rows by version into
    right-sized tasks (splitting a large version, merging small ones), so a
    version is a few files instead of one per upstream task.
    """
    (df.hint("rebalance", version_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(version_col).parquet(path))


def is_missing(error: AnalysisException) -> bool:
    """True when a read failed because nothing is stored at its path yet, not even one empty file."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class CommitLog:
    """Which versions of a stored table are complete.

    One Parquet file per commit, appended; a commit may cover several
    versions (a catch-up of pending batches), of which ``snapshot`` marks
    the one whose full state was written. The log is read once and then kept
    current by this object's own commits (one writer per table).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known: list[tuple[int, bool]] | None = None

    def _rows(self) -> list[tuple[int, bool]]:
        if self._known is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.path).collect()
            except AnalysisException as e:
                if not is_missing(e):
                    raise
                rows = []
            self._known = [(r.version, bool(r.snapshot)) for r in rows]
        return self._known

    def versions(self) -> list[int]:
        return sorted({v for v, _ in self._rows()})

    def snapshots(self) -> list[int]:
        return sorted({v for v, snap in self._rows() if snap})

    def last(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def commit(self, versions, snapshot: int | None = None) -> None:
        vs = [versions] if isinstance(versions, int) else list(versions)
        rows = [(v, v == snapshot) for v in vs]
        (self.spark.createDataFrame(rows, LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.path))
        self._rows().extend(rows)


class VersionedTable:
    """A table kept as one folder per committed version plus a change table.

    Layout under ``root``: ``v=<n>/`` snapshots, ``_changes/`` partitioned by
    ``_commit_version``, ``_log/`` the commit log. The newest committed
    snapshot is the table; older ones stay readable until removed by the
    owner.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.log = CommitLog(spark, f"{self.root}/_log")

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/_changes"

    def last_version(self) -> int:
        return self.log.last()

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed snapshot, or the one of ``version``.

        A version applied inside a catch-up has change rows but no snapshot
        of its own; read it from the change table with ``as_of_from_changes``.
        """
        snaps = self.log.snapshots()
        v = (snaps[-1] if snaps else 0) if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        if v not in snaps:
            raise ValueError(f"version {v} of {self.root} has no committed snapshot")
        return self.spark.read.schema(self.schema).parquet(self.snapshot_path(v))

    def read_as_of(self, version: int, row_key: list[str]) -> DataFrame:
        """The table as of any committed ``version``.

        From its snapshot when it has one; otherwise replayed from the
        change table (every version's change rows are stored, snapshots
        only at the end of each commit).
        """
        if version in self.log.snapshots() or version == 0:
            return self.read(version)
        if version not in self.log.versions():
            raise ValueError(f"version {version} of {self.root} is not committed")
        from tidemark.operators.history import as_of_from_changes
        return as_of_from_changes(self.read_changes(), row_key, self.schema.fieldNames(), version)

    def read_changes(self) -> DataFrame:
        committed = self.log.versions()
        schema = T.StructType(list(self.schema.fields) + [
            T.StructField("_change_type", T.StringType()), T.StructField("_commit_version", T.LongType())])
        try:
            ch = self.spark.read.schema(schema).parquet(self.changes_path)
        except AnalysisException as e:
            if not is_missing(e):
                raise
            return self.spark.createDataFrame([], schema)
        return ch.where(F.col("_commit_version").isin(committed))

    def commit(self, version: int, table: DataFrame, changes: DataFrame | None = None,
               covers: list[int] | None = None) -> DataFrame:
        """Write ``table`` as ``version`` (and its change rows), then record the commit.

        ``covers`` lists every version the commit applies (default: just
        ``version``); their change rows become readable together.
        """
        covers = sorted(set(covers or []) | {version})
        done = set(self.log.versions())
        if done & set(covers):
            raise ValueError(f"versions {sorted(done & set(covers))} of {self.root} are already committed")
        stored = write_table(table.select(*self.schema.fieldNames()), self.snapshot_path(version))
        if changes is not None:
            append_versions(changes, self.changes_path)
        self.log.commit(covers, snapshot=version)
        return stored


class AppendOnlyTable:
    """An insert-only table: one partition per committed version, never rewritten.

    A version's rows are written to their own partition (dynamic overwrite,
    so a retry replaces only that partition) and then logged; readers see
    committed partitions only.
    """

    def __init__(self, spark: SparkSession, root: str, schema, part_col: str = "_batch"):
        self.spark, self.root, self.schema, self.part_col = spark, root.rstrip("/"), schema, part_col
        self.log = CommitLog(spark, f"{self.root}/_log")

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def last_version(self) -> int:
        return self.log.last()

    def read(self) -> DataFrame:
        committed = self.log.versions()
        if not committed:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.data_path)
        return df.where(F.col(self.part_col).isin(committed)).select(*self.schema.fieldNames())

    def commit(self, versions, rows: DataFrame) -> None:
        """Append ``rows`` (their partitions) and record ``versions`` as committed."""
        vs = [versions] if isinstance(versions, int) else list(versions)
        done = set(self.log.versions())
        if done & set(vs):
            raise ValueError(f"versions {sorted(done & set(vs))} of {self.root} are already committed")
        (rows.select(*self.schema.fieldNames()).hint("rebalance", self.part_col)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.part_col).parquet(self.data_path))
        self.log.commit(vs)


def create_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` (refused when data exists there)."""
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
    else:
        raise ValueError(f"{path} already holds a table with columns {existing.columns}")
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Name DataFrames so SQL text can query them (session-scoped temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

"""A Merkle manifest of a dataset, with a proof for each row.

Rows are leaves of one tree for each group, in order of their key; the groups'
roots, in order of the group, are the leaves of a last tree with the dataset's
root. On each level two consecutive nodes become the hash of both, and a last
one without a partner the hash of itself.

A tree is built in aligned segments of ``SEGMENT`` leaves, each by its own
task, which appends nodes to the segment's log as soon as they are complete:
children first, then their parent. So a node's position follows from the sizes
of the subtrees before it, and a proof reads its siblings by position, without
links or an index. The segments' roots are the leaves of the next tier, until
one is left.

Defined results: a null group is a group of its own, the first one; a null key
comes first in its group, and equal keys are ordered by leaf. Equal rows are
leaves of their own. An empty table has no proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

SEGMENT = 1024
DIGEST = 64


def digest(*columns: Column) -> Column:
    """The digest of a row: each value as its number of bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def position(level: int, at: int, leaves: int) -> int:
    """Where the log of a tree has the node ``at`` (from 0) of a level, in the order in which nodes are complete.

    Each leaf is followed by the parents that it completes. The last node of a
    level may lack leaves; such nodes are written at the end, the lowest first.
    """
    last = ((at + 1) << level) - 1
    if last < leaves:
        return 2 * last - last.bit_count() + level
    lowest = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - lowest


def write_log(leaves: list[bytes], levels: int) -> bytes:
    """The nodes of a tree up to ``levels`` above its leaves, in the order in which they are complete."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == 2 and level < levels:
            close(level)

    def close(level: int) -> None:
        node = hashed(*waiting[level])
        waiting[level].clear()
        add(node, level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return b"".join(log)


def hashed(*nodes: bytes) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def siblings(log: bytes, at: int, leaves: int, levels: int) -> list[tuple[bytes, bytes]]:
    """What stands left and right of the path from leaf ``at`` up, level by level; one of the two is empty, or both."""
    path = []
    for level in range(levels):
        other = (at >> level) ^ 1
        node = b""
        if other << level < leaves:
            place = position(level, other, leaves) * DIGEST
            node = log[place:place + DIGEST]
        path.append((node, b"") if other < at >> level else (b"", node))
    return path


def fold(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings give."""
    for left, right in path:
        leaf = hashed(left, leaf, right)
    return leaf


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with each row's place ``at`` (from 0) in its ``group`` and the group's size ``leaves``.

    Rows are sorted into ranges, counted, and numbered within their range, so
    neither a large group nor the whole table is one task.
    """
    ranges = stored(df.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id()), "merkle-ranges")
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("group", "range").agg(F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .withColumn("leaves", F.sum("rows").over(Window.partitionBy("group"))).alias("s"))
    within = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order))
    return (ranges.withColumn("within", within).alias("r")
            .join(starts, F.expr("r.group <=> s.group and r.range = s.range"))
            .select("r.*", (F.col("before") + F.col("within") - 1).alias("at"), "leaves").drop("range", "within"))


def _write_segment(rows: pa.Table) -> pa.Table:
    """One row with the log of a segment; its tree goes up all levels of a segment, or fewer if it is the whole tree."""
    rows = rows.sort_by("at")
    log = write_log([leaf.encode() for leaf in rows["leaf"].to_pylist()], rows["levels"][0].as_py())
    return (rows.slice(0, 1).select(["group", "segment", "leaves", "levels"])
            .append_column("size", pa.array([rows.num_rows], pa.int64()))
            .append_column("log", pa.array([log], pa.binary())).append_column("root", pa.array([log[-DIGEST:].decode()])))


def build(rows: DataFrame, most: int) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The trees over ``rows`` (``group, at, leaf, leaves``), in segments of ``most`` leaves.

    Returns their tiers, each with its rows and segments, and ``group, root``.
    """
    tiers, roots = [], []
    while True:
        rows = rows.withColumn("segment", F.expr(f"at div {most}"))
        levels = F.when(F.col("leaves") > 1, F.length(F.bin(F.least("leaves", F.lit(most)) - 1))).otherwise(0)
        own = rows.select("group", "segment", "at", "leaf", "leaves", levels.alias("levels"))
        schema = own.drop("at", "leaf").schema.add("size", "long").add("log", "binary").add("root", "string")
        segments = stored(own.groupBy("group", "segment").applyInArrow(_write_segment, schema), "merkle-log")
        tiers.append((rows, segments))
        roots.append(segments.where(f"leaves <= {most}").select("group", "root"))
        rows = segments.where(f"leaves > {most}").select(
            "group", F.col("segment").alias("at"), F.col("root").alias("leaf"),
            F.expr(f"(leaves + {most - 1}) div {most}").alias("leaves"))
        if rows.isEmpty():
            break
    all_roots = roots[0]
    for more in roots[1:]:
        all_roots = all_roots.unionByName(more)
    return tiers, all_roots


PATH = "path array<struct<left: binary, right: binary>>"
_PATH = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))


def _paths(rows: pa.Table, segment: pa.Table) -> Iterator[list[tuple[bytes, bytes]]]:
    """The siblings of each row of a segment, up to the root of the dataset."""
    above = [(step["left"], step["right"]) for step in segment["path"][0].as_py()]
    log, size, levels = [segment[c][0].as_py() for c in ("log", "size", "levels")]
    places = rows["at"].to_pylist()
    start = min(places)
    for at in places:
        yield siblings(log, at - start, size, levels) + above


def _segment_paths(rows: pa.Table, segment: pa.Table) -> pa.Table:
    paths = [[{"left": left, "right": right} for left, right in path] for path in _paths(rows, segment)]
    return pa.table({"group": rows["group"], "segment": rows["at"], "path": pa.array(paths, _PATH)})


def _proofs(rows: pa.Table, segment: pa.Table) -> pa.Table:
    proofs, folded = [], []
    for claimed, path in zip(rows["claimed"].to_pylist(), _paths(rows, segment)):
        proofs.append(b"".join(left + right for left, right in path).decode())
        folded.append(fold(claimed.encode(), path).decode())
    return (rows.select(["group", "key", "leaf"]).append_column("proof", pa.array(proofs, pa.string()))
            .append_column("folded_root", pa.array(folded, pa.string())))


def _group_paths(rows: pa.Table, segment: pa.Table) -> pa.Table:
    paths = _segment_paths(rows, segment)["path"]
    return pa.table({"group": rows["of"], "subroot": rows["leaf"], "path": paths})


def _in_segments(rows: DataFrame, segments: DataFrame, paths: DataFrame, run, schema) -> DataFrame:
    """``run`` for each segment's rows, with its log and the path above it."""
    logs = segments.alias("s").join(paths.alias("p"), F.expr("s.group <=> p.group and s.segment = p.segment")).select(
        "s.group", "s.segment", "size", "levels", "log", "path")
    return rows.groupBy("group", "segment").cogroup(logs.groupBy("group", "segment")).applyInArrow(run, schema)


def read_paths(tiers: list[tuple[DataFrame, DataFrame]], group_paths: DataFrame, run, schema) -> DataFrame:
    """``run`` for the rows of the lowest tier; ``group_paths`` (``group, path``) lead on from the groups' roots."""
    above = None
    for rows, segments in reversed(tiers):
        tops = (segments.where("leaves = size").alias("s").join(group_paths.alias("g"), F.expr("s.group <=> g.group"))
                .select("s.group", "segment", "path"))
        above = tops if above is None else tops.unionByName(above)
        if rows is tiers[0][0]:
            return _in_segments(rows, segments, above, run, schema)
        above = _in_segments(rows, segments, above, _segment_paths, above.schema)


def prove(leaves: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """A proof for each row of ``leaves``: ``key, leaf, subroot, root, proof, folded_root``.

    ``leaves`` has ``group, key, leaf`` and ``claimed``, the leaf to be checked,
    which differs from ``leaf`` if the row was changed since. ``subroot`` is the
    root of the row's group, ``proof`` all siblings from the leaf up, left to
    right on each level, and ``folded_root`` what they give with ``claimed``.
    """
    spark = leaves.sparkSession
    rows = numbered(stored(leaves.select("group", "key", "leaf", "claimed"), "merkle-leaves"), ["key", "leaf"])
    tiers, subroots = build(stored(rows, "merkle-rows"), segment)
    subroots = stored(subroots.toDF("of", "leaf"), "merkle-subroots")
    tops, roots = build(stored(numbered(subroots.withColumn("group", F.lit("")), ["of"]), "merkle-groups"), segment)
    root = roots.first()
    start = spark.createDataFrame([("", [])], f"group string, {PATH}")
    group = leaves.schema["group"].dataType.simpleString()
    group_paths = stored(read_paths(tops, start, _group_paths, f"group {group}, subroot string, {PATH}"), "merkle-paths")
    key = leaves.schema["key"].dataType.simpleString()
    proofs = read_paths(tiers, group_paths, _proofs,
                        f"group {group}, key {key}, leaf string, proof string, folded_root string")
    return (proofs.alias("p").join(group_paths.alias("g"), F.expr("p.group <=> g.group"))
            .select("key", "leaf", "subroot", F.lit(root and root["root"]).alias("root"), "proof", "folded_root"))


def check_rows(df: DataFrame, group: str, key: str, columns: list[str], found: dict[str, Column]) -> DataFrame:
    """A manifest of ``df`` over ``columns``, and each row checked against it as it was ``found``.

    ``found`` gives the columns that may have changed since the manifest.
    Returns ``key`` and what ``prove`` does, with ``verified``: whether the row
    as found gives the root.
    """
    leaf = digest(*[F.col(c) for c in columns])
    claimed = digest(*[found.get(c, F.col(c)) for c in columns])
    proofs = prove(df.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("leaf"), claimed.alias("claimed")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)

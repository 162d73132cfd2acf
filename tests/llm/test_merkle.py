"""Proofs of the Merkle manifest against a tree built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle


def hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(leaves):
    """All levels of a tree, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([hashed("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def path(levels, at):
    """The siblings of leaf ``at``, and the root that they give with another leaf."""
    found = []
    for level in levels[:-1]:
        run = level[at - at % 2:at - at % 2 + 2]
        found.append(([n for i, n in enumerate(run) if i != at % 2], at % 2))
        at //= 2
    return found


def fold(leaf, steps):
    for others, odd in steps:
        leaf = hashed("".join([*others, leaf] if odd else [leaf, *others]))
    return leaf


@pytest.mark.parametrize("size", [*range(1, 34), 63, 64, 65, 100])
def test_positions_in_a_log_follow_from_subtree_sizes(size):
    leaves = [hashed(str(i)) for i in range(size)]
    levels = whole_tree(leaves)
    log = merkle.write_log([x.encode() for x in leaves], len(levels) - 1)
    assert len(log) == merkle.DIGEST * sum(map(len, levels))
    for level, nodes in enumerate(levels):
        for at, node in enumerate(nodes):
            place = merkle.position(level, at, size) * merkle.DIGEST
            assert log[place:place + merkle.DIGEST].decode() == node


@pytest.mark.parametrize("segment", [4, 1024])
def test_proofs_match_a_tree_built_in_one_piece(spark, segment):
    rnd = random.Random(3)
    langs = [None, "", "de", "en", "é", "z"]
    rows = [(i if i else None, rnd.choice(langs[:5]) if i > 1 else "z", hashed(f"{i}")) for i in range(150)]
    rows.append((7, rows[7][1], rows[7][2]))  # a repeated row
    df = spark.createDataFrame(rows, "key long, group string, leaf string")
    df = df.withColumn("claimed", F.when(F.expr("key % 3 = 0"), F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    got = sorted((tuple(r) for r in merkle.prove(df, segment).collect()), key=str)

    in_order = lambda k: (k is not None, k or 0)
    groups = {g: sorted([(k, leaf) for k, own, leaf in rows if own == g], key=lambda r: (in_order(r[0]), r[1])) for g in langs}
    trees = {g: whole_tree([leaf for _, leaf in own]) for g, own in groups.items() if own}
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    top = whole_tree([trees[g][-1][0] for g in names])
    expected = []
    for at_top, g in enumerate(names):
        for at, (key, leaf) in enumerate(groups[g]):
            steps = path(trees[g], at) + path(top, at_top)
            claimed = hashed(leaf) if key is not None and key % 3 == 0 else leaf
            expected.append((key, leaf, trees[g][-1][0], top[-1][0], "".join(n for others, _ in steps for n in others),
                             fold(claimed, steps)))
    assert got == sorted(expected, key=str)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, "x", "a" * 64, "a" * 64)], "key long, group string, leaf string, claimed string")
    assert [tuple(r) for r in merkle.prove(df).collect()] == [(1, *["a" * 64] * 3, "", "a" * 64)]
    assert merkle.prove(df.limit(0)).collect() == []


def test_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(5, None, "-"), (None, "é", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [hashed("1:5-1:-"), hashed("-2:é0:")]

"""Find benchmark items inside training documents, and drop those documents.

An item of thirty words is lost in the MinHash signature of a document of ten
thousand. So items are put in size classes, and for each class documents are
searched in overlapping windows one and a half times as long as the largest
item of the class: an item inside a document is then inside one window, and
alike enough for some of their 32 MinHash values to agree. Items of fewer than
``FEW`` shingles are too small for that; theirs are looked up one by one. What
documents and items really share is then counted exactly, shingle by shingle.

A document leaks an item when it holds at least 80 % of the item's distinct
five-word shingles. Windows miss an item with a chance of at most one in 10,000
at 80 % and three in a million when it is whole.

Defined results: null and empty texts match nothing; an item or document with
fewer than five words is one shingle, so such an item is found only in a
document that says exactly the same; equal items are all reported; rows with
the same doc_id and text are one document; empty tables leak nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bitmap
from tidemark.llm.batches import pieces
from tidemark.llm.stored import stored
from tidemark.llm.words import distinct_per_text, shingle_hashes

CONTAINMENT = 0.8
PERMUTATIONS = 32
SMALLEST = 16
FEW = 8

_draw = np.random.default_rng(7)
_MULTIPLY = _draw.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _draw.integers(0, 2**32, PERMUTATIONS, np.uint32)


def size_class(shingles: np.ndarray) -> np.ndarray:
    """Class 0 has items of up to ``SMALLEST`` distinct shingles, each next one of up to twice as many.

    Those with fewer than ``FEW`` are class -1, which isn't searched by windows.
    """
    return np.where(shingles < FEW, -1, np.ceil(np.log2(np.maximum(shingles, SMALLEST) / SMALLEST))).astype(np.int64)


def _keys(values: np.ndarray, permutation: int, level: int) -> np.ndarray:
    return values.astype(np.uint64) | np.uint64(permutation << 32 | level << 40)


def _item_shingles(batches):
    for b in pieces(batches, "text"):
        sets = distinct_per_text(*shingle_hashes(b.column("text")))
        n = np.array([len(s) for s in sets], np.int64)
        item = pa.array(np.repeat(np.arange(len(n)), n))
        yield pa.RecordBatch.from_pydict({
            "item_id": b.column("item_id").take(item), "item": b.column("item").take(item),
            "class": np.repeat(size_class(n), n), "n_shingles": np.repeat(n, n),
            "shingle": np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)})


def _item_keys(batches):
    """The MinHash values of each item, as keys that also tell permutation and size class."""
    for b in batches:
        keys = [np.zeros(0, np.uint64)]
        for level, shingles in zip(b.column("class").to_pylist(), b.column("shingles").to_pylist()):
            low = np.array(shingles, np.int64).astype(np.uint32)
            keys += [_keys((low * _MULTIPLY[k] + _ADD[k]).min(keepdims=True), k, level) for k in range(PERMUTATIONS)]
        yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64)})


def _halved(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring blocks of each document (the last may be alone), and how many it then has."""
    start = np.cumsum(blocks) - blocks
    fewer = (blocks + 1) // 2
    at = np.arange(fewer.sum()) - np.repeat(np.cumsum(fewer) - fewer, fewer)
    left = np.repeat(start, fewer) + 2 * at
    return left, np.minimum(left + 1, np.repeat(start + blocks - 1, fewer)), fewer


def _search(keys, shared, small, classes: int):
    """Shingles that items may have too: all those of small items, and for others those in windows like some item."""
    def search(batches):
        for b in pieces(batches, "text", 1 << 20):
            hashes, first = shingle_hashes(b.column("text"))
            if not len(hashes):
                continue
            hit = np.flatnonzero(bitmap.maybe_in(small.value, hashes))
            of = pa.array(np.searchsorted(first, hit, "right") - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id").take(of), "text_hash": b.column("text_hash").take(of),
                "class": np.full(len(of), -1, np.int64), "shingle": hashes[hit].view(np.int64)})
            if not classes:
                continue
            # the smallest blocks, eight shingles each, as columns; a document's last one repeats its last shingle
            n = np.diff(first)
            blocks = (n + 7) // 8
            at = np.repeat(first[:-1], blocks) + 8 * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            table = hashes.astype(np.uint32)[np.minimum(at + np.arange(8)[:, None], np.repeat(first[1:] - 1, blocks))]
            levels = []
            for level in range(classes):
                left, right, blocks = _halved(blocks) if level else (None, None, blocks)
                last = np.repeat(np.cumsum(blocks) - 1, blocks)
                here = np.arange(len(last))
                levels.append((left, right, np.minimum(here + 1, last), np.minimum(here + 2, last),
                               np.zeros(len(here), bool), np.repeat(np.arange(len(n)), blocks), last))
            for k in range(PERMUTATIONS):
                low = (table * _MULTIPLY[k] + _ADD[k]).min(axis=0)
                for level, (left, right, second, third, agree, _, _) in enumerate(levels):
                    if level:
                        low = np.minimum(low[left], low[right])
                    window = np.minimum(np.minimum(low, low[second]), low[third])
                    agree |= bitmap.maybe_in(keys.value, _keys(window, k, level))
            for level, (_, _, _, _, agree, doc, last) in enumerate(levels):
                hit = np.flatnonzero(agree)
                width = 8 << level
                begin = first[doc[hit]] + (hit - np.searchsorted(doc, doc[hit])) * width
                length = np.minimum(begin + 3 * width, first[doc[hit] + 1]) - begin
                inside = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
                both = bitmap.maybe_in(shared.value, hashes[inside])
                of = pa.array(np.repeat(doc[hit], length)[both])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": b.column("doc_id").take(of), "text_hash": b.column("text_hash").take(of),
                    "class": np.full(len(of), level, np.int64), "shingle": hashes[inside][both].view(np.int64)})
    return search


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs ``doc_id, item_id`` with the ``containment`` of the item, and the document's ``text_hash``.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Size classes
    are a few dozen numbers however many items there are.
    """
    spark = docs.sparkSession
    doc_kind, item_kind = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    # items with the same id but different texts stay apart by the hash of both
    shingles = stored(items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).mapInArrow(
        _item_shingles, f"item_id {item_kind}, item long, class long, n_shingles long, shingle long").distinct(),
        "benchmark-shingles")
    largest = shingles.agg(F.max("class")).first()[0]
    classes = 0 if largest is None else largest + 1
    windowed = shingles.where("class >= 0")
    sets = windowed.groupBy("item", "class").agg(F.collect_set("shingle").alias("shingles"))
    keys = bitmap.build(sets.select("class", "shingles").mapInArrow(_item_keys, "key long"), "key")
    shared, small = bitmap.build(windowed, "shingle"), bitmap.build(shingles.where("class < 0"), "shingle")
    found = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .mapInArrow(_search(keys, shared, small, classes),
                         f"doc_id {doc_kind}, text_hash long, class long, shingle long"))
    own = ["doc_id", "text_hash", "item_id", "item", "n_shingles"]
    return (found.distinct().join(shingles, ["class", "shingle"]).groupBy(*own).count()
            .withColumn("containment", F.col("count") / F.col("n_shingles"))
            .where(F.col("containment") >= containment)
            .select("doc_id", "item_id", "text_hash", "containment"))


def drop_leaking(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that leak an item."""
    leaks = find_leaks(docs, items, containment).select("doc_id", "text_hash").distinct().alias("leak")
    return docs.alias("d").join(
        leaks, F.expr("d.doc_id <=> leak.doc_id and xxhash64(d.text) = leak.text_hash"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, items).drop("text_hash")

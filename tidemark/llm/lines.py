"""Remove lines that came before in the corpus, exactly or within two edits.

Order is by doc_id, then by line; the first of equal or nearly equal lines
stays. Equal lines meet by hash. For near ones, each distinct line of at
least ``NEAR_CHARS`` characters is split into three segments: two edits leave
one of them whole, shifted by two places at most. Segments are stored under
their line's length and their number; a line probes them with its own
substrings at the places a match can have, for its own length and the two
shorter ones. Of the lines it meets a line tries the earliest first. Those that
differ in too many pairs of letters, as near copies of a long line do, are left
out at once; the few others are verified on their texts with a banded
bit-parallel edit distance.

Defined results: null and empty texts stay as they are, and blank lines are
kept and never compared; exact copies of a row are one document and keep the
same lines; a null doc_id comes first; a text is cut at line feeds only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bitmap
from tidemark.llm.batches import pieces
from tidemark.llm.stored import stored
from tidemark.llm.words import mix

EDITS = 2
NEAR_CHARS = 60
FIRST_TRIED = 4

_BASE = 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Lines:
    """The lines of a batch of texts, with a hash for any part of one."""

    def __init__(self, texts: pa.Array):
        strings = ["" if t is None else t for t in texts.to_pylist()]
        self.chars = np.frombuffer("\n".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
        breaks = np.flatnonzero(self.chars == 10)
        self.start = np.concatenate([[0], breaks + 1])
        self.length = np.concatenate([breaks, [len(self.chars)]]) - self.start
        first = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])[:-1]
        lines = np.searchsorted(self.start, first)
        self.doc = np.searchsorted(lines, np.arange(len(self.start)), "right") - 1
        self.number = np.arange(len(self.start)) - lines[self.doc]
        n = len(self.chars) + 1
        self.up = _powers(_BASE, n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(mix(self.chars.astype(np.uint64) + np.uint64(1)) * _powers(pow(_BASE, -1, 2**64), n)[:-1],
                  dtype=np.uint64, out=self.sums[1:])
        self.hash = mix(self.part(self.start, self.length) + self.length.astype(np.uint64))

    def part(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.up[at]

    def letter_pairs(self) -> np.ndarray:
        """For each line 64 bits: whether its pairs of neighbouring letters of each kind are odd in number.

        An edit takes or adds four pairs at most, so it turns four bits at most.
        """
        kind = mix(self.chars[:-1].astype(np.uint64) << np.uint64(32) | self.chars[1:]) >> np.uint64(58)
        sums = np.zeros(len(self.chars) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.uint64(1) << kind, out=sums[1:len(kind) + 1])
        return np.where(self.length > 1, sums[self.start + np.maximum(self.length, 1) - 1] ^ sums[self.start], np.uint64(0))

    def text(self, i: int) -> str:
        a = self.start[i]
        return self.chars[a:a + self.length[i]].tobytes().decode("utf-32-le", "surrogatepass")


def segment(length: np.ndarray, i: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where segment ``i`` of ``edits`` + 1 starts and how long it is; the last ones take what is over."""
    short = length // (edits + 1)
    over = length - short * (edits + 1)
    longer = np.maximum(0, i - (edits + 1 - over))
    return short * i + longer, short + (i >= edits + 1 - over)


def probes(length: np.ndarray, edits: int):
    """All ``(number, stored length, start, segment length)`` at which a line can meet a stored segment.

    A segment that the edits before it shift by some places, and that the
    edits after it must shift back to the end, can be only so far off; the
    first ``number`` edits and the rest bound the shift from both sides.
    """
    for shorter in range(edits + 1):
        stored_length = length - shorter
        for i in range(edits + 1):
            start, size = segment(stored_length, i, edits)
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            for shift in range(low, high + 1):
                yield i, stored_length, start + shift, size


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether two strings are at most ``most`` edits apart.

    Rows of the edit table are kept as bits of one number for each count of
    edits, over a band of 2 * ``most`` + 1 diagonals; a common start and end are
    skipped first.
    """
    if abs(len(a) - len(b)) > most:
        return False
    i, n = 0, min(len(a), len(b))
    while i < n and a[i] == b[i]:
        i += 1
    j = 0
    while j < n - i and a[-1 - j] == b[-1 - j]:
        j += 1
    a, b = a[i:len(a) - j], b[i:len(b) - j]
    if not a or not b:
        return max(len(a), len(b)) <= most
    # bit d of reach[e]: a[:r] becomes b[:r + d - most] with e edits
    full = (1 << (2 * most + 1)) - 1
    reach = [1 << most]
    for e in range(1, most + 1):
        reach.append(reach[-1] | reach[-1] << 1 & full)
    for r, c in enumerate(a):
        same = 0
        for d in range(2 * most + 1):
            at = r + d - most
            if 0 <= at < len(b) and b[at] == c:
                same |= 1 << d
        new = []
        for e, old in enumerate(reach):
            bits = old & same
            if e:
                bits |= reach[e - 1] | reach[e - 1] >> 1 | new[-1] << 1
            new.append(bits & full)
        reach = new
    return bool(reach[most] >> (len(b) - len(a) + most) & 1)


def _line_rows(batches):
    for b in pieces(batches, "text"):
        x = Lines(b.column("text"))
        keep = np.flatnonzero(x.length > 0)
        doc = pa.array(x.doc[keep])
        yield pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id").take(doc), "text_hash": b.column("text_hash").take(doc),
            "line": x.number[keep].astype(np.int32), "hash": x.hash[keep].view(np.int64)})


def _segments(edits: int, near_chars: int, probing: bool):
    """Keys of the distinct long lines of a partition: stored segments, or the substrings that probe them."""
    def rows(batches):
        seen = np.zeros(0, np.uint64)
        for b in pieces(batches, "text"):
            x = Lines(b.column("text"))
            hashes, at = np.unique(x.hash, return_index=True)
            new = (x.length[at] >= near_chars) & ~np.isin(hashes, seen, assume_unique=True)
            hashes, at = hashes[new], at[new]
            seen = np.concatenate([seen, hashes])
            length, odd = x.length[at], x.letter_pairs()[at].view(np.int64)
            places = probes(length, edits) if probing else (
                (i, length, *segment(length, i, edits)) for i in range(edits + 1))
            for i, stored_length, start, size in places:
                key = mix(x.part(x.start[at] + start, size) + (stored_length * (edits + 1) + i).astype(np.uint64))
                yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "hash": hashes.view(np.int64), "odd": odd})
    return rows


def _texts_of(table):
    def rows(batches):
        for b in pieces(batches, "text"):
            x = Lines(b.column("text"))
            hashes, at = np.unique(x.hash, return_index=True)
            hit = bitmap.maybe_in(table.value, hashes)
            yield pa.RecordBatch.from_pydict({
                "hash": hashes[hit].view(np.int64), "line_text": pa.array([x.text(i) for i in at[hit]], pa.string())})
    return rows


def _verified(edits: int):
    def rows(batches):
        for b in batches:
            good = [within_edits(a, c, edits) for a, c in zip(b.column("text_a").to_pylist(), b.column("text_b").to_pylist())]
            yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return rows


def later_lines(docs: DataFrame, first: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """``hash`` of the lines that have a different line at most ``edits`` apart before them.

    ``first`` gives each line's first place (``hash, first``). One near line before
    is enough, so a line is compared with the earliest ones that it meets, and
    goes once one of them is near. Those left are compared with the next ones,
    four times as many in each round, until none is left out.
    """
    texts, kinds = docs.select("text"), "key long, hash long, odd long"
    index = stored(texts.mapInArrow(_segments(edits, near_chars, False), kinds).distinct(), "line-segments")
    ends = index.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    probe = texts.mapInArrow(_segments(edits, near_chars, True), kinds).join(ends, "key")
    hits = stored(probe.where("low != hash or high != hash").select("key", "hash", "odd").distinct(), "line-hits")
    met = stored(index.join(hits.select("key").distinct(), "key", "left_semi").select("key", "hash", "odd").union(hits)
                 .distinct(), "lines-met")
    known = met.select("hash").distinct()
    found = texts.mapInArrow(_texts_of(bitmap.build(known, "hash")), "hash long, line_text string")
    found = stored(found.join(known, "hash", "left_semi").dropDuplicates(["hash"]).join(first.select("hash", "first"), "hash"),
                   "line-texts")
    in_order = F.row_number().over(Window.partitionBy("key").orderBy("first"))
    met = stored(met.join(found.select("hash", "first"), "hash").withColumn("rank", in_order).drop("first"), "lines-met")
    most = met.agg(F.max("rank")).first()[0] or 0
    left = met
    done, upto, later = 0, FIRST_TRIED, []
    while done < most:
        earlier = F.expr(f"l.key = m.key and m.rank > {done} and m.rank <= {upto} and m.rank < l.rank "
                         f"and bit_count(l.odd ^ m.odd) <= {4 * edits}")
        pairs = left.alias("l").join(met.alias("m"), earlier).select(F.col("l.hash").alias("a"), F.col("m.hash").alias("b"))
        both = (pairs.distinct().join(found.select(F.col("hash").alias("a"), F.col("line_text").alias("text_a")), "a")
                .join(found.select(F.col("hash").alias("b"), F.col("line_text").alias("text_b")), "b"))
        near = both.select("a", "b", "text_a", "text_b").mapInArrow(_verified(edits), "a long, b long")
        later.append(stored(near.select(F.col("a").alias("hash")).distinct(), "near-lines"))
        done, upto = upto, upto * 4
        if done < most:
            left = stored(left.join(later[-1], "hash", "left_anti"), "lines-left")
    return reduce(DataFrame.union, later) if later else known.limit(0)


def repeated_lines(docs: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """Lines that an equal or nearly equal line comes before: ``doc_id, text_hash, line`` (from 0)."""
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = stored(docs.mapInArrow(_line_rows, f"doc_id {kind}, text_hash long, line int, hash long"), "lines")
    place = F.struct("doc_id", "text_hash", "line")
    first = lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    later = later_lines(docs, first, edits, near_chars).withColumn("later", F.lit(True))
    known = (first.join(later, "hash", "left").where("copies > 1 or later")
             .select("hash", "first", F.coalesce("later", F.lit(False)).alias("later")))
    return lines.join(known, "hash").where(F.col("later") | (place != F.col("first"))).select("doc_id", "text_hash", "line")


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, near_chars: int = NEAR_CHARS) -> DataFrame:
    """``docs`` with those lines taken out of ``text``, and column ``lines_dropped`` (how many)."""
    keep = [c for c in docs.columns if c.lower() != "lines_dropped"]
    gone = (repeated_lines(docs, edits, near_chars).groupBy("doc_id", "text_hash")
            .agg(F.collect_set("line").alias("gone")).alias("g"))
    joined = docs.alias("d").join(gone, F.expr("d.doc_id <=> g.doc_id and xxhash64(d.text) = g.text_hash"), "left")
    text = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(F.array_join(
        F.filter(F.split("d.text", "\n"), lambda _, i: ~F.array_contains("g.gone", i)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in keep],
                         F.coalesce(F.size("g.gone"), F.lit(0)).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines that came before in the corpus taken out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)

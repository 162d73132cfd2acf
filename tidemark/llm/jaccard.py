"""Jaccard join of documents on their word shingles, with signature trees.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 80 %; the result is the groups that links connect.

1. Documents with equal sets are one node from then on.
2. Near copies: nodes that agree in a band of MinHash values are compared with
   the smallest node of the band. This finds the bulk of each large group of
   copies with one comparison for each node.
3. All the rest: nodes that share a key and aren't connected yet meet in a block.
   Two short sets that alike share one of their first shingles (a fifth of each
   set, rare ones first), which are their keys. Longer sets are dealt by hash into
   parts of a few shingles, as many as two linked sets of their size can differ
   in; 48 whole parts are the keys. Sets that link agree in a third of these at
   least (they miss each other less than once in 10^9 cases), while documents that share
   only a passage agree in hardly any. In a block, a tree of nodes holds the
   combined bitmaps of the sets below and the range of their sizes; two trees
   are walked together, and pairs of nodes whose sets can't overlap enough are
   left out with all that is below. What is left is compared shingle by shingle.
   In large blocks each node first meets only the one most like it outside its
   group. That connects a large group of copies with a few comparisons for each
   node, and the full search then leaves out all pairs inside it.

Which shingles are rare comes from counts over all documents in a table of
fixed size. A block of more than ``BLOCK_ROWS`` nodes is cut into parts, and
each pair of parts is a task's work of its own.

Defined results: a null or empty text, or one without words, has no shingles
and is linked with nothing; fewer than five words are one shingle; exact copies
of a row are two equal documents; an empty table gives no rows; a null doc_id
is never the id of a group that has another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bitmap
from tidemark.llm.batches import pieces
from tidemark.llm.components import components
from tidemark.llm.stored import stored
from tidemark.llm.words import mix, shingle_hashes

CELL_BITS = 18
CELL_PARTS = 16
BANDS = 5
BAND_VALUES = 3
PARTS = 64
PARTS_TAKEN = 48
PART_SHINGLES = 144
SIGNATURE_WORDS = 32
BLOCK_ROWS = 512
LARGE_BLOCK = 32
FANOUT = 4

_MULTIPLY = np.random.default_rng(11).integers(0, 2**31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)


def needed_overlap(a, b):
    """Shared shingles that sets of these sizes need: 100 * shared >= 80 * all."""
    return (4 * (a + b) + 8) // 9


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _count_cells(batches):
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for b in pieces(batches, "text"):
        counts += np.bincount(_cells(shingle_hashes(b.column("text"))[0]), minlength=len(counts))
    parts = np.split(counts, CELL_PARTS)
    yield pa.RecordBatch.from_pydict({
        "part": np.arange(CELL_PARTS), "slot": np.full(CELL_PARTS, int(counts[:64].sum()) % 256),
        "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _add_cells(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
    return pa.table({"part": table["part"][:1], "slot": table["slot"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def common_shingles(docs: DataFrame) -> np.ndarray:
    """For each cell of a fixed table, how common its shingles are among all documents (powers of two)."""
    schema = "part long, slot long, counts binary"
    rows = docs.select("text").mapInArrow(_count_cells, schema)
    rows = rows.groupBy("part", "slot").applyInArrow(_add_cells, schema)
    rows = rows.groupBy("part").applyInArrow(_add_cells, schema).collect()
    counts = np.zeros((CELL_PARTS, (1 << CELL_BITS) // CELL_PARTS), np.int64)
    for r in rows:
        counts[r.part] = np.frombuffer(r.counts, np.int64)
    usual = max(1.0, counts.mean())
    return np.ceil(np.log2(np.maximum(counts.ravel() / usual, 1))).clip(0, 63).astype(np.uint8)


def _sets(texts: pa.Array, common: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text, rare ones first; the same numbers in every task."""
    hashes, first = shingle_hashes(texts)
    ranked = common[_cells(hashes)].astype(np.uint64) << np.uint64(58) | hashes & np.uint64(2**58 - 1)
    return [np.unique(ranked[a:b]) for a, b in zip(first[:-1], first[1:])]


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signature(shingles: np.ndarray) -> bytes:
    bits = np.zeros(64 * SIGNATURE_WORDS, bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def prefix_length(size):
    """How many of its first shingles a set must show, so that it shares one with each set that it links with."""
    return size - (4 * size + 4) // 5 + 1


def part_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of ``PARTS_TAKEN`` parts of each set, none for short ones.

    Sets of 144 to 287 shingles have 64 parts, and with each doubling of the size
    there are twice as many; the first 48 are taken. A set that can link with one of
    the next sizes has the parts of those too.
    """
    size = np.array([len(s) for s in sets], np.int64)
    level = np.floor(np.log2(np.maximum(size, 1) / PART_SHINGLES)).astype(np.int64)
    guest = 5 * size >= 4 * (PART_SHINGLES << np.maximum(level + 1, 0))
    found: list[list[np.ndarray]] = [[] for _ in sets]
    for of, at in ((np.flatnonzero(level >= 0), level), (np.flatnonzero(guest & (level >= -1)), level + 1)):
        if not len(of):
            continue
        hashes = mix(np.concatenate([sets[i] for i in of]))
        owner, deal = np.repeat(np.arange(len(of)), size[of]), np.repeat(at[of], size[of])
        taken = hashes % (np.uint64(PARTS) << deal.astype(np.uint64)) < PARTS_TAKEN
        hashes, owner = hashes[taken], owner[taken]
        place = owner * PARTS + (hashes % np.uint64(PARTS)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, hashes = place[order], mix(hashes[order])
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        if not len(first):
            continue
        place = place[first]
        sums = np.add.reduceat(hashes, first)
        keys = mix(sums + (at[of][place // PARTS] * PARTS + place % PARTS + 1).astype(np.uint64))
        for i, own in zip(of, np.split(keys, np.searchsorted(place, np.arange(1, len(of)) * PARTS))):
            found[i].append(own)
    return [np.concatenate(f) if f else np.zeros(0, np.uint64) for f in found]


def _describe(common, keys_of=None):
    """For each document its set; what finds partners only once for each set of a partition."""
    def rows(batches):
        seen: set[int] = set()
        for b in pieces(batches, "text"):
            sets = _sets(b.column("text"), common.value)
            ids = [_set_id(s) if len(s) else None for s in sets]
            new = [i for i, x in enumerate(ids) if x is not None and not (x in seen or seen.add(x))]
            lists = {"bands": [None] * len(sets), "keys": [None] * len(sets), "signature": [None] * len(sets)}
            if new and keys_of:
                for i, keys in zip(new, keys_of(b.column("text").take(pa.array(new)))):
                    lists["bands"][i] = lists["keys"][i] = keys
                    lists["signature"][i] = _signature(sets[i])
            elif new:
                own = [sets[i] for i in new]
                all_low = np.concatenate(own).astype(np.uint32)
                starts = np.cumsum([0, *map(len, own)])[:-1]
                low = [np.minimum.reduceat(all_low * m, starts).astype(np.int64) for m in _MULTIPLY]
                low = np.stack(low).astype(np.uint64).reshape(BANDS, BAND_VALUES, -1)
                bands = np.full(low[:, 0].shape, 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for i in range(BAND_VALUES):
                    bands = mix(bands + low[:, i])
                for i, s, band, parts in zip(new, own, bands.T, part_keys(own)):
                    lists["bands"][i] = np.ascontiguousarray(band).view(np.int64)
                    first = s[:prefix_length(len(s)) if len(s) < PART_SHINGLES else 0]
                    lists["keys"][i] = np.concatenate([first, parts]).view(np.int64)
                    lists["signature"][i] = _signature(s)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "row": b.column("row"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set": pa.array(ids, pa.int64()),
                "bands": pa.array(lists["bands"], pa.list_(pa.int64())),
                "keys": pa.array(lists["keys"], pa.list_(pa.int64())),
                "signature": pa.array(lists["signature"], pa.binary())})
    return rows


def _wanted_sets(common, table):
    def rows(batches):
        for batch in batches:
            rows = batch.column("row").to_numpy(zero_copy_only=False).view(np.uint64)
            for b in pieces([batch.filter(pa.array(bitmap.maybe_in(table.value, rows)))], "text"):
                sets = [s for s in _sets(b.column("text"), common.value) if len(s)]
                yield pa.RecordBatch.from_pydict({
                    "set": pa.array([_set_id(s) for s in sets], pa.int64()),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return rows


def _linked(batches):
    for b in batches:
        ok = []
        for x, y in zip(b.column("shingles_a"), b.column("shingles_b")):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            ok.append(shared >= needed_overlap(len(x), len(y)))
        yield b.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))


def verified(docs: DataFrame, described: DataFrame, pairs: DataFrame, common) -> DataFrame:
    """Those ``pairs`` of sets (``a, b``) that really link, from the documents' whole texts."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    one = stored(described.join(ends, "set").groupBy("set").agg(F.min("row").alias("row")), "wanted-sets")
    sets = docs.select("row", "text").mapInArrow(
        _wanted_sets(common, bitmap.build(one, "row")), "set long, shingles array<long>")
    sets = stored(sets.join(one, "set", "left_semi").dropDuplicates(["set"]), "shingle-sets")
    return stored(
        pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
        .select("a", "b", "shingles_a", "shingles_b").mapInArrow(_linked, "a long, b long"), "links")


def near_copies(described: DataFrame) -> DataFrame:
    """Each set with the smallest set that shares a band of MinHash values with it (``a, b``)."""
    bands = described.where("bands is not null").select("set", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least < most")
    return (bands.join(least, "band").groupBy("set").agg(F.min("least").alias("a"))
            .where("a != set").select("a", F.col("set").alias("b")))


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)


class SignatureTrees:
    """One tree for each part of each block, over sets in order of size.

    Level 0 has the sets. A node above has the combined bitmap and the bounds
    of up to ``FANOUT`` nodes below; all trees are built to the same height, so
    the top level has one node for each tree.
    """

    def __init__(self, first: np.ndarray, bits: np.ndarray, size: np.ndarray, rest: np.ndarray, group: np.ndarray):
        """``first``: where each tree's sets begin; ``rest``: how many shingles a set has from the shared one on."""
        self.levels = [(bits, size, size, rest, size - _popcount(bits), group, group)]
        self.below = [None]
        width = np.diff(np.append(first, len(bits)))
        while width.max() > 1:
            fewer = -(-width // FANOUT)
            place = np.arange(fewer.sum()) - np.repeat(np.cumsum(fewer) - fewer, fewer)
            at = np.repeat(np.cumsum(width) - width, fewer) + place * FANOUT
            self.below.append((at, np.diff(np.append(at, width.sum()))))
            bits, low, high, rest, spare, group_low, group_high = self.levels[-1]
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                np.maximum.reduceat(rest, at), np.maximum.reduceat(spare, at),
                np.minimum.reduceat(group_low, at), np.maximum.reduceat(group_high, at)))
            width = fewer

    def possible(self, level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node pairs below which a set may link with one that it isn't connected with."""
        bits, low, high, rest, spare, group_low, group_high = self.levels[level]
        need = needed_overlap(low[i], low[j])
        good = ((5 * high[i] >= 4 * low[j]) & (5 * high[j] >= 4 * low[i]) & (np.minimum(rest[i], rest[j]) >= need)
                & ((group_low[i] != group_high[j]) | (group_high[i] != group_low[j])))
        i, j, need = i[good], j[good], need[good]
        good = _popcount(bits[i] & bits[j]) + np.minimum(spare[i], spare[j]) >= need
        return i[good], j[good]

    def pairs(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets of trees ``i`` and ``j`` that may link, found by walking both from the top."""
        for level in range(len(self.levels) - 1, 0, -1):
            i, j = self.possible(level, i, j)
            at, count = self.below[level]
            each = count[i] * count[j]
            step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            i, j = np.repeat(i, each), np.repeat(j, each)
            i, j = at[i] + step // count[j], at[j] + step % count[j]
            ordered = i <= j
            i, j = i[ordered], j[ordered]
        return self.possible(0, i, j)


def _most_alike(bits: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs ``i, j`` those that are the best one of either side, by shared bits of all."""
    i, j = np.append(i, j), np.append(j, i)
    alike = _popcount(bits[i] & bits[j]) / np.maximum(_popcount(bits[i] | bits[j]), 1)
    order = np.lexsort((j, -alike, i))
    best = order[np.append(True, np.diff(i[order]) > 0)[:len(order)]]
    return i[best], j[best]


def _block_pairs(batches, nearest: bool = False):
    """Pairs of sets that may link, from rows in order of block, part and size.

    With ``nearest`` each set of a block gets only the partner most like it.
    """
    def pairs(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table[name].to_numpy()
        key, x, y, part = (column(c) for c in ("key", "x", "y", "part"))
        new_block = np.append(True, (key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
        new_tree = new_block | np.append(True, part[1:] != part[:-1])
        bits = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)
        trees = SignatureTrees(np.flatnonzero(new_tree), bits, column("n_shingles"), column("rest"), column("group"))
        # a block has one tree, to be compared with itself, or two
        one = np.flatnonzero(new_block[new_tree])
        two = np.append(one[1:], new_tree.sum()) - 1
        whole = (x == y)[new_block] | (one != two)
        i, j = trees.pairs(one[whole], two[whole])
        if nearest:
            i, j = _most_alike(bits, i, j)
        a, b = column("set")[i], column("set")[j]
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
        return pa.RecordBatch.from_pydict({"a": both[:, 0], "b": both[:, 1]})

    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([left, table]) if left is not None else table
        key, x, y = (table[c].to_numpy() for c in ("key", "x", "y"))
        ends = np.flatnonzero((key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1
        start = 0
        while len(ends) and start < ends[-1]:  # whole blocks, a few thousand rows at once
            stop = ends[max(np.searchsorted(ends, start + 4 * BLOCK_ROWS, "right") - 1, np.searchsorted(ends, start, "right"))]
            yield pairs(table.slice(start, stop - start))
            start = stop
        left = table.slice(start)
    if left is not None and left.num_rows:
        yield pairs(left)


def _nearest_in_blocks(batches):
    return _block_pairs(batches, nearest=True)


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    return sets.join(groups.toDF("set", "group"), "set", "left").withColumn("group", F.coalesce("group", "set"))


def shared_keys(described: DataFrame, groups: DataFrame) -> DataFrame:
    """The keys that sets of several ``groups`` share, with the number of ``rows`` that have them."""
    sets = _with_group(described.where("keys is not null").select("set", "keys"), groups)
    return stored(
        sets.select("group", F.explode("keys").alias("key")).groupBy("key")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("rows"))
        .where("low < high").select("key", "rows"), "shared-keys")


def block_candidates(described: DataFrame, groups: DataFrame, shared: DataFrame, nearest: bool = False,
                     in_order: bool = True) -> DataFrame:
    """Pairs of sets (``a, b``) in different ``groups`` that share a key of ``shared`` and may link.

    All are given, unless ``nearest`` asks for each set's most likely partner
    in its part of a block alone. ``in_order`` says that the keys of short sets are
    their first shingles, so that the place of a shared one bounds the overlap.
    """
    shared = shared.withColumn("parts", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")).drop("rows")
    table = bitmap.build(shared, "key", bitmap.bits_for(shared.count()))

    def members(batches):
        for b in batches:
            lists = b.column("keys")
            keys = lists.flatten().to_numpy()
            n = pa.compute.list_value_length(lists).to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(keys)) - np.repeat(np.cumsum(n) - n, n)
            hit = bitmap.maybe_in(table.value, keys.view(np.uint64))
            of = pa.array(row[hit])
            size, place = b.column("n_shingles").take(of).to_numpy(), at[hit]
            ordered = in_order & (size < PART_SHINGLES) & (place < prefix_length(size))
            yield pa.RecordBatch.from_pydict({
                "key": keys[hit], "set": b.column("set").take(of), "n_shingles": size,
                "rest": size - np.where(ordered, place, 0), "signature": b.column("signature").take(of)})

    rows = described.where("keys is not null").select("set", "n_shingles", "keys", "signature").mapInArrow(
        members, "key long, set long, n_shingles long, rest long, signature binary")
    rows = _with_group(rows.join(shared, "key").dropDuplicates(["key", "set"]), groups)
    # a set of part p meets the parts from p on, and those before it
    part = F.pmod(F.xxhash64("set", "key"), "parts").cast("int")
    others = F.array("part") if nearest else F.sequence(F.lit(0), F.col("parts") - 1)
    rows = (rows.withColumn("part", part).withColumn("other", F.explode(others))
            .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other")))
    rows = (rows.select("key", "x", "y", "part", "n_shingles", "set", "rest", "group", "signature")
            .repartition("key", "x", "y").sortWithinPartitions("key", "x", "y", "part", "n_shingles", "set"))
    pairs = _nearest_in_blocks if nearest else _block_pairs
    return stored(rows.mapInArrow(pairs, "a long, b long").distinct(), "block-pairs")


def link_rows(docs: DataFrame, keys_of=None) -> DataFrame:
    """``doc_id, row, n_shingles, component_id, first`` for every row of ``docs`` (doc_id, text).

    ``row`` is the hash of both columns, and ``first`` that of the row which
    stands for its group: the one with the smallest doc_id, null ones last.
    ``keys_of`` may give texts (an Arrow array) other keys than their shingles and
    parts: a row of 64-bit numbers for each, of which texts that link share one.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    common = docs.sparkSession.sparkContext.broadcast(
        np.zeros(1 << CELL_BITS, np.uint8) if keys_of else common_shingles(docs))
    described = stored(docs.mapInArrow(
        _describe(common, keys_of), f"doc_id {kind}, row long, n_shingles long, set long, bands array<long>, "
                           "keys array<long>, signature binary"), "described")
    links = verified(docs, described, near_copies(described), common)
    groups = components(links)
    shared = shared_keys(described, groups)
    likely = block_candidates(described, groups, shared.where(F.col("rows") > LARGE_BLOCK), True, keys_of is None)
    links = links.union(verified(docs, described, likely, common))
    rest = block_candidates(described, components(links), shared, in_order=keys_of is None)
    links = links.union(verified(docs, described, rest, common))
    groups = components(links).toDF("set", "group")
    members = (described.select("doc_id", "row", "n_shingles", "set").join(groups, "set", "left")
               .withColumn("group", F.coalesce("group", "set")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    least = members.where("group is not null").groupBy("group").agg(F.min(place).alias("least"), F.count("*").alias("n"))
    return (members.join(least.where("n > 1").drop("n"), "group", "left")
            .select("doc_id", "row", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
                    F.coalesce("least.row", "row").alias("first")))


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to.
    """
    return link_rows(docs).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id; exact copies of a row count once.

    Rows are told apart by id and text, so different texts without an id, or
    under the same one, are documents of their own.
    """
    gone = link_rows(docs).where("row != first").select("doc_id", "row").distinct().alias("g")
    row = F.xxhash64("d.doc_id", "d.text")
    left = docs.alias("d").join(gone, F.expr("d.doc_id <=> g.doc_id and xxhash64(d.doc_id, d.text) = g.row"), "left_anti")
    kept = left.select(F.struct("d.*").alias("kept"), F.col("d.doc_id").alias("doc_id"), row.alias("row"))
    return kept.dropDuplicates(["doc_id", "row"]).select("kept.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

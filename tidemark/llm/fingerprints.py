"""MinHash fingerprints of whole texts, and near copies among them.

A fingerprint has the smallest value of a text's five-word shingles under 128
universal hash functions, each folded to 16 bits, as a string of 512 hex
digits. The share of equal places estimates the Jaccard similarity of two
texts with an error of about 0.04.

Defined results: texts without words (null and empty ones too) share one
fingerprint of zeros and are near copies of nothing; equal texts have equal
fingerprints; a text with fewer than five words has one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import pieces
from tidemark.llm.jaccard import link_rows
from tidemark.llm.words import mix, shingle_hashes

PERMUTATIONS = 128
BAND_VALUES = 4
_BLOCK = 1 << 15

_draw = np.random.default_rng(23)
_MULTIPLY = _draw.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _draw.integers(0, 2**32, PERMUTATIONS, np.uint32)


def minhash(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit numbers for each text."""
    hashes, first = shingle_hashes(texts)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((PERMUTATIONS, len(texts)), np.uint16)
    full = np.flatnonzero(np.diff(first))
    done = 0
    while done < len(full):  # blocks of texts that stay in the processor's cache
        start = first[full[done]]
        upto = max(done + 1, int(np.searchsorted(first[full + 1], start + _BLOCK, "right")))
        part, at = low[start:first[full[upto - 1] + 1]], first[full[done:upto]] - start
        for k in range(PERMUTATIONS):
            least = np.minimum.reduceat(part * _MULTIPLY[k] + _ADD[k], at)
            out[k, full[done:upto]] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
        done = upto
    return np.ascontiguousarray(out.T)


def fingerprint(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the text columns that ``columns`` names replaced by their fingerprints under the new names."""
    others = [c for c in df.columns if c not in columns]
    names = list(columns)

    def rows(batches):
        for batch in batches:
            for b in pieces([batch], names[0]):
                made = [pa.array([row.tobytes().hex() for row in minhash(b.column(c))], pa.string()) for c in names]
                yield pa.RecordBatch.from_arrays([*[b.column(c) for c in others], *made], [*others, *columns.values()])

    schema = df.select(*others).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return df.select(*others, *names).mapInArrow(rows, schema)


def likeness(a: str, b: str) -> Column:
    """The share of equal places of two fingerprint columns."""
    places = F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1))
    same = F.filter(places, lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.size(same) / PERMUTATIONS)


def bands(texts: pa.Array) -> np.ndarray:
    """For each text the bands of its fingerprint, four values each, as 64-bit keys.

    Texts with a similarity of 0.8 agree in 13 of the 32 bands on average, and in
    none of them once in 20 million cases.
    """
    values = minhash(texts).view(np.uint64)
    return mix(mix(values) + np.arange(PERMUTATIONS // BAND_VALUES, dtype=np.uint64)).view(np.int64)


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, row, copy_of``: documents with a near copy of smaller id, and the smallest id of their group.

    Candidates share a band of their fingerprints, and are compared on their whole
    sets of shingles. ``row`` is the hash of id and text.
    """
    return (link_rows(docs, bands).where("row != first").select("doc_id", "row", F.col("component_id").alias("copy_of"))
            .dropDuplicates(["doc_id", "row"]))

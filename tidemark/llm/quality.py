"""Tell documents fit for training from junk and abuse, by weak labels.

Simple labellers look at a document: too many symbols, capitals or words said
twice in a row, words or beginnings of words that flagged documents have and others
don't, and the notes of annotators where there are any. They overlap and
disagree, and each may abstain. Expectation maximisation estimates how often
each is right and, from that, how likely each document is bad. A linear model
over hashed words, beginnings of words and counts learns these likelihoods and
scores every document, with no label needed.

The model is fitted on at most ``SAMPLE`` annotated documents, drawn by hash.

Defined results: an annotation that is null or missing abstains; without any
annotations nothing is learned and all documents are kept; null and empty texts
score like a text without any of the features; repeated rows score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import pieces
from tidemark.llm.words import hash_spans, text_bytes, word_spans

SAMPLE = 12_000
BITS = 20
BEGINNINGS = (4, 5)
SHAPES = 3
STEPS = 8
ROUNDS = 200
SURPRISE = 5

_byte = np.arange(256)
_LETTER = ((_byte | 32) >= 97) & ((_byte | 32) <= 122) & (_byte < 128)
_UPPER = (_byte >= 65) & (_byte <= 90)
_SYMBOL = np.isin(_byte, np.frombuffer(b"!#$%&*+/<=>@\\^_`{|}~", np.uint8))
_BETWEEN = (_byte < 128) & ~_LETTER


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features, the text each belongs to, and shares of symbols, capitals and repeated words."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, _BETWEEN)
    doc = np.searchsorted(offsets, starts, "right") - 1
    words = hash_spans(data, starts, ends)
    kinds = [words] + [hash_spans(data, starts, np.minimum(starts + n, ends)) + np.uint64(n << 44) for n in BEGINNINGS]
    spots = np.concatenate([k >> np.uint64(64 - BITS) for k in kinds]).astype(np.int64)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[offsets[1:]] - total[offsets[:-1]]

    again = doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])]
    repeated = np.bincount(again, minlength=len(texts)) / np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    shapes = np.stack([count(_SYMBOL) / np.maximum(np.diff(offsets), 1),
                       count(_UPPER) / np.maximum(count(_LETTER), 1), repeated], 1)
    return spots, np.tile(doc, len(kinds)), shapes


def with_shapes(spots: np.ndarray, doc: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Distinct features of each text as ``text << BITS + 1 | feature``; the upper half is for the shares."""
    step = (shapes * 2 * STEPS).astype(np.int64).clip(0, STEPS - 1) + np.arange(SHAPES) * STEPS + (1 << BITS)
    own = np.repeat(np.arange(len(shapes)), SHAPES)
    return np.unique(np.concatenate([doc << BITS + 1 | spots, own << BITS + 1 | step.ravel()]))


def labeller_accuracy(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each row is positive, and each labeller's share of right votes on positives and negatives.

    ``votes``: 1, 0, or -1 where a labeller abstains. Starts from the mean vote.
    """
    yes, no = votes == 1, votes == 0
    likely = (yes.sum(1) + 0.1) / (yes.sum(1) + no.sum(1) + 1)
    right = np.ones((2, votes.shape[1]))
    for _ in range(rounds):
        on_yes = ((likely[:, None] * yes).sum(0) + 4) / ((likely[:, None] * (yes | no)).sum(0) + 5)
        on_no = (((1 - likely)[:, None] * no).sum(0) + 4) / (((1 - likely)[:, None] * (yes | no)).sum(0) + 5)
        right = np.stack([on_yes, on_no])
        prior = likely.mean().clip(1e-4, 1 - 1e-4)
        odds = (np.log(prior / (1 - prior)) + yes @ np.log(on_yes / (1 - on_no)) + no @ np.log((1 - on_yes) / on_no))
        likely = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return likely, right


def telling_features(spots: np.ndarray, doc: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    """Features that at least five flagged texts have and hardly any other."""
    size = 1 << BITS + 1
    with_it = np.bincount(spots[flagged[doc] == 1], minlength=size)
    without = np.bincount(spots[flagged[doc] == 0], minlength=size)
    return (with_it >= 5) & (with_it > 20 * without)


def fit(spots: list[np.ndarray], shapes: np.ndarray, junk: np.ndarray, abuse: np.ndarray) -> np.ndarray:
    """Weights of all features, the intercept last, from annotated texts (1, 0 or -1 for unknown)."""
    doc = np.repeat(np.arange(len(spots)), [len(s) for s in spots])
    spot = np.concatenate(spots)
    over = lambda x, high, low: np.where(x > high, 1, np.where(x < low, 0, -1))
    p_junk, _ = labeller_accuracy(np.stack([
        junk, over(shapes[:, 0], 0.08, 0.03), over(shapes[:, 1], 0.5, 0.2), over(shapes[:, 2], 0.3, 0.1)], 1))
    telling = telling_features(spot, doc, abuse)
    hits = np.bincount(doc, weights=telling[spot], minlength=len(spots))
    p_abuse, _ = labeller_accuracy(np.stack([abuse, (hits > 0).astype(int), (hits > 2).astype(int)], 1))
    bad = 1 - (1 - p_junk) * (1 - p_abuse)

    # features that go with bad or with good texts far more than chance would have it
    prior = bad.mean().clip(0.001, 0.999)
    texts = np.bincount(spot, minlength=1 << BITS + 1)
    surplus = np.bincount(spot, weights=bad[doc] - prior, minlength=1 << BITS + 1)
    used = (np.abs(surplus) > SURPRISE * np.sqrt(np.maximum(texts, 5) * prior * (1 - prior)))[spot]
    doc, spot = doc[used], spot[used]
    names, column = np.unique(spot, return_inverse=True)
    weight, mean, square, bias = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names)), 0.0
    share = np.where(bad > 0.5, 0.5 / max(bad.mean(), 0.01), 0.5 / max(1 - bad.mean(), 0.01)) / len(bad)
    for t in range(1, ROUNDS + 1):
        odds = np.bincount(doc, weights=weight[column], minlength=len(bad)) + bias
        error = share * (1 / (1 + np.exp(-odds.clip(-30, 30))) - bad)
        slope = np.bincount(column, weights=error[doc], minlength=len(names))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-5)
        weight = np.sign(weight - step) * np.maximum(np.abs(weight - step) - 0.0005, 0)
        bias -= 2 * error.sum()
    out = np.zeros((1 << BITS + 1) + 1, np.float32)
    out[names], out[-1] = weight, bias
    return out


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights for :func:`score`, from ``labels`` (doc_id, quality, toxic: 1 or 0)."""
    drawn = labels.select("doc_id", "quality", "toxic").orderBy(F.xxhash64("doc_id"), "quality", "toxic").limit(sample)

    def rows(batches):
        for b in pieces(batches, "text"):
            spots, doc, shapes = features(b.column("text"))
            both = with_shapes(spots, doc, shapes)
            ends = np.searchsorted(both >> BITS + 1, np.arange(b.num_rows + 1))
            own = (both & (1 << BITS + 1) - 1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "junk": b.column("junk"), "abuse": b.column("abuse"),
                "spots": pa.array([own[a:z].tobytes() for a, z in zip(ends[:-1], ends[1:])], pa.binary()),
                "shapes": pa.array([s.tobytes() for s in shapes], pa.binary())})

    sampled = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
               .select("text", F.coalesce(1 - F.col("quality"), F.lit(-1)).cast("int").alias("junk"),
                       F.coalesce("toxic", F.lit(-1)).cast("int").alias("abuse"))
               .mapInArrow(rows, "junk int, abuse int, spots binary, shapes binary").toArrow())
    if not sampled.num_rows:
        return np.append(np.zeros(1 << BITS + 1, np.float32), np.float32(-30))
    spots = [np.frombuffer(x.as_py(), np.int32) for x in sampled["spots"]]
    shapes = np.stack([np.frombuffer(x.as_py()) for x in sampled["shapes"]])
    return fit(spots, shapes, sampled["junk"].to_numpy(), sampled["abuse"].to_numpy())


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    spots, doc, shapes = features(texts)
    useful = weights[spots] != 0
    both = with_shapes(spots[useful], doc[useful], shapes)
    odds = np.bincount(both >> BITS + 1, weights=weights[both & (1 << BITS + 1) - 1], minlength=len(texts))
    return 1 / (1 + np.exp(-(odds + weights[-1]).clip(-30, 30)))


def keep_good(docs: DataFrame, labels: DataFrame, most: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """``docs`` whose likelihood to be junk or abuse is below ``most``, with it as last column ``bad_score``."""
    docs = docs.drop("bad_score")
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    def rows(batches):
        for b in pieces(batches, "text"):
            bad = scores(b.column("text"), weights.value)
            yield b.append_column("bad_score", pa.array(bad)).filter(pa.array(bad < most))

    return docs.mapInArrow(rows, T.StructType([*docs.schema, T.StructField("bad_score", T.DoubleType())]))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents fit for training, with how likely each is junk or abuse."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")

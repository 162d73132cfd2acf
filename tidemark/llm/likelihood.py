"""How likely texts are under a language model of words and of the pieces words are made of.

A word that training texts have is about as likely as it was frequent there.
Each different word gives up a part of a count for new words; this is shared
out by pieces: a subword vocabulary's own scores and the pieces of all training
words weigh each piece, and a word's likelihood is the sum over all ways to put
it together from pieces, found by a forward recursion over the lattice of its
letters. Words that a text has had so far become more likely in the rest of it.

Texts are read once, in blocks of some million words. A block keeps each of
its words once and its texts as numbers of these; so only words travel, and
each different word of the corpus is put through the lattice once.

Defined results: a null or empty text has one token, its end; equal texts score
the same; letters that no piece has cost a fixed small likelihood; an empty
table gives no rows. ``doc_id`` decides what is held out, so all rows of one id
are on the same side; a null id trains.
"""

from __future__ import annotations

import math
import os
import secrets
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import pieces
from tidemark.llm.stored import stored
from tidemark.llm.words import text_bytes, word_spans

BLOCK_WORDS = 3_000_000
NEW_LETTER = 1e-7
SMOOTHING = 0.1
VOCABULARY_WEIGHT = 1000
CORPUS_WEIGHT = 1000
WORD_START = "▁"


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def piece_likelihoods(vocabulary, counts: dict[int, int]) -> dict[str, float]:
    """Likelihood of each piece: its count, and its own score as if it had been seen in VOCABULARY_WEIGHT pieces more."""
    scores = {i: vocabulary.get_score(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))}
    top = max(scores.values())
    weights = {i: 1 / (top - s + 10) for i, s in scores.items()}
    share = VOCABULARY_WEIGHT / sum(weights.values())
    total = VOCABULARY_WEIGHT + sum(counts.get(i, 0) for i in scores)
    return {vocabulary.id_to_piece(i): (counts.get(i, 0) + share * w) / total for i, w in weights.items()}


def _piece_counts(vocabulary_file):
    """How often the words of a partition have each piece: a row per piece of the vocabulary at most."""
    def rows(batches):
        import sentencepiece
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_file.value)
        counts = np.zeros(vocabulary.get_piece_size(), np.int64)
        for b in batches:
            found = chain.from_iterable(vocabulary.encode(b.column("word").to_pylist(), num_threads=1))
            counts += np.bincount(np.fromiter(found, np.int64), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], ["piece", "n"])
    return rows


def lattice_log10(word: str, likelihoods: dict[str, float], longest: int, stop: float) -> float:
    """log10 of the sum over all segmentations of ``word``; sums are kept near one by taking out a power.

    A word ends after each of its pieces with likelihood ``stop``.
    """
    word = WORD_START + word
    ahead = [0.0] * (len(word) + 1)
    ahead[0] = 1.0
    power, get = 0.0, likelihoods.get
    for i in range(len(word)):
        here = ahead[i]
        if here < 1e-150:
            if not here:
                continue
            window = range(i, min(len(word), i + longest) + 1)
            power += math.log10(here)
            for j in window:
                ahead[j] /= here
            here = 1.0
        here *= 1 - stop
        ahead[i + 1] += here * NEW_LETTER
        for j in range(i + 1, min(len(word), i + longest) + 1):
            p = get(word[i:j])
            if p:
                ahead[j] += here * p
    return power + math.log10(ahead[-1]) + math.log10(stop / (1 - stop))


def _lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts, A-Z lower-cased, and how many each text has."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)] if len(starts) else data[:0]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    cuts = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    return words, np.diff(np.searchsorted(starts, offsets))


def _blocks(schema: pa.Schema):
    def flush(waiting):
        block = secrets.randbits(63)
        coded = pa.chunked_array([w for _, w, _ in waiting]).combine_chunks().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        numbers = coded.indices.to_numpy().astype(np.int32)
        counts = np.concatenate([c for _, _, c in waiting])
        rows = pa.Table.from_batches([b for b, _, _ in waiting])
        trains = ~rows["held_out"].to_numpy()
        seen = np.bincount(numbers[np.repeat(trains, counts)], minlength=len(coded.dictionary))
        ends = np.cumsum(counts)
        none = lambda n, t: pa.nulls(n, t)
        n, m = len(coded.dictionary), rows.num_rows
        kind = schema.field("doc_id").type
        for i in range(0, n, 100_000):
            part = slice(i, min(n, i + 100_000))
            size = part.stop - i
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * size), pa.array(np.arange(i, part.stop, dtype=np.int32)),
                coded.dictionary[part].cast(pa.string()), pa.array(seen[part]), none(size, kind), none(size, pa.bool_()),
                none(size, pa.binary())], schema=schema)
        for i in range(0, m, 1000):
            own = [numbers[e - c:e].tobytes() for e, c in zip(ends[i:i + 1000], counts[i:i + 1000])]
            size = len(own)
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * size), none(size, pa.int32()), none(size, pa.string()), none(size, pa.int64()),
                rows["doc_id"].slice(i, size).combine_chunks().cast(kind), rows["held_out"].slice(i, size).combine_chunks(),
                pa.array(own, pa.binary())], schema=schema)

    def rows(batches):
        waiting, n = [], 0
        for b in pieces(batches, "text"):
            words, counts = _lower_words(b.column("text"))
            waiting.append((b.select(["doc_id", "held_out"]), words, counts))
            n += len(words)
            if n > BLOCK_WORDS:
                yield from flush(waiting)
                waiting, n = [], 0
        if waiting:
            yield from flush(waiting)
    return rows


def _word_scores(likelihoods, stop):
    longest = max(map(len, likelihoods.value))

    def rows(batches):
        for b in batches:
            scores = [lattice_log10(w, likelihoods.value, longest, stop) for w in b.column("word").to_pylist()]
            yield b.append_column("pieces", pa.array(scores, pa.float64()))
    return rows


def _times_before(words: np.ndarray) -> np.ndarray:
    """How often each word of a text has come before in it."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    times = np.empty(len(words), np.int64)
    times[order] = np.arange(len(words)) - np.searchsorted(ordered, ordered)
    return times


def score_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each text, in log10.

    ``base_score`` is a smoothed count of words alone.
    """
    import sentencepiece
    from pyspark.sql.pandas.types import to_arrow_schema
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    shape = f"block long, number int, word string, seen long, doc_id {kind}, held_out boolean, words binary"
    arrow = to_arrow_schema(spark.createDataFrame([], shape).schema)
    blocks = stored(docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(_blocks(arrow), shape), "word-blocks")
    texts = blocks.where("words is not null").select("block", "doc_id", "held_out", "words")
    words = blocks.where("word is not null").select("block", "number", "word", "seen")
    ends = texts.where("not held_out").count()
    vocabulary = stored(words.groupBy("word").agg(F.sum("seen").alias("seen")), "vocabulary")
    total, different, once, twice = vocabulary.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), *(F.count_if(F.expr(f"seen {n}")) for n in ("> 0", "= 1", "= 2"))).first()
    given_up = (once + 1) / (once + 2 * twice + 2)
    for_new = given_up * different or 1.0

    public = sentencepiece.SentencePieceProcessor(model_file=model_file)
    counts = dict(vocabulary.where("seen > 0").select("word").mapInArrow(
        _piece_counts(spark.sparkContext.broadcast(public.serialized_model_proto())), "piece int, n long")
        .groupBy("piece").agg(F.sum("n")).collect())  # a row per piece of the vocabulary at most
    likelihoods = spark.sparkContext.broadcast(piece_likelihoods(public, counts))
    stop = (different + 2) / (different + sum(counts.values()) + 5)
    end = (ends + SMOOTHING) / (total + ends + 2 * SMOOTHING)

    def together(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words["number"].to_numpy())
        seen = np.append(words["seen"].to_numpy()[order], ends)
        pieces_log = words["pieces"].to_numpy()[order]
        base = np.log10((seen + SMOOTHING) / (total + ends + SMOOTHING * (different + (ends > 0) + 1)))
        corpus = (np.maximum(seen[:-1] - given_up, 0) + for_new * 10.0 ** np.maximum(pieces_log, -290)) / max(total, 1)
        beyond = np.where((seen[:-1] == 0) & (pieces_log < -290), pieces_log + 290, 0.0)  # too small for a float
        rows = []
        for own in texts["words"]:
            at = np.frombuffer(own.as_buffer(), np.int32)
            before = _times_before(at)
            likely = (before + CORPUS_WEIGHT * corpus[at]) / (np.arange(len(at)) + CORPUS_WEIGHT)
            score = np.log10(likely * (1 - end)).sum() + beyond[at[before == 0]].sum() + math.log10(end)
            rows.append((len(at) + 1, int((seen[at] > 0).sum()) + (ends > 0), base[at].sum() + base[-1], score))
        n, known, base_score, score = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([total + ends] * len(n), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(score, pa.float64())})

    scored_words = vocabulary.mapInArrow(_word_scores(likelihoods, stop), "word string, seen long, pieces double")
    scored = words.select("block", "number", "word").join(scored_words, "word").select(
        F.col("block").alias("of_block"), "number", "seen", "pieces")
    return (texts.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(
        together, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The likelihood of every document; every tenth is held out from training.

    ``tokenizer_dir`` has ``piece_bpe_32k.model``; default: environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")

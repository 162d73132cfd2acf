"""Byte-level BPE encoding and decoding of whole texts, put together up a tree.

A text is cut into pieces of equal length, each piece is encoded alone, and
neighbours are joined pairwise until one is left. What a join must look at
again is only a window around the cut, which grows until both of its edges
provably stand:

- **Between words** (the matches of the split pattern), a match stands once all
  characters that it depends on were in view, and everything after a place where
  two readings of the text agree is the same in both.
- **Within a word**, a row of tokens is the encoding of its bytes exactly if each
  token and the next one are the encoding of theirs. So a window of re-encoded
  bytes stands once it agrees with the token on either side.

Decoding joins the tokens' bytes up the same tree.

Defined results: null and empty texts have no tokens; special tokens don't
exist, so their names are ordinary text. Letters are those of the installed
``regex`` module, whose version of Unicode may be newer than another tool's.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType

from tidemark.llm.batches import pieces

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The characters that SPLIT looks at from the start of a match, besides one after its end.
IN_VIEW = 3
PIECE_CHARS = 1024
PIECE_BYTES = 6
PIECE_TOKENS = 4096
DECODED_ROWS = 256
#: Encoded words kept in a worker's memory, and the longest one of them.
KNOWN_WORDS, KNOWN_CHARS = 300_000, 64


def up_the_tree[T](parts: list[T], join: Callable[[T, T], T]) -> T:
    """All parts joined, each with its neighbour, then those with theirs, until one is left."""
    while len(parts) > 1:
        parts = [*map(join, parts[::2], parts[1::2]), *(parts[-1:] if len(parts) % 2 else [])]
    return parts[0]


def join_words(left: list[str], right: list[str]) -> list[str]:
    """The words of two neighbouring texts, each split alone, as those of both together."""
    seen = 0
    again = []
    while left and not (seen and seen + len(left[-1]) >= IN_VIEW):
        again.append(left.pop())
        seen += len(again[-1])
    tail = "".join(reversed(again))
    size = 1
    while size < len(right):
        window = tail + "".join(right[:size])
        agreed, place = {seen: 0}, seen
        for i, word in enumerate(right[:size], 1):
            place += len(word)
            agreed[place] = i
        found, place = SPLIT.findall(window), 0
        for i, word in enumerate(found):
            if place in agreed:
                return left + found[:i] + right[agreed[place]:]
            if place + len(word) == len(window) or place + IN_VIEW > len(window):
                break
            place += len(word)
        size *= 2
    return left + SPLIT.findall(tail + "".join(right))


def split_words(text: str) -> list[str]:
    """The matches of the split pattern in a text of any length."""
    return up_the_tree([SPLIT.findall(text[i:i + PIECE_CHARS]) for i in range(0, len(text), PIECE_CHARS)] or [[]],
                       join_words)


class BytePairs(dict):
    """The token ids of each word, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.bytes_of = dict(zip(ranks.values(), ranks))
        self.tokens = lru_cache(KNOWN_WORDS)(self.merged)

    def __missing__(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        tokens = [data] if data in self.ranks else up_the_tree(
            [self.tokens(data[i:i + PIECE_BYTES]) for i in range(0, len(data), PIECE_BYTES)], self.join_tokens)
        ids = tuple(map(self.ranks.__getitem__, tokens))
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a run of bytes: the pair of lowest rank becomes one, the leftmost first, until none is left."""
        size = len(data)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank = self.ranks.get
        pairs = [(r, i, i + 2) for i in range(size - 1) if (r := rank(data[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = after[start]
            if middle in (0, size) or after[middle] != end:  # one of the two is part of another token by now
                continue
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                if (r := rank(data[start:after[end]])) is not None:
                    heappush(pairs, (r, start, after[end]))
            if start and (r := rank(data[before[start]:end])) is not None:
                heappush(pairs, (r, before[start], end))
        tokens, start = [], 0
        while start < size:
            tokens.append(data[start:after[start]])
            start = after[start]
        return tokens

    def agree(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens in a row are the encoding of their bytes."""
        return len(self.tokens(left + right)) == 2 and self.tokens(left + right)[0] == left

    def join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring runs of bytes, each encoded alone, as those of both together."""
        back = on = 1
        while True:
            window = b"".join(left[-back:] + right[:on])
            window = (self.tokens if len(window) <= KNOWN_CHARS else self.merged)(window)
            left_stands = back >= len(left) or self.agree(left[-back - 1], window[0])
            right_stands = on >= len(right) or self.agree(window[-1], right[on])
            if left_stands and right_stands:
                return left[:-back] + window + right[on:]
            back, on = back * (2 - left_stands), on * (2 - right_stands)

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, split_words(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return up_the_tree([b"".join(map(self.bytes_of.__getitem__, ids[i:i + PIECE_TOKENS].tolist()))
                            for i in range(0, len(ids), PIECE_TOKENS)] or [b""], add)


@lru_cache(2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The encoder of a rank file's content: a base64 token and its rank on each line."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def _added(df: DataFrame, name: str, kind: DataType, made: Callable[[Iterable], Iterator]) -> DataFrame:
    """``df`` with the column ``name`` that ``made`` gives with each batch; an older column of that name goes."""
    keep = [c for c in df.columns if c.lower() != name.lower()]

    def rows(batches):
        for batch, column in made(batches):
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], column], [*keep, name])

    return df.mapInArrow(rows, df.select(*[F.col(f"`{c}`") for c in keep]).schema.add(name, kind))


def encode_texts(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` as an array in column ``ids``.

    ``rank_path`` is a file of the driver; its content, of vocabulary size,
    goes to the tasks.
    """
    with open(rank_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches):
        for batch in pieces(batches, text):
            known = byte_pairs(ranks.value)
            yield batch, pa.array([known.encode(t or "") for t in batch.column(text).to_pylist()], pa.list_(pa.int32()))

    return _added(df, ids, ArrayType(IntegerType()), encoded)


def decode_ids(df: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids in column ``ids`` stand for; null ids give none."""
    with open(rank_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def texts(batches):
        for batch in (b.slice(i, DECODED_ROWS) for b in batches for i in range(0, b.num_rows, DECODED_ROWS)):
            known, column = byte_pairs(ranks.value), batch.column(ids)
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            yield batch, pa.array([known.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return _added(df, decoded, BinaryType(), texts)


def token_digests(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """How many tokens each whole document has, and digests of its token ids and of the bytes they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

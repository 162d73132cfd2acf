"""Byte-pair encoding against a public library, and decoding as a round trip."""

import base64
import os
import random

import pytest
import tiktoken

from tidemark.llm import byte_pairs

TEXTS = ["", "a", "Don't we'll 'reset' x's", "  two  spaces \n\n end ", "<|endoftext|> ünïcödé 日本語 12345 ½",
         "a" * 5000, " " * 3001 + "x", "\r\n\t" * 700 + "'", "ab" * 2000 + "'re" * 900]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def both(rank_path):
    with open(rank_path, "rb") as file:
        own = byte_pairs.byte_pairs(file.read())
    return own, tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=own.ranks, special_tokens={})


@pytest.mark.parametrize("piece_chars,piece_bytes", [(1, 1), (2, 3), (5, 8), (64, 6), (1024, 6)])
def test_ids_match_the_public_library_wherever_texts_are_cut(both, monkeypatch, piece_chars, piece_bytes):
    own, public = both
    monkeypatch.setattr(byte_pairs, "PIECE_CHARS", piece_chars)
    monkeypatch.setattr(byte_pairs, "PIECE_BYTES", piece_bytes)
    rnd = random.Random(piece_chars)
    alphabets = ["ab", "ab '", " \n\ta1", "abcdefghij 'srtlvmed", "éüñ日本語 x", ["the", " and", "ing", "'s", "  ", "12", "!?", "\n"]]
    texts = TEXTS + ["".join(rnd.choices(rnd.choice(alphabets), k=rnd.randint(1, 120))) for _ in range(1500)]
    own.clear()
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == public.encode_ordinary(text)
        assert own.decode(ids).decode() == text


def test_encode_and_decode_tables(spark, rank_path, both):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    df = spark.createDataFrame(rows, "ids int, text string, decoded string").withColumnRenamed("ids", "row")
    encoded = byte_pairs.encode_texts(df, rank_path)
    got = byte_pairs.decode_ids(encoded, rank_path).orderBy("row").collect()
    assert [r.ids for r in got] == [both[1].encode_ordinary(t or "") for _, t, _ in rows]
    assert [r.decoded.decode() for r in got] == [t or "" for _, t, _ in rows]
    assert byte_pairs.decode_ids(encoded.limit(0), rank_path).collect() == []

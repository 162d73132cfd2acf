"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import spelling


def apart(a, b):
    """Edit distance by code points."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and apart(w, x) == 1] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return out


@pytest.fixture(scope="module")
def words():
    rnd = random.Random(11)
    base = ["".join(rnd.choice("abcdeéüÿ") for _ in range(rnd.randint(4, 8))) for _ in range(60)] + ["z" * 300, "color", "colour"]
    found = []
    for word in base:
        for _ in range(rnd.randint(1, 12)):
            at, letter = rnd.randrange(len(word)), rnd.choice("abcéz")
            made = rnd.choice([word, word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            found += [made] * rnd.randint(1, 9)
    return found


def test_variants_match_a_comparison_of_all_pairs(spark, words):
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {tuple(r) for r in got.collect()} == brute_force(words)


def test_pairs_do_not_depend_on_the_tree(words, monkeypatch):
    distinct = sorted({w for w in words if len(w) >= 5})
    for leaf in (1, 3, 1000):
        monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
        got = [(int(a), int(b)) for x, y in spelling.near_words(distinct, np.ones(len(distinct), bool)) for a, b in zip(x, y)]
        pairs = {(i, j) for i, a in enumerate(distinct) for j, b in enumerate(distinct[:i]) if apart(a, b) == 1}
        assert len(got) == len(pairs) and {(max(p), min(p)) for p in got} == pairs


def test_large_vocabularies_start_further_down(spark, words, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_WORDS", 5)
    got = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in got.collect()} == brute_force(words)


def test_runs_of_letters_and_no_words(spark):
    df = spark.createDataFrame([("Añb-ÉC d1e×f",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(spelling.letter_runs(df.text)).collect()] == [["añb", "Éc", "d", "e×f"], [], None]
    assert spelling.spelling_variants(df.select(df.text.alias("word")).limit(0)).collect() == []

"""The Jaccard join on long texts, whose keys are whole parts of their sets."""

import random

from pyspark.sql import functions as F

from tidemark.llm import jaccard


def edited(rnd, words, share):
    """``words`` with this share of them replaced."""
    return [f"x{rnd.randrange(10**9)}" if rnd.random() < share else w for w in words]


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups(sets):
    """For each set the first one that links lead to, by comparing all pairs."""
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    return least


def test_long_texts_match_brute_force(spark):
    rnd = random.Random(5)
    texts = []
    for length in (110, 118, 140, 146, 280, 292, 330, 570, 590, 1200, 2400):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(length)]
        texts += [words, words[:length - length // 6], words + words[:3] + edited(rnd, words[:length // 5], 1)]
        texts += [edited(rnd, words, share) for share in (0.01, 0.02, 0.022, 0.025, 0.03, 0.05)]
    want = groups([shingles(t) for t in texts])
    assert 11 < len(set(want)) < len(texts)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.link_documents(rows).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_few_pairs_of_long_texts_that_are_not_near_enough(spark, monkeypatch):
    """120 texts that share two thirds of their shingles or a long passage make few candidates, not all pairs."""
    rnd = random.Random(6)
    words = [f"w{rnd.randrange(10**6)}" for _ in range(900)]
    texts = [edited(rnd, words, 0.045) for _ in range(60)]
    texts += [words[:60] + [f"y{rnd.randrange(10**9)}" for _ in range(1500)] for _ in range(60)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = []
    search = jaccard.block_candidates

    def counted(*args, **options):
        pairs = search(*args, **options)
        counts.append(pairs.agg(F.count("*")).first()[0])
        return pairs

    monkeypatch.setattr(jaccard, "block_candidates", counted)
    assert jaccard.link_documents(rows).where("component_id != doc_id").count() == 0
    assert sum(counts) < 1000

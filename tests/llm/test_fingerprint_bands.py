"""Near copies found by the bands of their fingerprints."""

import random

from tidemark.llm import fingerprints


def test_near_copies_by_bands(spark):
    rnd = random.Random(8)
    word = lambda: f"w{rnd.randrange(10**6)}"
    long, short, other = [word() for _ in range(700)], [word() for _ in range(60)], [word() for _ in range(300)]
    passage = other[:80] + [word() for _ in range(400)]
    texts = [long, short, other, long[:350] + ["new"] + long[351:], short[:-4], passage, other]
    rows = [(i + 1, " ".join(t)) for i, t in enumerate(texts)] + [(8, None), (9, ""), (None, " ".join(long + ["end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.copy_of for r in fingerprints.near_copies(docs).collect()}
    assert got == {4: 1, 5: 2, 7: 3, None: 1}

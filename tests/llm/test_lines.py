"""Line deduplication against a comparison of all lines."""

import random

import pytest

from tidemark.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def documents():
    """Groups of near copies of one line, longer and shorter ones first in turn, and lines that only share a part."""
    rnd = random.Random(4)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    pool = []
    for length, copies in ((30, 3), (61, 40), (75, 12), (90, 12), (64, 5)):
        base = word(length)
        for _ in range(copies):
            line = base
            for _ in range(rnd.randint(0, 3)):
                at = rnd.randrange(len(line))
                line = rnd.choice([line[:at] + line[at + 1:], line[:at] + "é" + line[at:], line[:at] + "z" + line[at + 1:]])
            pool.append(line)
        pool += [base[:length // 2] + word(length // 2) for _ in range(6)]
    rnd.shuffle(pool)
    return ["\n".join(rnd.choices(pool, k=6)) for _ in range(40)]


def test_lines_that_go_match_a_comparison_of_all(spark, documents):
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame([*enumerate(documents)], "doc_id long, text string")).collect()}
    before, near = [], {}
    for i, text in enumerate(documents):
        kept = []
        for line in text.split("\n"):
            if line not in near:
                near[line] = len(line) >= lines.NEAR_CHARS and any(
                    len(x) >= lines.NEAR_CHARS and abs(len(x) - len(line)) <= lines.EDITS and distance(x, line) <= lines.EDITS
                    for x in before)
                if not near[line]:
                    kept.append(line)
                before.append(line)
        assert got[i] == "\n".join(kept)

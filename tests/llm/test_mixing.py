"""Source mixing against targets worked out in plain Python."""

import pytest

from tidemark.llm import mixing


def targets(sizes):
    """Words to take from each source: shares by weight, what is above twice a source's size going to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_sources, found = 1.5 * sum(sizes.values()), set(names), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        for s in full or open_sources:
            found[s] = 2 * sizes[s] if full else level * weights[s]
            left -= found[s]
        open_sources -= full or open_sources
    return found


@pytest.mark.parametrize("documents", [
    {"a": [31], "b": [30], "c": [10]},  # the second target rounds up to a whole pass
    {"a": [7, 12, 12], "b": [10, 20], "c": [4, 6], None: [1]},
    {"a": [1], "b": [500, 3, 0], "c": [2, 2], "d": [90] * 5}])
def test_each_source_gets_its_target(spark, documents):
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in
            enumerate((s, n) for s, own in documents.items() for n in own)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = targets({s: sum(own) for s, own in documents.items()})

    mixed = mixing.mix_documents(df).collect()
    sizes = df.select("source", mixing.word_count().alias("size"), mixing.place().alias("place"))
    plan = {r.source: r for r in mixing.plan_mix(sizes).collect()}
    for source, target in expected.items():
        assert plan[source].target == pytest.approx(target)
        taken = sum(len(r.text.split()) for r in mixed if r.source == source)
        assert abs(taken - target) <= 0.5
    for i, text, _ in rows:
        assert sum(len(r.text.split()) for r in mixed if r.doc_id == i) <= 2 * len(text.split())

"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Letters are in ``GROUPS`` groups, and words in a tree whose levels are how many
letters of each group they have. Between two near words at most one letter is
over in one group and at most one is missing in another, so a search goes down
with a surplus and a deficit of one each to spend, and compares only the words
at the leaves it reaches.

Spark deals out the subtrees. A word is at home in one and is also looked up in
those within reach. Subtrees start so many levels down that none has more than
``MOST_WORDS`` words, however large the vocabulary is.

A word's form is its most frequent near word, if that is at least twice as
frequent; forms of forms lead to its root.

Defined results: null texts have no words; a null id counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

GROUPS = 16
FIRST_LEVELS = 4
MOST_WORDS = 30_000
MOST_LETTERS = 60
LEAF_WORDS, LEAF_ROWS = 24, 1024
PAIRS = 1 << 17
LONG = 64
LETTERS = "a-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group each word has, ``MOST_LETTERS`` at most.

    Letter a is in the first group, b in the next, and so on in turn.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    at = np.repeat(np.arange(len(words)) * GROUPS, sizes) + (letters - ord("a")) % GROUPS
    counts = np.bincount(at, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(counts, MOST_LETTERS).astype(np.int8)


def reach(levels: int) -> np.ndarray:
    """The subtrees that a word looks into besides its own, as steps from there; of two subtrees only one looks into the other."""
    one = np.eye(levels, dtype=np.int8)
    return np.concatenate([one, *[one[i] - one[i + 1:] for i in range(levels)]])


def candidates(counts: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be near words, the second one always at ``home``; pairs of two at home come once.

    Goes down the tree of the rows at home depth first, with all rows at once
    that still have enough to spend.
    """
    members = np.flatnonzero(home)
    members = members[np.lexsort(counts[members].T[::-1])]
    nothing = np.zeros(len(counts), np.int8)
    nodes = [(0, members, np.arange(len(counts)), nothing, nothing)]
    while nodes:
        level, below, rows, surplus, deficit = nodes.pop()
        if len(below) <= LEAF_WORDS or level == GROUPS:
            for some in range(0, len(rows), LEAF_ROWS):
                one = slice(some, some + LEAF_ROWS)
                for few in range(0, len(below), LEAF_WORDS):
                    at = below[few:few + LEAF_WORDS]
                    apart = counts[rows[one], None, level:] - counts[None, at, level:]
                    over = np.maximum(apart, 0).sum(2, dtype=np.int16) + surplus[one, None]
                    under = np.maximum(-apart, 0).sum(2, dtype=np.int16) + deficit[one, None]
                    row, word = np.nonzero((over <= 1) & (under <= 1))
                    row, word = rows[one][row], at[word]
                    new = ~home[row] | (row < word)
                    yield row[new], word[new]
            continue
        own, column = counts[rows, level], counts[below, level]
        for part in np.split(below, np.flatnonzero(np.diff(column)) + 1):
            apart = own - counts[part[0], level]
            over, under = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            on = (over <= 1) & (under <= 1)
            if on.any():
                nodes.append((level + 1, part, rows[on], over[on], under[on]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, deleted or replaced letter tells the words of two arrays apart, place by place.

    What the two have in common at the start and at the end then covers all
    letters but one. Equal words aren't asked for.
    """
    longest = np.maximum(np.char.str_len(a), np.char.str_len(b))
    width = a.dtype.itemsize
    letters = lambda words: words.view(np.uint8).reshape(-1, width)
    start = (letters(a) != letters(b)).argmax(1)
    end = (letters(np.char.rjust(a, width)) != letters(np.char.rjust(b, width)))[:, ::-1].argmax(1)
    return start + end >= longest - 1


def near_words(words: list[str], home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with near words, one of them at ``home``."""
    long = np.fromiter((len(w) > LONG for w in words), bool, len(words))
    text = np.array([b"" if far else w.encode("latin-1") for w, far in zip(words, long)])
    alone = lambda i: np.array([words[i].encode("latin-1")])
    waiting, size = [], 0
    for pair in chain(candidates(letter_counts(words), home), [None]):
        if pair:
            waiting.append(pair)
            size += len(pair[0])
        if waiting and (pair is None or size > PAIRS):
            a, b = map(np.concatenate, zip(*waiting))
            short = ~(long[a] | long[b])
            near = np.empty(len(a), bool)
            if short.any():
                near[short] = one_edit(text[a[short]], text[b[short]])
            for i in np.flatnonzero(~short):  # by themselves, or all rows would be as wide as these
                one, other = alone(a[i]), alone(b[i])
                width = max(one.dtype, other.dtype)
                near[i] = one_edit(one.astype(width), other.astype(width))[0]
            yield a[near], b[near]
            waiting, size = [], 0


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text as an array, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]+"), F.lit(0))


def _subtrees(levels: int, guests: bool):
    """A row for each word at home in its subtree, and with ``guests`` one for each other that it looks into."""
    steps = np.concatenate([np.zeros((1, levels), np.int8), reach(levels)[:None if guests else 0]])

    def rows(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            own = letter_counts(batch.column("word").to_pylist())[:, :levels]
            for i, step in enumerate(steps):
                there = own + step
                inside = np.flatnonzero((there >= 0).all(1))
                keys = [k.tobytes() for k in there[inside]]
                some = batch.take(pa.array(inside))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), pa.array(np.full(len(inside), i == 0)), *some.columns],
                    ["subtree", "home", *some.schema.names])

    return rows


def _near(rows: pa.Table) -> pa.Table:
    """Both directions of all near pairs of a subtree: the word, and the near word with how often it occurs."""
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    home = rows["home"].to_numpy()
    found = [*near_words(words, home)] if home.any() else []
    a, b = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    column = rows["word"].combine_chunks()
    return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": pa.array(n[b])})


def spelling_variants(words: DataFrame, letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """The variants among ``words`` (a row for each ``word`` of a corpus): ``word, form, root, n, n_near, form_n``.

    Words of fewer than ``letters`` letters or ``times`` occurrences (``n``)
    are left out. ``n_near`` counts a word's near words. Its ``form`` is the
    most frequent of them (of equally frequent ones the first in code-point
    order), if that occurs at least ``ratio`` times as often.
    """
    counted = stored(words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= times), "spelling-words")
    schema = "subtree binary, home boolean, word string, n long"
    levels = FIRST_LEVELS
    while levels < GROUPS:
        sizes = counted.mapInArrow(_subtrees(levels, False), schema).groupBy("subtree").count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= MOST_WORDS:
            break
        levels += 2
    pairs = (counted.mapInArrow(_subtrees(levels, True), schema).groupBy("subtree")
             .applyInArrow(_near, "word string, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    much = form_n >= F.col("n") * ratio
    forms = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("best.form")).alias("form"),
        F.when(much, form_n).alias("form_n")), "spelling-forms")
    return forms.join(roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each word with a form: the last one that forms lead to.

    Each round doubles the steps taken, and each step at least doubles the
    frequency, so there are few rounds.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.isnotnull("next").alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")

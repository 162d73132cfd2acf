"""Corpus operators on small invented rows, against plain Python."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, decontaminate, fingerprints, jaccard, likelihood, lines, mixing, quality, web_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, epoch int, size long, `set` string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
UPPER = {v: k for k, v in LOWER.items()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(2, 9))) for _ in range(n))


def table(spark, texts, sources=("x",)):
    """Rows with ids from 1, and columns whose names the operators use inside."""
    rows = [(i + 1, t, "en", sources[i % len(sources)], None, 7, 1, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    base = [prose(rnd, n) for n in (300, 120, 60, 40, 3, 1, 5000)]
    near = base[0].split()
    near[150] = "other"
    return [*base, base[0], " ".join(near), base[1].translate(UPPER), None, "", " \n ", base[4], "\n".join([base[2], base[3], base[2]])]


def brute_force_groups(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return {i + 1: (len(s), group[i] + 1) for i, s in enumerate(sets)}


def test_jaccard_groups_match_brute_force(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(table(spark, texts)).collect()}
    assert got == brute_force_groups(texts)


def test_jaccard_large_group_with_few_links(spark, monkeypatch):
    rnd = random.Random(9)
    base = prose(rnd, 120).split()
    copies = []
    for i in range(70):  # some pairs are just near enough, most are not
        w = list(base)
        for at in rnd.sample(range(len(w)), rnd.choice((1, 2, 2, 3))):
            w[at] = f"n{i}"
        copies.append(" ".join(w))
    monkeypatch.setattr(jaccard, "LARGE_BLOCK", 8)
    want = brute_force_groups(copies)
    assert 1 < len({g for _, g in want.values()}) < len(copies)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(table(spark, copies)).collect()}
    assert got == want


def test_jaccard_many_near_copies_in_small_blocks(spark, monkeypatch):
    rnd = random.Random(6)
    base = prose(rnd, 90).split()
    copies = []
    for i in range(40):
        w = list(base)
        w[rnd.randrange(len(w))] = f"n{i}"
        copies.append(" ".join(w))
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    got = jaccard.link_documents(table(spark, [*copies, prose(rnd, 90)])).collect()
    assert {r.component_id for r in got if r.doc_id <= 40} == {1}
    assert [r.component_id for r in got if r.doc_id == 41] == [41]
    assert jaccard.one_of_each_group(table(spark, copies)).count() == 1


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    rnd = random.Random(13)
    a, b, c, d, e, f = (prose(rnd, 60) for _ in range(6))
    near = lambda text: text + " more"
    rows = [(None, a), (None, b), (None, near(b)), (None, near(c)), (1, c), (2, d), (2, e), (2, e), (3, near(e)), (3, f),
            (None, None), (4, None), (4, "")]
    got = [tuple(r) for r in jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len([r for r in got if r in ((None, b), (None, near(b)))]) == 1
    assert sorted((r for r in got if r not in ((None, b), (None, near(b)))), key=str) == sorted(
        [(None, a), (1, c), (2, d), (2, e), (3, f), (None, None), (4, None), (4, "")], key=str)


def test_leaks_match_exact_containment(spark, texts):
    rnd = random.Random(8)
    items = [prose(rnd, n) for n in (15, 33, 59, 200, 3)]
    inside = [prose(rnd, 400) + " " + x + " " + prose(rnd, 300) for x in items]
    half = prose(rnd, 50) + " " + " ".join(items[2].split()[:30]) + " " + prose(rnd, 50)
    docs = [*texts, *inside, half, items[4]]
    rows = [(i, t) for i, t in enumerate([*items, None, ""])]
    want = {(i + 1, k) for i, d in enumerate(docs) for k, t in rows if shingles(t)
            and len(shingles(d) & shingles(t)) >= 0.8 * len(shingles(t))}
    assert len(want) == 5
    frame = spark.createDataFrame(rows, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, docs), frame).collect()} == want
    kept = {r.doc_id for r in decontaminate.drop_leaking(table(spark, docs), frame).collect()}
    assert kept == set(range(1, len(docs) + 1)) - {d for d, _ in want}


def test_small_items_are_always_found(spark):
    rnd = random.Random(15)
    items = [prose(rnd, 12 if i % 5 == 0 else 5) for i in range(80)]
    docs = table(spark, [prose(rnd, 100) + " " + x + " " + prose(rnd, 100) for x in items])
    for size in (5, 12):  # only the smallest ones, then all
        rows = [(i + 1, x) for i, x in enumerate(items) if len(x.split()) <= size]
        found = decontaminate.find_leaks(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
        assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(i, i, 1.0) for i, _ in rows]


def test_lines_that_came_before_go(spark):
    rnd = random.Random(9)
    a, b = prose(rnd, 30), prose(rnd, 30)
    near = a[:40] + "X" + a[41:90] + a[91:]
    far = a[:20] + "XYZ" + a[23:]
    docs = table(spark, [f"{a}\nshort\n\n{b}", f"{near}\nshort\n{far}", None, "", "new\n" + b])
    got = {r.doc_id: (r.text, r.lines_dropped) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"{a}\nshort\n\n{b}", 0), 2: (far, 2), 3: (None, 0), 4: ("", 0), 5: ("new", 1)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_matches_full_table():
    rnd = random.Random(10)
    text = lambda: "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 8)))
    for _ in range(3000):
        a, b = text(), text()
        for most in (1, 2, 3):
            assert lines.within_edits(a, b, most) == (distance(a, b) <= most)


def test_mix_reaches_targets(spark):
    rnd = random.Random(11)
    docs = table(spark, [prose(rnd, rnd.randint(1, 60)) for _ in range(200)] + [None, ""], ("a", "b", "c", None))
    total = docs.agg(F.sum(mixing.word_count())).first()[0]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*[c for c in docs.columns if c != "epoch"], "epoch"]
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    own = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    assert abs(sum(got.values()) - 1.5 * total) <= 4
    assert all(got[s] <= 2 * own[s] for s in own)
    assert got["a"] == 2 * own["a"]


def test_events_fold_into_messages(spark):
    # made-up chat turns
    log = [(1, 1, 1, "message", "user", "Hi"), (1, 2, 2, "message", "assistant", ""), (1, 2, 3, "delta", None, "Hel"),
           (1, 2, 4, "delta", None, "lo"), (1, 3, 5, "message", "user", "More"), (1, 2, 6, "regenerate", "assistant", ""),
           (1, 2, 7, "delta", None, "Bye <turn user>\\b"), (1, 1, 8, "edit", "user", "Hey"), (2, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string")
    messages = chat.fold_events(events)
    got = {(r.conv_id, r.message): r.text for r in messages.collect()}
    assert got == {(1, 1): "Hey", (1, 2): "Bye <turn user>\\b", (2, 1): ""}
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(messages)).collect()}
    assert (back[1].n_turns, back[1].loss_chars) == (2, len("Bye <turn user>\\b"))


def test_equal_texts_have_equal_fingerprints(spark, texts):
    rows = fingerprints.fingerprint(table(spark, texts).select("doc_id", "text"), {"text": "print"}).collect()
    prints = {r.doc_id: r.print for r in rows}
    assert prints[1] == prints[8] and prints[2] == prints[10] and prints[1] != prints[2]
    assert prints[11] == prints[12] == prints[13] == "0" * 512
    near = {r.doc_id: r.copy_of for r in fingerprints.near_copies(table(spark, texts)).collect()}
    assert near == {8: 1, 9: 1, 10: 2, 14: 5}


def test_near_copies_that_are_just_near_enough(spark):
    rnd = random.Random(14)
    docs = []
    for _ in range(12):
        base = prose(rnd, 184).split()
        docs += [" ".join(base), " ".join("other" if i in (20, 60, 100, 140) else w for i, w in enumerate(base))]
    assert all(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) == 0.8 for a, b in zip(docs[::2], docs[1::2]))
    near = {r.doc_id: r.copy_of for r in fingerprints.near_copies(table(spark, docs)).collect()}
    assert near == {i: i - 1 for i in range(2, 25, 2)}


def test_classifier_on_held_out_texts(spark):
    rnd = random.Random(12)
    rude = ["grumbo", "grumbi", "grumba"]  # invented insults

    def text(kind):
        w = prose(rnd, 80).split()
        if kind == 1:
            w = [x + "%%%" for x in w]
        if kind == 2:
            w[10], w[50] = rnd.choice(rude), rnd.choice(rude)
        return " ".join(w)

    kinds = [rnd.choice((0, 0, 0, 1, 2)) for _ in range(900)]
    docs = table(spark, [text(k) for k in kinds] + [None, ""])
    labels = spark.createDataFrame([(i + 1, int(k != 1), int(k == 2)) for i, k in enumerate(kinds[:600])],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    right = [(i + 1 in kept) == (k == 0) for i, k in enumerate(kinds)][600:]
    assert sum(right) / len(right) > 0.97


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<article><h1>One &amp;  two</h1><p>First <b>bold</b><br>line<p>Second<div class="comments"><p>Nice!</p></div></article>
<aside>Ad</aside><form>Name</form><footer>&copy; 1</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, PAGE[:PAGE.index("Second") + 3])], "page_id long, html string")
    got = {r.page_id: r.text for r in web_text.extract(pages, web_text.train(pages)).collect()}
    assert got == {1: "One & two\nFirst bold line\nSecond", 2: "", 3: "", 4: "One & two\nFirst bold line\nSec"}


def test_main_text_inside_wrappers(spark):
    body = PAGE[PAGE.index("<body>") + 6:PAGE.index("</body>")]
    plain = "<nav><a href=/>Home</a></nav><div>" + ("<p>" + "Some long text. " * 20) * 9 + "</div>"
    around = [("<body class='has-sidebar'>", ""), ("<div class='no-comments'>", "</div>"), ("<form>", "</form>"), ("<div id=sidebar>", "</div>")]
    pages = [a + x + b for x in (body, plain) for a, b in around]
    usual = [f"<nav><a href=/>Home</a></nav><article>{('<p>' + 'Some words %d. ' * 9) * 9 % (*[i] * 81,)}</article>" for i in range(20)]
    frame = spark.createDataFrame(list(enumerate([PAGE, *usual])), "page_id long, html string")
    for model in (web_text.train(frame), web_text.train(frame.where("page_id = 0")), web_text.Model({})):
        assert [web_text.main_text(p, model) for p in pages[:4]] == ["One & two\nFirst bold line\nSecond"] * 4
    model = web_text.train(frame)
    assert [web_text.main_text(p, model) for p in pages[4:]] == ["\n".join([("Some long text. " * 20).strip()] * 9)] * 4


def test_lattice_sums_all_segmentations():
    p = {"▁a": 0.2, "b": 0.1, "▁ab": 0.05, "▁": 0.1, "a": 0.05}
    go, stop = 0.6, 0.4
    ways = (0.05 * stop, 0.2 * 0.1 * go * stop, 0.1 * 0.05 * 0.1 * go**2 * stop)
    assert 10 ** likelihood.lattice_log10("ab", p, 3, stop) == pytest.approx(sum(ways), rel=1e-4)
    assert likelihood.lattice_log10("b" * 20_000, p, 3, stop) < -20_000


def test_likelihood_counts(spark, texts):
    import os
    rows = likelihood.score_documents(table(spark, texts), os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i + 1: len(words(t)) + 1 for i, t in enumerate(texts)}
    assert all(r.score < 0 for r in rows)


def test_likelihood_learns_from_training_texts_only(spark):
    import os
    rnd = random.Random(5)
    text = lambda parts: " ".join("".join(rnd.choices(parts, k=rnd.randint(2, 5))) for _ in range(60))
    odd, common = ["bzk", "qwx", "vfj", "xgz", "kpq"], ["the", "ing", "er", "con", "ly"]  # pieces of invented words
    held = [i for i in range(1, 5000) if zlib.crc32(str(i).encode()) % 10 == 0][:40]
    train = [i for i in range(1, 5000) if zlib.crc32(str(i).encode()) % 10][:280]
    rows = [(i, text(odd)) for i in train + held[:20]] + [(i, text(common)) for i in held[20:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_documents(docs, os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model").collect()}
    assert all(got[i].train_tokens == 280 * 61 and got[i].held_out for i in held)
    assert min(got[i].score for i in held[:20]) > max(got[i].score for i in held[20:])

"""Take the main text out of web pages, with a graphical model over the page's tree.

Every element of a page is content or not. What speaks for it is its tag, the
words of its class and id, and how much of its text is in links; and a child is
mostly what its parent is. Both kinds of potentials are counted on labelled
pages. Some tags and names (see ``OTHER_TAGS``) speak for all that is inside
them too; they start with ``BUILT_IN`` counts, which the pages can outweigh.
Messages go up the tree and down again (sum-product), which gives each
element's exact marginal, and the text of blocks that are content is kept.

An element around the page's main part, such as a form around everything, says
nothing about what is inside.

Pages label themselves where they have an ``article`` or ``main`` element: what
is inside is content, except for parts that are navigation, forms and the like.
At most ``SAMPLE`` such pages are used, drawn by hash.

Defined results: a null or empty page, or one without content, gives an empty
text; broken and unclosed markup is read as browsers do in the main; repeated
rows give the same text; without labelled pages only the built-in counts speak.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import pieces

SAMPLE = 2000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|iframe|noscript|textarea|title|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-z/!?][^<>]*\Z", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a start tag of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements and words in class, id or role that are seldom an article's text.
OTHER_TAGS = frozenset("nav footer header aside form button menu dialog head input fieldset".split())
OTHER_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo "
                        "cookie cookies dialog footer form header menu menubar nav navbar navigation newsletter notice "
                        "pager pagination popup promo promotion related search share sharing sidebar social sponsor "
                        "sponsored subscribe toolbar widget".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: First words of names that tell what a page has, as in has-sidebar, and not what the element is.
STATES = frozenset("has have hide hidden is no not show with without".split())
CONTENT = "main part"
#: Counts that the tags and words above start with, and the most that the other features of an element can add up to.
BUILT_IN, MOST = 1000, 2.5
#: An element with more than this share of the main parts (or of the text, on pages that don't name one) is around the page.
AROUND = 0.9

Node = tuple[int, str, tuple[str, ...]]


def words_of_names(attributes: str) -> tuple[str, ...]:
    """The words in class, id and role; a name like has-sidebar stays whole."""
    out = set()
    for found in NAMES.findall(attributes):
        for name in " ".join(found).lower().split():
            parts = [w for w in re.split(r"[^a-z]+", name) if w]
            out.update(["-".join(parts)] if len(parts) > 1 and parts[0] in STATES else parts)
    return tuple(sorted(out))


def parse(page: str) -> tuple[list[Node], list[tuple[int, bool, str]]]:
    """Elements as ``(parent, tag, names)`` in page order, and pieces of text as ``(element, in a link, text)``.

    Inline elements belong to the block around them; each start or end of a
    block adds an empty piece, where one block's text ends.
    """
    nodes: list[Node] = [(-1, "", ())]
    text: list[tuple[int, bool, str]] = []
    stack = [0]
    links = at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            text.append((stack[-1], links > 0, page[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                text.append((stack[-1], links > 0, " "))
            continue
        text.append((-1, False, ""))
        links = 0
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if nodes[stack[i]][1] == tag:
                    del stack[i:]
                    break
            continue
        if nodes[stack[-1]][1] == "p":
            stack.pop()
        ends = CLOSES.get(tag)
        while ends and nodes[stack[-1]][1] in ends:
            stack.pop()
        nodes.append((stack[-1], tag, words_of_names(m[4])))
        if tag not in EMPTY:
            stack.append(len(nodes) - 1)
    if at < len(page):
        text.append((stack[-1], links > 0, page[at:]))
    return nodes, text


def other_parts(nodes: list[Node], text: list[tuple[int, bool, str]]) -> tuple[list[str], list[str]]:
    """For each element the nearest tag or word around it that speaks against it, or an empty string.

    The second list leaves out elements around the whole page.
    """
    inside, share = [False] * len(nodes), [0] * len(nodes)
    for i, (parent, tag, _) in enumerate(nodes):
        within = parent >= 0 and inside[parent]
        inside[i] = within or tag in CONTENT_TAGS
        share[i] = int(inside[i] and not within)
    if not any(share):
        for node, link, piece in text:
            if node >= 0 and not link:
                share[node] += len(piece.strip())
    for i in range(len(nodes) - 1, 0, -1):
        share[nodes[i][0]] += share[i]
    near, marked = [], []
    for i, (parent, tag, names) in enumerate(nodes):
        own = tag if tag in OTHER_TAGS else next((w for w in names if w in OTHER_WORDS), "")
        near.append(own or (near[parent] if parent >= 0 else ""))
        around = share[i] > AROUND * share[0]
        marked.append(own if own and not around else marked[parent] if parent >= 0 else "")
    return near, marked


def evidence(nodes: list[Node], text: list[tuple[int, bool, str]]) -> list[list[str]]:
    """What speaks for or against each element by itself."""
    chars, linked = [0] * len(nodes), [0] * len(nodes)
    for node, link, piece in text:
        if node >= 0:
            chars[node] += len(piece)
            linked[node] += len(piece) * link
    out = []
    for (_, tag, names), n, in_links in zip(nodes, chars, linked):
        own = ["tag:" + tag, *("name:" + w for w in names)]
        if n:
            own.append("links" if in_links * 2 > n else "long" if n > 80 else "short")
        out.append(own)
    return out


def own_labels(nodes: list[Node], marked: list[str]) -> list[bool] | None:
    """Which elements are content, for a page with an article or main element; else None."""
    if not any(tag in CONTENT_TAGS for _, tag, _ in nodes):
        return None
    out = []
    for (parent, tag, _), mark in zip(nodes, marked):
        out.append(not mark and (tag in CONTENT_TAGS or (parent >= 0 and out[parent])))
    return out


class Model:
    """Potentials from counts; ``counts`` maps (feature or ``parent``, label or both labels) to a number."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        counts = Counter(counts)
        counts.update({(CONTENT, "1"): BUILT_IN} | {("in:" + w, "0"): BUILT_IN for w in OTHER_TAGS | OTHER_WORDS})
        all_content, all_rest = counts.get(("all", "1"), 0) + 1, counts.get(("all", "0"), 0) + 1
        count = lambda f, label: counts.get((f, label), 0) + 0.5
        self.odds = {f: math.log(count(f, "1") / all_content) - math.log(count(f, "0") / all_rest)
                     for f in {f for f, _ in counts} - {"all", "parent"}}
        pair = {k: counts.get(("parent", k), 0) + s for k, s in {"00": 20, "01": 1, "10": 1, "11": 20}.items()}
        for rare, usual in (("01", "00"), ("10", "11")):  # however many pages are alike, others may not be
            pair[rare] = max(pair[rare], pair[usual] / 100)
        self.below = {k: n / (pair[k[0] + "0"] + pair[k[0] + "1"]) for k, n in pair.items()}

    def marginals(self, nodes: list[Node], found: list[list[str]], marked: list[str]) -> list[float]:
        """For each element its odds to be content, given the whole page."""
        p00, p01, p10, p11 = (self.below[k] for k in ("00", "01", "10", "11"))
        clip = lambda x: min(max(x, 1e-100), 1e100)
        part = [self.odds["in:" + mark] if mark else self.odds[CONTENT] if tag in CONTENT_TAGS else 0.0
                for (_, tag, _), mark in zip(nodes, marked)]
        odds = [math.exp(max(-MOST, min(MOST, sum(self.odds.get(f, 0.0) for f in own))) + x) for own, x in zip(found, part)]
        up = [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children stand after their parents
            up[i] = (p10 + p11 * odds[i]) / (p00 + p01 * odds[i])
            odds[nodes[i][0]] = clip(odds[nodes[i][0]] * up[i])
        for i in range(1, len(nodes)):
            parent = odds[nodes[i][0]] / up[i]
            odds[i] = clip(odds[i] * (p01 + p11 * parent) / (p00 + p10 * parent))
        return odds


def main_text(page: str, model: Model) -> str:
    nodes, text = parse(page)
    odds = model.marginals(nodes, evidence(nodes, text), other_parts(nodes, text)[1])
    blocks, block = [], []
    for node, _, piece in [*text, (-1, False, "")]:
        if node < 0:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
        elif odds[node] > 1:
            block.append(piece)
    return "\n".join(blocks)


def train(pages: DataFrame, sample: int = SAMPLE) -> Model:
    """Potentials from pages that label themselves."""
    def count(batches):
        total: Counter = Counter()
        for b in batches:
            for page in b.column("html").to_pylist():
                nodes, text = parse(page)
                near, marked = other_parts(nodes, text)
                labels = own_labels(nodes, marked)
                if labels is None:
                    continue
                for (parent, tag, _), own, around, mark, label in zip(nodes, evidence(nodes, text), near, marked, labels):
                    begins = tag in CONTENT_TAGS and not mark
                    total.update((f, str(int(label))) for f in [*own, "all", *["in:" + around] * bool(around), *[CONTENT] * begins])
                    if parent >= 0 and not begins:  # the main part begins by its own evidence
                        total[("parent", f"{int(labels[parent])}{int(label)}")] += 1
        yield pa.RecordBatch.from_pydict({"feature": [f for f, _ in total], "label": [x for _, x in total],
                                          "n": list(total.values())}, pa.schema(
            [("feature", pa.string()), ("label", pa.string()), ("n", pa.int64())]))

    drawn = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html", F.xxhash64("html").alias("at"))
    least = drawn.select("at").orderBy("at").limit(sample).agg(F.max("at")).first()[0]
    if least is None:
        return Model({})
    rows = (drawn.where(F.col("at") <= least).select("html").distinct().mapInArrow(count, "feature string, label string, n long")
            .groupBy("feature", "label").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature", "label").limit(10_000).collect())
    return Model({(r.feature, r.label): r.n for r in rows})


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` with the main text of ``html`` as new column ``text``."""
    def rows(batches):
        for b in pieces(batches, "html"):
            texts = [main_text(p or "", model) for p in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.select(others).columns, pa.array(texts, pa.string())], [*others, "text"])

    others = [c for c in pages.columns if c not in ("html", "text")]
    schema = T.StructType([*pages.select(*others).schema, T.StructField("text", T.StringType())])
    return pages.select(*others, "html").mapInArrow(rows, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, by boosted trees over the nodes of the page.

Every element and every piece of text is a node with features: its depth, the
text, links and tags below it, its place among its siblings, and the words in
its tag, class, id and role, on the node and above it. The trees give each node
the odds of belonging to the article. Decoding then picks the best set of nodes
in which no node is kept below a dropped one.

Training pages are pages that name the element around their article: by an
``article`` or ``main`` tag, or by a class, id or role such as ``content`` or
``post``. Since most sites share few layouts, each is also rebuilt in a random
one: the article gets another wrapper, and blocks with the page's own words but a name such as ``comments``
or ``sidebar`` are put in and around it, labelled as not part of it.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.boosted_trees import BoostedTrees, fit
from caseflow.llm.tables import in_small_batches, read_text_table

TAG = re.compile(r"<!--.*?-->|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
                 re.S)
NAMES = re.compile(r"\b(class|id|role|data-part)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea svg iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())
OUTER_WORDS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments cookie "
    "cookies disclaimer footer form head header login menu modal nav navigation newsletter notice "
    "pagination popup promo promotion related reply search share sidebar signup social sponsor "
    "sponsored subscribe tags title toolbar widget".split())
INNER_WORDS = frozenset("article content entry main post story".split())
WRAPPERS = ("article", "main", 'div class="post-content"', 'div id="story"', 'section class="entry"')
#: How a page names its article, the surest way first.
ARTICLE_TAGS = tuple(re.compile(p, re.I) for p in (
    r"<(article)\b[^>]*>", r"<(main)\b[^>]*>",
    r"<(div|section)\b[^>]*\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*\b(?:"
    + "|".join(sorted(INNER_WORDS)) + r")\b[^>]*>"))
TRAINING_PAGES = 400
READ_TOGETHER = 50


class Page:
    """The nodes of a page in reading order, parents before children."""

    def __init__(self, source: str | None) -> None:
        self.parent: list[int] = []
        self.text: list[str | None] = []
        self.block: list[int] = []
        self.names: list[tuple[int, int]] = []
        self.mark: list[str] = []
        self.link: list[bool] = []
        self._read(source or "")

    def _add(self, parent: int, text: str | None, block: int, outer: int = 0, inner: int = 0,
             mark: str = "", link: bool = False) -> int:
        self.parent.append(parent)
        self.text.append(text)
        self.block.append(block)
        self.names.append((outer, inner))
        self.mark.append(mark)
        self.link.append(link)
        return len(self.parent) - 1

    def _read(self, source: str) -> None:
        stack: list[tuple[str, int]] = [("", self._add(-1, None, 0))]
        at = block = 0
        while at < len(source):
            tag = TAG.search(source, at)
            piece = source[at:tag.start() if tag else len(source)]
            if piece and not piece.isspace():
                self._add(stack[-1][1], html.unescape(piece), block)
            elif piece:
                self._add(stack[-1][1], " ", block)
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if name == "br":
                self._add(stack[-1][1], " ", block)
            if not name or name in VOID - {"hr"}:
                continue
            block += name in BLOCKS
            if tag[1]:
                if any(name == open_name for open_name, _ in stack):
                    while stack.pop()[0] != name:
                        pass
                continue
            if name in HIDDEN:
                end = re.compile(rf"</{name}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            closes = "p" if name in BLOCKS else None
            closes = name if name in ("li", "tr", "td", "th", "dt", "dd", "option") else closes
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == closes:
                    del stack[i:]
                    break
                if stack[i][0] in ("ul", "ol", "table", "div", "article", "section"):
                    break
            words, mark = {name}, ""
            for key, value in NAMES.findall(tag[3]) if tag[3] else ():
                if key == "data-part":
                    mark = value.strip("\"'")
                else:
                    words.update(re.findall(r"[a-z]+", value.lower()))
            node = self._add(stack[-1][1], None, block, len(words & OUTER_WORDS),
                             len(words & INNER_WORDS), mark, name == "a")
            if name != "hr":
                stack.append((name, node))

    def features(self) -> np.ndarray:
        """One row of numbers per node."""
        n = len(self.parent)
        parent = np.array(self.parent)
        depth, outer, inner, place = ([0] * n for _ in range(4))
        chars = [len(t) if t else 0 for t in self.text]
        own = list(chars)
        linked, tags, children = [0] * n, [t is None for t in self.text], [0] * n
        for i in range(1, n):
            p = self.parent[i]
            depth[i] = depth[p] + 1
            outer[i] = outer[p] + self.names[i][0]
            inner[i] = inner[p] + self.names[i][1]
            place[i] = children[p]
            children[p] += 1
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            if self.link[i]:
                linked[i] = chars[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            tags[p] += tags[i]
        chars, linked, tags = np.array(chars), np.array(linked), np.array(tags)
        names, siblings = np.array(self.names), np.array(children)[parent]
        return np.column_stack([
            depth, outer, inner, names, np.log1p(chars), linked / np.maximum(chars, 1), tags,
            chars / (tags + 1), children, place, siblings, np.array(own) > 0,
            np.log1p(chars[parent]), chars / np.maximum(chars[parent], 1)]).astype(np.float32)

    def labels(self) -> np.ndarray:
        """Whether each node is in, or holds, what ``data-part="keep"`` marks and "drop" does not."""
        kept = [False] * len(self.parent)
        for i in range(1, len(kept)):
            kept[i] = self.mark[i] == "keep" if self.mark[i] else kept[self.parent[i]]
        for i in range(len(kept) - 1, 0, -1):
            kept[self.parent[i]] |= kept[i]
        return np.array(kept)


def article_place(source: str) -> tuple[int, int, int, int] | None:
    """Where the element around the article starts, its content starts and ends, and it ends."""
    for pattern in ARTICLE_TAGS:
        first = pattern.search(source)
        if not first:
            continue
        depth = 0
        for tag in re.compile(rf"<(/?){first[1]}\b[^>]*>", re.I).finditer(source, first.start()):
            depth += -1 if tag[1] else 1
            if not depth:
                return first.start(), first.end(), tag.start(), tag.end()
    return None


def relaid(source: str, rng: random.Random) -> str:
    """A training page with its article marked, in its own or a random layout."""
    place = article_place(source)
    if not place:
        return ""
    body, before, after = source[place[1]:place[2]], source[:place[0]], source[place[3]:]
    wrapper = rng.choice(WRAPPERS)
    if rng.random() < 0.7:
        words = re.sub(r"<[^>]*>", " ", body).split() or ["text"]

        def extra() -> str:
            first = rng.randrange(len(words))
            text = " ".join(words[first:first + rng.randint(1, 60)])
            name = rng.choice(sorted(OUTER_WORDS - {"head", "title", "button", "form"}))
            return f'<div class="{name}" data-part="drop"><p>{text}</p></div>'
        body = rng.choice(("", extra())) + body + "".join(extra() for _ in range(rng.randint(0, 3)))
        before, after = before + extra(), extra() + after
    return f'{before}<{wrapper} data-part="keep">{body}</{wrapper.split()[0]}>{after}'


def learn_pages(pages: DataFrame, n_pages: int = TRAINING_PAGES, seed: int = 0) -> BoostedTrees:
    """Trees trained on about ``n_pages`` different pages that name the element around their article.

    A page is taken if its hash falls below a threshold, so no more than these
    pages leave the executors, however many there are. Without any such page the
    model keeps all visible text.
    """
    place = F.shiftrightunsigned(F.xxhash64("html"), 11) / float(1 << 53)
    named = reduce(lambda a, b: a | b, [F.col("html").rlike("(?i)" + p.pattern) for p in ARTICLE_TAGS])
    usable = pages.where(named).select("html", place.alias("_place"))
    n_usable = usable.agg(F.approx_count_distinct("_place", 0.02)).first()[0]
    rows = usable.where(F.col("_place") < n_pages / max(n_usable, 1)).dropDuplicates(["_place"]) \
        .orderBy("_place").select("html").collect()
    rng = random.Random(seed)
    built = [Page(relaid(r.html, rng)) for r in rows]
    if not built:
        return BoostedTrees(1.0, *(np.zeros((0, 1)) for _ in range(3)))
    return fit(np.concatenate([p.features() for p in built]),
               np.concatenate([p.labels() for p in built]).astype(float))


def chosen_nodes(parent: np.ndarray, depth: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes that holds the parent of each of its nodes."""
    gain = odds.copy()
    levels = [np.flatnonzero(depth == d) for d in range(int(depth.max()) + 1)]
    for level in levels[:0:-1]:
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    kept = gain > 0
    for level in levels[1:]:
        kept[level] &= kept[parent[level]]
    return kept


def article_text(page: Page, kept: np.ndarray) -> str:
    """The kept text of a page, a line for each block."""
    lines: dict[int, list[str]] = {}
    for text, block, keep in zip(page.text, page.block, kept.tolist()):
        if text and keep:
            lines.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in lines.values())
    return "\n".join(line for line in joined if line)


def extract(sources: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Text of each page's article; empty for null and empty pages."""
    texts = []
    for start in range(0, len(sources), READ_TOGETHER):
        pages = [Page(source) for source in sources[start:start + READ_TOGETHER]]
        features = [page.features() for page in pages]
        odds = np.split(model.log_odds(np.concatenate(features)),
                        np.cumsum([len(f) for f in features])[:-1])
        texts += [article_text(page, chosen_nodes(np.array(page.parent), f[:, 0], o))
                  for page, f, o in zip(pages, features, odds)]
    return texts


def main_text(source: Column, model: BoostedTrees) -> Column:
    """The article of each page; null pages give an empty text."""
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(extract(pages.tolist(), model), dtype=object)
    return F.pandas_udf(read, "string")(source)


def extract_pages(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``."""
    return in_small_batches(pages) \
        .select("page_id", "url", main_text(F.col("html"), model).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_text_table(spark, base_dir, "pages")
    return extract_pages(pages, learn_pages(pages))

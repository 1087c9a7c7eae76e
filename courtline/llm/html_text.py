"""Main text of web pages by composite text density.

The page becomes a tree of block elements. A node's density is its number of
characters outside links per tag; a container's sum adds up the densities of
its children. Elements that say what they are (navigation, footers, forms,
adverts, comments and so on) never count as content, unless a form or an element
known by its name alone turns out to be a wrapper around the article. The densest node's path up
to the body gives the threshold: of all nodes at least as dense as the thinnest
one on that path, the one with the greatest sum holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table

MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*+)|<[!?]")
# All up to a tag's end. A quote opens a value only directly after the equals sign; anywhere else it is a character like any other.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+""")
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# HTML elements that have no content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# HTML elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is no markup.
RAW = set("script style textarea title xmp".split())
# Elements that never hold article text.
ASIDE = set(
    "script style noscript template title head nav footer aside iframe object svg canvas audio video map select"
    " button textarea dialog menu datalist".split()
)
# Words in class, id or role that mark page furniture, adverts and reader comments, or a wrapper that has some inside.
FURNITURE = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " notification popup promo promoted promotion related replies search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# Those of them for reader comments, which can be longer than the article.
COMMENTS = set("comment comments disqus replies".split())
# An element of these kinds ends an open one of the same kind.
SIBLINGS = set("li dt dd tr td th option".split())
MAIN = {"article", "main", "body", "html"}


class Page:
    """The tree of a page's block elements, as parallel lists; a parent comes before its children."""

    def __init__(self) -> None:
        self.parent, self.tag, self.aside = [-1], ["body"], [False]
        self.marked, self.comments, self.article = [False], [False], [False]
        self.chars, self.linked, self.tags = [0], [0], [1]
        self.texts: list[tuple[int, str]] = []

    def add(self, parent: int, tag: str, attributes: str) -> int:
        outside = self.aside[parent] or tag in ASIDE or (tag == "header" and not self.article[parent])
        words = set()
        if not outside and attributes and tag not in MAIN:
            words = set(re.split(r"[^a-z]+", " ".join(NAMED.findall(attributes)).lower()))
        for values, value in (
            (self.parent, parent), (self.tag, tag), (self.aside, outside), (self.chars, 0), (self.linked, 0), (self.tags, 1),
            (self.marked, tag == "form" or bool(words & FURNITURE)), (self.comments, bool(words & COMMENTS)),
            (self.article, self.article[parent] or tag in ("article", "main")),
        ):
            values.append(value)
        return len(self.parent) - 1

    def sums(self, own: list[int]) -> list[int]:
        """Each node's value together with those of everything below it."""
        total = own[:]
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total

    def set_marked_aside(self) -> None:
        """Exclude forms and elements named as furniture, but not those that wrap the article.

        A wrapper holds most of the text outside links of the longest ``article``
        or ``main`` or, on a page without one of some weight, of the page. Reader
        comments don't count in this, however long.
        """
        if not any(self.marked):
            return
        n = len(self.parent)
        plain = [c - a for c, a in zip(self.chars, self.linked, strict=True)]
        total = self.sums(plain)
        headed = self.sums([int(t in ("main", "h1")) for t in self.tag])
        # Comments hold neither the page's headline nor nearly all of its text; a wrapper such as "has-comments" does.
        said = [False] * n
        for i in range(1, n):
            said[i] = said[self.parent[i]] or (self.comments[i] and not headed[i] and total[i] * 10 < total[0] * 9)
        total = self.sums([0 if c else p for p, c in zip(plain, said, strict=True)])
        landmarks = [i for i in range(n) if self.tag[i] in ("article", "main") and not self.aside[i]]
        target = max(landmarks, key=lambda i: (total[i], -i), default=0)
        if total[target] * 4 < total[0]:
            target = 0
        around, node = set(), target
        while node >= 0:
            around.add(node)
            node = self.parent[node]
        within = [i == target for i in range(n)]
        for i in range(1, n):
            parent = self.parent[i]
            within[i] = within[i] or within[parent]
            wraps = i in around or (within[i] and total[i] * 2 > total[target])
            self.aside[i] = self.aside[i] or self.aside[parent] or (self.marked[i] and not wraps)
            if self.aside[i]:
                self.chars[i] = self.linked[i] = 0


def parse(source: str) -> Page:
    """Read a page leniently: elements left open end with their parent, stray ends are ignored.

    The time grows with the length of the page, however broken it is.
    """
    page, stack, links, position = Page(), [(0, "body")], 0, 0
    open_tags, quotes_close = Counter(), True

    def text(raw: str) -> None:
        node = stack[-1][0]
        if raw and not page.aside[node]:
            decoded = html.unescape(raw)
            page.texts.append((node, decoded))
            size = len("".join(decoded.split()))
            page.chars[node] += size
            page.linked[node] += size if links else 0

    while match := MARKUP.search(source, position):
        text(source[position : match.start()])
        if match.group() == "<!--":
            end = source.find("-->", match.end())
            position = end + 3 if end >= 0 else len(source)
            continue
        closing, tag, start = match.group(1), (match.group(2) or "").lower(), match.end()
        end = ATTRIBUTES.match(source, start).end() if tag and quotes_close else source.find(">", start)
        if end == len(source):  # a quote that never closes: from here on, tags end at the next sign for it
            quotes_close, end = False, source.find(">", start)
        if end < 0:  # no tag ends any more
            position = match.start()
            break
        attributes, position = source[start:end], end + 1
        node = stack[-1][0]
        if not tag:
            continue
        if tag == "br":
            page.texts.append((node, "\n"))
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE or tag in VOID:
            page.tags[node] += not closing
            continue
        page.texts.append((node, "\n"))
        if closing:
            if open_tags[tag]:
                while stack[-1][1] != tag:
                    open_tags[stack.pop()[1]] -= 1
                open_tags[stack.pop()[1]] -= 1
                links = 0
            page.texts.append((stack[-1][0], "\n"))
            continue
        if stack[-1][1] == "p" or (tag in SIBLINGS and stack[-1][1] == tag):
            open_tags[stack.pop()[1]] -= 1
        if tag in ("html", "body"):
            continue
        links = 0
        stack.append((page.add(stack[-1][0], tag, attributes), tag))
        open_tags[tag] += 1
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(source, position)
            position = end.start() if end else len(source)
    text(source[position:])
    page.set_marked_aside()
    return page


def main_node(page: Page) -> int:
    """The node with the article."""
    n = len(page.parent)
    chars, linked, tags = page.chars[:], page.linked[:], page.tags[:]
    for i in range(n - 1, 0, -1):
        for values in (chars, linked, tags):
            values[page.parent[i]] += values[i]
    density = [(c - a) / t for c, a, t in zip(chars, linked, tags, strict=True)]
    sums = [float(own) for own in page.chars]  # text directly in a container counts like a child with one tag
    for i in range(1, n):
        if not page.aside[i]:
            sums[page.parent[i]] += density[i]
    content = [i for i in range(n) if not page.aside[i]]
    node = max(content, key=lambda i: (density[i], -i))
    threshold = density[node]
    while node > 0:
        node = page.parent[node]
        threshold = min(threshold, density[node])
    best = max((i for i in content if density[i] >= threshold), key=lambda i: (sums[i], -i))
    # A heading or lead beside the densest part belongs to the article: take the landmark around it, or any
    # container that is denser than the body as a whole.
    node, around = best, best
    while node > 0:
        node = page.parent[node]
        if page.tag[node] in ("article", "main") or (node and density[node] > density[0]):
            around = node
    return around


def extract_text(source: str | None) -> str:
    """Main text of a page: blocks in page order joined by one space, white space within them collapsed."""
    if not source:
        return ""
    page = parse(source)
    chosen = main_node(page)
    inside = [i == chosen for i in range(len(page.parent))]
    for i in range(chosen + 1, len(inside)):
        inside[i] = inside[page.parent[i]] and not page.aside[i]
    return " ".join("".join(t for node, t in page.texts if inside[node]).split())


def with_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Replace the column ``source`` by ``text``, the main text of the page (empty for null or empty pages)."""
    kept = [c for c in pages.columns if c not in (source, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_text(x) for x in batch.column(source).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    return pages.select(*kept, source).mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))

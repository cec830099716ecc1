"""Main text of web pages, found with a style tree of each site.

The pages of a host share menus, notices and adverts, while their articles differ. All pages of a host are
merged into one tree of elements. Each branch gets an importance from two entropies: how varied its layout
is, and how evenly each of its texts is spread over the pages. Branches of low importance are removed from
every page of the host. Elements that say what they are (``nav``, ``class="ad"``, ``article``) decide where
a host has too few pages to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import read_table, settled

TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?)""", re.DOTALL)
LABEL = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is not markup; it ends at their own end tag only.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, and words that mark such elements in a class, id or role.
NOISE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "svg", "template", "object", "head"}
NOISE_WORDS = set(
    "ad ads advert advertisement sponsored promo sidebar nav navbar navigation menu breadcrumb breadcrumbs masthead footer "
    "cookie cookies consent notice banner popup modal newsletter subscribe share social related comment comments disqus "
    "login search complementary contentinfo".split()
)
#: An element of these ends an open one of the same group, since their end tags may be left out.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Weight of a branch's texts against its layout, for one layout; with more layouts the layout counts more.
TEXT_WEIGHT = 0.9


class Element(NamedTuple):
    name: str
    path: int  # hash of the labels from the top of the page down to this element
    noise: bool  # by its own words or those of an element around it
    within: str  # "article", "main" or nothing
    children: list[str]


class Block(NamedTuple):
    text: str
    paths: tuple[int, ...]
    noise: bool
    within: str


def parse(html: str) -> tuple[list[Block], list[Element]]:
    """Text blocks of a page in order, and its elements. White space inside a block is one space.

    Unclosed and wrongly nested elements are closed as browsers do it in the common cases.
    """
    stack = [Element("", 0, False, "", [])]
    elements: list[Element] = []
    blocks: list[Block] = []
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append(Block(text, tuple(e.path for e in stack[1:]), stack[-1].noise, stack[-1].within))
            parts.clear()

    at, hidden, depth = 0, "", 0  # hidden: the inline element of noise that the text is in, if any
    while tag := TAG.search(html, at):
        if not hidden:
            parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            if name == hidden:
                depth += -1 if tag[1] else 1
                hidden = hidden if depth else ""
            elif not hidden and not tag[1] and name not in EMPTY and _marked(name, tag[3]):
                hidden, depth = name, 1
        if not name or name == "br" or name in INLINE:
            continue
        hidden = ""
        end_block()
        if tag[1]:
            for level in range(len(stack) - 1, 0, -1):
                if stack[level].name == name:
                    del stack[level:]
                    break
        elif name in RAW:
            close = re.compile(f"</{name}[^>]*>?", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif name not in EMPTY:
            _close_implied(stack, name)
            stack.append(_element(stack[-1], name, tag[3]))
            elements.append(stack[-1])
    if not hidden:
        parts.append(html[at:])
    end_block()
    return blocks, elements


def _close_implied(stack: list[Element], name: str) -> None:
    """Closes a paragraph, and what may not hold the new element, without their end tags."""
    if stack[-1].name == "p":
        stack.pop()
    while stack[-1].name in SIBLINGS.get(name, ()):
        stack.pop()


def _element(parent: Element, name: str, attributes: str) -> Element:
    label = name
    if attributes:
        label += "".join(sorted(f" {a[0].lower()}={a[1] or a[2] or a[3]}" for a in LABEL.findall(attributes)))
    if parent.children[-1:] != [label]:
        parent.children.append(label)  # a run of equal children counts once, so the number of paragraphs doesn't matter
    within = name if name in ("article", "main") and parent.within != "article" else parent.within
    noise = parent.noise or _marked(name, attributes) or (name == "header" and not within)
    path = xxhash.xxh64_intdigest(label, parent.path & (1 << 64) - 1)
    return Element(name, path - (path >> 63 << 64), noise, within, [])


def _marked(name: str, attributes: str) -> bool:
    if name in NOISE:
        return True
    if not attributes or name in ("html", "body"):
        return False
    words = " ".join(a[1] or a[2] or a[3] for a in LABEL.findall(attributes)).lower().split()
    return any(re.split("[-_]", word)[0] in NOISE_WORDS for word in words)


def site_trees(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """(host, path, importance) of each branch that at least ``least_pages`` pages of a host have.

    ``pages(host, html)``. With m pages, a text on n of them has the entropy log n / log m, and the texts'
    importance is one less the mean entropy of the branch's distinct texts. So a group of copied articles weighs no
    more than a single one. The layout's importance is the entropy of the sequences of child elements.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, bool, int]] = []
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                blocks, elements = parse(html)
                found = {(path, True, xxhash.xxh64_intdigest(b.text) >> 1) for b in blocks for path in b.paths}
                found |= {(e.path, False, xxhash.xxh64_intdigest("\n".join(e.children)) >> 1) for e in elements}
                rows += [(host, *feature) for feature in found]
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "path", "is_text", "feature"), row)) for row in rows], schema)

    schema = pa.schema([("host", pa.string()), ("path", pa.int64()), ("is_text", pa.bool_()), ("feature", pa.int64())])
    found = pages.select("host", "html").mapInArrow(features, "host string, path long, is_text boolean, feature long")
    spread = found.groupBy("host", "path", "is_text", "feature").agg(F.count("*").alias("n"))
    layout = ~F.col("is_text")
    # Every page has one layout or more of each branch it holds, as equal elements can differ inside.
    sums = spread.groupBy("host", "path").agg(
        F.sum(F.when(layout, F.col("n"))).alias("m"), F.count(F.when(layout, 1)).alias("layouts"),
        F.sum(F.when(layout, F.col("n") * F.log("n"))).alias("n_log_n"), F.coalesce(F.avg(F.when(F.col("is_text"), F.log("n"))), F.lit(0.0)).alias("log_n"),
    ).where(F.col("m") >= max(least_pages, 2))
    layout_importance = 1 - F.col("n_log_n") / F.col("m") / F.log("m")
    text_importance = 1 - F.least(F.col("log_n") / F.log("m"), F.lit(1.0))
    weight = F.pow(F.lit(TEXT_WEIGHT), F.col("layouts"))
    return sums.select("host", "path", ((1 - weight) * layout_importance + weight * text_importance).alias("importance"))


def main_text(blocks: list[Block], unimportant: set[int]) -> str:
    """The text of a page without its unimportant branches.

    If a page has articles, or else a main element, only these count, and the site's tree doesn't judge
    inside them: a passage that many articles quote is still part of each.
    """
    inside = {b.within for b in blocks if not b.noise}
    part = next((name for name in ("article", "main") if name in inside), "")
    kept = [b for b in blocks if not b.noise and b.within == part and (part or unimportant.isdisjoint(b.paths))]
    return "\n".join(b.text for b in kept)


def extract(pages: DataFrame, least_importance: float = 0.5, most_broadcast: int = 100_000) -> DataFrame:
    """(page_id, url, text) per row of ``pages(page_id, url, html)``; other columns are not read.

    A page without text, or with null html, gives an empty text. Pages without a url are not compared with
    others. Repeated rows each give a row. The unimportant branches of up to ``most_broadcast`` hosts are sent to
    every task; those of more hosts are joined by a shuffle of the pages.
    """
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.when(host != "", host).alias("host"))
    low = site_trees(pages.where("host is not null")).where(F.col("importance") < least_importance)
    low = settled(low.groupBy("host").agg(F.collect_list("path").alias("unimportant")))
    if low.count() <= most_broadcast:
        low = F.broadcast(low)

    @F.arrow_udf("string")
    def text(html: pa.Array, unimportant: pa.Array) -> pa.Array:
        return pa.array([main_text(parse(page)[0], set(low or ())) for page, low in zip(html.to_pylist(), unimportant.to_pylist())], pa.string())

    return pages.join(low, "host", "left").select("page_id", "url", text("html", "unimportant").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract(read_table(spark, tables, "pages")).select("*", F.length("text").cast("long").alias("n_chars"))

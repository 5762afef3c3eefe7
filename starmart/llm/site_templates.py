"""Main text of web pages, without what the pages of a site have in common.

A page is parsed once into blocks of text and the elements around them. Elements that HTML or
their own names mark as furniture (menus, headers, footers, sidebars, notices, adverts, forms,
comments) go at once. What sites build from unmarked elements is found by counting: each element
subtree has a hash, and a subtree that recurs on many pages of its host belongs to the template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.storage import stored

#: Elements without text of the page.
SILENT = set("head title script style noscript template svg canvas iframe object audio video select textarea button datalist".split())
FURNITURE = set("nav aside footer menu form search dialog".split())
#: Elements that stand apart from the text around them.
BLOCKS = FURNITURE | set("""html body main article section header div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead
    tbody tfoot tr td th blockquote pre figure figcaption address details summary fieldset center""".split())
#: Open elements that end where another of the same list begins, as their end tags may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = set("ul ol dl table".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in class names and ids that mark furniture.
MARKS = set("""nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar footer masthead toolbar ad ads advert adverts
    advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent notice popup modal newsletter subscribe
    subscription signup login share sharing social related recommended comment comments disqus widget skip""".split())
#: Beside these, a mark says what else is on the page, not what the element is.
LAYOUT = {"with", "has", "no", "without"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}

ELEMENTS = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("beside", pa.int64())]))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _marked(attributes: dict[str, str | None]) -> bool:
    """Whether an element's own attributes say that it is furniture or hidden."""
    if "hidden" in attributes or attributes.get("role") in ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & MARKS and not words & LAYOUT:
            return True
    return False


class _Element:
    """An element and the blocks inside it, ``first`` to before ``last``."""

    def __init__(self, tag: str, first: int, furniture: bool = False, silent: bool = False) -> None:
        self.tag, self.first, self.last, self.furniture, self.silent = tag, first, first, furniture, silent
        self.content = blake2b(tag.encode(), digest_size=8)

    def holds(self, other: _Element) -> bool:
        return self.first <= other.first and other.last <= self.last


class _Page(HTMLParser):
    """Collects the blocks of a page and its elements. Plain inline elements leave no trace."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks, self.elements, self.text = [], [], []
        self.open, self.tags, self.silent = [], Counter(), 0
        self.feed(html)
        if re.match("<[a-zA-Z/!?]", self.rawdata):  # a tag or comment without an end is no text
            self.rawdata = ""
        self.close()
        self._end(len(self.open))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.text.append(" ")
            return
        block = tag in BLOCKS
        if block:
            self._end_nearest({"head"})
            if tag not in ("caption", "thead", "tbody", "tfoot", "tr", "td", "th"):
                self._end_nearest({"p"}, LISTS)
            self._end_nearest(ENDED_BY.get(tag, set()), LISTS)
            self._end_block()
        marked = tag not in ("html", "body") and _marked(dict(attrs))
        silent = tag in SILENT or marked and not block
        # An inline element is noted if it is left out, or if its end could be taken for that of one.
        if block or silent or self.tags[tag]:
            self.open.append(_Element(tag, len(self.blocks), block and (marked or tag in FURNITURE), silent))
            self.tags[tag] += 1
            self.silent += silent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in BLOCKS:  # on these the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._end_nearest({tag})

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append(text)
            if self.open:
                self.open[-1].content.update(text.encode())

    def _end_nearest(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the nearest open element of ``tags``, and those inside it, unless one of ``within`` is nearer."""
        if any(self.tags[t] for t in tags):
            for depth, element in enumerate(reversed(self.open), 1):
                if element.tag in tags:
                    self._end(depth)
                    return
                if element.tag in within:
                    return

    def _end(self, count: int) -> None:
        if any(e.tag in BLOCKS for e in self.open[len(self.open) - count:]) or count == len(self.open):
            self._end_block()
        for _ in range(count):
            element = self.open.pop()
            self.tags[element.tag] -= 1
            self.silent -= element.silent
            element.last = len(self.blocks)
            if element.last > element.first:
                self.elements.append(element)
                if self.open:
                    self.open[-1].content.update(element.content.digest())


def _main_blocks(page: _Page) -> list[bool]:
    """Which blocks belong to the page's article, as far as its own markup tells."""
    titles = [e for e in page.elements if e.tag == "h1"]
    articles = [e for e in page.elements if e.tag == "article" and not e.furniture]
    titled = [a for a in articles if any(a.holds(t) for t in titles)]
    mains = [e for e in page.elements if e.tag == "main"]
    kept = [False] * len(page.blocks)
    for region in titled or mains or articles or [None]:
        first, last = (region.first, region.last) if region else (0, len(kept))
        kept[first:last] = [True] * (last - first)
    for e in page.elements:
        # Whole pages stand in forms or in elements with misleading names; a header may hold the article's title.
        around = e.tag not in ("nav", "aside", "footer") and any(e.holds(core) for core in titled + mains)
        inside = any(core.holds(e) for core in articles + mains)
        if e.furniture and not around or e.tag == "header" and not inside:
            kept[e.first:e.last] = [False] * (e.last - e.first)
    return kept


def parse_page(html: str | None) -> tuple[list[str], list[dict]]:
    """The blocks of a page's article, and the elements among them with their hashes.

    ``beside`` is the hash of the longest block outside the element; an element that holds all
    blocks has none and is left out.
    """
    page = _Page(html or "")
    kept = _main_blocks(page)
    place, blocks = [0], []
    for text, keep in zip(page.blocks, kept):
        blocks += [text] * keep
        place.append(len(blocks))
    # The longest block before each place and from it on.
    before, after = [""], [""]
    for text in blocks:
        before.append(max(before[-1], text, key=len))
    for text in reversed(blocks):
        after.append(max(text, after[-1], key=len))
    after.reverse()
    elements = []
    for e in page.elements:
        first, last = place[e.first], place[e.last]
        beside = max(before[first], after[last], key=len)
        if last > first and beside:
            elements.append({"hash": int.from_bytes(e.content.digest(), "big", signed=True), "first": first, "last": last, "beside": _hash(beside)})
    return blocks, elements


def _parsed(pages: DataFrame) -> DataFrame:
    """Write pages as (row, host, blocks, elements); ``row`` has all columns but the html."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few pages at a time, as the elements of large pages take more room than their text.
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                blocks, elements = zip(*(parse_page(html.as_py()) for html in part.column(2)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(blocks, pa.list_(pa.string())), pa.array(elements, ELEMENTS)],
                                                 names=["row", "host", "blocks", "elements"])

    others = F.struct(*(c for c in pages.columns if c != "html"))
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(others.alias("row"), F.nullif(host, F.lit("")).alias("host"), "html")
    found = T.StructType.fromDDL("blocks array<string>, elements array<struct<hash: bigint, first: int, last: int, beside: bigint>>")
    schema = T.StructType(rows.drop("html").schema.fields + found.fields)
    return stored(rows.mapInArrow(parse, schema), "pages")


def template_parts(parsed: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """For each host the hashes of its template's subtrees, as one list.

    A subtree counts once for each text that it stands beside. So the paragraphs of an article that
    a site holds in many copies are no template, as they always stand beside the same ones. The
    list can't outgrow its host's pages: each subtree in it takes ``min_share`` of them.
    """
    found = parsed.where("host is not null").select("host", F.explode("elements").alias("e"))
    sizes = found.select("host", "e.beside").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = found.select("host", "e.hash", "e.beside").distinct().groupBy("host", "hash").agg(F.count("*").alias("seen")).where(F.col("seen") >= min_pages)
    return counts.join(sizes, "host").where(F.col("seen") >= min_share * F.col("pages")).groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract_articles(pages: DataFrame, min_pages: int = 10, min_share: float = 0.2) -> DataFrame:
    """Replace ``html`` by the ``text`` of the page's article: its blocks in page order, one a line.

    A subtree is part of a host's template from ``min_pages`` pages and ``min_share`` of its pages
    on. Pages without html or article have an empty text; without a host in ``url``, only the
    page's own markup decides. Repeated rows stay as they are, and so do all other columns, but
    for one named ``text``.
    """
    parsed = _parsed(pages)
    # Written first, so that Spark knows its size when it chooses how to join.
    templates = stored(template_parts(parsed, min_pages, min_share), "site-templates")
    cut = F.filter("elements", lambda e: F.array_contains("template", e["hash"]))
    left = F.filter("blocks", lambda _, i: ~F.exists("cut", lambda e: (e["first"] <= i) & (i < e["last"])))
    text = F.when(F.size("cut") > 0, F.array_join(left, "\n")).otherwise(F.array_join("blocks", "\n"))
    return parsed.join(templates, "host", "left").withColumn("cut", cut).select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c not in ("html", "text")), text.alias("text"))

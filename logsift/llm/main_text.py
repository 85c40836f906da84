"""Main text of web pages, with each site's own template removed.

Pages are parsed into elements. An element's subtree is hashed from its tags and text, and
Spark counts on how many different pages of a host each subtree occurs; copies of a page count
once. Subtrees on a large share of the pages of a host, or of one of its sections (the first
folder of the path), are its template (menus, notices, link lists) and are deleted; so are
elements whose tag or class says that they are not the article. Where a page marks its article
or main part, only that part is read, and nothing in it is taken for a template, since sites
repeat articles too.

Defined results: a null or empty page has an empty text; pages without a host (null or
malformed address) have no template; broken markup is read as far as it goes; repeated rows
each keep their row; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.work import settle

# A subtree is a template from this share of the pages of a host or section on, and this many pages
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 5
# Stands for all sections of a host; no folder has this name
WHOLE = "/"

# Elements that never hold article text
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav header footer aside form "
    "button select textarea dialog menu".split()
)
# Words that name what is not the article, as a class, id or role
NOISE = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar widget "
    "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription "
    "comment comments disqus respond reply replies share sharing social related recommended "
    "pagination pager toolbar complementary contentinfo".split()
)
MAIN = frozenset(["main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# A new element of these kinds ends an open paragraph
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
# Elements whose content is text without markup, up to their end tag
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript template".split())
# Words that may stand beside these in a name (`site-footer`, `comments-area`). Others change what it
# says: `no-sidebar`, `has-banner` and `category-social` describe the article
PLAIN = frozenset("area bar block box container inner item items link links list main outer page section site wrap wrapper".split())
# These name adverts and reader comments whatever stands beside them (`user-comments`, `ad-slot-1`),
# unless a word says that the name is about something else
ALWAYS_NOISE = frozenset("ad ads advert adverts advertisement advertising sponsored comment comments disqus".split())
ABOUT = frozenset("no not without has with category tag topic".split())
# Parts of a page whose articles are not the page's own
FOREIGN = frozenset("comment comments disqus reply replies sidebar widget related recommended".split())

_WORDS = re.compile(r"[a-z]+")
# A comment, a declaration, or a tag (1: slash, 2: name, 3: attributes, where quotes may hold `>`)
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

Subtree = tuple[int, int, int]  # hash, first character, end


def _named(names: list[set[str]], words: frozenset[str], beside: frozenset[str] = PLAIN) -> bool:
    """Whether one of the `names` consists of some of the `words` and words that may stand beside them."""
    return any(not words.isdisjoint(name) and name <= words | beside for name in names)


def _mentions(names: list[set[str]], words: frozenset[str]) -> bool:
    """Whether one of the `names` holds one of the `words` and is not about something else."""
    return any(not words.isdisjoint(name) and ABOUT.isdisjoint(name) for name in names)


class _Element:
    __slots__ = ("tag", "start", "noise", "is_main", "holds_main", "foreign", "in_main", "digest", "first_subtree")


class PageReader:
    """Reads a page into text, dropping noise elements as they end."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.subtrees: list[Subtree] = []  # positions are indexes into `parts`
        self.mains: list[tuple[int, int]] = []
        self._stack: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._in_main = self._foreign = 0

    def read(self, page: str) -> PageReader:
        at, size = 0, len(page)
        while at < size:
            found = _MARKUP.search(page, at)
            self._text(page[at : found.start()] if found else page[at:])
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag not in INLINE:
                self.parts.append(" ")
            if closing:
                self._close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
                at = end.start() if end else size
                if tag == "textarea":
                    continue
            elif tag not in VOID:
                self._start(tag, attributes)
        while self._stack:
            self._end(self._stack.pop())
        return self

    def _text(self, text: str) -> None:
        if text:
            if "&" in text:
                text = unescape(text)
            self.parts.append(text)
            if self._stack and not text.isspace():
                self._stack[-1].digest.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ENDS_PARAGRAPH and self._stack and self._stack[-1].tag == "p":
            self._end(self._stack.pop())
        names = []
        if attributes and "=" in attributes:
            whole = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes)).lower().split()
            names = [set(_WORDS.findall(name)) for name in whole]
        element = _Element()
        element.tag, element.start, element.digest = tag, len(self.parts), [tag]
        element.first_subtree = len(self.subtrees)
        if tag in ("html", "body"):
            names = []  # their classes describe the layout
        marked = tag in ("article", "main")
        # the class of an article may name its topic, so it is dropped only as part of something foreign
        noise = _named(names, NOISE) or _mentions(names, ALWAYS_NOISE)
        # an article's own header holds its title
        dropped = tag in DROPPED and not (tag == "header" and self._in_main and not self._foreign)
        element.noise = dropped or (noise and not (marked and not self._foreign))
        # an article called a comment is read where the page marks no other
        element.foreign = tag != "main" and (_named(names, FOREIGN) or (not marked and _mentions(names, FOREIGN & ALWAYS_NOISE)))
        element.in_main = self._in_main > 0
        own = not element.noise and not element.foreign and not self._foreign
        element.is_main = own and (marked or _named(names, MAIN, PLAIN | {"content"}))
        element.holds_main = element.is_main
        self._in_main += element.is_main
        self._foreign += element.foreign
        self._stack.append(element)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while True:
                element = self._stack.pop()
                self._end(element)
                if element.tag == tag:
                    break

    def _end(self, element: _Element) -> None:
        self._open[element.tag] -= 1
        self._in_main -= element.is_main
        self._foreign -= element.foreign
        # a wrapper around the article is never noise, whatever it is called
        if element.noise and not element.holds_main:
            del self.parts[element.start :]
            del self.subtrees[element.first_subtree :]
            return
        parent = self._stack[-1] if self._stack else None
        if element.tag in INLINE:
            if parent:
                parent.digest += element.digest
        elif len(element.digest) > 1:
            hashed = xxhash.xxh3_64_intdigest("\0".join(element.digest).encode("utf-8", "surrogatepass")) - (1 << 63)
            if parent:
                parent.digest.append(str(hashed))
            if not element.holds_main and not element.in_main and element.tag not in ("html", "body"):
                self.subtrees.append((hashed, element.start, len(self.parts)))
        if element.is_main and not element.in_main:
            self.mains.append((element.start, len(self.parts)))
        if parent:
            parent.holds_main |= element.holds_main

    def result(self) -> tuple[str, list[Subtree]]:
        """The text of the article, or of the page where none is marked, and the places of its
        subtrees in it. White space is as in the page."""
        ranges = [r for r in self.mains if not "".join(self.parts[slice(*r)]).isspace()] or [(0, len(self.parts))]
        text, places, length = [], [], 0
        for first, end in ranges:
            offsets = [length, *accumulate(map(len, self.parts[first:end]), initial=length)][1:]
            places += [(h, offsets[a - first], offsets[b - first]) for h, a, b in self.subtrees if a >= first and b <= end]
            text += [*self.parts[first:end], " "]
            length = offsets[-1] + 1
        return "".join(text), places


PARSED = "page_id bigint, url string, host string, text string, subtrees array<struct<hash:bigint,start:int,end:int>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as text with the places of their subtrees."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [PageReader().read(html or "").result() for html in batch["html"]]
            batch["text"] = [text for text, _ in read]
            batch["subtrees"] = [[{"hash": h, "start": a, "end": b} for h, a, b in places] for _, places in read]
            yield batch[["page_id", "url", "host", "text", "subtrees"]]

    return pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(parse, PARSED)


def _section() -> Column:
    """The first folder in a page's path; empty for pages outside of folders."""
    return F.regexp_extract("url", r"^[^:/?#]+://[^/?#]+/([^/?#]+)/", 1).alias("section")


def site_templates(parsed: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """(host, section, template): hashes of the subtrees that make up the template of each section,
    with those of the whole host.

    A list is short: pages hold few subtrees each, and one in the list takes a `share` of them.
    """
    content = F.xxhash64("text").alias("content")
    hashes = F.array_distinct("subtrees.hash").alias("hashes")
    sections = F.explode(F.array(F.lit(WHOLE), _section())).alias("section")
    known = parsed.where("host <> ''").select("host", sections, content, hashes).dropDuplicates(["host", "section", "content"])
    totals = settle(known.groupBy("host", "section").agg(F.count("*").alias("all_pages")), "page-counts")
    found = (
        known.select("host", "section", F.explode("hashes").alias("subtree"))
        .groupBy("host", "section", "subtree")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= least)
        .join(totals, ["host", "section"])
        .where(F.col("pages") >= share * F.col("all_pages"))
        .select("host", "section", "subtree")
    )
    found = settle(found, "recurring-parts")
    shared = found.where(F.col("section") == WHOLE).select("host", "subtree")
    return (
        totals.where(F.col("section") != WHOLE)
        .join(shared, "host")
        .select("host", "section", "subtree")
        .union(found.where(F.col("section") != WHOLE))
        .groupBy("host", "section")
        .agg(F.collect_set("subtree").alias("template"))
    )


def _without(text: Column, cuts: Column) -> Column:
    """`text` without the stretches `cuts`, sorted by start, of which inner ones may be nested."""

    def cut(done: Column, part: Column) -> Column:
        kept = F.concat(done["kept"], F.substring(text, done["at"] + 1, part["start"] - done["at"]), F.lit(" "))
        outer = F.struct(part["end"].alias("at"), kept.alias("kept"))
        return F.when(part["start"] >= done["at"], outer).otherwise(done)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    return F.aggregate(cuts, begin, cut, lambda d: F.concat(d["kept"], F.substring(text, d["at"] + 1, F.length(text))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text` for each row of `pages` (page_id, url, html)."""
    parsed = settle(parse_pages(pages), "parsed-pages")
    # written, so that Spark knows its size when it plans the join
    templates = settle(site_templates(parsed), "templates")
    found = F.filter("subtrees", lambda s: F.array_contains("template", s["hash"]))
    # an outer subtree comes before the inner ones that start with it
    cuts = F.array_sort(
        F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end")))
    )
    text = F.when(F.size(found) > 0, _without(F.col("text"), cuts)).otherwise(F.col("text"))
    return parsed.withColumn("section", _section()).join(templates, ["host", "section"], "left").select(
        "page_id", "url", F.trim(F.regexp_replace(text, r"(?U)[\s\x1C-\x1F]+", " ")).alias("text")
    )

"""Main text of web pages, with each site's own template taken out.

Every container element (menus, boxes, lists, tables ...) is hashed with all it
holds. Containers that recur on many pages of a host are that site's template
and are deleted wherever they stand; paragraphs and headings never are, since
authors repeat sentences. What a page marks as its article is the main text;
elements marked as menus, adverts, forms, comments and the like are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|\Z)|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
CONTAINERS = frozenset("div section aside nav header footer ul ol dl table form fieldset figure details menu center".split())
LEFT_OUT = frozenset("head nav aside footer form button dialog menu".split())
MARKED = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor
    sponsored subscribe toolbar widget complementary contentinfo search""".split())
# Words that may stand beside a marked one in a name: site-footer is a footer, but has-sidebar and comments-open are not.
PARTS = frozenset("""site page main top bottom primary secondary global post entry article list item items box bar area section
    wrap wrapper container inner block unit slot link links button buttons title header""".split())
CLOSED_BY = {"p": frozenset(["p"]), "li": frozenset(["li"]), "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]),
             "th": frozenset(["td", "th"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"])}
LEAST_PAGES = 10
BLOCKS = "array<struct<text:string,within:array<long>>>"


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


class _Element:
    __slots__ = ("tag", "left_out", "main", "parts", "digest", "above")

    def __init__(self, tag: str, above: _Element | None, left_out: bool, main: int):
        self.tag, self.above, self.left_out, self.main = tag, above, left_out, main
        self.parts: list[bytes] = []
        self.digest = 0


@lru_cache(1 << 16)
def _is_marked(name: str) -> bool:
    """Whether a class, id or role as a whole names something that is left out."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    return bool(words & MARKED) and words <= MARKED | PARTS


def _opened(tag: str, attributes: str, above: _Element) -> _Element:
    main = above.main
    if tag == "article":
        main = 2
    elif tag == "main":
        main = max(main, 1)
    left_out = above.left_out or tag in LEFT_OUT or tag == "header" and not main
    if attributes and not left_out:
        marked = any(_is_marked(name) for found in NAMES.findall(attributes) for name in "".join(found).split())
        left_out = tag not in ("html", "body") and marked or bool(HIDDEN.search(attributes))
    return _Element(tag, above, left_out, main)


def page_blocks(html: str) -> tuple[list[tuple[str, list[int]]], list[int]]:
    """Blocks of main text, each with the hashes of the containers around it, and the hashes of all containers."""
    top = node = _Element("", None, False, 0)
    blocks: list[tuple[str, _Element]] = []
    containers: list[_Element] = []
    line: list[str] = []
    depth: dict[str, int] = {}

    def end_block() -> None:
        if line:
            text = " ".join("".join(line).split())
            line.clear()
            if text:
                blocks.append((text, node))

    def close() -> None:
        nonlocal node
        digest = xxhash.xxh64_intdigest(node.tag.encode() + b"\0".join(node.parts))
        node.digest, node.parts = _signed(digest), []
        depth[node.tag] -= 1
        node = node.above
        node.parts.append(digest.to_bytes(8, "little"))

    def text(raw: str) -> None:
        if raw:
            plain = unescape(raw) if "&" in raw else raw
            node.parts.append(plain.encode("utf-8", "replace"))
            if not node.left_out:
                line.append(plain)

    at = 0
    for token in TOKEN.finditer(html):
        text(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if token[2]:
            if depth.get(tag):
                while node.tag != tag:
                    close()
                close()
        elif tag not in VOID:
            while node.tag in CLOSED_BY.get(tag, ()) or tag not in INLINE and node.tag in INLINE and node.above.tag in CLOSED_BY.get(tag, ()):
                close()
            node = _opened(tag, token[4], node)
            depth[tag] = depth.get(tag, 0) + 1
            if tag in CONTAINERS:
                containers.append(node)
    text(html[at:])
    end_block()
    while node is not top:
        close()
    most = max((element.main for _, element in blocks), default=0)
    kept = []
    for block, element in blocks:
        if element.main == most:
            within = []
            while element.above is not None:
                if element.tag in CONTAINERS:
                    within.append(element.digest)
                element = element.above
            kept.append((block, within))
    return kept, sorted({c.digest for c in containers})


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = batch.iloc[at:at + 200]
            pages = [page_blocks(h or "") for h in rows["html"]]
            yield rows[["page_id", "url", "host", "page_hash"]].assign(
                blocks=[[{"text": t, "within": w} for t, w in blocks] for blocks, _ in pages], containers=[c for _, c in pages])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def main_texts(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A container counts as template if it stands on at least ``least_pages``
    different pages of its host, however many the host has; copies of a page
    count once. Pages without a url, or with one that names no host, make up
    one host. Null and empty pages have an empty text. Rows may repeat.
    """
    ids = pages.schema["page_id"].dataType.simpleString()
    parsed = written(
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page_hash"), "html")
        .mapInPandas(_parsed, f"page_id {ids}, url string, host string, page_hash long, blocks {BLOCKS}, containers array<long>"), "pages")
    distinct = parsed.groupBy("host", "page_hash").agg(F.first("containers").alias("containers"))
    counts = distinct.select("host", F.explode("containers").alias("container")).groupBy("host", "container").agg(F.count("*").alias("seen"))
    template = counts.where(F.col("seen") >= least_pages).select("host", "container")
    # only containers with main text in them matter from here on
    around = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b["within"])))
    found = (parsed.select("host", "page_hash", F.explode(around).alias("container")).distinct().join(template, ["host", "container"])
             .groupBy("host", "page_hash").agg(F.collect_set("container").alias("template")))
    # written, so that Spark knows its size: while it is small, it is sent to the texts instead of moving them
    found = written(found, "templates")
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["within"], F.col("template")))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return (parsed.join(found, ["host", "page_hash"], "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

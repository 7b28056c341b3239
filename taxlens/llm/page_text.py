"""The main text of web pages, with help from the other pages of the same site.

The documents of a host are merged into a site style tree: elements with the
same path of tags and classes are one node. A node whose content is the same
on most pages has low entropy and belongs to the site, not to the page. Such
branches are removed; pages that are equal count once, so copies of a page keep
their text. Elements that declare themselves to be menus, adverts, forms,
comments and the like are removed whatever their entropy, since their content
may differ from page to page. Text inside an ``article`` or ``main`` element is
kept even if other pages copy it, unless its element's names are in doubt
(``ad-slot``, but also ``share-price``): these are for the site's tree to judge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.texts import broadcast_if_small, read_table
from taxlens.llm.url_filter import host_of

# Nodes on at least so many pages of a host are judged; below this normalised entropy they are the site's.
MIN_PAGES = 3
MIN_IMPORTANCE = 0.4

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
NEVER = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu".split())
# A class, id or role that consists of these words marks what is not the article; one that only holds some leaves it in doubt.
ASIDE = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices popup modal overlay
    newsletter subscribe comment comments disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share social related
    widget banner complementary contentinfo search login""".split())
MAIN = frozenset(("article", "main"))


class _Blocks(HTMLParser):
    """Collects (in an article, in doubt, node path, text) for each block of text outside of removed elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
        self.words: list[str] = []
        self.blocks: list[tuple[bool, bool, str, str]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            block = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((block[3], block[4], block[1], text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            # A new block closes an open paragraph, whatever is left open in it.
            names = [x[0] for x in self.open]
            if "p" in names and not any(x in ("table", "object") for x in names[names.index("p"):]):
                del self.open[names.index("p"):]
            if tag in ("li", "td", "th", "tr", "dt", "dd") and self.open[-1][0] == tag:
                self.open.pop()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        _, path, dropped, main, doubtful = self.open[-1]
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if tag in MAIN and dropped and all(x[0] in ("nav", "header", "ul", "li", "a", "") or not x[2] for x in self.open):
            dropped = False
        names = [set(re.findall(r"[a-z]+", name)) for name in marks.split()] if tag not in ("body", "html") else []
        dropped = dropped or tag in NEVER or (tag == "header" and not main) or any(name and name <= ASIDE for name in names)
        doubtful = doubtful or any(name & ASIDE for name in names)
        self.open.append((tag, f"{path}/{tag}.{marks}" if tag not in INLINE else path, dropped, main or tag in MAIN, doubtful))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] not in INLINE and tag in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.words.append(data)


def text_blocks(html: str) -> list[tuple[bool, str, str]]:
    """Blocks (sure, path, text) of a page: those in an article if it has one, else all that may be one."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = [b for b in parser.blocks if b[0]] or parser.blocks
    return [(main and not doubtful, path, text) for main, doubtful, path, text in blocks]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = int.from_bytes(blake2b((html or "").encode(), digest_size=8).digest(), signed=True)
            found |= {(host, path, crc32(text.encode()), page) for sure, path, text in text_blocks(html or "") if not sure}
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], names=["host", "path", "content", "page"])


def site_branches(pages: DataFrame) -> DataFrame:
    """(host, paths): the nodes of each host's style tree whose content hardly differs between pages."""
    content = (pages.select("host", "html").mapInArrow(_nodes, "host string, path string, content long, page long").distinct()
               .groupBy("host", "path", "content").agg(F.count("*").alias("n")))
    node = content.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    # Entropy over the contents, divided by that of contents which all differ.
    importance = 1 - F.col("repeats") / F.col("pages") / F.log("pages")
    return (node.where((F.col("pages") >= MIN_PAGES) & (importance < MIN_IMPORTANCE))
            .groupBy("host").agg(F.collect_set("path").alias("paths")))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist()):
            site = set(paths or ())
            out.append("\n\n".join(text for sure, path, text in text_blocks(html or "") if sure or path not in site))
        keep = [i for i, name in enumerate(batch.schema.names) if name not in ("html", "paths", "host")]
        yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in keep], pa.array(out, pa.string())], names=[*[batch.schema.names[i] for i in keep], "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text: the blocks of the main text, joined by an empty line.

    NULL and empty pages have an empty text. Pages without a host are a site
    of their own.
    """
    pages = pages.select("page_id", "url", "html", host_of().alias("host"))
    site = site_branches(pages).checkpoint()
    joined = pages.join(broadcast_if_small(site, 100_000), "host", "left").select("page_id", "url", "html", "paths")
    return joined.mapInArrow(_main_text, pages.select("page_id", "url", F.col("html").alias("text")).schema)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

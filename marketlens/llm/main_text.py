"""Main text of web pages by a site style tree.

All pages of a host are merged into one tree of elements, where elements of the same kind in the same place are one
node. A node's importance is the entropy of its contents over the pages: a menu or a notice says much the same
everywhere, an article never does. Copies of a page count once, or a page crawled again and again would look like a
notice. What the page's markup says about an element (a footer, an advert, the article itself) weighs on it. Branches
of low importance are then left out of every page.

The tree of a host exists only as counts per node and content, merged by aggregation, so a host with a third of all
pages is no different from others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from marketlens.llm.textscan import plain_names
from marketlens.session import new_run_folder

#: Branches below this importance go. A node is judged by its contents once so many distinct pages of a host have it.
MIN_IMPORTANCE = 0.4
MIN_PAGES = 10
#: Importance is (floor + (1 - floor) * entropy) * weight. Floor and weight by what the markup says.
ARTICLE_FLOOR, NOISE_WEIGHT = 0.5, 0.3

NO_TEXT = set("head script style noscript template iframe svg math object canvas audio video".split())
CONTROLS = {"form", "button", "select", "textarea", "option", "datalist", "dialog", "menu"}
NOISE_TAGS = {"nav", "footer", "aside", "header"} | CONTROLS
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
NOISE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice notices popup modal "
    "newsletter subscribe signup login search share sharing social related recommended comment comments disqus "
    "respond replies pagination pager toolbar".split()
)
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "td"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
CLOSES["th"] = CLOSES["td"]
NODES = "array<struct<path long, floor double, weight double, content long>>"
_SPACE = re.compile(r"\s+")
_HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The host name in lower case; empty for a null url or one without a host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1))


class PageReader(HTMLParser):
    """Walks a page once: the nodes of its tree with their contents, and its text outside the branches to drop."""

    def __init__(self, drop: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.drop = drop
        self.nodes: list[tuple[int, float, float, int]] = []
        self.blocks: list[str] = []
        self.parts: list[str] = []
        #: Open elements: tag, path, floor, weight, whether text in them is left out, hash of the contents,
        #: whether they are html or body or hold an article, which what they repeat doesn't speak against, and
        #: whether a class or id speaks against them, which an article inside outweighs.
        self.open: list[list] = [["", 0, 0.0, 1.0, False, 0, True, False]]

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        return self

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.blocks.append(text)

    def _pop(self) -> None:
        tag, path, floor, weight, _, content, holds, named = self.open.pop()
        weight = NOISE_WEIGHT if named else weight
        if content:
            self.open[-1][5] = (self.open[-1][5] * 31 + content) & 0x7FFFFFFFFFFFFFFF
            if tag not in INLINE or weight < 1:
                self.nodes.append((path, 1.0 if holds else floor, weight, content))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag == "br":
                self.parts.append(" ")
                return
            self._end_block()
            self._close_before(tag)
        if tag in VOID:
            return
        _, path, floor, weight, out, _, _, named = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        names = re.findall(r"[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower())
        inside = floor > 0
        if tag in ("article", "main"):
            floor, named = ARTICLE_FLOOR, False
            for outer in self.open:
                outer[6:] = True, False
        elif tag not in ("html", "body"):
            if inside and tag in TEXT_TAGS:
                names = []  # a paragraph of the article, such as one of class share-price
            # The article's own header holds its title.
            own = {"header"} if inside else set()
            if tag in NOISE_TAGS - own or given.get("role", "").lower() in NOISE_ROLES:
                weight = NOISE_WEIGHT
            named = named or bool(NOISE_NAMES & set(names) - own)
        path = xxh3_64_intdigest(f"{path} {tag} {' '.join(names)}") >> 1
        out = out or tag in NO_TEXT or "hidden" in given or path in self.drop
        self.open.append([tag, path, floor, weight, out, 0, tag in ("html", "body"), named])

    def _close_before(self, tag: str) -> None:
        """A new block ends an open paragraph, a new item the one before it."""
        ends = CLOSES.get(tag, set()) | {"p"}
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ends:
                while len(self.open) > at:
                    self._pop()
            elif self.open[at][0] not in INLINE and self.open[at][0] != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._pop()
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top[0] in NO_TEXT or data.isspace():
            if not top[4]:
                self.parts.append(" ")
            return
        top[5] = (top[5] * 31 + xxh3_64_intdigest(data.strip())) & 0x7FFFFFFFFFFFFFFF
        if not top[4]:
            self.parts.append(data)


def _page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each distinct page of a batch, and a hash of them all."""
    for batch in batches:
        seen = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            nodes = PageReader().read(html.as_py() or "").nodes
            if nodes:
                seen[host, xxh3_64_intdigest(str(nodes)) >> 1] = set(nodes)
        if seen:
            hosts, pages = zip(*seen, strict=True)
            columns = zip(*(node for nodes in seen.values() for node in nodes), strict=True)
            flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["path", "floor", "weight", "content"])
            bounds = np.cumsum([0, *map(len, seen.values())])
            nodes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([pa.array(hosts), pa.array(pages), nodes], ["host", "page", "nodes"])


def noisy_branches(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns host and paths: the nodes of each host's merged tree that have low importance."""
    read = pages.select(host_of(F.col(f"`{url_col}`")).alias("host"), F.col(f"`{html_col}`").alias("html")).mapInArrow(
        _page_nodes, f"host string, page long, nodes {NODES}"
    )
    distinct = read.groupBy("host", "page").agg(F.first("nodes").alias("nodes"))
    contents = distinct.select("host", F.inline("nodes")).groupBy("host", "path", "content").agg(
        F.count("*").alias("n"), F.max("floor").alias("floor"), F.max("weight").alias("weight")
    )
    # Entropy of a node's contents over the distinct pages it stands on, 1 if all differ.
    total = F.sum("n")
    entropy = F.when(total < MIN_PAGES, 1.0).otherwise(
        (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    )
    merged = contents.groupBy("host", "path").agg(
        entropy.alias("entropy"), F.max("floor").alias("floor"), F.max("weight").alias("weight")
    )
    importance = (F.col("floor") + (1 - F.col("floor")) * F.col("entropy")) * F.col("weight")
    return merged.where(importance < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("paths"))


def extract_main_text(
    pages: DataFrame, carry: list[str], url_col: str = "url", html_col: str = "html", into: str = "main_text"
) -> DataFrame:
    """The columns `carry` and `into`: the page's text without branches of low importance, a line per block.

    Character references are decoded and white space within a block becomes one space. Null, empty and broken pages
    give what text there is, down to an empty string. Pages without a host are merged as one site, repeated pages
    are extracted each, and an empty table gives an empty table. A column of `carry` named like the new one gives
    way to it.

    The nodes to drop are first stored below spark.checkpoint.dir, so that the planner knows their size when it
    chooses how to join them to the pages.
    """
    spark = pages.sparkSession
    folder = new_run_folder(spark, "style-tree")
    noisy_branches(pages, url_col, html_col).write.parquet(folder)
    shown = [c for c in carry if c.lower() != into.lower()]
    read, plain = plain_names(pages, [*shown, url_col, html_col])
    carry, html_col, drop = [plain[c] for c in shown], plain[html_col], "paths"
    joined = read.join(spark.read.parquet(folder), host_of(F.col(plain[url_col])) == F.col("host"), "left").drop("host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = []
                for html, paths in zip(rows.column(html_col), rows.column(drop), strict=True):
                    reader = PageReader(frozenset(paths.as_py() or ()))
                    texts.append("\n".join(reader.read(html.as_py() or "").blocks))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carry), pa.array(texts, pa.string())], [*carry, "text"]
                )

    schema = T.StructType([*(read.schema[c] for c in carry), T.StructField("text", T.StringType())])
    return joined.mapInArrow(extract, schema).toDF(*shown, into)


def main_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = extract_main_text(pages, ["page_id", "url"], into="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

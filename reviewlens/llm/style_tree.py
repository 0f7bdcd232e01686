"""Main text of web pages, with the template of each site learned from all of its pages.

The element trees of a site's pages are merged into one style tree: nodes at the same place with
the same tag and class count as one. A node whose layout and text hardly change from page to page
carries little information, which the entropy of both measures. Such branches are template and
are left out of every page, as are branches whose markup names them as something else than content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import key_filter, may_hold, stored, whole_text

# A branch on fewer pages of a site tells nothing about its template.
LEAST_PAGES = 5
# Branches below this share of the greatest possible entropy are template.
LEAST_IMPORTANCE = 0.3

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_NEVER = frozenset("script style head title noscript template iframe object svg canvas nav aside footer form "
                   "button select textarea dialog menu".split())
_CONTENT = frozenset("article main".split())
_NEVER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|masthead|comments?|replies|share|social|newsletter|subscribe|popup|modal|related|"
    r"complementary|contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
# A start tag that ends an open element of the kinds named.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}


class _Page(HTMLParser):
    """Text blocks of a page in order, each with its place in the tree and what its markup says of it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # (tag, path, verdict): 1 is content, -1 something else, 0 not said; the nearest word counts
        self.open: list[tuple[str, str, int]] = [("", "", 0)]
        self.blocks: list[tuple[str, int, list[str]]] = [("", 0, [])]
        self.layouts: dict[str, list[str]] = {}
        self.feed(html)
        self.close()

    def _block(self) -> None:
        _, path, verdict = self.open[-1]
        if self.blocks[-1][2]:
            self.blocks.append((path, verdict, []))
        else:
            self.blocks[-1] = (path, verdict, [])

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.blocks[-1][2].append(" ")
        if tag in _VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inline = tag in _INLINE
        if inline and not (names and _NEVER_NAMES.search(names)):
            return
        if not inline and self.open[-1][0] == "p":
            self.open.pop()
        while self.open[-1][0] in _ENDS.get(tag, ()):
            self.open.pop()
        _, path, verdict = self.open[-1]
        if tag in _CONTENT:
            verdict = 1
        elif tag in _NEVER or tag == "header" and verdict < 1 or names and _NEVER_NAMES.search(names):
            verdict = -1
        key = next((f"{tag}.{v}" for k, v in attrs if k == "class" and v), tag)
        if verdict == 0:
            self.layouts.setdefault(path, []).append(key)
        self.open.append((tag, f"{path}/{key}", verdict))
        self._block()

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                self._block()
                return

    def handle_data(self, data):
        self.blocks[-1][2].append(data)

    def texts(self) -> Iterator[tuple[str, int, str]]:
        for path, verdict, parts in self.blocks:
            if text := " ".join("".join(parts).split()):
                yield path, verdict, text


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of pages whose markup doesn't say what they are: page, layout and text as hashes."""
    for batch in batches:
        found = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page, whole = _Page(html), xxhash.xxh3_64_intdigest(html) >> 1
            texts: dict[str, list[str]] = {}
            for path, verdict, text in page.texts():
                if verdict == 0:
                    texts.setdefault(path, []).append(text)
            for path in texts:
                found.append((host, path, whole, xxhash.xxh3_64_intdigest(" ".join(page.layouts.get(path, []))) >> 1,
                              xxhash.xxh3_64_intdigest("\n".join(texts[path])) >> 1))
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(
            (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["host", "path", "page", "layout", "content"])


def importance(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``path`` of its style tree: different ``pages`` that have it and its ``importance``.

    Copies of a page count once, as they say nothing about what other pages have in common.
    Importance is the greater of the entropies of layout and text, as a share of the greatest that
    so many pages can have.
    """
    nodes = stored(pages.mapInArrow(
        _nodes, "host string, path string, page bigint, layout bigint, content bigint").distinct(), "style-nodes")

    def entropy(column: str) -> DataFrame:
        counts = nodes.groupBy("host", "path", column).count()
        n, spread = F.sum("count"), F.sum(F.col("count") * F.log("count"))
        return counts.groupBy("host", "path").agg(
            n.alias("pages"), F.when(n > 1, (F.log(n) - spread / n) / F.log(n)).otherwise(1.0).alias(column))

    return entropy("layout").join(entropy("content").drop("pages"), ["host", "path"]).select(
        "host", "path", "pages", F.greatest("layout", "content").alias("importance"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
            left_out = frozenset(template or ())
            texts.append(" ".join(text for path, verdict, text in _Page(html).texts()
                                  if verdict == 1 or verdict == 0 and path not in left_out))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """Per page its id, address and main ``text``, blocks joined by single spaces.

    A page that is null, empty or without content has an empty text. Pages without an address
    count as one site. Repeated rows and null ids are kept.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), whole_text(html_column).alias("html"),
        F.lower(F.regexp_extract(whole_text(url_column), r"^(?:\w+:)?//([^/?#]*)", 1)).alias("host"))
    template = stored(importance(rows.select("host", "html"))
                      .filter((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
                      .groupBy("host").agg(F.collect_list("path").alias("template")), "style-templates")
    # Only pages of sites that have a template to leave out are dealt out by site.
    rows = may_hold(rows, key_filter(template, "host"), "host")
    rows = (rows.filter("maybe").join(template, "host", "left")
            .unionByName(rows.filter("not maybe").withColumn("template", F.lit(None).cast("array<string>"))))
    kinds = dict(rows.dtypes)
    return rows.select("id", "url", "html", "template").mapInArrow(
        _extracted, f"id {kinds['id']}, url {kinds['url']}, text string").toDF(id_column, url_column, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("bigint"))

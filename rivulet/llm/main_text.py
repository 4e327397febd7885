"""Main text of web pages: a site style tree finds the branches that a host repeats."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

MIN_PAGES = 20  # occurrences from which a branch's importance is judged
LOW = 0.3  # importance under which a branch is removed
CONTENT_WEIGHT = 0.8  # of content against presentation

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[a-zA-Z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "svg", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_CLOSED_BY = {  # an open element that ends where one of these begins
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"}, "head": {"body"},
}
_MAIN = {"article", "main"}
_NEVER_TEXT = _RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "menu", "dialog"}
_NEVER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
_KEPT_WHOLE = {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"} | _MAIN


class Page:
    """One walk through a page: its text blocks, and the branches a site style tree is made of.

    ``low`` holds the paths of branches to leave out; with ``by_name``, so do
    the tags and names that are never main text.  Tags that were never
    closed, or cut off at the page's end, are forgiven as browsers do.
    """

    def __init__(self, source: str, low: frozenset[int] = frozenset(), branches: bool = False, by_name: bool = True):
        self.low, self.keep_branches, self.by_name = low, branches, by_name
        self.blocks: list[str] = []
        self.branches: list[tuple[int, int, bool, int, int]] = []  # path, parent's path, is the article, presentation, content
        self._text: list[str] = []
        # tag, path, left out, inside the article, tags of children, text (also what is left out) and marks of children
        self._stack = [("", 0, False, False, [], [])]
        at = 0
        while at < len(source):
            token = _TOKEN.match(source, at)
            at = token.end()
            if token["text"]:
                self._add(html.unescape(token["text"]))
            elif token["tag"]:
                tag = token["tag"].lower()
                if token["end"]:
                    self._close(tag)
                    continue
                self._open(tag, token["rest"])
                if tag in _RAW:
                    end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                    self._close(tag)
        while len(self._stack) > 1:
            self._pop()
        self._flush()

    def _add(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._text.append(text)
        if self.keep_branches:
            self._stack[-1][5].append(text)

    def _flush(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
            self._text = []

    def _open(self, tag: str, rest: str) -> None:
        if tag in _INLINE:
            if tag == "br":
                self._add(" ")
            return
        self._flush()
        closes = {name for name, by in _CLOSED_BY.items() if tag in by} | {"p"}
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth][0] in closes:
                while len(self._stack) > depth:
                    self._pop()
                break
            if self._stack[depth][0] in ("ul", "ol", "table", "div", "article", "section"):
                break
        _, path, out, inside, children, _ = self._stack[-1]
        children.append(tag)
        if tag in _VOID or rest.endswith("/") and tag not in _RAW:
            return
        names = " ".join(name.strip("\"'") for name in _NAMES.findall(rest)).lower()
        parts = set(re.findall(r"[a-z]+", names))
        path = xxhash.xxh3_64_intdigest(f"{path}>{tag}.{names}") >> 1
        inside = inside or tag in _MAIN or "main" in names.split()
        unwanted = tag in _RAW or tag == "head"
        if self.by_name:
            unwanted |= tag in _NEVER_TEXT or tag == "header" and not inside
            unwanted |= tag not in _KEPT_WHOLE and bool(parts & _NEVER_NAMES) and not parts & {"has", "no", "with", "without"}
        self._stack.append((tag, path, out or unwanted or path in self.low, inside, [], []))

    def _close(self, tag: str) -> None:
        if tag not in _INLINE and any(frame[0] == tag for frame in self._stack):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        self._flush()
        tag, path, _, _, children, said = self._stack.pop()
        if self.keep_branches and tag not in _RAW and (content := " ".join("".join(said).split())):
            mark = _hash(content)
            self._stack[-1][5].append(f" {mark:x} ")  # so the text of a branch is hashed once, however deep it lies
            if tag in _MAIN or tag not in _KEPT_WHOLE:
                self.branches.append((path, self._stack[-1][1], tag in _MAIN, _hash(" ".join(children)), mark))
        return tag


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def host_of(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def low_branches(pages: DataFrame) -> DataFrame:
    """The style tree's branches of low importance: ``host`` and ``low``, an array of paths.

    All pages of a host are laid over each other by the path of tags, classes
    and ids.  Where a branch always looks the same (the tags below it) and says
    the same (its text), the entropy of what occurs there is low; it is divided
    by that of as many different occurrences.  A branch whose text changes but whose
    looks don't, such as a menu or an advert, is still of low importance if the
    article beside it looks different from page to page.  Copies of a page count once, so they
    don't make the branches of other pages look repeated.  Counts are summed per
    distinct content before they meet, so a host with most of the pages is no burden.
    """

    @F.pandas_udf("array<struct<path:long,parent:long,article:boolean,presentation:long,content:long>>")
    def branches(sources: pd.Series) -> pd.Series:
        return pd.Series([Page(source or "", branches=True).branches for source in sources])

    parsed = pages.select(host_of("url").alias("host"), F.xxhash64("html").alias("page"), branches("html").alias("branches"))
    found = parsed.dropDuplicates(["host", "page"]).select("host", F.explode("branches").alias("b"))
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"b.{kind}").alias("value")) for kind in ("presentation", "content")]))
    branch = ["host", "path", "parent", "article"]
    counted = found.select("host", "b.path", "b.parent", "b.article", kinds.alias("k")).groupBy(*branch, "k.kind", "k.value").agg(F.count("*").alias("c"))
    n = F.sum("c")
    entropy = counted.groupBy(*branch, "kind").agg(n.alias("n"), ((F.log(n) - F.sum(F.col("c") * F.log("c")) / n) / F.log(n)).alias("h"))
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("h")))
    judged = entropy.where(f"n >= {MIN_PAGES}").groupBy(*branch).agg(of("presentation").alias("looks"), of("content").alias("says"))
    beside = F.max(F.when(F.col("article"), F.col("looks"))).over(Window.partitionBy("host", "parent"))
    importance = (1 - CONTENT_WEIGHT) * F.col("looks") + CONTENT_WEIGHT * F.col("says")
    fixed = (F.col("beside") >= LOW) & (F.col("looks") < LOW * F.col("beside"))
    low = judged.withColumn("beside", beside).where(~F.col("article") & ((importance < LOW) | F.coalesce(fixed, F.lit(False))))
    return low.groupBy("host").agg(F.collect_list("path").alias("low"))


def main_text(spark: SparkSession, pages: DataFrame, by_name: bool = True) -> DataFrame:
    """The main text of every row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Menus, page
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments go by their tag or class (with ``by_name``), and so does every branch
    that its host's style tree finds unimportant, unless nothing would be left.
    Paragraphs, headings and the article itself are never removed as branches.
    White space in a block becomes one space; blocks are joined by two line
    feeds.  Null or empty html gives an empty text, rows without a url share
    a host, repeated rows give repeated results, and other columns are ignored.
    The html is parsed twice, which spares a shuffle of it.
    """
    pages = pages.select("page_id", "url", "html")
    low = materialize(low_branches(pages), spark, "low-branches")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, lows in batches:
            texts = []
            for source, paths in zip(sources, lows):
                blocks = Page(source or "", frozenset(() if paths is None else map(int, paths)), by_name=by_name).blocks
                texts.append("\n\n".join(blocks or Page(source or "", by_name=by_name).blocks))
            yield pd.Series(texts, dtype=object)

    return (
        pages.withColumn("host", host_of("url")).join(low, "host", "left")
        .select("page_id", "url", extract("html", "low").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark, spark.read.parquet(table_path(folder, "pages")))

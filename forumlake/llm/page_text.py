"""Main text of web pages, without their site's template.

Every page is parsed into elements, and each element's subtree (its tag, text
and children) is hashed. Subtrees that recur on many different pages of one
host are that site's template: menus, notices and boxes that carry no telling
name. They are counted in Spark per host and deleted. Elements that say what
they are (navigation, forms, adverts, comments and so on) are left out as well.
Within an article, only whole names of boxes say so, as titles may hold such words.

If a page marks its article or main part, only that part is taken. Inside it,
paragraphs, headings and other running text are never taken for template, only
boxes around them; short sentences may well recur in articles.

Text has character references decoded, one space for any white space inside a
block, and one line per block. A null or empty page, and one without main
text, gives an empty text. Pages with a null or invalid address belong to no
host and lose no template. Copies of a page count once, so a page that was
fetched often doesn't delete itself.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.operators.small import attach_small

# A subtree is template if it is on so many pages of a host, and on such a share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.3

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RUNNING_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption",
                "li", "dt", "dd", "td", "th", "tr", "caption", "address"}
BOXES = {"article", "aside", "body", "center", "details", "dialog", "div", "dl", "fieldset", "figure", "footer",
         "form", "header", "html", "main", "menu", "nav", "ol", "section", "summary", "table", "tbody", "thead",
         "tfoot", "ul", "hr", "head", "title"}
BLOCKS = RUNNING_TEXT | BOXES
# What an opening tag closes if it is still open, looking no further than a box.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr", "td", "th"}, "option": {"option"}}

NOT_TEXT = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "nav", "menu", "noscript", "object",
            "script", "select", "style", "svg", "template", "textarea", "title"}
# Words in an element's class, id or role that say it isn't part of the text.
NOT_TEXT_NAMES = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "advertising", "adverts", "alert", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
    "cookies", "dialog", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that name a box as such, and may stand beside the others: "share-buttons", "comment-list".
BOX_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "content", "form", "item", "items", "links",
             "list", "posts", "section", "wrapper"}
NAME_WORDS = re.compile(r"[a-z]+")


def says_not_text(names: str) -> bool:
    """Whether one of these names, taken whole, says that a box isn't part of the text."""
    for name in names.split():
        words = set(NAME_WORDS.findall(name))
        if words & NOT_TEXT_NAMES and words <= NOT_TEXT_NAMES | BOX_WORDS:
            return True
    return False


class Element:
    """An open or closed element: what it holds, and whether its text counts."""

    __slots__ = ("tag", "parent", "pieces", "skipped", "main", "digest")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, main: bool):
        self.tag, self.parent, self.skipped, self.main = tag, parent, skipped, main
        self.pieces: list[str] = []
        self.digest = 0


class Page(HTMLParser):
    """The text blocks of a page, and a hash of every element's subtree."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = Element("", None, False, False)
        self.open = self.top
        self.elements: list[Element] = []
        self.blocks: list[tuple[str, Element]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        while self.open is not self.top:
            self.end_element()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.open))
            self.open.pieces.append(text)

    def end_element(self) -> None:
        e = self.open
        e.digest = int.from_bytes(blake2b("\x1f".join([e.tag, *e.pieces]).encode("utf-8", "replace"),
                                          digest_size=8).digest(), "little", signed=True)
        e.parent.pieces.append(str(e.digest))
        self.elements.append(e)
        self.open = e.parent

    def close_open(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of these tags, unless one of ``within`` stands before it."""
        e = self.open
        while e is not self.top and e.tag not in tags:
            if e.tag in within:
                return
            e = e.parent
        if e is not self.top:
            while self.open is not e:
                self.end_element()
            self.end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS:
            # Inline markup has no part in the tree, except where its text doesn't count.
            if tag not in NOT_TEXT or tag in VOID:
                return
        self.end_block()
        if tag in BLOCKS:
            self.close_open({"p"}, BOXES)
        if tag in CLOSES:
            self.close_open(CLOSES[tag], BOXES)
        if tag in VOID:
            return
        said = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = set(NAME_WORDS.findall(" ".join(said.values()).lower())) if said else set()
        above = self.open
        main = above.main or tag in ("article", "main") or said.get("role") == "main"
        if above.main:
            # Ids of sections and headings are often made from titles, such as "market-share".
            named = tag not in RUNNING_TEXT and says_not_text(" ".join(
                v for k, v in said.items() if k in ("class", "role") or k == "id" and tag != "section").lower())
        else:
            named = bool(names & NOT_TEXT_NAMES)
        skipped = (above.skipped or tag in NOT_TEXT or "hidden" in said or named
                   or not main and (tag == "header" or "header" in names))
        self.open = Element(tag, above, skipped and tag not in ("html", "body"), main)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS and tag not in NOT_TEXT or tag in VOID:
            return
        e = self.open
        while e is not self.top and e.tag != tag:
            e = e.parent
        self.end_block()
        if e is not self.top and tag not in ("html", "body"):
            while self.open is not e:
                self.end_element()
            self.end_element()

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def subtrees(self) -> set[int]:
        """Hashes of the subtrees that may turn out to be template."""
        return {e.digest for e in self.elements if e.pieces and not e.skipped
                and e.tag not in ("html", "body", "article", "main") and not (e.main and e.tag in RUNNING_TEXT)}

    def main_text(self, template: set[int]) -> str:
        """Blocks of the main part, or of the whole page if none is marked."""
        kept = []
        for text, at in self.blocks:
            e = at
            while e is not None and not e.skipped and not (
                    e.digest in template and not (e.main and e.tag in RUNNING_TEXT)):
                e = e.parent
            if e is None:
                kept.append((text, at.main))
        marked = any(main for _, main in kept)
        return "\n".join(text for text, main in kept if main or not marked)


@F.arrow_udf(T.ArrayType(T.LongType()))
def subtree_hashes(pages: pa.Array) -> pa.Array:
    """Hashes of each page's subtrees."""
    return pa.array([sorted(Page(p or "").subtrees()) for p in pages.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(T.StringType())
def text_without(pages: pa.Array, templates: pa.Array) -> pa.Array:
    """Main text of each page without the subtrees of these hashes."""
    return pa.array([Page(p or "").main_text(set(t or ())) for p, t in zip(pages.to_pylist(), templates.to_pylist())],
                    pa.string())


def template_subtrees(pages: DataFrame, url: Column, html: Column) -> DataFrame:
    """Per page that has any, the hashes of its host's template: ``page, template``.

    ``page`` is a hash of the page's address and content.
    """
    found = (
        pages.select(F.lower(F.try_parse_url(url, F.lit("HOST"))).alias("host"), F.xxhash64(url, html).alias("page"),
                     F.xxhash64(html).alias("content"), subtree_hashes(html).alias("subtrees"))
        .where("host is not null")
        .select("host", "page", "content", F.explode("subtrees").alias("subtree")).checkpoint(eager=True)
    )
    sizes = found.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    often = (
        found.select("host", "subtree", "content").distinct()
        .groupBy("host", "subtree").agg(F.count("*").alias("times")).where(F.col("times") >= LEAST_PAGES)
        .join(sizes, "host").where(F.col("times") >= LEAST_SHARE * F.col("pages")).select("host", "subtree")
    )
    return found.select("host", "page", "subtree").distinct().join(often, ["host", "subtree"]).groupBy("page").agg(
        F.collect_set("subtree").alias("template"))


def extract(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text``."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    templates = template_subtrees(rows, F.col("url"), F.col("html")).checkpoint(eager=True)
    keyed = rows.withColumn("page", F.xxhash64("url", "html"))
    return attach_small(keyed, templates, ["page"], "left").select(
        "page_id", "url", text_without(F.col("html"), F.col("template")).alias("text"))

"""Extract the main text of web pages with wrappers inferred for each host.

Pages of a host share a template. A wrapper tells for every place, which is the tags
around a text and the labels of the innermost one, what pages have there: texts that
differ from page to page fill slots, and a text that at least half of the pages with
this place share is a literal of the template. Texts are counted over all different
pages of a host, whole pages at a time, so hosts of any size and several layouts
are learned alike and no task holds a host.

A page's main text is what is no literal and, outside of articles, no group of
nothing but links. Of that, elements whose tag or class names another role are left
out, and what lies in an article element is preferred where there is any. Near copies
of one article share its text as pages share a template. So where literals would take
most of an article, the page counts as a copy and keeps them.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.llm.joins import join_groups
from fairvalue.sources.tables import read_table

#: Different pages that a text must be on to be a literal; fewer do not tell a template from a copy.
LEAST_PAGES = 3
#: Words of a block that is prose, not a heading, label or menu entry.
PROSE_WORDS = 10

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|template|noscript|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|(?P<text>[^<]+|<)", re.S | re.I)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LABEL_WORD = re.compile(r"[a-z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
#: Elements, and words in class, id or role, that are not main text.
OTHER_TAGS = {"nav", "footer", "aside", "form", "button", "select", "iframe", "dialog", "head"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}


class Block(NamedTuple):
    """The text between two block tags."""

    text: str
    path: str  # tags around it
    labels: str  # words in class, id or role of the innermost block tag
    in_article: bool
    is_other: bool
    is_link: bool


def blocks(page: str) -> list[Block]:
    out: list[Block] = []
    stack: list[tuple[str, bool, bool, str]] = []  # tag, in an article, in an element of another role, labels
    parts: list[str] = []
    linked = True

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            _, in_article, is_other, _ = stack[-1] if stack else ("", False, False, "")
            path = "/".join(tag for tag, *_ in stack if tag not in INLINE)
            labels = next((x for tag, *_, x in reversed(stack) if tag not in INLINE), "")
            out.append(Block(text, path, labels, in_article, is_other, linked))
        parts.clear()
        linked = True

    for token in TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            parts.append(text)
            linked = linked and (not text.strip() or any(tag == "a" for tag, *_ in stack[-4:]))
        elif (tag := token["tag"]) is not None:
            tag = tag.lower()
            _, in_article, is_other, _ = stack[-1] if stack else ("", False, False, "")
            words = set() if token["end"] else {w for m in LABELS.finditer(token["attributes"])
                                                for w in LABEL_WORD.findall((m[1] or m[2] or m[3] or "").lower())}
            role = tag in OTHER_TAGS or tag == "header" and not in_article or tag not in ("html", "body") and words & OTHER_WORDS
            if tag not in INLINE or role:
                close()
            if tag in VOID:
                if tag == "br":
                    parts.append(" ")
            elif not token["end"]:
                if tag in ("p", "li") and stack and any(t == tag for t, *_ in stack[-3:]) and not role:
                    while stack.pop()[0] != tag:  # these end where the next one begins
                        pass
                    _, in_article, is_other, _ = stack[-1] if stack else ("", False, False, "")
                stack.append((tag, in_article or tag in ARTICLE, bool(is_other or role), " ".join(sorted(words))))
            elif any(t == tag for t, *_ in stack):
                if tag in INLINE and len(stack[-1]) and stack[-1][2]:
                    close()
                while stack.pop()[0] != tag:
                    pass
    close()
    return out


def digest(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def literal_key(block: Block) -> int:
    return digest(block.path, block.labels, block.text)


def is_copy(article: list[tuple[Block, bool]]) -> bool:
    """Whether more than half of an article's text, given as blocks and whether each is a literal, is literal."""
    return 2 * sum(len(b.text) for b, literal in article if literal) > sum(len(b.text) for b, _ in article)


def extract(page: str | None, template: set[int]) -> str:
    """Main text of a page, given the keys of its host's literals.

    A page without an article element is a copy if most of its prose is literal.
    """
    found = [(b, bool(template) and literal_key(b) in template) for b in blocks(page or "")]
    article = [(b, literal) for b, literal in found if b.in_article and not b.is_other]
    if article:
        copy = is_copy(article)
        return "\n".join(b.text for b, literal in article if copy or not literal)
    copy = is_copy([(b, literal) for b, literal in found if not b.is_other and len(b.text.split()) >= PROSE_WORDS])
    same = [False, *(a.path == b.path and a.is_link and b.is_link for (a, _), (b, _) in zip(found, found[1:])), False]
    return "\n".join(b.text for (b, literal), before, after in zip(found, same, same[1:])
                     if (copy or not literal) and not (b.is_other or before or after))


def host_templates(rows: DataFrame) -> DataFrame:
    """host and template, the keys of its literals, from the columns host and html; hosts without literals do not occur."""
    def places(batches):
        for batch in batches:
            keys, found = [], []
            for page in batch.column(1):
                stream = blocks(page.as_py())
                pairs = {(digest(b.path, b.labels), literal_key(b)) for b in stream}
                keys.append(digest(*(x for b in stream for x in (b.path, b.text))))
                found.append([{"place": place, "text": text} for place, text in pairs]
                             + [{"place": place, "text": None} for place in {place for place, _ in pairs}])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64())])))], ["host", "page", "found"])

    pages = (rows.filter("html is not null").select("host", "html")
             .mapInArrow(places, "host string, page long, found array<struct<place: long, text: long>>"))
    # Copies would make all of their texts literal. A null text counts the pages that have the place.
    counts = (pages.dropDuplicates(["host", "page"]).select("host", F.inline("found"))
              .groupBy("host", "place", "text").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES))
    all_pages = F.max(F.when(F.col("text").isNull(), F.col("n"))).over(Window.partitionBy("host", "place"))
    return (counts.withColumn("pages", all_pages).filter("text is not null and 2 * n >= pages")
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order. Null and empty
    pages, and pages without main text, give an empty text. Pages without a
    host share a wrapper. Rows that repeat keep a row each.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    def apply(batches):
        for batch in batches:
            texts = [extract(page.as_py(), set(known.as_py() or ())) for page, known in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (join_groups(rows, host_templates(rows), ["host"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(apply, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all stored web pages."""
    return main_texts(read_table(spark, root, "pages"))

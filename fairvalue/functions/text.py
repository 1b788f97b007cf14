"""Column helpers for markup and file-name text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairvalue.functions.numeric import col_

DIV_TAG = r"(?i)</?div(?=[\s/>])[^>]*+>"


def div_elements(html: Column | str, css_class: str) -> Column:
    """Contents of all ``div`` elements whose class attribute holds the class as a token, in document order.

    The page is cut at its div tags. One pass over the pieces tracks how deep they lie and which
    matching elements are open, so elements may nest to any depth, also in one another. An element
    that is never closed reaches to the end of the page. Div tags are left out of the contents.
    """
    token = re.escape(css_class)
    in_quotes = "|".join(rf"{q}(?:[^{q}]*\s)?{token}(?:\s[^{q}]*)?{q}" for q in "\"'")
    matching = rf"(?is)^<div\s(?:[^>]*?\s)?class\s*=\s*(?:{in_quotes})"
    tags = F.regexp_extract_all(html, F.lit(f"({DIV_TAG})"), 1)
    pieces = F.zip_with(tags, F.slice(F.split(html, DIV_TAG, -1), 2, F.greatest(F.lit(1), F.size(tags))),
                        lambda tag, text: F.struct(tag.startswith("</").alias("closes"), tag.rlike(matching).alias("matches"),
                                                   text.alias("text")))
    element = "array<struct<no:int,depth:int,text:string>>"
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("found"), F.array().cast(element).alias("open"),
                     F.array().cast(element).alias("done"))

    def step(state, piece):
        depth = F.when(piece["closes"], F.greatest(state["depth"] - 1, F.lit(0))).otherwise(state["depth"] + 1)
        ended = F.filter(state["open"], lambda e: e["depth"] > depth)
        going = F.filter(state["open"], lambda e: e["depth"] <= depth)
        new = F.array(F.struct(state["found"].alias("no"), depth.alias("depth"), F.lit("").alias("text")))
        still = F.when(piece["matches"], F.concat(going, new)).otherwise(going)
        longer = F.transform(still, lambda e: F.struct(e["no"].alias("no"), e["depth"].alias("depth"),
                                                       F.concat(e["text"], piece["text"]).alias("text")))
        return F.struct(depth.alias("depth"), (state["found"] + piece["matches"].cast("int")).alias("found"),
                        longer.alias("open"), F.when(F.size(ended) > 0, F.concat(state["done"], ended)).otherwise(state["done"]).alias("done"))

    return F.aggregate(pieces, start, step, lambda state: F.transform(
        F.array_sort(F.concat(state["done"], state["open"])), lambda e: e["text"]))


def strip_tags(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), r"<[^>]*>", "")


def unescape_html(c: Column | str) -> Column:
    """Decode HTML entities (&amp;, &#233;, &eacute; ...) on the JVM side."""
    c = col_(c)
    decoded = F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"), c)
    return F.when(c.contains("&"), decoded).otherwise(c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space: blanks, tabs, CR, LF."""
    return F.regexp_replace(col_(c), r"^[\s ]+|[\s ]+$", "")


def element_text(element: Column | str) -> Column:
    """Text of one element: tags removed, entities decoded, ends trimmed."""
    return trim_space(unescape_html(strip_tags(element)))


def file_safe_name(label: Column | str) -> Column:
    """Sector label to a list-file stem: runs of '/', ',' and blanks become
    one '_', '&' becomes 'and'."""
    c = F.regexp_replace(col_(label), r"[/, ]+", "_")
    return F.replace(c, F.lit("&"), F.lit("and"))

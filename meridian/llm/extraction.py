"""Extract the article of web pages by the template of their host.

Pages of one host are filled from one template or a few. Its parts show in the pages
on which they occur: tokens (an element at its place in the page, or a block of text)
that occur on exactly the same pages of the host form a class. Text in the class of
the element around it was written into the template. An element that holds only such
text is fixed; all other elements are slots, and the article is what fills them. A
heading that every page repeats above its own text stands in a slot and stays.

Where a page declares its article, only what is inside counts. Menus, adverts,
comments and the like vary between pages as articles do; their element and class
names tell them.

A class is recognised by one number per token, a sum of hashes of its pages, so the
largest host is reduced page by page like any other.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sinks import saved
from meridian.sources import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can hold an article or a part of the page's frame.
_CONTAINER = frozenset("html body main article section div td ul ol dl table nav header footer aside form menu dialog head button select fieldset figure".split())
_FRAME = frozenset("nav header footer aside form menu dialog head button select fieldset".split())
# A class name tells a part of the frame if it is made of the first words, with any of the second.
_FRAME_WORD = re.compile(
    r"ads?|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|sidebar|menu|nav\w*|breadcrumbs?"
    r"|comments?|disqus|respond|share|sharing|social|newsletter|subscribe|related|footer|masthead",
    re.I,
)
_PLAIN_WORD = re.compile(
    r"box|bar|area|wrap|wrapper|container|inner|outer|list|items?|section|widget|block|links?|posts|articles|stories|top|bottom|left|right"
    r"|slot|unit|text|form|buttons?|icons?|site|page|main|primary|secondary|[0-9]*",
    re.I,
)


def _names_frame(names: str) -> bool:
    for name in names.split():
        others = [w for w in re.split(r"[-_]+", name) if not _FRAME_WORD.fullmatch(w)]
        if all(map(_PLAIN_WORD.fullmatch, others)) and len(others) < len(re.split(r"[-_]+", name)):
            return True
    return False


def _blocks(page: str) -> Iterator[tuple[list[tuple[int, str, bool]], str]]:
    """The page's blocks of text in order, each with the containers around it, as
    (place, tag, part of the frame). A place is a hash of the tags and class names
    from the page down. Unclosed and stray tags are taken as browsers do: a closing
    tag ends all that was opened inside its element."""
    open_: list[tuple[int, str, bool]] = []
    parts: list[str] = []
    named = False  # the paragraph or heading that is open belongs to the frame

    def block() -> str:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    for m in _TOKEN.finditer(page):
        if m["text"]:
            parts.append(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if parts and (text := block()) and not named:
            yield open_, text
        names = ""
        if not m["close"] and "=" in m["attributes"]:
            names = " ".join("".join(n) for n in _NAMES.findall(m["attributes"]))
        if tag not in _VOID:
            named = bool(names) and tag not in _CONTAINER and _names_frame(names)
        if tag not in _CONTAINER:
            continue
        if m["close"]:
            if any(t == tag for _, t, _ in open_):
                while open_.pop()[1] != tag:
                    pass
        elif tag not in _VOID:
            above, inside = (open_[-1][0], open_[-1][2]) if open_ else (0, False)
            # An article's own header holds its title.
            frame = tag in _FRAME and not (tag == "header" and any(t == "article" for _, t, _ in open_))
            label = f"{above} {tag} {re.sub(r'[0-9]+', '', names)}"
            place = zlib.crc32(label.encode("utf-8", "replace")) | len(open_) << 32
            open_.append((place, tag, inside or frame or _names_frame(names)))
    if parts and (text := block()) and not named:
        yield open_, text


def _page_tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tokens of every page: its elements, and its blocks of text outside of
    declared articles with the element that they stand in."""
    for frame in frames:
        rows = []
        for host, page, text in zip(frame["host"], frame["page"], frame["html"]):
            seen = set()
            for around, block in _blocks(text):
                seen.update((place, 0) for place, _, _ in around)
                if around and not around[-1][2] and not any(tag == "article" for _, tag, _ in around):
                    seen.add((around[-1][0], 1 + zlib.crc32(block.encode("utf-8", "replace"))))
            rows += [(host, place, text_hash, page) for place, text_hash in seen]
        yield pd.DataFrame(rows, columns=["host", "place", "text", "page"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed) from rows of (host, page, html): the places of the elements whose
    text is the same on all pages that have them, two pages at least."""
    tokens = pages.mapInPandas(_page_tokens, "host string, place bigint, text bigint, page bigint")
    on_pages = F.sum(F.pmod("page", F.lit(1 << 40)))
    classes = tokens.groupBy("host", "place", "text").agg(on_pages.alias("pages"), F.count(F.lit(1)).alias("n"))
    # An element is fixed if the classes of all its text are its own class.
    inside = lambda of: F.when(F.col("text") > 0, F.col(of))
    own = F.max(F.when(F.col("text") == 0, F.col("pages")))
    places = classes.groupBy("host", "place").agg(own.alias("own"), F.min(inside("pages")).alias("least"), F.max(inside("pages")).alias("most"), F.max("n").alias("n"))
    return places.where("n > 1 AND least = own AND most = own").groupBy("host").agg(F.collect_list("place").alias("fixed"))


def article_text(page: str | None, fixed: set[int]) -> str:
    """The article of one page: what a declared article holds or, without one, all text
    outside of the frame and of fixed elements. A page of fixed elements alone keeps
    their text."""
    blocks = [([tag for _, tag, _ in around], around[-1][0] if around else 0, text) for around, text in _blocks(page or "") if not (around and around[-1][2])]
    for declared in ("article", "main"):
        if inside := [b for b in blocks if declared in b[0]]:
            blocks = inside
            break
    own = [b for b in blocks if "article" in b[0] or b[1] not in fixed]
    return " ".join(text for _, _, text in own or blocks)


def _articles(pages: pd.Series, fixed: pd.Series) -> pd.Series:
    return pd.Series([article_text(p, set(() if f is None else f)) for p, f in zip(pages, fixed)], dtype=object)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty for null and for text without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]+)", 1))


def extract_articles(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page, in place of the markup.

    Pages without a host share one template. A null or empty page has an empty
    text. Repeated pages give repeated rows. Other columns pass through; a column
    named ``text`` is replaced.
    """
    rows = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), F.col(page).alias("html"))
    content = rows.where(F.col("html").isNotNull()).select("host", F.xxhash64(F.col("row")[id]).alias("page"), "html")
    templates = saved(host_templates(content), "templates")
    text = F.pandas_udf(_articles, "string")("html", "fixed").alias("text")
    return rows.join(templates, "host", "left").select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in ("text", page)], text)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every page as plain text."""
    texts = extract_articles(read_table(spark, tables, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

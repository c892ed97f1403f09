"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines: every block element starts a new line and every
container element leaves a blank one, as in neatly laid out source. Text of
elements that never belong to an article (menus, page headers, footers,
sidebars, notices, adverts, forms, comments) leaves blank lines too. Text
lengths are summed over a sliding window of lines. Where the sum surges the main
text begins, where it dives to nothing the text ends; all text between such
points is kept. Lines of an element marked as the article count as full lines,
so short ones are kept as well, and text outside it counts for nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sward.sources.tables import table_path

#: Lines that a window sums, and the text length at which a window surges.
WINDOW = 3
SURGE = 80

#: Elements whose content is not text of the page.
UNSEEN = frozenset("script style noscript template title textarea iframe object svg math select option".split())
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside form menu button dialog".split())
#: Elements that break lines without grouping them.
BREAKS = frozenset("p br hr h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote figcaption address option"
                   .split())
CONTAINERS = frozenset("html head body div section article main header nav footer aside form menu dialog ul ol dl "
                       "table thead tbody tfoot figure fieldset details center".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Words that name such parts in class, id and role values.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead topbar toolbar contentinfo "
    "complementary cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription paywall share sharing social comment comments disqus replies respond related recommended "
    "recommendations teaser teasers pagination pager login signup search".split())
_STATES = frozenset("has with no without is not".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)"""
                     r"""|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_aside(attributes: str) -> bool:
    """True when a class, id or role says that the element is no article text."""
    if not attributes:
        return False
    for _, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = [w.lower() for w in _WORDS.findall(name)]
            if words and words[0] not in _STATES and (words[0] in ASIDE_NAMES or words[-1] in ASIDE_NAMES):
                return True
    return bool(_HIDDEN.search(attributes))


def page_lines(html: str) -> tuple[list[str], list[int], bool]:
    """(lines, weights, marked): text of every line, its length outside links, and whether an article is marked.

    Weights of lines inside a marked article are negative.
    """
    lines, weights, text, plain, marked = [], [], [], 0, False
    stack: list[tuple[str, bool, bool]] = []
    aside = article = False
    links = place = 0

    def end_line():
        nonlocal text, plain
        line = " ".join("".join(text).split())
        lines.append(line)
        weights.append(-len(line) if article else min(plain, len(line)))
        text, plain = [], 0

    def add(piece):
        nonlocal plain
        if piece and not aside:
            piece = unescape(piece)
            text.append(piece)
            if not links:
                plain += len(piece.strip())

    while place < len(html):
        found = _MARKUP.search(html, place)
        if not found:
            add(html[place:])
            break
        add(html[place:found.start()])
        place = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}(?:[^>]*>|\\Z)", re.IGNORECASE).search(html, place)
                place = end.end() if end else len(html)
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag in BREAKS or tag in CONTAINERS:
            end_line()
            links = 0
        if tag in VOID:
            continue
        if closing:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                _, aside, article = stack[opened]
                del stack[opened:]
            continue
        if stack and (stack[-1][0] == "p" and tag in BREAKS | CONTAINERS or stack[-1][0] == tag == "li"):
            _, aside, article = stack.pop()
        if tag in CONTAINERS or _names_aside(attributes):
            stack.append((tag, aside, article))
            starts_article = tag in ("article", "main") or "articleBody" in attributes
            aside |= (tag in ASIDE or (tag == "header" and not article)
                      or (tag not in ("html", "body", "main") and _names_aside(attributes)))
            if starts_article and not aside:
                article = marked = True
    end_line()
    return lines, weights, marked


def main_text(html: str | None) -> str:
    """Text between the surge and dive points of a page, its blocks joined by one space."""
    lines, weights, marked = page_lines(html or "")
    if marked and any(w < 0 for w in weights):
        weights = [max(-w, SURGE) if w < 0 else 0 for w in weights]
    else:
        weights = [abs(w) for w in weights]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = min(SURGE, max(sums, default=0))
    kept, inside, waiting = [], False, []
    for line, weight, total in zip(lines, weights, sums):
        if not inside and surge and weight and total >= surge:
            inside = True
        elif inside and not total:
            inside, waiting = False, []
        if inside and line:
            waiting.append(line)
            if weight:
                kept += waiting
                waiting = []
    return " ".join(kept)


@F.pandas_udf(T.StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every page and its number of characters, ``n_chars``.

    Character references are decoded. A null or empty page, or one without
    text, gives an empty text. Rows that repeat are returned as often as they
    come. Other columns stay; columns already named ``text_col`` or ``n_chars``
    are replaced.
    """
    return (pages.withColumn(text_col, _main_texts(F.col(html_col)))
            .withColumn("n_chars", F.length(text_col).cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")

"""Article text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element gives one line.  Lines of menus, headers,
footers, sidebars, notices, adverts, forms and comments weigh nothing, nor does link text
outside the main title.
Lines in article elements and lines outside weigh the more, the more of the page's text is on
their side.  The weights are summed over sliding windows of lines; text begins where the sums
surge and ends where they dive, and goes on to both ends of the element that holds it.  Every
line between these points is kept, links, captions and an article's own header included, but
for the parts named above and, outside article elements, for menus made of links only.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines in a window, and the characters in a window at which text begins, and below which it ends.
WINDOW = 3
SURGE = 40

#: Elements whose content is never text.
_HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "head", "title")
#: Elements around the article.
_AROUND = frozenset("nav header footer aside form menu dialog button".split())
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_ARTICLES = frozenset(("article", "main"))
#: Elements that hold a text as a whole, rather than a part of it such as a list or a section.
_HOLDERS = _ARTICLES | {"div", "body"}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block of the same kind closes.
_SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
#: Words in a class, id or role that mark parts around the article.
_NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|promoted|related|replies|reply|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)(?:$|[\s_-])", re.I)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(" + "|".join(_HIDDEN) + r")\b[^>]*>.*?(?:</\1\s*>|$)|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S | re.I)
_MARKED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


class _Holder:
    """An element that holds text: the lines from ``start`` up to ``stop``."""

    __slots__ = ("parent", "article", "depth", "start", "stop")

    def __init__(self, parent: _Holder | None, is_article: bool, start: int):
        self.parent, self.start, self.stop = parent, start, None
        self.depth = parent.depth + 1 if parent else 0
        #: The outermost article element around it, or itself.
        self.article = parent and parent.article or (self if is_article else None)


def _is_around(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element lies around the article; the header inside an article belongs to it."""
    marks = [" ".join(filter(None, m)) for m in _MARKED.findall(attributes)]
    if in_article:
        name, marks = name.replace("header", ""), [re.sub("header", "", m, flags=re.I) for m in marks]
    return name not in ("body", "html", *_ARTICLES) and (name in _AROUND or any(map(_NOTICE.search, marks)))


def _lines(page: str) -> tuple[list[str], list[int], list[_Holder], list[bool]]:
    """Text of each block in order, its weight, the innermost element that holds it, and whether it is around the article."""
    lines: list[str] = []
    weights: list[int] = []
    holders: list[_Holder] = []
    outside: list[bool] = []
    holder = _Holder(None, False, 0)
    text: list[str] = []
    linked = 0
    opened: list[tuple[str, bool]] = []
    around = links = articles = titles = 0

    def end_line() -> None:
        nonlocal linked
        line = _SPACE.sub(" ", "".join(text)).strip()
        if line:
            lines.append(line)
            weights.append(0 if around else max(0, len(line) - linked))
            holders.append(holder)
            outside.append(around > 0)
        text.clear()
        linked = 0

    def close(upto: int) -> None:
        nonlocal around, links, articles, titles, holder
        while len(opened) > upto:
            name, is_around = opened.pop()
            around -= is_around
            if name in _HOLDERS:
                holder.stop = len(lines)
                holder = holder.parent
            links -= name == "a"
            articles -= name == "article"
            titles -= name == "h1"

    def add(raw: str) -> None:
        nonlocal linked
        piece = html.unescape(raw)
        text.append(piece)
        if links and not titles:
            linked += len(_SPACE.sub(" ", piece))

    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if found[1]:
            text.append(" ")
        if not name:
            continue
        if name in _BLOCKS:
            end_line()
        if found[2]:
            for place in range(len(opened) - 1, -1, -1):
                if opened[place][0] == name:
                    close(place)
                    break
        elif name not in _VOID and not found[4].endswith("/"):
            if name in _SELF_CLOSING and opened and opened[-1][0] == name:
                close(len(opened) - 1)
            is_around = _is_around(name, found[4], articles > 0)
            opened.append((name, is_around))
            around += is_around
            if name in _HOLDERS:
                holder = _Holder(holder, name in _ARTICLES, len(lines))
            links += name == "a"
            articles += name == "article"
            titles += name == "h1"
    if at < len(page):
        add(page[at:])
    end_line()
    close(0)
    holder.stop = len(lines)
    return lines, weights, holders, outside


def _common(a: _Holder, b: _Holder) -> _Holder:
    """The innermost element around both."""
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
    return a


def main_text(page: str | None) -> str:
    """The article of a page, one block per line; empty if it has none."""
    lines, weights, holders, outside = _lines(page or "")
    if not any(weights):
        # An article may consist of links.
        weights = [len(line) if h.article and not out else 0 for line, h, out in zip(lines, holders, outside)]
    if not any(weights):
        return ""
    share = sum(w for w, h in zip(weights, holders) if h.article) / sum(weights)
    scaled = [w * (share if h.article else 1 - share) ** 2 for w, h in zip(weights, holders)]
    sums = [sum(scaled[i:i + WINDOW]) for i in range(len(scaled))]
    least = min(SURGE, max(sums))
    surging = [i for i, s in enumerate(sums) if s >= least]
    surge, dive = surging[0], surging[-1]
    # The outermost line that carries its share of a window tells where the text lies.
    first = next(i for i in range(surge, len(lines)) if scaled[i] * WINDOW >= 0.999 * least)
    last = next(i for i in range(min(dive + WINDOW, len(lines)) - 1, -1, -1) if scaled[i] * WINDOW >= 0.999 * least)
    around = _common(holders[first], holders[last])
    while around.parent and sum(map(bool, weights[around.start:around.stop])) < 2:
        around = around.parent
    # A title may stand before that element, but no other article.
    title = next(i for i in range(surge, first + 1) if not holders[i].article or holders[first].article)
    start = holders[first].article.start if holders[first].article else min(title, around.start)
    stop = (holders[last].article or around).stop
    between = [i for i in range(start, stop) if not outside[i]]
    kept: list[int] = []
    for has_text, run in groupby(between, key=lambda i: weights[i] > 0):
        run = list(run)
        at_end = run[0] == between[0] or run[-1] == between[-1]
        if has_text or holders[run[0]].article or not at_end and len(run) < WINDOW:
            kept += run
    return "\n".join(lines[i] for i in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the article text of each page; a null or empty page has an empty text."""
    pages = pages.drop(out_col)
    at = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                found = pa.array([main_text(page) for page in part.column(at).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, out_col])

    return pages.mapInArrow(run, T.StructType([*pages.schema, T.StructField(out_col, T.StringType())]))


def main_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page, and its number of characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

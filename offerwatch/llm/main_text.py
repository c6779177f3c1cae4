"""Finding the article in a web page, and leaving out what surrounds it.

The page is read into a tree of its block elements. Every paragraph earns points for its length and
its commas, fewer the more of it is links, and passes them to the element around it, which passes on
half, and so on. The element with most points holds the article. Elements beside it that earned a fair
share of its points belong to it as well. Parts whose tag or name says that they are no article,
such as menus or reader comments, earn nothing and are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions import ship_with_tasks
from offerwatch.llm.common import read

ship_with_tasks(__name__)

#: Elements that begin and end a block of text. Cells are parts of their row.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody"
    " tfoot thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that authors put around an article.
ARTICLES = {"article", "main"}
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup and never part of the text.
RAW = set("script style title textarea iframe noembed noframes xmp".split())
#: Elements that are no part of an article.
ASIDE = set("nav footer aside menu dialog button select datalist noscript template svg math canvas audio video object search".split())
#: Words in an element's class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads adsense adslot advert advertisement adverts advertising banner breadcrumb breadcrumbs byline-share comment comments commentlist"
    " complementary consent contentinfo cookie cookies disqus discussion feedback footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice notices pager paging pagination paywall popup promo promotion promoted recommended"
    " related replies respond share sharing shares sidebar signup skip social sponsor sponsored subscribe subscription"
    " teaser toolbar topbar trending widget".split()
)
#: Before such a word these say that the element only stands beside the part, or lacks it.
BESIDE = {"has", "no", "with", "without"}
#: Elements that close an open one of the second kind, up to the third kind around both.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
}
#: An end tag closes nothing outside the cell or table in which it stands.
TABLES = {"table", "tr", "tbody", "thead", "tfoot", "caption"}

#: A tag, comment or declaration. An unfinished one takes the rest of the page, so no text is searched twice.
TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*+(?:=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMAS = re.compile("[,،，、]")

#: Elements nested deeper count as parts of the one at this depth, as in browsers.
MOST_NESTED = 512
#: Share of an element's points that the one around it gets.
PASSED_ON = 0.5
#: An element beside the article belongs to it from this share of its points on.
BESIDE_SHARE = 0.2
#: An element of several paragraphs with a greater share of its text in links is a menu.
MOST_LINKED = 0.7


def _named_aside(rest: str) -> bool:
    """Whether a tag's attributes hide it or name it as no part of an article."""
    for name, *values in ATTRIBUTE.findall(rest):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "style" and "display:none" in value.lower().replace(" ", ""):
            return True
        if name in ("class", "id", "role"):
            for one in value.split():
                words = [w.lower() for w in WORDS.findall(one)]
                if ASIDE_WORDS.intersection(words) and not BESIDE.intersection(words):
                    return True
    return False


class Page:
    """The block elements of a page in the order they begin, and its paragraphs."""

    def __init__(self, source: str):
        self.tags, self.parents = ["page"], [-1]
        self.paragraphs: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open: list[tuple[str, int]] = [("page", 0)]  # tag and element; -1 for parts left out
        self._text: list[str] = []
        self._linked, self._in_link, self._left_out = 0, False, 0
        at = 0
        while token := TOKEN.search(source, at):
            self._add(source[at : token.start()])
            at = token.end()
            if tag := (token["tag"] or "").lower():
                if token["end"]:
                    self._close(tag)
                elif tag in RAW:
                    ended = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(source, at)
                    at = ended.end() if ended else len(source)
                else:
                    self._begin(tag, token["rest"])
        self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text and not self._left_out:
            text = html.unescape(text)
            self._text.append(text)
            self._linked += len(text) if self._in_link else 0

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.paragraphs.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _pop(self, to: int) -> None:
        """Close all open elements from place `to` on."""
        if any(tag in BLOCKS for tag, _ in self._open[to:]) and not self._left_out:
            self._flush()
        self._left_out -= sum(element < 0 for _, element in self._open[to:])
        del self._open[to:]

    def _begin(self, tag: str, rest: str) -> None:
        if tag == "a":
            self._in_link = any(name.lower() == "href" for name, *_ in ATTRIBUTE.findall(rest))
        if tag in ("br", "td", "th"):
            self._add(" ")
        if tag in BLOCKS:
            closed, around = CLOSES.get(tag, ({"p"}, BLOCKS - {"p"}))
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k][0] in closed:
                    self._pop(k)
                    break
                if self._open[k][0] in around:
                    break
            if not self._left_out:
                self._flush()
        if tag in VOID or len(self._open) > MOST_NESTED:
            return
        aside = tag in ASIDE or (tag not in ("html", "body", "main") and _named_aside(rest))
        if aside or self._left_out or (tag == "header" and not any(t in ARTICLES for t, _ in self._open)):
            self._left_out += 1
            self._open.append((tag, -1))
        elif tag in BLOCKS:
            self.parents.append(self._open[-1][1])
            self._open.append((tag, len(self.tags)))
            self.tags.append(tag)

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag not in BLOCKS and not self._left_out:
            return None
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                return self._pop(k)
            if self._open[k][0] == "table" and tag not in TABLES:
                return None
        return None


def main_text(source: str | None) -> str:
    """The article of a web page, a line per block of text; empty if the page has no text of its own."""
    page = Page(source or "")
    tags, parents, n = page.tags, page.parents, len(page.tags)
    points, length, linked, parts = [0.0] * n, [0] * n, [0] * n, [0] * n
    for element, text, links in page.paragraphs:
        earned = 1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)
        points[element] += earned * (1 - links / len(text))
        length[element] += len(text)
        linked[element] += links
        parts[element] += 1
    single = set(range(1, n)) - set(parents)  # elements that hold no others are paragraphs themselves
    out, all_text = [False] * n, sum(length)
    for k in range(n - 1, 0, -1):  # elements come before those inside them
        menu = parts[k] > 1 and linked[k] > MOST_LINKED * length[k]
        out[k] = menu or (tags[k] == "form" and 2 * length[k] < all_text)  # some pages are one great form
        if not out[k]:
            around = parents[k]
            points[around] += points[k] if k in single else PASSED_ON * points[k]
            length[around] += length[k]
            linked[around] += linked[k]
            parts[around] += parts[k]
    for k in range(1, n):
        out[k] = out[k] or out[parents[k]]
    worth = [0.0 if out[k] else points[k] * (1 - linked[k] / max(1, length[k])) for k in range(n)]
    best = max((k for k in range(n) if k not in single), key=worth.__getitem__)
    marked = _around(best, ("article",), page) or _around(best, ("main",), page)
    kept = [False] * n
    kept[marked or best] = True
    if not marked and best:
        for k in range(1, n):
            if parents[k] == parents[best] and linked[k] < length[k] / 3:
                kept[k] |= tags[k] in HEADINGS or tags[k] == "p" or worth[k] >= BESIDE_SHARE * worth[best]
    for k in range(1, n):
        kept[k] = (kept[k] or kept[parents[k]]) and not out[k]
    return "\n".join(text for element, text, _ in page.paragraphs if kept[element])


def _around(element: int, tags: tuple[str, ...], page: Page) -> int:
    """The innermost element of one of `tags` that is or holds `element`, or 0."""
    while element > 0 and page.tags[element] not in tags:
        element = page.parents[element]
    return element


def extract(pages: DataFrame, key: str = "page_id", source: str = "html") -> DataFrame:
    """`pages` with the article of each in ``text`` instead of `source`, all other columns as they were.

    Character references are decoded, white space within a block becomes one blank, and blocks are
    joined by line ends. Null and empty pages, and pages without an article, have an empty text.
    """
    others = [c for c in pages.columns if c not in (source, "text")]
    schema = T.StructType([*[pages.schema[c] for c in others], T.StructField("text", T.StringType())])

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*others, source).mapInArrow(read_pages, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every row of ``pages`` and its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))

"""The main text of web pages: the article without what surrounds it.

A page is cut into blocks, such as paragraphs, headings and list items.  Where a block
stands and how much of it is links says whether it looks like content or like boilerplate,
and how clearly.  Blocks that follow each other or share a parent tend to be of the same
kind.  The cheapest cut between the two kinds weighs both: a short paragraph stays with
the article around it, and an advert between two paragraphs goes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordersmith.llm.max_flow import FlowGraph
from ordersmith.sources.tables import table_path

# Elements whose text is never shown as text of the page.
UNREAD = "script|style|title|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-z!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements that begin and end a block, and those of them that can't hold another block.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
BLOCKS = TEXT_BLOCKS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form header hr "
    "html legend li main menu nav ol search section summary table tbody tfoot thead tr ul".split())
EMPTY = {"hr"}
# What an opening tag ends when it is still open.
ENDS = {"li": TEXT_BLOCKS | {"li"}, "dt": TEXT_BLOCKS | {"dt", "dd"}, "dd": TEXT_BLOCKS | {"dt", "dd"}, "tr": TEXT_BLOCKS | {"tr"}}
# Words apart in the source stay apart in the text at these tags.
SPACES = {"br", "td", "th", "img"}

ARTICLE_TAGS, MAIN_TAGS = {"article"}, {"main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "search"}
# Words in the class, id or role of elements that surround an article.
BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement adverts advertising sponsor sponsored promo promotion banner outbrain taboola "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "footer copyright contentinfo colophon legal disclaimer "
    "sidebar aside widget widgets related recommended recommendations trending complementary "
    "cookie cookies consent gdpr notice alert popup modal dialog overlay newsletter subscribe subscription paywall "
    "comment comments disqus respond reply replies discussion "
    "share sharing social search login signin signup register form".split())
# These surround an article, but inside one they hold its title.
HEADER_NAMES = {"header", "masthead"}
ARTICLE_NAMES = {"article", "post", "entry", "story", "content", "main"}

# How strongly a block is pulled to one kind.
SURE, INSIDE_ARTICLE, LIKELY, SLIGHT = 30, 8, 3, 1
# What it costs to part blocks that follow each other, and blocks of the same parent.
FOLLOWING, SAME_PARENT = 1, 2
LONG_WORDS = 12


@dataclass
class Element:
    tag: str
    above: int
    names: set[str] = field(default_factory=set)
    hidden: bool = False
    chars: int = 0
    titled: bool = False


@dataclass
class Block:
    parent: int
    heading: bool
    text: str
    linked: int


def _names(attributes: str) -> tuple[set[str], bool]:
    """Words in an element's class, id and role, and whether it is hidden."""
    words, hidden = set(), False
    for name, *values in NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            words.update(w.lower() for w in NAME_WORD.findall(value))
        elif name == "style":
            hidden = hidden or bool(HIDDEN_STYLE.search(value))
        else:
            hidden = hidden or name == "hidden" or value.lower() == "true"
    return words, hidden


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The page's block elements and its blocks of text, in page order.

    Tags needn't be closed or match: an end tag ends what it can, and the end of the page
    ends the rest.
    """
    elements, blocks, open_elements = [Element("", -1)], [], [0]
    parts: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(open_elements[-1], elements[open_elements[-1]].tag in TEXT_BLOCKS - {"p", "pre"}, text, linked))
        parts.clear()
        linked = 0

    at = 0
    for markup in MARKUP.finditer(html):
        text, at = html[at : markup.start()], markup.end()
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        closing, tag = markup[2], (markup[3] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag in SPACES:
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                found = next((k for k in range(len(open_elements) - 1, 0, -1) if elements[open_elements[k]].tag == tag), None)
                if found:
                    del open_elements[found:]
                continue
            while elements[open_elements[-1]].tag in ENDS.get(tag, TEXT_BLOCKS):
                open_elements.pop()
            if tag not in EMPTY:
                elements.append(Element(tag, open_elements[-1], *(_names(markup[4]) if markup[4] else ())))
                open_elements.append(len(elements) - 1)
    parts.append(html[at:])
    end_block()
    return elements, blocks


def _places(elements: list[Element], blocks: list[Block]) -> list[str]:
    """For each element what it says of the text in it: ``boilerplate``, ``article``, ``main`` or nothing.

    An element that holds the page's title and most of its text isn't boilerplate, whatever
    its names.
    """
    for b in blocks:
        elements[b.parent].chars += len(b.text)
        elements[b.parent].titled |= elements[b.parent].tag == "h1"
    for e in reversed(elements[1:]):
        elements[e.above].chars += e.chars
        elements[e.above].titled |= e.titled
    places = [""]
    for e in elements[1:]:
        around = places[e.above]
        surrounds = e.tag in BOILERPLATE_TAGS or e.hidden or not e.names.isdisjoint(BOILERPLATE_NAMES)
        if around != "article":
            surrounds = surrounds or e.tag == "header" or not e.names.isdisjoint(HEADER_NAMES)
        if around == "boilerplate" or surrounds and not (e.titled and 2 * e.chars > elements[0].chars):
            places.append("boilerplate")
        elif around == "article" or e.tag in ARTICLE_TAGS:
            places.append("article")
        else:
            places.append("main" if around == "main" or e.tag in MAIN_TAGS or not e.names.isdisjoint(ARTICLE_NAMES) else "")
    return places


def _pull(block: Block, place: str, best: str) -> int:
    """How strongly a block looks like content (above 0) or boilerplate (below); ``best`` is the page's best place."""
    if place == "boilerplate":
        return -SURE
    if 2 * block.linked > len(block.text):
        looks = -LIKELY
    elif block.text.startswith(("©", "Copyright ")):
        looks = -LIKELY
    else:
        looks = LIKELY if block.text.count(" ") >= LONG_WORDS - 1 else SLIGHT
    if place == "article" or place == best == "main":
        return INSIDE_ARTICLE + looks
    if best == "article" and place == "main":
        return looks
    return looks if not best else looks - INSIDE_ARTICLE


def main_text(html: str | None) -> str:
    """The page's main text, one line a block; empty for a page without any."""
    elements, blocks = page_blocks(html or "")
    places = _places(elements, blocks)
    of_blocks = [places[b.parent] for b in blocks]
    best = next((p for p in ("article", "main") if p in of_blocks), "")
    graph = FlowGraph([_pull(b, place, best) for b, place in zip(blocks, of_blocks)])
    last: dict[int, int] = {}
    for k, b in enumerate(blocks):
        if k:
            graph.join(k - 1, k, FOLLOWING)
        # Text elements hold one block, so their parent is the one that blocks share.
        parent = elements[b.parent].above if elements[b.parent].tag in TEXT_BLOCKS | {"li"} else b.parent
        if parent in last:
            graph.join(last[parent], k, SAME_PARENT)
        last[parent] = k
    return "\n".join(b.text for b, stays in zip(blocks, graph.positive_side()) if stays)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extracted_text(html: Column) -> Column:
    """The main text of each page; a null or empty page, or one without a main text, gives an empty text."""
    return F.arrow_udf(_main_texts, StringType())(html)


def page_texts_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``folder`` and its length in characters."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    texts = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

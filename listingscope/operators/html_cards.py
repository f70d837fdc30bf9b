"""Listing cards from raw result-page HTML, as a Spark table function.

A result page holds zero or more ``.listingCard`` elements.  For each card
the extractor takes the first descendant matching each field selector and
returns its raw text; turning that text into typed fields is left to native
Spark expressions (``functions.fields``), so Python only does what Spark
cannot: build an HTML tree.

Tree building follows the parts of the HTML standard that real result pages
need: entities are decoded, comment and script content is not markup, void
elements have no content, an open ``li`` is closed by the next ``li``, an
open ``p`` is closed by a block element, and an end tag closes every element
opened after its match (an unmatched end tag is ignored).  Cards left open by
an unclosed ``div`` therefore nest, as in a browser.

The work runs in ``mapInPandas``: each task parses its own pages from Arrow
batches, nothing passes through the driver, and no shuffle is needed.  Only
the page id, URL and HTML columns are read.  Pages are large, so the session's
Arrow batches are set to few rows: a task then holds few pages at a time.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Class that marks a listing card.
CARD_CLASS = "listingCard"

# Field selectors within a card, written as (class of the element or of an
# ancestor, tag of the element).  They stand for the CSS selectors
# ``.lc-title``, ``.price strong``, ``.lc-location``, ``.lc-typologyTag`` and
# ``.publisher strong``; the link is the first ``a`` whose href contains
# ``/casa-en``.
TITLE_SELECTOR = ("lc-title", None)
PRICE_SELECTOR = ("price", "strong")
LOCATION_SELECTOR = ("lc-location", None)
TYPOLOGY_SELECTOR = ("lc-typologyTag", None)
PUBLISHER_SELECTOR = ("publisher", "strong")
FIELD_SELECTORS = [TITLE_SELECTOR, PRICE_SELECTOR, LOCATION_SELECTOR, TYPOLOGY_SELECTOR, PUBLISHER_SELECTOR]
LINK_HREF_PART = "/casa-en"
# Classes that a field's element has above it.
OUTER_CLASSES = frozenset(cls for cls, tag in FIELD_SELECTORS if tag)

VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source "
                          "track wbr keygen".split())
# Start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div "
                             "dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                             "header hgroup hr li main menu nav ol p pre section table ul "
                             "dd dt".split())
# Elements an end tag does not look past when searching for its match.
SCOPE_BOUNDARIES = frozenset("applet caption html table td th marquee object template".split())
TABLE_BOUNDARIES = frozenset(("table", "template"))
LIST_BOUNDARIES = SCOPE_BOUNDARIES | {"ul", "ol"}
DEFINITION_BOUNDARIES = SCOPE_BOUNDARIES | {"dl"}
PARAGRAPH_BOUNDARIES = SCOPE_BOUNDARIES | {"button"}
# Start tags that close open elements of the same part of a table or list of
# choices: what they close, and the element that holds that part.
CLOSES_SIBLINGS = {
    "td": (("td", "th"), "table"), "th": (("td", "th"), "table"), "tr": (("tr",), "table"), "option": (("option",), "select"),
}
# Elements whose text is not page text.
NON_TEXT = frozenset("script style template".split())
# Elements that hold text alone, in which only entities are decoded.
PLAIN_TEXT = ("title", "textarea")

# Pages whose cards a task holds before it hands them on.
PAGES_AT_A_TIME = 100

# Pages of an Arrow batch at most, all of which a task holds.
PAGES_PER_BATCH = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Tags as nearly all are written: a name and attributes in double quotes.
PLAIN_TAG = re.compile(r'''<(?:/([a-zA-Z][a-zA-Z0-9]*)|([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][-a-zA-Z0-9_]*="[^"]*")*)[ \t\n\r\f]*)>''')
PLAIN_ATTRIBUTE = re.compile(r'''([a-zA-Z][-a-zA-Z0-9_]*)="([^"]*)"''')

CARD_FIELDS = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("typology_text", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("error", T.StringType()),
])


class Element:
    """An element that knows which ``OUTER_CLASSES`` its content is in (``inner``) but not its parent.

    Without references back up a tree is no cycle, so its memory is free as soon as its page is done.
    """

    __slots__ = ("tag", "attrs", "classes", "children", "inner")

    def __init__(self, tag: str, attrs: dict[str, str | None], classes: Sequence[str], outer: frozenset[str]):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children: list = []
        self.inner = outer if not classes or OUTER_CLASSES.isdisjoint(classes) else outer.union(OUTER_CLASSES.intersection(classes))


class Card(Element):
    """A card with the first element in it for each field selector, and its link."""

    __slots__ = ("depth", "found", "link")

    def __init__(self, *element):
        super().__init__(*element)
        self.depth = 0  # its place among the open elements
        self.found: dict[tuple, Element] = {}
        self.link: str | None = None


class Page(Element):
    """The root of a page's tree, with its cards in document order."""

    __slots__ = ("cards",)

    def __init__(self):
        super().__init__("#document", {}, (), frozenset())
        self.cards: list[Card] = []


class TreeBuilder(HTMLParser):
    """Builds an element tree with the recovery rules described above, and finds its cards and their fields.

    All open cards are above a new element.  So the first match of a selector
    is that of every open card without one, and no card is searched later.
    """

    CDATA_CONTENT_ELEMENTS = (*HTMLParser.CDATA_CONTENT_ELEMENTS, *PLAIN_TEXT)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Page()
        self.stack: list[Element] = [self.root]
        self.lacking: dict = {wanted: [] for wanted in (*FIELD_SELECTORS, LINK_HREF_PART)}  # cards without a match yet
        self.open: dict[str, int] = defaultdict(int)  # elements in the stack by tag

    def parse_starttag(self, i):
        """Handle the start tag at ``i`` and the plain tags and text that follow; returns where they end.

        The parser's own way through a tag allows for every spelling and takes
        several times as long.  It gets the tags that are not plain.
        """
        html, start, stack = self.rawdata, i, self.stack
        while tag := PLAIN_TAG.match(html, i):
            end, name, attrs = tag.groups()
            if end:
                if end == stack[-1].tag:
                    stack.pop()
                    self.open[end] -= 1
                else:
                    self.handle_endtag(end.lower())
            else:
                name = name.lower()
                if name in self.CDATA_CONTENT_ELEMENTS:
                    break
                pairs = PLAIN_ATTRIBUTE.findall(attrs) if attrs else ()
                self.handle_starttag(name, [(key.lower(), unescape(value)) for key, value in pairs] if pairs else pairs)
            i = tag.end()
            text_end = html.find("<", i)
            if text_end < 0:
                return i
            if text_end > i:
                self.handle_data(unescape(html[i:text_end]))
                i = text_end
        return i if i > start else super().parse_starttag(i)

    def parse_marked_section(self, i, report=1):
        # HTML has no marked sections: ``<![`` starts a comment that ends at the next ``>``.
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        # Nothing asks for line numbers, so lines need no counting.
        return j

    def _close_to(self, tag: str, boundaries: frozenset) -> bool:
        if not self.open[tag]:
            return False
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                for element in self.stack[i:]:
                    self.open[element.tag] -= 1
                del self.stack[i:]
                return True
            if name in boundaries:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_to("li", LIST_BOUNDARIES)
        elif tag in ("dd", "dt"):
            if not self._close_to("dd", DEFINITION_BOUNDARIES):
                self._close_to("dt", DEFINITION_BOUNDARIES)
        elif tag in CLOSES_SIBLINGS:
            siblings, holder = CLOSES_SIBLINGS[tag]
            for sibling in siblings:
                self._close_to(sibling, frozenset({holder, "template"}))
        if self.open["p"] and tag in CLOSES_PARAGRAPH:
            self._close_to("p", PARAGRAPH_BOUNDARIES)
        parent = self.stack[-1]
        found = dict(reversed(attrs)) if attrs else {}  # the first of a name counts
        classes = (found.get("class") or "").split() if found else ()
        is_card = CARD_CLASS in classes
        element = (Card if is_card else Element)(tag, found, classes, parent.inner)
        parent.children.append(element)
        if self.root.cards and (found or parent.inner):
            self._note_field(element, parent.inner)
        if is_card:
            element.depth = len(self.stack)
            self.root.cards.append(element)
            for cards in self.lacking.values():
                cards.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)
            self.open[tag] += 1

    def _note_field(self, element: Element, outer: frozenset[str]) -> None:
        """Give the element to the open cards that lack a field or link like it."""
        for selector in FIELD_SELECTORS:
            cls, tag = selector
            if self.lacking[selector] and (cls in element.classes if tag is None else element.tag == tag and cls in outer):
                for card in self._open_cards_without(selector):
                    card.found[selector] = element
        if element.tag == "a" and self.lacking[LINK_HREF_PART] and LINK_HREF_PART in (element.attrs.get("href") or ""):
            for card in self._open_cards_without(LINK_HREF_PART):
                card.link = element.attrs["href"]

    def _open_cards_without(self, wanted: tuple | str) -> list[Card]:
        """The open cards that lack what is wanted, no longer listed as such; closed ones are dropped."""
        cards, self.lacking[wanted] = self.lacking[wanted], []
        return [card for card in cards if card.depth < len(self.stack) and self.stack[card.depth] is card]

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on a non-void element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        # The end of a table or row also ends the cells left open in it.
        boundaries = TABLE_BOUNDARIES if tag in ("table", "tr") else SCOPE_BOUNDARIES
        self._close_to(tag, boundaries)

    def handle_data(self, data):
        current = self.stack[-1]
        if current.tag in NON_TEXT:
            return
        if current.tag in PLAIN_TEXT:
            data = unescape(data)
        children = current.children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse(html: str) -> Page:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_text(node: Element) -> Iterator[str]:
    """Text nodes under ``node`` in document order, script and style excluded."""
    pending = list(reversed(node.children))
    while pending:
        child = pending.pop()
        if isinstance(child, str):
            yield child
        elif child.tag not in NON_TEXT:
            pending.extend(reversed(child.children))


def stripped_text(node: Element) -> str:
    """Each text node stripped, joined with nothing between."""
    return "".join(s.strip() for s in iter_text(node) if s.strip())


def all_text(node: Element) -> str:
    return "".join(iter_text(node))


def cards_of(page: Page) -> list[Card]:
    return page.cards


def card_fields(card: Card) -> tuple:
    """Raw field text of one card, from the first element of each selector; a missing one gives None."""
    def text_of(selector, text=stripped_text):
        return text(card.found[selector]) if selector in card.found else None

    return (text_of(TITLE_SELECTOR), text_of(PRICE_SELECTOR), text_of(LOCATION_SELECTOR),
            text_of(TYPOLOGY_SELECTOR, all_text), text_of(PUBLISHER_SELECTOR), card.link)


def _small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in slices of few pages, so that few pages' cards are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_A_TIME):
            yield batch.iloc[start:start + PAGES_AT_A_TIME]


def _extract_batches(batches: Iterator[pd.DataFrame], keep: list[str]) -> Iterator[pd.DataFrame]:
    for batch in _small(batches):
        out = []
        for record in batch.itertuples(index=False):
            carried = tuple(getattr(record, c) for c in keep)
            html = record.html
            if html is None or (isinstance(html, float) and pd.isna(html)):
                continue
            try:
                cards = cards_of(parse(html))
            except Exception as exc:
                out.append(carried + (None,) * 7 + (f"page: {type(exc).__name__}: {exc}",))
                continue
            for pos, card in enumerate(cards):
                try:
                    out.append(carried + (pos,) + card_fields(card) + (None,))
                except Exception as exc:
                    out.append(carried + (pos,) + (None,) * 6
                               + (f"card: {type(exc).__name__}: {exc}",))
        yield pd.DataFrame(out, columns=keep + CARD_FIELDS.fieldNames())


def _count_batches(batches: Iterator[pd.DataFrame], keep: list[str]) -> Iterator[pd.DataFrame]:
    for batch in _small(batches):
        out = []
        for record in batch.itertuples(index=False):
            carried = tuple(getattr(record, c) for c in keep)
            html = record.html
            if html is None or (isinstance(html, float) and pd.isna(html)):
                out.append(carried + (0, None))
                continue
            try:
                out.append(carried + (len(cards_of(parse(html))), None))
            except Exception as exc:
                out.append(carried + (0, f"page: {type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=keep + ["cards", "error"])


def _in_small_batches(pages: DataFrame) -> DataFrame:
    """The pages, which the session from now on hands to Python in small batches."""
    conf = pages.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= PAGES_PER_BATCH:
        conf.set(BATCH_ROWS, str(PAGES_PER_BATCH))
    return pages


def spread(pages: DataFrame) -> DataFrame:
    """Give every core pages to parse.

    A few large Parquet files can scan as fewer partitions than there are
    cores, which would leave the parser on one core.  Only then are the
    pages dealt round-robin over the default parallelism; a large input
    already scans as many partitions and is left as it is.  Meant for a
    direct table scan: counting partitions is free there, while on a plan
    with a shuffle it would run that shuffle early.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        return pages.repartition(parallelism)
    return pages


def extract_cards(pages: DataFrame, keep: tuple[str, ...] = ("page_id",),
                  spread_scan: bool = True) -> DataFrame:
    """One row per card: the ``keep`` columns, ``card_pos``, raw fields, ``error``.

    A page or card that fails to parse gives a row with ``error`` set (and
    ``card_pos`` null for a whole page); the other pages go on.  Null HTML
    and pages without cards give no rows.  ``spread_scan`` spreads a direct
    table scan over the cores (see ``spread``); pass False for derived pages.
    """
    keep = list(keep)
    source = _in_small_batches(pages.select(*keep, "html"))
    source = spread(source) if spread_scan else source
    schema = T.StructType([source.schema[c] for c in keep] + list(CARD_FIELDS.fields))
    return source.mapInPandas(lambda it: _extract_batches(it, keep), schema)


def count_cards(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per page: the ``keep`` columns, ``cards`` and ``error``."""
    keep = list(keep)
    source = spread(_in_small_batches(pages.select(*keep, "html")))
    schema = T.StructType([source.schema[c] for c in keep]
                          + [T.StructField("cards", T.IntegerType()),
                             T.StructField("error", T.StringType())])
    return source.mapInPandas(lambda it: _count_batches(it, keep), schema)


# Ship this module's code with the task so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into flat blocks of text at its block-level tags. Each block is
described by its number of words and its link density, the same two figures of the
blocks before and after it, and where the page puts it (inside a menu, header,
footer, sidebar, notice, advert, form or comment section; inside an article; a
heading). A decision tree trained on the labelled blocks in :data:`LABELLED` says
which blocks belong to the article; those are joined in page order.

Pages are parsed one at a time inside Spark tasks; no page meets another, so
nothing is shuffled.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Tags that never hold article text.
SKIPPED = frozenset("script style noscript template svg math head title iframe object select datalist textarea button canvas audio video".split())

#: Those of them that hold no tags: without an end tag, all that follows is theirs.
RAW = frozenset("script style title iframe textarea".split())

#: Tags that end a text block where they start and where they end.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Tags, and words in class, id or role attributes, that mark page furniture.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer sidebar aside complementary widget related recommended notice cookie cookies consent gdpr alert popup modal "
    "newsletter subscribe signup login search share sharing social comment comments respond reply replies disqus pagination pager contentinfo".split()
)
#: Words that tell a wrapper around the page ("has-sidebar") from the furniture itself.
LAYOUT_WORDS = frozenset("wrap wrapper container site page layout has with no open closed enabled disabled".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article main content post story entry".split())

#: How firmly a place is furniture. Wrappers and forms may hold the whole page, so anything that is
#: named as an article ends them; a header without an end tag is ended by an article's tag alone.
NONE, LAYOUT, OPEN, FIRM = range(4)

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+>",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_CLOSERS: dict[str, re.Pattern] = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in SKIPPED}

#: What the tree sees of a block.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article", "heading")

#: Made-up blocks of typical pages in the order of FEATURES, and 1 for article text.
LABELLED = (
    # menus, headers, footers, notices, adverts, forms and comments that the page marks as such
    ((1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), 0), ((1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), 0), ((2, 1.0, 2, 1.0, 8, 0.0, 1, 0, 0), 0),
    ((14, 0.0, 2, 1.0, 9, 0.0, 1, 0, 0), 0), ((22, 0.0, 1, 1.0, 60, 0.0, 1, 0, 0), 0), ((12, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0), 0),
    ((45, 0.0, 12, 0.0, 38, 0.0, 1, 0, 0), 0), ((38, 0.1, 45, 0.0, 0, 0.0, 1, 0, 0), 0), ((6, 0.0, 3, 1.0, 4, 1.0, 1, 0, 1), 0),
    ((30, 0.0, 70, 0.0, 25, 0.0, 1, 1, 0), 0), ((25, 0.0, 30, 0.0, 3, 0.5, 1, 1, 0), 0), ((4, 1.0, 90, 0.0, 5, 1.0, 1, 1, 0), 0),
    ((3, 0.0, 90, 0.0, 25, 0.0, 1, 1, 1), 0), ((120, 0.0, 40, 0.0, 15, 0.0, 1, 0, 0), 0), ((90, 0.0, 110, 0.0, 60, 0.0, 1, 1, 0), 0),
    # paragraphs, headings, lists and short lines of marked articles
    ((9, 0.0, 14, 0.0, 60, 0.0, 0, 1, 1), 1), ((60, 0.0, 9, 0.0, 45, 0.0, 0, 1, 0), 1), ((45, 0.1, 60, 0.0, 1, 0.0, 0, 1, 0), 1),
    ((1, 0.0, 45, 0.0, 70, 0.0, 0, 1, 0), 1), ((2, 0.0, 9, 0.0, 0, 0.0, 0, 1, 0), 1), ((5, 0.0, 70, 0.0, 6, 0.0, 0, 1, 0), 1),
    ((6, 0.3, 5, 0.0, 80, 0.0, 0, 1, 0), 1), ((3, 0.0, 0, 0.0, 2, 0.0, 0, 1, 1), 1), ((250, 0.0, 3, 0.0, 12, 0.0, 0, 1, 0), 1),
    ((4, 1.0, 80, 0.0, 90, 0.0, 0, 1, 0), 1), ((12, 0.5, 40, 0.0, 30, 0.0, 0, 1, 0), 1), ((1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 0), 1),
    ((15, 0.0, 14, 0.0, 16, 0.0, 0, 1, 0), 1), ((30, 0.0, 2, 1.0, 8, 0.0, 0, 1, 0), 1), ((7, 0.0, 2, 1.0, 2, 1.0, 0, 1, 0), 1),
    # the same before and after lists of links
    ((40, 0.0, 60, 0.0, 2, 1.0, 0, 1, 0), 1), ((12, 0.0, 50, 0.0, 3, 1.0, 0, 1, 0), 1), ((25, 0.0, 5, 1.0, 4, 1.0, 0, 1, 0), 1),
    ((70, 0.1, 30, 0.0, 1, 1.0, 0, 1, 0), 1), ((2, 0.0, 30, 0.0, 3, 1.0, 0, 1, 0), 1), ((9, 0.0, 2, 1.0, 1, 1.0, 0, 1, 1), 1),
    ((1, 0.0, 2, 1.0, 4, 1.0, 0, 1, 0), 1), ((16, 0.2, 3, 1.0, 2, 1.0, 0, 1, 0), 1), ((90, 0.0, 0, 0.0, 5, 1.0, 0, 1, 0), 1),
    # runs of links inside marked articles
    ((3, 1.0, 3, 1.0, 4, 1.0, 0, 1, 0), 0), ((4, 1.0, 2, 1.0, 3, 1.0, 0, 1, 0), 0), ((2, 1.0, 4, 1.0, 2, 1.0, 0, 1, 0), 0),
    # pages that mark nothing: article text
    ((55, 0.0, 7, 0.0, 48, 0.0, 0, 0, 0), 1), ((48, 0.05, 55, 0.0, 62, 0.0, 0, 0, 0), 1), ((24, 0.0, 62, 0.0, 33, 0.0, 0, 0, 0), 1),
    ((33, 0.2, 24, 0.0, 5, 0.0, 0, 0, 0), 1), ((18, 0.0, 30, 0.0, 40, 0.0, 0, 0, 0), 1), ((130, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0), 1),
    ((7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1), 1), ((4, 0.0, 50, 0.0, 64, 0.0, 0, 0, 1), 1), ((6, 0.0, 1, 1.0, 28, 0.0, 0, 0, 1), 1),
    ((5, 0.0, 48, 0.0, 52, 0.0, 0, 0, 0), 1), ((8, 0.0, 36, 0.0, 41, 0.0, 0, 0, 0), 1), ((3, 0.0, 33, 0.0, 47, 0.0, 0, 0, 0), 1),
    ((60, 0.0, 40, 0.0, 2, 1.0, 0, 0, 0), 1), ((30, 0.0, 55, 0.0, 3, 1.0, 0, 0, 0), 1), ((28, 0.1, 2, 1.0, 1, 1.0, 0, 0, 0), 1),
    ((21, 0.0, 38, 0.0, 2, 1.0, 0, 0, 0), 1), ((75, 0.2, 3, 1.0, 4, 1.0, 0, 0, 0), 1),
    # pages that mark nothing: everything else
    ((1, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), 0), ((2, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), 0), ((3, 1.0, 2, 1.0, 7, 0.0, 0, 0, 0), 0),
    ((12, 0.9, 3, 1.0, 50, 0.0, 0, 0, 0), 0), ((25, 0.8, 60, 0.0, 20, 0.9, 0, 0, 0), 0), ((40, 0.7, 2, 1.0, 2, 1.0, 0, 0, 0), 0),
    ((5, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), 0), ((4, 0.0, 33, 0.0, 0, 0.0, 0, 0, 0), 0), ((8, 0.2, 40, 0.0, 2, 1.0, 0, 0, 0), 0),
    ((2, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1), 0), ((3, 0.0, 4, 0.0, 5, 0.0, 0, 0, 0), 0), ((6, 0.0, 0, 0.0, 4, 1.0, 0, 0, 0), 0),
)


def train_tree(rows: tuple = LABELLED, depth: int = 7) -> tuple | int:
    """A decision tree as nested ``(feature, bound, at most, above)``; leaves are 0 or 1.

    Each node takes the split with the least Gini impurity, the first one on ties.
    """
    ones = sum(label for _, label in rows)
    if depth == 0 or ones in (0, len(rows)):
        return int(2 * ones >= len(rows))
    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            left = [label for x, label in rows if x[feature] <= bound]
            impurity = sum(p * (n - p) / n for n, p in ((len(left), sum(left)), (len(rows) - len(left), ones - sum(left))))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, bound
    if best is None:
        return int(2 * ones >= len(rows))
    _, feature, bound = best
    return (
        feature,
        bound,
        train_tree(tuple(r for r in rows if r[0][feature] <= bound), depth - 1),
        train_tree(tuple(r for r in rows if r[0][feature] > bound), depth - 1),
    )


def keeps(tree: tuple | int, block: tuple) -> bool:
    while not isinstance(tree, int):
        feature, bound, low, high = tree
        tree = low if block[feature] <= bound else high
    return tree == 1


@functools.lru_cache(maxsize=8192)
def _place(tag: str, attrs: str, outer: tuple[int, bool]) -> tuple[int, bool]:
    """How firmly text inside this tag stands in page furniture, and whether it stands in an article."""
    furniture, article = outer
    names: set[str] = set()
    written = False  # a class such as entry-content says more than the marks beside it
    for found in _NAMES.findall(attrs):
        for name in "".join(found).split():
            words = {x.lower() for x in _WORD.findall(name)}
            names |= words
            written = written or len(words) > 1 and words <= ARTICLE_WORDS
    marks = set() if written else names & FURNITURE_WORDS
    if article:  # an article's own header holds its title
        marks -= {"header", "banner"}
    if (tag == "main" and not marks) or (tag == "article" and furniture <= OPEN and "comment" not in names):
        furniture = NONE
    elif furniture == LAYOUT and names & ARTICLE_WORDS and not marks:
        furniture = NONE
    if tag not in ARTICLE_TAGS and tag != "body":
        if marks:
            furniture = max(furniture, LAYOUT if names & LAYOUT_WORDS else FIRM)
        if tag in FURNITURE_TAGS and not (tag == "header" and article):
            furniture = max(furniture, {"form": LAYOUT, "header": OPEN}.get(tag, FIRM))
    if _HIDDEN.search(attrs):
        furniture = FIRM
    return furniture, article or tag in ARTICLE_TAGS or bool(names & ARTICLE_WORDS and not marks)


def blocks(page: str) -> list[tuple[str, float, bool, bool, bool]]:
    """Text, link density, in furniture, in an article, and heading, of each flat block."""
    found: list[tuple[str, float, bool, bool, bool]] = []
    stack: list[tuple[str, tuple[int, bool]]] = []
    place, text, linked, links, heading, at = (NONE, False), [], 0, 0, False, 0

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                size = len("".join("".join(text).split()))
                found.append((joined, min(1.0, linked / max(1, size)), place[0] > NONE, place[1], heading))
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            if links:
                linked += len("".join(piece.split()))

    while m := _TOKEN.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in SKIPPED:
            if not m["end"] and not m["attrs"].endswith("/"):
                closer = _CLOSERS[tag].search(page, at)
                at = closer.end() if closer else (len(page) if tag in RAW else at)
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            links = 0 if m["end"] else 1
        elif tag in BLOCK:
            close()
            links = 0
            if tag[0] == "h" and tag[1:].isdigit():
                heading = not m["end"]
            if tag in VOID:
                continue
            if m["end"]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        place = stack[k][1]
                        del stack[k:]
                        break
            else:
                while stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag in ("li", "td", "th", "tr", "dt", "dd"):
                    place = stack.pop()[1]
                stack.append((tag, place))
                place = _place(tag, m["attrs"], place)
    add(page[at:])
    close()
    return found


def main_text(page: str | None, tree: tuple | int) -> str:
    """The article's blocks, joined by line breaks; empty for a null or empty page."""
    found = blocks(page) if page else []
    sizes = [(0, 0.0), *((len(b[0].split()), b[1]) for b in found), (0, 0.0)]
    kept = [
        b[0]
        for k, b in enumerate(found)
        if keeps(tree, (*sizes[k + 1], *sizes[k], *sizes[k + 2], int(b[2]), int(b[3]), int(b[4])))
    ]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the markup column ``page`` replaced by the article text in ``text``.

    Null and empty pages, and pages without an article, give an empty text. All other
    columns stay as they are, one row per row; a column that is already called
    ``text`` is replaced.
    """
    tree = train_tree()
    kept = [c for c in pages.columns if c not in (page, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), tree) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], names=[*kept, text])

    source = pages.select(*[pages[c] for c in kept], pages[page])
    schema = pages.select(*[pages[c] for c in kept]).schema.add(text, "string")
    return source.mapInArrow(extract, schema)

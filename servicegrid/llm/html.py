"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and commas. Its parent receives them in full,
its grandparent half and higher ancestors less; an element's total is discounted by the
share of its text inside links. The best container is kept with those siblings that score
well themselves, are plain paragraphs or are further blocks of its own class. Navigation, page headers and footers, sidebars, forms,
scripts, and elements named for adverts, notices or comments count for nothing and are
left out wherever they stand. A name counts only if all its words fit, and never that of a marked
article or of an element with most of the page's text outside links: there the scores decide.

Defined results: a page without main text (NULL, empty, only boilerplate) gives the
empty string. Unclosed and stray tags are read as browsers do for common cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "script style noscript template head nav header footer aside form button select textarea iframe svg canvas "
    "object menu dialog".split()
)
PARAGRAPHS = frozenset("p pre blockquote li td dd h1 h2 h3 h4 h5 h6 div section article main body".split())
# Words that name elements without article text, in roles, classes and ids.
BOILERPLATE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|"
    r"disqus|replies|respond|sidebar|widget|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|related|recommended|"
    r"share|sharing|social|toolbar|pagination|pager|contentinfo|complementary|search"
)
# Words that may stand beside them: `advert-box` is an advert, `content-sidebar-wrap` holds more than a sidebar.
COMPANIONS = frozenset(
    "area articles bar block body box buttons container form header icons inner item items left links list main message page "
    "panel posts reader right section signup site slot stories text thread top unit user users wrapper".split()
)
PAGE_HEADERS = re.compile(r"(?:site|page|main)[-_]?header|side-bar")
# A new paragraph, list item or cell closes an open one of its kind.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = frozenset("ul ol dl table body article section div".split())
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "children", "skipped", "named", "classes", "score", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, named: bool = False, classes: str = ""):
        self.tag, self.parent, self.skipped, self.named, self.classes = tag, parent, skipped, named, classes
        self.children: list[Element | str] = []
        self.score = 0.0
        self.chars = self.link_chars = 0


def _names_boilerplate(name: str) -> bool:
    words = [w for w in re.split("[-_]+", name.lower()) if w]
    known = [bool(BOILERPLATE.fullmatch(w)) for w in words]
    return bool(PAGE_HEADERS.fullmatch(name.lower())) or (any(known) and all(k or w in COMPANIONS for k, w in zip(known, words)))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("body", None, False)
        self.elements = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.here.children.append("\n")
            return
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close_open("p", {"p"})
        if tag in CLOSES:
            self._close_open(tag, CLOSES[tag])
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        named = tag not in ("article", "main") and any(map(_names_boilerplate, names))
        skipped = self.here.skipped or tag in SKIPPED or any(k == "hidden" for k, _ in attrs)
        classes = " ".join(v for k, v in attrs if k == "class" and v)
        element = Element(tag, self.here, skipped, named, classes)
        self.here.children.append(element)
        self.elements.append(element)
        self.here = element

    def handle_endtag(self, tag: str) -> None:
        element = self.here
        while element.parent is not None and element.tag != tag:
            if element.tag in SCOPES and tag in INLINE | {"p", "li"}:
                return
            element = element.parent
        if element.parent is not None:
            self.here = element.parent

    def handle_data(self, data: str) -> None:
        self.here.children.append(data)

    def _close_open(self, tag: str, kinds: set[str]) -> None:
        """Leave the nearest open element of `kinds`, unless a container lies between."""
        element = self.here
        while element.parent is not None and element.tag not in SCOPES:
            if element.tag in kinds:
                self.here = element.parent
                return
            element = element.parent


def _skip_named(elements: list[Element]) -> None:
    """Skip elements by name, except those with most of the page's text outside links."""
    if not any(e.named for e in elements):
        return
    plain = {id(e): 0 for e in elements}
    for element in reversed(elements):
        if element.skipped or element.tag == "a":
            continue
        plain[id(element)] += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        if element.parent is not None:
            plain[id(element.parent)] += plain[id(element)]
    most = plain[id(elements[0])] / 2
    for element in elements:
        by_name = element.named and plain[id(element)] <= most
        element.skipped = element.skipped or by_name or (element.parent is not None and element.parent.skipped)


def _score(elements: list[Element]) -> None:
    # Children follow their parents in `elements`, so the reverse order sums upwards.
    own: dict[int, list[str]] = {}
    for element in elements:
        if element.skipped:
            continue
        block = element
        while block.tag in INLINE and block.parent is not None:
            block = block.parent
        own.setdefault(id(block), []).extend(c for c in element.children if isinstance(c, str))
    for element in reversed(elements):
        if element.skipped:
            continue
        element.chars += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        if element.tag == "a":
            element.link_chars = element.chars
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    for element in elements:
        text = "".join(own.get(id(element), ())).strip()
        if element.skipped or not text or element.tag not in PARAGRAPHS:
            continue
        density = element.link_chars / element.chars if element.chars else 0.0
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - density)
        share, ancestor = 1.0, element.parent or element
        for level in range(1, 6):
            while ancestor.tag in INLINE and ancestor.parent is not None:
                ancestor = ancestor.parent
            ancestor.score += points * share
            if ancestor.parent is None:
                break
            ancestor, share = ancestor.parent, 1 / (2 * level)


def _blocks(element: Element, out: list[str]) -> None:
    """Append the text of an element in page order; a line feed of its own marks the border of a block."""
    stack: list[Element | str] = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif not node.skipped:
            border = [] if node.tag in INLINE else ["\n"]
            stack += [*border, *reversed(node.children), *border]


def _alike(a: Element, b: Element) -> bool:
    return a.tag == b.tag and a.classes == b.classes


def main_text(html: str | None) -> str:
    """The article of a page as one line of text."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _skip_named(builder.elements)
    _score(builder.elements)

    def value(e: Element) -> float:
        return e.score * (1 - e.link_chars / e.chars) if e.chars else 0.0

    candidates = [e for e in builder.elements if not e.skipped and e.score > 0]
    out: list[str] = []
    if candidates:
        best = max(candidates, key=value)
        # A page that marks its article is taken at its word.
        marked = best
        while marked is not None and marked.tag not in ("article", "main"):
            marked = marked.parent
        best = marked or best
        siblings = best.parent.children if best.parent else [best]
        for sibling in siblings:
            if isinstance(sibling, str) or sibling.skipped:
                continue
            links = sibling.link_chars / sibling.chars if sibling.chars else 1.0
            plain = sibling.tag in ("p", "h1", "h2", "pre", "blockquote") and links < 0.3
            # An article may be split into several blocks, the last of them short.
            plain = plain or (sibling.tag in ("div", "section") and links < 0.3 and _alike(sibling, best))
            if sibling is best or plain or value(sibling) >= max(1.0, SIBLING_SHARE * value(best)):
                _blocks(sibling, out)
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    narrow = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return narrow.mapInArrow(extract, "page_id long, url string, text string")

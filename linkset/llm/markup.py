"""Strip HTML markup from a web page, producing one line of text per block element."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise

# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | {"p"}
_LAYOUT_TAGS = frozenset(
    "html body main article section div form header footer nav aside".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BLOCK_TAGS = HEADING_TAGS | _LAYOUT_TAGS | frozenset(_IMPLIED_END_TAGS)
_BLOCK_TAGS |= frozenset(
    "p br hr pre center blockquote address figure figcaption details".split()
)
_BLOCK_TAGS |= frozenset(
    "ul ol dl menu table caption summary fieldset dialog hgroup".split()
)
_CONTROL_TAGS = frozenset("button select label svg template".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments "
    "replies cookie cookies consent gdpr notice newsletter subscribe signup popup modal "
    "breadcrumb breadcrumbs pagination related share sharing social nav navbar navigation menu "
    "header masthead banner footer sidebar widget copyright complementary contentinfo alert".split()
)
# Words that only describe a container's position or form, as in "ad-slot" and "related-posts".
_LAYOUT_WORDS = frozenset(
    "site page main top bottom left right inline bar box slot unit area block section panel wrap "
    "wrapper container list item items links buttons icons post posts articles stories".split()
)

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element. ``names`` holds its classes, id and role, each split into a set of words."""

    tag: str
    parent: Element | None = None
    names: tuple[frozenset[str], ...] = ()
    is_hidden: bool = False
    #: ``is_furniture`` marks explicit boilerplate. ``is_suspect`` marks possible boilerplate, where
    #: a name merely contains a boilerplate word (e.g. "related-work").
    is_furniture: bool = False
    is_suspect: bool = False
    in_link: bool = False
    in_main: bool = False
    has_blocks: bool = False
    has_title: bool = False
    n_chars: int = 0
    #: The nearest block, nearest layout container and outermost article; each may be this element.
    block: Element | None = None
    box: Element | None = None
    article: Element | None = None
    #: The content root: the enclosing article, or else the nearest container with its own ``h1``.
    story: Element | None = None


@dataclass(slots=True)
class Line:
    """The text of one block. ``length`` counts non-link characters, or is 0 for link-only text."""

    text: str
    length: int
    block: Element
    is_furniture: bool


def parse_text_lines(page: str) -> list[Line]:
    """Return the non-empty lines of a page, excluding scripts, controls and hidden elements."""
    parser = _HtmlParser()
    parser.read(page)
    _classify_elements(parser.elements)
    lines = []
    for fragments in parser.lines:
        visible = [
            (text, element) for text, element in fragments if not element.is_hidden
        ]
        if text := " ".join("".join(text for text, _ in visible).split()):
            block = visible[0][1].block
            n_link_chars = sum(
                len(" ".join(text.split()))
                for text, element in visible
                if element.in_link
            )
            is_link_only = n_link_chars and not any(
                any(map(str.isalnum, text))
                for text, element in visible
                if not element.in_link
            )
            length = 0 if is_link_only else len(text) - n_link_chars
            lines.append(Line(text, length, block, block.is_furniture))
    # Treat consecutive link-only lines as a menu, except headings and paragraphs in a content root.
    for pair in pairwise(lines):
        if not any(
            line.length or line.block.story and line.block.tag in _PROSE_TAGS
            for line in pair
        ):
            pair[0].is_furniture = pair[1].is_furniture = True
    return lines


@dataclass
class _HtmlParser:
    """Builds the element tree, tolerating missing and unmatched end tags as a browser does."""

    elements: list[Element] = field(default_factory=list)
    lines: list[list[tuple[str, Element]]] = field(default_factory=lambda: [[]])
    current: Element | None = None
    n_open: Counter[str] = field(default_factory=Counter)

    def read(self, page: str) -> None:
        self.current = Element("html")
        self.current.block = self.current.box = self.current
        self.elements.append(self.current)
        position = 0
        while markup := _MARKUP_RE.search(page, position):
            self._text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _BLOCK_TAGS and self.lines[-1]:
                self.lines.append([])
            if markup["closes"]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                end_tag = re.compile(rf"(?ai)</{tag}(?=[\s/>])|\Z").search(
                    page, position
                )
                position = end_tag.start()
            elif tag:
                self._open(tag, markup["attributes"])
        self._text(page[position:])

    def _text(self, text: str) -> None:
        if text:
            self.lines[-1].append((html.unescape(text), self.current))
            self.current.n_chars += len(text.strip())

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self.current.block.tag == "p" and tag != "br":
                self._close("p")
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.current.block.tag)
            # Table-based layouts often separate paragraphs with <br> instead of <p>.
            self.current.block.has_blocks |= (
                tag != "br" or self.current.block.tag == "td"
            )
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent = self.current
        element = Element(tag, parent, has_title=tag in ("h1", "main"))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.in_link = parent.in_link
        if attributes:
            attrs = {
                name.lower(): "".join(rest)
                for name, *rest in _ATTRIBUTE_RE.findall(attributes)
            }
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            words = map(_NAME_WORD_RE.findall, names.split())
            element.names = tuple(frozenset(map(str.lower, name)) for name in words)
            element.in_link |= tag == "a" and "href" in attrs
            has_hidden_style = (
                _HIDDEN_STYLE_RE.search(attrs.get("style", "")) is not None
            )
            element.is_hidden = has_hidden_style or "hidden" in attrs
        self.elements.append(element)
        self.current = element
        self.n_open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self.n_open[tag] - 1
        while self.n_open[tag] > remaining >= 0:
            self.n_open[self.current.tag] -= 1
            self.current = self.current.parent


def _classify_elements(elements: list[Element]) -> None:
    """Flag boilerplate and resolve each element's layout container, article and content root."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.n_chars += element.n_chars
        element.parent.has_title |= element.has_title
    for element in descendants:
        parent, tag = element.parent, element.tag
        element.article = parent.article or (element if tag == "article" else None)
        element.in_main = parent.in_main or tag == "main"
        is_container = (
            tag in _LAYOUT_TAGS
            or tag == "td"
            and (element.has_blocks or bool(element.names))
        )
        element.box = element if is_container else parent.box
        # Some pages wrap all content in a form, or in a container with a class like "with-sidebar".
        has_main_content = element.has_title and (
            element.article or 2 * element.n_chars > root.n_chars
        )
        is_boilerplate = _is_boilerplate(element, bool(has_main_content))
        element.is_furniture = parent.is_furniture or is_boilerplate
        has_keyword = any(
            not _BOILERPLATE_WORDS.isdisjoint(name) for name in element.names
        )
        element.is_suspect = (
            parent.is_suspect
            or has_keyword
            and not (has_main_content or element.article)
        )
        is_control = tag in _CONTROL_TAGS or is_boilerplate and tag not in _BLOCK_TAGS
        element.is_hidden |= parent.is_hidden or is_control
    h1_containers = {
        element.box
        for element in descendants
        if element.tag == "h1" and not element.is_furniture
    }
    root.story = root if root in h1_containers else None
    for element in descendants:
        element.story = element.article or (
            element if element in h1_containers else element.parent.story
        )


def _is_boilerplate(element: Element, has_main_content: bool) -> bool:
    tag = element.tag
    # A nested article is treated as a comment on the outer article.
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "article"
        and element.parent.article is not None
    ):
        return True
    if has_main_content or tag in HEADING_TAGS or tag in ("html", "body", "main"):
        return False
    semantic_names = (name - _LAYOUT_WORDS for name in element.names)
    return tag in ("form", "header") or any(
        name and name <= _BOILERPLATE_WORDS for name in semantic_names
    )

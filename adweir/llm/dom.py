"""Parse HTML, even if malformed, into a tree of block elements whose leaves are text blocks.

Content that the markup itself identifies as boilerplate is removed.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^>]*/>)
        .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog".split())
_BLOCK_TAGS = _HEADINGS.union(
    _BOILERPLATE_TAGS,
    "address article blockquote caption center dd details div dl dt fieldset figcaption".split(),
    "figure hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
_WIDGET_TAGS = frozenset("button select object video audio canvas".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that a start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# A class with one of these prefixes describes the page, as in "has-sidebar".
_QUALIFIERS = frozenset("has with without no tag category".split())
# A header with one of these prefixes is part of the article.
_ARTICLE_NAMES = frozenset("article post entry story content".split())
_MAX_DEPTH = 100


class Block(NamedTuple):
    """The text between two block boundaries, with its index in the page and link text length."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. Its ``label`` combines its tag with a normalized class, id or role."""

    tag: str
    label: str
    chrome: frozenset[str] = frozenset()
    children: list["Element | Block"] = field(default_factory=list)
    chars: int = 0
    holds_headline: bool = False


def parse(html: str) -> Element:
    """Parse a page, dropping scripts, styles, hidden elements and explicitly marked boilerplate."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(name.lower())
        elif name:
            builder.start(name.lower(), attributes)
        if text:
            builder.add_text(text)
    root = builder.finish()
    _remove_boilerplate(root, root.chars, in_article=False)
    return root


class _TreeBuilder:
    def __init__(self):
        self._open = [Element("body", "body")]
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(unescape(text))
            self._link_chars += self._in_link and len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                _HEADINGS if tag in _HEADINGS else _IMPLIED_END_TAGS.get(tag, ())
            )
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._close()
            if len(self._open) < _MAX_DEPTH:
                self._open.append(Element(tag, *_classify_element(tag, attributes)))
        elif tag in ("br", "hr"):
            self._end_block()
        elif self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif tag == "a":
            self._in_link = True
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            if tag in _WIDGET_TAGS or (
                attributes and _classify_element(tag, attributes)[1]
            ):
                self._muted_by.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == tag or any(
                element.tag == tag for element in self._open
            ):
                while self._close().tag != tag:
                    continue
            self._in_link = False
        elif self._muted_by and tag == self._muted_by[0]:
            self._muted_by.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Element:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        self._muted_by.clear()
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                parent.children.append(
                    Block(self._blocks, text, min(self._link_chars, len(text)))
                )
                parent.chars += len(text)
                self._blocks += 1
            self._pieces, self._link_chars = [], 0

    def _close(self) -> Element:
        element = self._open.pop()
        if element.chars:
            parent = self._open[-1]
            parent.children.append(element)
            parent.chars += element.chars
            parent.holds_headline |= element.holds_headline or element.tag in (
                "h1",
                "main",
            )
        return element


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and the markers that identify it as boilerplate."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    tokenized_names = [
        [part.lower() for part in _NAME_PART.findall(name)] for name in names
    ]
    tokenized_names = [
        words for words in tokenized_names if words and words[0] not in _QUALIFIERS
    ]
    markers = _BOILERPLATE_TAGS & {tag}
    if tag not in ("h1", "main"):
        markers |= _BOILERPLATE_NAMES.intersection(
            word for words in tokenized_names for word in words
        )
    if any(words[0] in _ARTICLE_NAMES for words in tokenized_names):
        markers -= {"header"}
    is_hidden = attrs.get("aria-hidden") == "true" or _HIDDEN_STYLE.search(
        attrs.get("style", "")
    )
    if is_hidden or "hidden" in attrs:
        markers |= {"hidden"}
    return ".".join([tag, *map("-".join, tokenized_names[:1])]), markers


def _remove_boilerplate(element: Element, page_chars: int, in_article: bool) -> None:
    """Remove boilerplate unless it wraps the main content. Nested articles count as comments."""

    def should_keep(child: Element | Block) -> bool:
        if isinstance(child, Block) or (
            child.holds_headline and 2 * child.chars > page_chars
        ):
            return True
        if child.chrome == {"form"} and child.chars == page_chars:
            return len(child.children) > 1
        if in_article:
            return child.chrome <= {"header"} and child.tag != "article"
        return not child.chrome

    element.children = list(filter(should_keep, element.children))
    for child in element.children:
        if isinstance(child, Element):
            _remove_boilerplate(child, page_chars, in_article or child.tag == "article")

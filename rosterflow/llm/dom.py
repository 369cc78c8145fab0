"""A lenient, linear-time HTML parser that extracts a page's block element tree and text blocks."""

import html
import re
from collections import Counter
from itertools import batched
from typing import NamedTuple

# Element roles inferred from markup. FURNITURE is boilerplate; SUSPECT has a possible boilerplate keyword in its name.
UNMARKED, ARTICLE, MAIN, HEADER, FURNITURE, SUSPECT = range(6)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p li dt dd pre blockquote figcaption caption".split())
_FURNITURE_TAGS = frozenset("nav menu footer aside form button select dialog".split())
_ROLE_OF_TAG = {"article": ARTICLE, "main": MAIN, "header": HEADER} | dict.fromkeys(
    _FURNITURE_TAGS, FURNITURE
)
_CONTAINERS = """div section center address details summary fieldset figure hgroup
    ul ol dl table tbody thead tfoot tr td th"""
_BLOCKS = PROSE | frozenset(_ROLE_OF_TAG) | frozenset(_CONTAINERS.split())
_WITHOUT_CONTENT = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_ENDS |= {
    tag: tags for tags in ({"dt", "dd"}, {"td", "th"}, HEADINGS) for tag in tags
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|noscript|template|textarea|iframe|svg)(?=[\s>])[^>]*+(?<!/)>(.*?)(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Keywords commonly used in classes, ids and ARIA roles to identify page sections.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_HEADER_NAMES = frozenset("header masthead".split())
_FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement sponsored promo banner nav navbar topbar toolbar breadcrumb breadcrumbs pager
    footer contentinfo sidebar aside complementary widget comment comments replies popup newsletter signup""".split()
)
# Ambiguous keywords that may indicate boilerplate, followed by neutral ones that only describe position or layout.
_DOUBTFUL_NAMES = frozenset(
    """sponsor navigation menu crumbs pagination foot copyright side related recommended share sharing social reply
    discussion cookie cookies consent notice alert modal dialog subscribe login search""".split()
)
_NEUTRAL_NAMES = frozenset(
    """top bottom left right main site page post article user reader js
    area bar block body box container content item links list panel section slot text unit wrap wrapper""".split()
)
# Classes such as has-sidebar, category-social or comments-open describe a state or topic, not the element's role.
_QUALIFIER = re.compile(
    r"(?:has|with|without|no|category|tag)[-_].*|.*[-_](?:open|closed|enabled|disabled|free)"
)


class Element(NamedTuple):
    """A block element. ``label`` combines its tag and names without digits, so it is stable across a site's pages."""

    parent: int
    tag: str
    label: str
    role: int


class Block(NamedTuple):
    """A run of text directly inside an element, with the number of characters that are link text."""

    element: int
    text: str
    linked: int


class Page(NamedTuple):
    """Elements and blocks in document order. Element 0 is the root, and parents precede their children."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def parse_page(source: str) -> Page:
    """Parse any text as HTML. Unclosed elements are closed with their parent, and unmatched end tags are skipped."""
    builder, title = _PageBuilder(), ""
    leading_text, *parts = _MARKUP.split(source)
    builder.add_text(leading_text)
    for raw_tag, raw_text, slash, tag, attributes, text in batched(
        parts, _MARKUP.groups + 1
    ):
        if tag and slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or " ".join(_decode_char_refs(raw_text).split())
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page._replace(title=title)


def _label_and_role(tag: str, attributes: str) -> tuple[str, int]:
    role = _ROLE_OF_TAG.get(tag, UNMARKED)
    if not attributes:
        return tag, role
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "").strip("\"'") for name in ("class", "id", "role")
    ).split()
    keyword_sets = [
        set(map(str.lower, _NAME_PART.findall(name)))
        for name in names
        if not _QUALIFIER.fullmatch(name)
    ]
    keywords = set().union(*keyword_sets)
    if "hidden" in attr_values or _HIDING_STYLE.search(attr_values.get("style", "")):
        role = FURNITURE
    elif (
        any(map(_is_boilerplate_name, keyword_sets))
        and role != MAIN
        and tag not in HEADINGS
    ):
        role = FURNITURE
    elif (
        role == HEADER
        or keywords & _HEADER_NAMES
        and role == UNMARKED
        and tag not in HEADINGS
    ):
        role = UNMARKED if keywords & _ARTICLE_NAMES else HEADER
    elif "main" in attr_values.get("role", ""):
        role = MAIN
    elif role == UNMARKED and (
        keywords & _FURNITURE_NAMES or keywords & _DOUBTFUL_NAMES
    ):
        role = SUSPECT
    return " ".join([tag, *sorted(keywords)]), role


def _is_boilerplate_name(words: set[str]) -> bool:
    """Whether a name leaves no doubt, as ad-box and cookie-notice do, but side-effects and search do not."""
    keywords = words - _NEUTRAL_NAMES
    return not keywords - _FURNITURE_NAMES - _DOUBTFUL_NAMES and (
        len(keywords) > 1 or bool(keywords & _FURNITURE_NAMES)
    )


class _PageBuilder:
    """Builds a page using a stack of open elements. Inline tags only create an element if marked as boilerplate."""

    def __init__(self):
        self.page = Page([Element(0, "", "", UNMARKED)], [], "")
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._pieces.append(_decode_char_refs(text) if "&" in text else text)
        if self._in_link:
            self._linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in _BLOCKS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._pop()
            self._push(tag, self._added(tag, *_label_and_role(tag, attributes)))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _WITHOUT_CONTENT:
            label, role = _label_and_role(tag, attributes)
            if role == FURNITURE and not (
                self._open_tags["pre"] or attributes.endswith("/")
            ):
                self.end_block()
                self._push(tag, self._added(tag, label, role))
            elif self._open_tags[tag]:
                self._push(tag, self._open[-1][1])

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _FURNITURE_TAGS or tag == "li":
            self._in_link = False
        if self._open_tags[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag in _BLOCKS:
            self.end_block()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _added(self, tag: str, label: str, role: int) -> int:
        self.page.elements.append(Element(self._open[-1][1], tag, label, role))
        return len(self.page.elements) - 1

    def _push(self, tag: str, element: int) -> None:
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _decode_char_refs(text: str) -> str:
    """Decode character references, treating numeric references too long for Python to parse as out of range."""
    return html.unescape(
        re.sub(r"&#[0-9]{100,}", "&#0", text) if "&#" in text else text
    )

"""Parse HTML into blocks of visible text, each with its position in the tree of block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by parsing behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes. Every block element also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ASIDE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot
    footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>=]++|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as `has-sidebar` or `category-social` describe the element's context or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element, with a `role` inferred from its markup: `aside`, `article`, `main`, `unseen` or None.

    Siblings with the same `kind` (the class attribute, or `section` for classless sections) form one logical unit.
    """

    tag: str
    role: str | None
    kind: str | None
    parent: Element | None
    depth: int


class Block(NamedTuple):
    """A text block, with the fractions of its text inside links and inside inline boilerplate."""

    text: str
    element: Element
    linked: float
    aside: float


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order and the block elements, parents first. Tolerates malformed HTML."""
    state, position = _ParserState(), 0
    while markup := _MARKUP.search(html, position):
        state.add_text(html[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups()
        tag = tag and tag.lower()
        if closing:
            state.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(html, position).end()
            )
        elif tag:
            state.open(tag, attributes)
    state.add_text(html[position:])
    state.end_block()
    return state.blocks, state.elements


def _infer_role(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in ("html", "body"):
        return None
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
    ):
        return "unseen"
    # A heading's id is generated from its text, so it doesn't indicate the heading's role.
    role_keys = attributes.keys() & (
        {"class"} if tag in HEADINGS else {"class", "id", "role", "itemprop"}
    )
    names = (
        part.lower()
        for key in role_keys
        for part in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", attributes[key]))
    )
    if tag in _ASIDE_TAGS or not _ASIDE_NAMES.isdisjoint(names):
        return "aside"
    return next(
        (role for role in ("article", "main") if role in (tag, attributes.get("role"))),
        None,
    )


class _ParserState:
    """Tracks open elements and buffered text during parsing."""

    def __init__(self):
        self.current = Element("", None, None, None, 0)
        self.elements, self.blocks = [self.current], []
        self.stack = []
        self.open_tags = Counter()
        self.open_roles = Counter()
        self.after_break = False
        self.parts, self.linked, self.aside = [], 0, 0

    def add_text(self, raw: str) -> None:
        if raw and not self.open_roles["unseen"]:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.parts.append(text)
            self.after_break &= text.isspace()
            self.linked += len(text) if self.open_tags["a"] else 0
            self.aside += len(text) if self.open_roles["aside"] else 0

    def end_block(self) -> None:
        if self.parts:
            raw = "".join(self.parts)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    Block(
                        text,
                        self.current,
                        min(self.linked / len(text), 1),
                        min(self.aside / len(text), 1),
                    )
                )
            self.parts, self.linked, self.aside = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.close(self.current.tag)
        if tag == "br":
            # Two line breaks in a row end a paragraph.
            if self.after_break:
                self.end_block()
            self.add_text(" ")
            self.after_break = True
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        role = _infer_role(tag, values)
        if tag in _BLOCK_TAGS:
            kind = values.get("class") or (tag if tag == "section" else None)
            self.current = Element(
                tag, role, kind, self.current, self.current.depth + 1
            )
            self.elements.append(self.current)
            role = role if role == "unseen" else None
        self.stack.append((tag, role))
        self.open_tags[tag] += 1
        self.open_roles[role] += 1

    def close(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            inner_tag, role = self.stack.pop()
            self.open_tags[inner_tag] -= 1
            self.open_roles[role] -= 1
            if inner_tag in _BLOCK_TAGS:
                self.end_block()
                self.current = self.current.parent

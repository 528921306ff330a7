"""Lenient HTML parser that extracts a page's block elements and their visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from valuelink.llm.batches import MemoCache

# Standard HTML elements, grouped by their effect on text structure.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote li dt dd tr th caption figcaption summary address".split()
)
CONTAINERS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol search
    section table tbody td tfoot thead ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
} | dict.fromkeys(HEADINGS, HEADINGS)

# Class and id keywords that indicate boilerplate, either dynamic (varies by page) or static (repeated across a site).
_DYNAMIC_WORDS = """ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment comments
    disqus footer menu nav navigation pager pagination promo related replies reply respond sidebar sponsor
    sponsored""".split()
_STATIC_WORDS = """alert banner consent cookie cookies copyright dialog gdpr header login masthead modal newsletter
    notice popup search share sharing signup social subscribe toolbar topbar""".split()
# Names such as ``sitefooter`` and ``share-bar`` combine a keyword with a position prefix or layout suffix.
_POSITION_PREFIXES = "|".join(
    "bottom inline left main middle page reader right side site sub top user".split()
)
_LAYOUT_SUFFIXES = "|".join(
    """area articles bar block body box button buttons container content form item links list panel posts section slot
    stories text thread unit widget wrap wrapper""".split()
)
_BOILERPLATE_PATTERN = f"(?:{_POSITION_PREFIXES})?(?:{'|'.join(_DYNAMIC_WORDS + _STATIC_WORDS)}){{1,2}}(?:{_LAYOUT_SUFFIXES})?"
_BOILERPLATE_WORD = re.compile(_BOILERPLATE_PATTERN, re.IGNORECASE)
_QUALIFIER = re.compile(f"{_POSITION_PREFIXES}|{_LAYOUT_SUFFIXES}", re.IGNORECASE)
_DYNAMIC_WORD = re.compile(
    f"(?:{_POSITION_PREFIXES})?(?:{'|'.join(_DYNAMIC_WORDS)})", re.IGNORECASE
)
# Names such as ``has-sidebar``, ``tag-social`` and ``comments-open`` give an element's state or topic, not its purpose.
_MODIFIER = re.compile(
    r"(?:has|with|without|no|category|tag)[-_A-Z].*|.*[-_](?:open|closed|enabled|disabled|free)"
)

# Unterminated markup matches to the end of the page, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
        |(/?[a-z](?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
        |[!?/][^>]*(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Truncating is safe: no valid code point has eight digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate rather than article content."""

    NONE = 0
    # A boilerplate keyword appears in an otherwise unrelated name, such as ``share-price``.
    PARTIAL = 1
    # The name indicates static boilerplate, which the site tree can confirm or rule out.
    FIXED = 2
    # The tag or role declares boilerplate, or the name indicates dynamic boilerplate.
    VARYING = 3


class Tag(NamedTuple):
    """Element metadata parsed from an HTML tag.

    ``label`` is the tag name plus its first class or id, and is shared across a site's pages. ``telling_id`` is the
    element's id if nothing else provides a boilerplate hint.
    """

    name: str
    label: str
    is_closing: bool = False
    is_block: bool = True
    is_hidden: bool = False
    hint: BoilerplateHint = BoilerplateHint.NONE
    telling_id: str = ""
    landmark: str = ""


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``chars`` and ``link_chars`` count its own text, excluding child elements."""

    tag: Tag
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: elements (body first, parents before children) and text blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def parse(html: str) -> Page:
    """Parse a page in a single pass, tolerating deeply nested or malformed HTML.

    Character references are decoded and whitespace within a block is collapsed. A single ``<br>`` is whitespace,
    and a second consecutive one ends the block. Text in scripts, styles, controls and hidden elements is dropped.
    """
    builder = _PageBuilder()
    tokens = _MARKUP.split(html)
    builder.add_text(tokens[0])
    for source, text in zip(tokens[2::3], tokens[3::3], strict=True):
        if source:
            tag = _TAG_CACHE[source]
            if tag.is_closing:
                builder.close(tag)
            else:
                builder.open(tag, source.endswith("/"))
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


def to_lists(page: Page, hints: dict[Element, BoilerplateHint]) -> tuple[list, list]:
    """Serialize a page's elements and blocks to plain values, replacing the tags' own hints with ``hints``."""
    indices = {element: index for index, element in enumerate(page.elements)}
    elements = [
        (
            indices.get(node.parent),
            node.tag.name,
            node.tag.label,
            node.tag.landmark,
            hints.get(node, 0),
            node.link_chars,
        )
        for node in page.elements
    ]
    return elements, [(indices[element], text) for element, text in page.blocks]


def from_lists(elements: list, blocks: list) -> Page:
    """Deserialize a page from the output of ``to_lists``."""
    page = Page([], [])
    for parent, name, label, landmark, hint, link_chars in elements:
        tag = Tag(name, label, hint=hint, landmark=landmark)
        page.elements.append(
            Element(
                tag,
                None if parent is None else page.elements[parent],
                link_chars=link_chars,
            )
        )
        if parent is not None:
            page.elements[parent].children.append(page.elements[-1])
    for index, text in blocks:
        page.blocks.append((page.elements[index], text))
        page.elements[index].chars += len(text)
    return page


class _PageBuilder:
    """Parser state for ``parse``. The stack holds open block elements and all open elements of a hidden subtree."""

    def __init__(self) -> None:
        self._element = Element(Tag("body", "body"), None)
        self.page = Page([self._element], [])
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._hidden_depth = 0
        self._pieces: list[str] = []
        self._in_link = self._after_break = False
        # The open inline boilerplate tag (e.g. an ad), and all such tags enclosing the current block's text so far.
        self._marked: Tag | None = None
        self._marks: set[Tag | None] = set()

    def add_text(self, text: str) -> None:
        if self._hidden_depth:
            return
        self._pieces.append(
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if not text.isspace():
            self._after_break = False
            self._marks.add(self._marked)
        if self._in_link:
            self._element.link_chars += len(text.strip())

    def end_block(self) -> None:
        """Flush buffered text as a block. Inline boilerplate gets its own element only if it spans the whole block."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                owner = self._element
                if (
                    None not in self._marks
                    and owner.tag.name not in HEADINGS
                    and not self._open["pre"]
                ):
                    owner = self._add_child(min(self._marks))
                self.page.blocks.append((owner, text))
                owner.chars += len(text)
            self._pieces.clear()
            self._marks.clear()

    def open(self, tag: Tag, is_self_closing: bool) -> None:
        name = tag.name
        if name in VOID_TAGS:
            if name in ("br", "hr") and not self._hidden_depth:
                if self._after_break or name == "hr":
                    self.end_block()
                self._pieces.append(" ")
                self._after_break = True
            return
        if tag.is_block:
            while self._stack and (
                self._stack[-1] == "p"
                or self._stack[-1] in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._pop()
        elif is_self_closing and name != "a":
            return
        if self._hidden_depth or tag.is_hidden:
            self._hidden_depth += 1
        elif tag.is_block:
            self.end_block()
            self._element = self._add_child(tag)
        else:
            self._in_link = self._in_link or name == "a"
            if tag.hint == BoilerplateHint.VARYING:
                self._marked = tag
            return
        self._stack.append(name)
        self._open[name] += 1

    def close(self, tag: Tag) -> None:
        if tag.is_block or tag.name == "a":
            self._in_link = False
        if self._marked and (tag.is_block or tag.name == self._marked.name):
            self._marked = None
        if self._open.get(tag.name):
            while self._pop() != tag.name:
                pass
        elif tag.name in TEXT_BLOCKS and not self._hidden_depth:
            self.end_block()

    def _add_child(self, tag: Tag) -> Element:
        child = Element(tag, self._element)
        self._element.children.append(child)
        self.page.elements.append(child)
        return child

    def _pop(self) -> str:
        name = self._stack.pop()
        self._open[name] -= 1
        if self._hidden_depth:
            self._hidden_depth -= 1
        else:
            self.end_block()
            self._element = self._element.parent
        return name


def _parse_tag(source: str) -> Tag:
    name_match = _NAME.match(source)
    name = name_match[1].lower()
    if name in ("html", "head", "body"):
        return Tag(name, name, source[0] == "/", is_block=False)
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(source, name_match.end())
    }
    role = attributes.get("role", "").lower()
    classes = attributes.get("class", "")
    element_id = attributes.get("id", "")
    names = f"{classes} {element_id}".split()
    hint_names = f"{classes} {attributes.get('itemprop', '')}"
    if name in HEADINGS or name in TABLE_PARTS:
        # "header" does not indicate boilerplate on headings or table parts, and a heading's id usually repeats its text.
        hint_names = re.sub("(?i)header", "", hint_names)
        element_id = "" if name in HEADINGS else element_id
    elif name in CONTAINERS and _BOILERPLATE_WORD.fullmatch(
        aria_label := attributes.get("aria-label", "").replace(" ", "")
    ):
        hint_names += f" {aria_label}"
    is_boilerplate = (
        name in BOILERPLATE_TAGS or name == "form" or role in BOILERPLATE_ROLES
    )
    hint = (
        BoilerplateHint.VARYING
        if is_boilerplate or any(key.startswith("data-ad-") for key in attributes)
        else _strongest_hint(hint_names)
    )
    return Tag(
        name=name,
        label=".".join([name, *_NAME_WORD.findall(names[0])]) if names else name,
        is_closing=source[0] == "/",
        is_block=name in TEXT_BLOCKS or name in CONTAINERS,
        is_hidden=name in NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        hint=max(hint, _strongest_hint(element_id)),
        telling_id="" if hint else element_id,
        landmark=next(
            (kind for kind in ("article", "main") if kind in (name, role)), ""
        ),
    )


def _strongest_hint(names: str) -> BoilerplateHint:
    """Return the strongest hint in ``names``. A hint is partial unless the last non-qualifier word is a keyword."""
    hint = BoilerplateHint.NONE
    for name in names.split():
        words = [
            word for word in _NAME_WORD.findall(name) if not _QUALIFIER.fullmatch(word)
        ]
        keywords = [word for word in words if _BOILERPLATE_WORD.fullmatch(word)]
        if keywords and not _MODIFIER.fullmatch(name):
            full_hint = (
                BoilerplateHint.VARYING
                if any(map(_DYNAMIC_WORD.match, keywords))
                else BoilerplateHint.FIXED
            )
            hint = max(
                hint,
                full_hint if keywords[-1] == words[-1] else BoilerplateHint.PARTIAL,
            )
    return hint


_TAG_CACHE = MemoCache(_parse_tag, capacity=50_000)

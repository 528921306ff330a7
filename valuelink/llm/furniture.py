"""Page-level boilerplate hints derived from markup and headings, for evaluation against the site tree."""

import re
from collections import defaultdict

from valuelink.llm import dom
from valuelink.llm.dom import BoilerplateHint

# Headings that introduce user comments, teasers and ads.
_BOILERPLATE_HEADING = re.compile(
    r"""(?:(?:\d+|readers?\W?|user)\ )?comments(?:\ \(?\d+\)?)?|\d+\ (?:comment|responses?|reply|replies)
    |(?:leave|add|post)\ (?:a|your)\ (?:comment|reply)|related\ (?:articles|posts|stories)
    |you\ (?:may|might)\ also\ like|share\ this(?:\ \w+)?|advertisement|sponsored(?:\ content|\ links)?""",
    re.IGNORECASE | re.VERBOSE,
)
_HEADER = re.compile(r"\bheader\b", re.IGNORECASE)
_ARTICLE_HEADER = re.compile(r"\.(?:article|entry|post|story)\.header", re.IGNORECASE)
_BYLINE = re.compile("author|byline|credit|date|meta|time", re.IGNORECASE)
_LETTERS = re.compile("[a-z]")
# Article header text shorter than this is treated as a byline or date, unless it is a sentence.
_MIN_LEAD_LENGTH = 40


def find_boilerplate_hints(page: dom.Page) -> dict[dom.Element, BoilerplateHint]:
    """Return the boilerplate hint of each element that has its own. A hint applies to the element's whole subtree.

    Article headers (title and lead) and blockquote footers (attribution) are not boilerplate. A nested article
    that follows the outer article's body text is treated as a comment.
    """
    hints = _named(page)
    header_elements = set()
    landmarks_with_prose = set()
    sentence_elements = {
        element for element, text in page.blocks if text[-1] in ".!?…。"
    }
    landmarks: dict[dom.Element, dom.Element] = {}
    for element in page.elements[1:]:
        tag, parent = element.tag, element.parent
        parent_landmark = landmarks.get(parent)
        if (parent_landmark and _HEADER.search(tag.label)) or _ARTICLE_HEADER.search(
            tag.label
        ):
            hints.pop(element, None)
            if tag.name in dom.CONTAINERS - dom.TABLE_PARTS:
                header_elements.add(element)
        elif tag.name == "footer" and parent.tag.name == "blockquote":
            hints.pop(element, None)
        elif (
            tag.landmark == "article"
            and parent_landmark in landmarks_with_prose
            and parent_landmark.tag.landmark == "article"
        ):
            hints[element] = BoilerplateHint.VARYING
        elif parent in header_elements and tag.name not in dom.HEADINGS:
            header_elements.add(element)
            if _BYLINE.search(tag.label) or (
                0 < element.chars < _MIN_LEAD_LENGTH
                and element not in sentence_elements
            ):
                hints[element] = BoilerplateHint.VARYING
        if (tag.landmark or parent_landmark) and hints.get(
            element
        ) != BoilerplateHint.VARYING:
            landmarks[element] = element if tag.landmark else parent_landmark
            if tag.name == "p" and element.chars and element not in header_elements:
                landmarks_with_prose.add(landmarks[element])
    return hints


def _named(page: dom.Page) -> dict[dom.Element, BoilerplateHint]:
    """Collect hints from tags and leading headings, excluding article wrappers.

    An id that only repeats a multi-word heading, such as ``public-comments``, is a link anchor and is ignored.
    """
    hints = {element: element.tag.hint for element in page.elements if element.tag.hint}
    for element, text in page.blocks:
        if (
            element.tag.name in dom.HEADINGS
            and (section := element.parent).children[0] is element
        ):
            if _BOILERPLATE_HEADING.fullmatch(text.rstrip(":")):
                if (
                    element.tag.name != "h1"
                    and not section.tag.landmark
                    and not section.chars
                ):
                    hints[section] = BoilerplateHint.VARYING
            elif (
                " " in text
                and section.tag.telling_id
                and _letters(section.tag.telling_id) == _letters(text)
            ):
                hints.pop(section, None)
    wrappers = _find_article_wrappers(page) if hints else ()
    return {element: hint for element, hint in hints.items() if element not in wrappers}


def _letters(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def _find_article_wrappers(page: dom.Page) -> set[dom.Element]:
    """Find elements containing most of the page's text plus an ``h1`` or main landmark, falling back to an article.

    These count as article wrappers even if they are forms or have a class like ``sidebar-layout``.
    """
    candidates = {
        node
        for node in page.elements
        if node.tag.name == "h1" or node.tag.landmark == "main"
    }
    candidates = candidates or {
        node
        for node in page.elements
        if node.tag.landmark and node.tag.hint != BoilerplateHint.VARYING
    }
    subtree_chars = defaultdict(int)
    for element in reversed(page.elements):
        subtree_chars[element] += element.chars
        subtree_chars[element.parent] += subtree_chars[element]
        if element in candidates and element.parent:
            candidates.add(element.parent)
    total_chars = subtree_chars[page.elements[0]]
    return {
        node
        for node in candidates
        if 2 * subtree_chars[node] > total_chars
        and node.tag.name not in dom.BOILERPLATE_TAGS
    }

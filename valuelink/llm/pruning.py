"""Remove boilerplate by matching a page against its site's style tree and pruning low-importance subtrees.

A subtree's importance is derived from the style tree's entropies, relative to those of the page's main text. Markup
only contributes a multiplicative prior. Entropy cannot distinguish an article from rotating adverts or user comments,
which vary just as much, so hints of those are penalised heavily. Other hints cause a subtree to be pruned only with
additional evidence: it repeats across the site, consists mostly of links, or lies outside the article.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from valuelink.llm import dom
from valuelink.llm.dom import BoilerplateHint

# Weight of the children in the composite importance of a node with a single presentation style.
ATTENUATION = 0.9
# A subtree is pruned if nothing in it reaches this fraction of the importance of the page's main text.
THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.6
PRIORS = {
    BoilerplateHint.NONE: 1.0,
    BoilerplateHint.PARTIAL: 0.7,
    BoilerplateHint.FIXED: 0.65,
    BoilerplateHint.VARYING: 0.01,
}
# A host with only one page provides no cross-page evidence to override a fixed-boilerplate hint.
PRIORS_WITHOUT_TREE = PRIORS | {BoilerplateHint.FIXED: 0.01}

# Text below this importance is identical on nearly all pages.
_CONSTANT = 0.05
# If the title has sibling paragraphs, up to this many characters in leaf containers count as notices, not article text.
_MAX_NOTICE_LENGTH = 400
# Without a class, these are generic layout tags, so siblings with the same label may be unrelated.
_LAYOUT_LABELS = ("div", "table", "tr", "td")
_PROSE_TAGS = (dom.TEXT_BLOCKS - {"tr"}) | {"dl", "figure", "ol", "section", "ul"}


class NodeStats(NamedTuple):
    """Statistics for one style tree node. The defaults describe a node that appears on only one page."""

    pages: int = 1
    presentation: float = 1.0
    styles: int = 1
    content: float = 1.0


def main_blocks(page: dom.Page, nodes: dict[dom.Element, NodeStats]) -> list[str]:
    """Extract the text blocks of a page's article, given the ``nodes`` it shares with other pages of the same host."""
    return _WeightedPage(page, nodes).main_blocks()


@dataclass(slots=True)
class _Subtree:
    """Aggregated statistics for an element and its descendants.

    ``trust`` is the minimum prior on the path from the root and is used to weight character counts. ``mass`` is the
    weighted count of non-link characters multiplied by their content importance.
    """

    trust: float
    content: float
    composite: float = 0.0
    peak: float = 0.0
    chars: float = 0.0
    link_chars: float = 0.0
    mass: float = 0.0
    has_title: bool = False
    is_data_table: bool = False

    @property
    def link_share(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


class _WeightedPage:
    def __init__(self, page: dom.Page, nodes: dict[dom.Element, NodeStats]) -> None:
        self._page = page
        self._priors = PRIORS if nodes else PRIORS_WITHOUT_TREE
        self._branches: dict[dom.Element, _Subtree] = {}
        self._level = 0.0
        article_counts: dict[dom.Element | None, int] = {None: 1}
        for element in page.elements:
            node = nodes.get(element, NodeStats())
            parent = self._branches.get(element.parent)
            article_counts[element] = (
                node.pages
                if element.tag.landmark == "article"
                else article_counts[element.parent]
            )
            # An element found in only a few of a layout's articles is not boilerplate, even if identical in each.
            prevalence = (
                math.log(node.pages, article_counts[element])
                if article_counts[element] > node.pages
                else 1.0
            )
            trust = min(self._priors[element.tag.hint], parent.trust if parent else 1.0)
            self._branches[element] = _Subtree(
                trust, 1 - (1 - node.content) * prevalence if element.chars else 0.0
            )
        for element in reversed(page.elements):
            self._weigh(element, nodes.get(element, NodeStats()))
        title_parents = {
            elem.parent
            for elem, subtree in self._branches.items()
            if elem.tag.name == "h1" and subtree.has_title
        }
        has_prose = any(
            child.tag.name == "p" and self._branches[child].mass
            for container in title_parents
            for child in container.children
        )
        self._notice_chars = _MAX_NOTICE_LENGTH if has_prose else 0

    def _weigh(self, element: dom.Element, node: NodeStats) -> None:
        subtree = self._branches[element]
        subtree.chars, subtree.link_chars = (
            subtree.trust * element.chars,
            subtree.trust * element.link_chars,
        )
        subtree.mass = (
            subtree.trust * max(element.chars - element.link_chars, 1) * subtree.content
        )
        subtree.peak, subtree.is_data_table = (
            subtree.content,
            element.tag.name in dom.TABLE_PARTS,
        )
        subtree.has_title = (
            element.tag.name == "h1"
            and element.chars > 0
            and subtree.trust >= THRESHOLD
        )
        weighted_sum = subtree.chars * subtree.content
        for child in map(self._branches.get, element.children):
            weighted_sum += child.chars * child.composite
            subtree.chars += child.chars
            subtree.link_chars += child.link_chars
            subtree.mass += child.mass
            subtree.peak = max(subtree.peak, child.peak * child.trust / subtree.trust)
            subtree.has_title |= child.has_title
            subtree.is_data_table &= child.is_data_table
        if subtree.chars:
            child_weight = ATTENUATION**node.styles if element.children else 1.0
            subtree.composite = (
                1 - child_weight
            ) * node.presentation + child_weight * weighted_sum / subtree.chars
            subtree.peak = max(subtree.peak, subtree.composite)

    def main_blocks(self) -> list[str]:
        """Return the main content's text blocks after pruning, including the title if it precedes them."""
        article = self._landmark("article")
        scope = article or self._landmark("main") or self._page.elements[0]
        top_candidate = max(self._below(scope), key=self._claim)
        top_subtree = self._branches[top_candidate]
        self._level = min(
            top_subtree.mass / max(top_subtree.chars - top_subtree.link_chars, 1), 1.0
        )
        if self._level < _CONSTANT and not article:
            return []
        selected, parents = (
            ({article}, set()) if article else self._widened(top_candidate, scope)
        )
        has_title = any(self._branches[root].has_title for root in selected)
        for element in self._page.elements:
            if element.parent in selected and self._is_important(
                element, may_be_links=article is not None
            ):
                selected.add(element)
        selected |= parents

        texts, title = [], []
        for element, text in self._page.blocks:
            subtree = self._branches[element]
            varies_across_pages = self._relative(subtree.content) >= THRESHOLD
            if element in selected and (
                varies_across_pages or not element.children or element is top_candidate
            ):
                texts.append(text)
            elif (
                not texts
                and element.tag.name == "h1"
                and subtree.has_title
                and varies_across_pages
            ):
                title = [text]
        return texts if has_title or not texts else title + texts

    def _relative(self, importance: float) -> float:
        return 1.0 if importance >= self._level else importance / self._level

    def _is_important(self, element: dom.Element, may_be_links: bool = False) -> bool:
        """Return whether a subtree within the article should be retained.

        Headings and plain paragraphs or list items get at least their parent's composite importance.
        A data table is retained or pruned as a unit, including a header that repeats across tables.
        """
        subtree = self._branches[element]
        parent = self._branches[element.parent]
        tag = element.tag
        importance = subtree.peak
        if parent.is_data_table:
            importance = 1.0
        elif tag.name in dom.HEADINGS or (
            tag.name in dom.TEXT_BLOCKS and tag.label == tag.name
        ):
            importance = max(importance, parent.composite)
        elif (
            tag.name not in dom.TEXT_BLOCKS
            and not may_be_links
            and subtree.link_share > MAX_LINK_DENSITY
        ):
            return False
        prior = self._priors[tag.hint] * (1 - subtree.link_share) if tag.hint else 1.0
        return self._relative(importance) * prior >= THRESHOLD

    def _landmark(self, kind: str) -> dom.Element | None:
        """Return the page's article or main landmark, or None if it is missing or just one of many teasers."""
        candidates = [
            elem
            for elem, subtree in self._branches.items()
            if elem.tag.landmark == kind and subtree.trust >= THRESHOLD
        ]
        if len(candidates) < 2:
            return candidates[0] if candidates else None
        top_candidate = max(
            candidates,
            key=lambda elem: (
                self._branches[elem].has_title,
                self._branches[elem].mass,
            ),
        )
        top_subtree = self._branches[top_candidate]
        root_subtree = self._branches[self._page.elements[0]]
        return (
            top_candidate
            if top_subtree.has_title or 2 * top_subtree.mass >= root_subtree.mass
            else None
        )

    def _claim(self, element: dom.Element) -> float:
        """Score the informative text directly in an element or its leaf children, doubled if it includes the title."""
        subtree = self._branches[element]
        nested_subtrees = [
            self._branches[child] for child in element.children if child.children
        ]
        has_title = subtree.has_title and not any(
            child.has_title for child in nested_subtrees
        )
        mass = subtree.mass - sum(child.mass for child in nested_subtrees)
        leaf_containers = (
            elem
            for elem in element.children or [element]
            if not elem.children and elem.tag.name in dom.CONTAINERS
        )
        return (
            2 * mass
            if has_title
            else mass
            - min(
                sum(self._branches[elem].mass for elem in leaf_containers),
                self._notice_chars,
            )
        )

    def _widened(
        self, top_candidate: dom.Element, scope: dom.Element
    ) -> tuple[set[dom.Element], set[dom.Element]]:
        """Walk up from ``top_candidate`` while siblings continue the article; return the selection and its parents."""
        selected, parents, current = {top_candidate}, set(), top_candidate
        while current is not scope:
            siblings = current.parent.children
            current_index = siblings.index(current)
            informative_siblings = [
                (sibling, sibling_index > current_index)
                for sibling_index, sibling in enumerate(siblings)
                if sibling is not current
                and self._branches[sibling].mass
                and self._is_important(sibling)
            ]
            if informative_siblings:
                continuations = [
                    sibling
                    for sibling, is_after in informative_siblings
                    if self._carries_on(sibling, current, is_after, scope)
                ]
                if not continuations and not scope.tag.landmark:
                    break
                selected.update(continuations)
                parents.add(current.parent)
            current = current.parent
        return selected, parents

    def _carries_on(
        self,
        sibling: dom.Element,
        current: dom.Element,
        is_after: bool,
        scope: dom.Element,
    ) -> bool:
        """Return whether a sibling continues the article, either as a section with the same label or as prose.

        Outside a landmark, a sibling does not qualify as prose if it precedes the title or has any boilerplate hint.
        """
        if (
            sibling.tag.label == current.tag.label
            and current.tag.label not in _LAYOUT_LABELS
        ):
            return True
        if not scope.tag.landmark and (
            sibling.tag.hint or (self._branches[current].has_title and not is_after)
        ):
            return False
        while (
            len(children := self._informative_children(sibling)) == 1
            and sibling.tag.name not in _PROSE_TAGS
        ):
            if self._branches[sibling].is_data_table:
                break
            sibling = children[0]
        # Multiple containers with no prose between them are a list of records, such as comments or teasers.
        if any(elem.tag.name in _PROSE_TAGS for elem in (sibling, *children)):
            return True
        is_table = sibling.tag.name == "table" and self._branches[sibling].is_data_table
        return is_table or sibling.chars > (
            0 if scope.tag.landmark else _MAX_NOTICE_LENGTH
        )

    def _informative_children(self, element: dom.Element) -> list[dom.Element]:
        return [
            child
            for child in element.children
            if self._branches[child].mass and self._is_important(child)
        ]

    def _below(self, root: dom.Element) -> list[dom.Element]:
        candidates = [root]
        for element in candidates:
            containers = (
                child
                for child in element.children
                if child.children or child.tag.name in dom.CONTAINERS
            )
            candidates.extend(
                container
                for container in containers
                if self._branches[container].trust >= THRESHOLD
            )
        return candidates

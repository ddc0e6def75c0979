"""Prune boilerplate from a page using node importance scores from its site style tree.

This runs on executors.
"""

from collections import Counter

from placeweave.llm.page_outline import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    PLAIN,
    TITLE,
)

# Weight of the children in the composite importance of a node with a single style.
_ATTENUATION = 0.9
# Weight of each node's markup-based prior, as a pseudo-count of pages.
_PRIOR_PAGES = 0.25
# An article or main element below this share of the page's information is treated as a teaser.
_MARKED_SHARE = 0.2
# Text with importance below this threshold is treated as template rather than content.
_VARIATION_THRESHOLD = 0.3


class PageTree:
    """One page's nodes, with the composite ``importance`` and ``information`` of each subtree."""

    def __init__(self, nodes: list[dict]):
        self.nodes = nodes
        for node in nodes:
            in_header = (
                node["role"] == HEADER
                or node["index"]
                and nodes[node["parent"]]["in_masthead"]
            )
            node["in_masthead"] = in_header and not node["in_article"]
        self.children = [[] for _ in nodes]
        self._roles_within = [{node["role"]} for node in nodes]
        for node in reversed(nodes[1:]):
            self.children[node["parent"]].append(node["index"])
            self._roles_within[node["parent"]] |= self._roles_within[node["index"]]
        boilerplate = {node["index"] for node in nodes if node["role"] == FURNITURE}
        self._weigh(furniture=set())
        baseline_information = self.information
        self._weigh(boilerplate)
        if false_positives := {
            index
            for index in boilerplate
            if self._holds_the_page(index, baseline_information)
        }:
            self._weigh(boilerplate - false_positives)

    def kept(self, threshold: float) -> list[bool]:
        """Return a mask indicating whether to keep each node's text."""
        main_root, *title_roots = self._main_branches()
        min_importance = threshold * self.importance[main_root]
        keep_mask = [False] * len(self.nodes)
        for root in (main_root, *title_roots):
            keep_mask[root] = min_importance > 0
        for node in self.nodes[1:]:
            index = node["index"]
            is_title = (
                node["role"] in (TITLE, HEADER) and TITLE in self._roles_within[index]
            )
            is_content = (
                self.importance[index] >= min_importance
                or is_title
                and node["in_article"]
            )
            keep_mask[index] |= keep_mask[node["parent"]] and is_content
        # Keep a heading with the content it introduces, even if it is a link or in every article.
        for node in reversed(self.nodes):
            if node["role"] in (TITLE, HEADING) and node["next"] is not None:
                keep_mask[node["index"]] |= (
                    keep_mask[node["parent"]] and keep_mask[node["next"]]
                )
        return keep_mask

    def _weigh(self, furniture: set[int]) -> None:
        """Aggregate importance bottom-up, excluding the boilerplate subtrees in ``furniture``."""
        self.importance, self.information = [0.0] * len(self.nodes), Counter()
        self._varying_chars, chars, weighted_chars = Counter(), Counter(), Counter()
        for node in reversed(self.nodes):
            index = node["index"]
            parent = node["parent"]
            own_importance = _own_importance(node)
            if index in furniture:
                self.information[index] = 0
                continue
            chars[index] += node["chars"]
            mean_importance = (
                weighted_chars[index] + own_importance * node["chars"]
            ) / max(chars[index], 1)
            content_weight = (
                _ATTENUATION ** node["styles"] if self.children[index] else 1
            )
            self.importance[index] = (1 - content_weight) * node[
                "presentation"
            ] + content_weight * mean_importance
            self.information[index] += own_importance * node["usual_chars"]
            self._varying_chars[index] += node["chars"] * (
                own_importance >= _VARIATION_THRESHOLD
            )
            weighted_chars[parent] += self.importance[index] * chars[index]
            for totals in (chars, self.information, self._varying_chars):
                totals[parent] += totals[index]
        for node in self.nodes[1:]:
            self.information[node["index"]] *= self.information[node["parent"]] > 0

    def _holds_the_page(self, index: int, information: Counter) -> bool:
        """Check whether a subtree marked as boilerplate actually contains the main content."""
        if 2 * information[index] <= information[0]:
            return (
                MAIN in self._roles_within[index]
                or {ARTICLE, TITLE} <= self._roles_within[index]
            )
        rest_is_template = self.nodes[index]["pages"] > 1 and not self._varying_chars[0]
        return rest_is_template or not self._roles_within[index].isdisjoint(
            [MAIN, TITLE]
        )

    def _main_branches(self) -> list[int]:
        """Return the main content root, followed by adjacent containers holding the page title.

        The root is the article element, or else the innermost container with most of the information.
        """
        root, title_roots = 0, []
        for role in (MAIN, ARTICLE):
            candidates = [node["index"] for node in self.nodes if node["role"] == role]
            best = max(candidates, key=self.information.get, default=root)
            if self.information[best] >= _MARKED_SHARE * self.information[root]:
                root = best
        while self.nodes[root]["role"] != ARTICLE and (
            dominant := self._dominant_box(root)
        ):
            if TITLE not in self._roles_within[dominant]:
                titled_children = (
                    child
                    for child in self.children[root]
                    if TITLE in self._roles_within[child]
                )
                title_roots += [
                    child
                    for child in titled_children
                    if 2 * self.importance[child] >= self.importance[dominant]
                ]
            root = dominant
        return [root, *title_roots]

    def _dominant_box(self, parent: int) -> int | None:
        """Return the child with most of the information, unless the content extends beyond it."""
        best = max(self.children[parent], key=self.information.get, default=None)
        if best is None or 2 * self.information[best] <= self.information[parent]:
            return None
        for child in self.children[parent]:
            kind = self.nodes[child]["kind"]
            role = self.nodes[child]["role"]
            # Unlabelled containers only count as the same kind when they are used as paragraphs.
            is_same_kind = kind == self.nodes[best]["kind"] and (
                kind or not self.children[best]
            )
            continues_content = (
                role in (PLAIN, TITLE, HEADING) or is_same_kind and child != best
            )
            if (
                continues_content
                and 2 * self.importance[child] >= self.importance[best]
            ):
                return None
        return best


def _own_importance(node: dict) -> float:
    """Score a node's own text: content entropy smoothed by a prior, discounted by link density."""
    if not node["chars"]:
        return 0.0
    n_other_pages = node["pages"] - 1
    prior = 0.0 if node["in_masthead"] else _PRIOR_PAGES
    non_link_ratio = max(1 - node["link_chars"] / node["chars"], 0)
    return (
        non_link_ratio
        * (node["content"] * n_other_pages + prior)
        / (n_other_pages + _PRIOR_PAGES)
    )

"""Vectorized feature extraction for the DOM nodes of a batch of pages.

Nodes are in document order, so a subtree is a contiguous range and its totals come from prefix sums.
Boilerplate ("furniture") is any element whose tag or attributes suggest a menu, ad, comment, etc.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from panelcast.llm.dom import BOILERPLATE_BITS, HINT_BITS, TEXT, Node

_TAG_GROUPS = {
    "text": (TEXT,),
    "paragraph": ("p", "pre", "blockquote"),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "listing": (
        "ul",
        "ol",
        "dl",
        "li",
        "dt",
        "dd",
        "table",
        "thead",
        "tbody",
        "tr",
        "th",
        "td",
    ),
}
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}


def node_features(pages: Sequence[Sequence[Node]]) -> dict[str, np.ndarray]:
    """Return one array of node values per feature, concatenated across all pages."""
    forest = _Forest(pages)
    return {
        **_markup_features(forest),
        **_density_features(forest),
        **_sibling_features(forest),
        **_position_features(forest),
    }


class _Forest:
    """The nodes of all pages as flat arrays, indexed consecutively across pages."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        sizes = np.array([len(page) for page in pages])
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        node_rows = [
            (
                n.parent,
                n.end,
                _TAG_TO_GROUP.get(n.tag, -1),
                n.hints,
                len(n.text),
                n.n_link_chars,
            )
            for page in pages
            for n in page
        ]
        parent, end, group, self.hints, self.chars, link_chars = np.array(node_rows).T
        self.number = np.arange(len(parent))
        self.parent, self.end = parent + self.root, end + self.root
        self.is_a = {name: group == index for index, name in enumerate(_TAG_GROUPS)}
        # A text node that is an only child is represented by its parent element.
        is_only_text = self.is_a["text"] & (self.end[self.parent] == self.parent + 2)
        self.element = np.where(is_only_text, self.parent, self.number)
        self.container = self.parent[self.element]
        self.all_chars, self.all_link_chars = self.below(self.chars), self.below(
            link_chars
        )
        self.n_titles = self.below(self.is_a["title"])
        self.depth = self.above(np.ones_like(parent))

        # An element wrapping the whole article is not boilerplate, regardless of its hints.
        is_wrapper = (self.n_titles > 0) & (self.below(self.is_a["paragraph"]) > 1)
        is_wrapper |= self.all_chars == self.all_chars[self.root]
        self.telling_hints = self.hints * ~is_wrapper
        self.in_furniture = self.above(self.telling_hints & BOILERPLATE_BITS > 0) > 0
        self.prose = (self.chars - link_chars) * ~self.in_furniture

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.number != self.root), len(self.number)
        )

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` in its page. Ties go to the last node."""
        return np.lexsort((values, self.root))[self.end[self.root] - 1]

    def levels_to_meet(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distances to the lowest common ancestor from each node's element and ``other``."""
        lca_depth = self.above((self.number <= other) & (other < self.end))[
            self.element
        ]
        return self.depth[self.element] - lca_depth, self.depth[other] - lca_depth


def _markup_features(forest: _Forest) -> dict[str, np.ndarray]:
    """Compute features from each node's tag and from its own and its ancestors' attribute hints."""
    features = {
        f"is_{name}": flags[forest.element] for name, flags in forest.is_a.items()
    }
    for hint, bit in HINT_BITS.items():
        hints = forest.telling_hints if bit & BOILERPLATE_BITS else forest.hints
        features[f"in_{hint}"] = forest.above(hints & bit > 0) > 0
    is_article = (forest.hints & HINT_BITS["article"] > 0) & ~forest.in_furniture
    has_article = forest.below(is_article) > 0
    return features | {
        "in_furniture": forest.in_furniture,
        "has_title": forest.n_titles[forest.element] > 0,
        "beside_article": has_article[forest.root]
        & ~has_article
        & ~features["in_article"],
    }


def _density_features(forest: _Forest) -> dict[str, np.ndarray]:
    """Compute text length, link density and prose density for each node's subtree."""
    chars = forest.all_chars
    prose = forest.below(forest.prose)
    link_density = _safe_ratio(forest.all_link_chars, chars)
    return {
        "chars": chars,
        "chars_per_node": chars / (forest.end - forest.number)[forest.element],
        "link_density": link_density,
        "prose_density": _safe_ratio(prose, chars),
        "share_of_prose": _safe_ratio(prose, prose[forest.root]),
        "container_link_density": link_density[forest.container],
        "container_share_of_prose": _safe_ratio(
            prose[forest.container], prose[forest.root]
        ),
    }


def _sibling_features(forest: _Forest) -> dict[str, np.ndarray]:
    """Compute features describing each node's siblings."""
    n_children = forest.of_children(np.ones_like(forest.number))
    paragraph_share = _safe_ratio(
        forest.of_children(forest.is_a["paragraph"]), n_children
    )
    return {
        "n_children": n_children[forest.element],
        "n_siblings": n_children[forest.container],
        "sibling_chars": _safe_ratio(forest.all_chars, n_children)[forest.container],
        "sibling_paragraph_share": paragraph_share[forest.container],
        "beside_title": forest.of_children(forest.is_a["title"])[forest.container] > 0,
    }


def _position_features(forest: _Forest) -> dict[str, np.ndarray]:
    """Compute node positions relative to the page, its headline and the element with most prose."""
    is_headline = forest.is_a["title"] & (forest.below(forest.prose) > 0)
    has_headline = forest.below(is_headline)[forest.root] > 0
    headline = forest.best_of_page(is_headline)
    core = forest.best_of_page(
        np.bincount(forest.container, forest.prose, len(forest.number))
    )
    features = {
        "depth": forest.depth[forest.element],
        "place": (forest.element - forest.root)
        / (forest.end[forest.root] - forest.root),
        "page_has_headline": has_headline,
    }
    for name, anchor in {
        "headline": np.where(has_headline, headline, core),
        "core": core,
    }.items():
        features[f"up_to_{name}"], features[f"down_to_{name}"] = forest.levels_to_meet(
            anchor
        )
        features[f"before_{name}"] = forest.end <= anchor
    return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

"""Feature extraction for DOM nodes and tree-constrained decoding of their scores."""

from collections.abc import Iterable

import numpy as np

from starmart.llm.blocks import sizes_to_offsets
from starmart.llm.dom import ATTRIBUTE_FLAGS, NODE_FLAGS, Nodes

_CONTENT_FLAGS = ["article", "main", "named_content"]
_BOILERPLATE_FLAGS = [
    flag
    for flag in ["nav", "header", "footer", "aside", "form", *ATTRIBUTE_FLAGS]
    if flag not in _CONTENT_FLAGS
]


class DomTrees:
    """Array representation of the DOM trees of a block of pages."""

    def __init__(self, pages: Iterable[str]):
        self.nodes = Nodes()
        for html in pages:
            self.nodes.add_page(html)
        self.parent, self.end = np.array(self.nodes.parent), np.array(self.nodes.end)
        self.number = np.arange(len(self.parent))
        self.is_page = self.parent == self.number
        self.own_chars = np.fromiter(map(len, self.nodes.text), np.int64)

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text annotated as main content."""
        return self._below(np.array(self.nodes.annotated)) > 0

    def features(self) -> np.ndarray:
        """Build the feature matrix, with shape (n_features, n_nodes)."""
        parent = self.parent
        page = self._nearest(self.is_page)
        bitmasks = np.array(self.nodes.marks)
        flags = {flag: bitmasks >> bit & 1 > 0 for bit, flag in enumerate(NODE_FLAGS)}
        depth = self._above(~self.is_page)

        # Text and link density of each subtree. Prose is text outside links.
        is_run = self.own_chars > 0
        own_prose = self.own_chars - np.array(self.nodes.link_chars)
        chars, prose, n_runs = map(self._below, (self.own_chars, own_prose, is_run))
        punctuation_counts = [
            text.count(".") + text.count(",") for text in self.nodes.text
        ]
        link_density = _safe_ratio(chars - prose, chars)
        share = _safe_ratio(prose, prose[page])
        avg_run_length = _safe_ratio(chars, n_runs)
        has_headline = self._below(flags["h1"]) > 0
        density = [
            is_run,
            n_runs,
            _safe_ratio(chars, self.end - self.number),
            _safe_ratio(self._below(np.array(punctuation_counts)), chars),
            self._below(flags["article"] | flags["main"]) > 0,
        ]
        for node in (self.number, parent, parent[parent]):
            density += [
                chars[node],
                link_density[node],
                share[node],
                avg_run_length[node],
            ]

        # Sibling and page position features.
        n_children = np.bincount(parent, ~self.is_page & (chars > 0), len(parent))
        next_sibling = np.minimum(self.end, len(parent) - 1)
        prose_before = sizes_to_offsets(own_prose)
        headlines_before = sizes_to_offsets(flags["h1"])
        position = [
            depth,
            n_children,
            n_children[parent],
            _safe_ratio(chars * n_children[parent], chars[parent]),
            np.where(self.end < self.end[parent], link_density[next_sibling], -1),
            _safe_ratio(prose_before[:-1] - prose_before[parent], prose[parent]),
            _safe_ratio(prose_before[:-1] - prose_before[page], prose[page]),
            headlines_before[:-1] - headlines_before[page],
            headlines_before[self.end[page]] - headlines_before[self.end],
        ]

        # Nearest ancestors that are flagged as content or boilerplate, or contain the headline.
        is_boilerplate = np.any([flags[flag] for flag in _BOILERPLATE_FLAGS], axis=0)
        is_content = (
            np.any([flags[flag] for flag in _CONTENT_FLAGS], axis=0) & ~is_boilerplate
        )
        branch = self._nearest(has_headline[parent])
        context = [has_headline, self._below(is_content)[page] > 0]
        context += [
            self._below(flags["article"])[page] > 0,
            self._above(is_boilerplate),
        ]
        for node in (
            *map(self._nearest, (is_boilerplate, is_content, has_headline)),
            branch,
        ):
            stats = (
                depth - depth[node],
                share[node],
                link_density[node],
                has_headline[node],
            )
            context += [np.where(self.is_page[node], -1, stat) for stat in stats]
        context.append(_safe_ratio(self.end - self.number, n_runs)[branch])
        outside_boilerplate = self._above(is_boilerplate & ~has_headline) == 0
        candidate_chars = self._below(own_prose * outside_boilerplate)
        context += [candidate_chars, _safe_ratio(candidate_chars, chars)]

        # Position relative to the container whose direct paragraphs have the most text.
        container = np.where(flags["paragraph"][parent], parent[parent], parent)
        para_chars = np.bincount(
            container, own_prose * outside_boilerplate, len(parent)
        )
        page_max = np.maximum.reduceat(para_chars, np.flatnonzero(self.is_page))
        is_top_container = (para_chars > 0) & (
            para_chars == page_max[self.is_page.cumsum() - 1]
        )
        ancestor = self._nearest(self._below(is_top_container) > 0)
        context += [
            self._above(is_top_container),
            depth - depth[ancestor],
            link_density[ancestor],
        ]
        context.append(_safe_ratio(para_chars[ancestor], prose[ancestor]))

        inherited = [self._above(mask) > 0 for mask in flags.values()]
        return np.array(
            [*density, *position, *context, *flags.values(), *inherited], np.float32
        )

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Select the nodes that maximize the total score, subject to tree constraints.

        A selected node's parent must be selected, and a selected element must have at least one
        selected child. A high-scoring child can therefore pull in a low-scoring parent, or be
        dropped with a parent that is clearly boilerplate, but their labels never conflict.
        """
        gain, parents = scores.tolist(), self.nodes.parent
        # Maximum gain from each node's children, given that at least one is selected.
        child_gain = np.where(self.own_chars > 0, 0, -np.inf).tolist()
        for node in reversed(range(len(gain))):
            node_gain = gain[node] = gain[node] + child_gain[node]
            if (parent := parents[node]) != node:
                sibling_gain = child_gain[parent]
                child_gain[parent] = max(
                    node_gain, sibling_gain, node_gain + sibling_gain
                )
        gain = np.array(gain)
        is_required = ~self.is_page & (gain == np.array(child_gain)[self.parent])
        return self._above((gain <= 0) & ~is_required) == 0

    def texts(self, selected: np.ndarray) -> list[str]:
        """Return the selected text runs of each page, joined by newlines."""
        runs = np.flatnonzero(selected & (self.own_chars > 0))
        by_page = np.split(runs, runs.searchsorted(np.flatnonzero(self.is_page)[1:]))
        return [
            "\n".join(self.nodes.text[i] for i in page_runs.tolist())
            for page_runs in by_page
        ]

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        end_counts = np.bincount(self.end[flags], minlength=len(flags) + 1)
        return np.cumsum(flags - end_counts[:-1])

    def _nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor-or-self, falling back to its page."""
        ancestor = np.where(flags, self.number, self.parent)
        while (ancestor[ancestor] != ancestor).any():
            ancestor = ancestor[ancestor]
        return ancestor


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

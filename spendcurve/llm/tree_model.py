"""A tree-structured conditional random field (CRF) that separates page content from boilerplate.

Each DOM node is a *wrapper* around the article, *content* within it, or *boilerplate*. A potential
on each edge jointly scores the parent and child states from the child's features. Sum-product
belief propagation runs up to the root and back down, level by level for a batch of pages, and gives
exact marginals for every node. As a result, a short line among paragraphs is kept, while a long
comment is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import chain

import numpy as np

from spendcurve.llm.arrays import lengths_to_offsets, run_start_mask
from spendcurve.llm.dom import TEXT_TAG, DomTree

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)

# Tags with the same role share weights; all other tags are treated as generic containers.
TAG_FAMILIES = (
    TEXT_TAG,
    "body",
    "article",
    "main",
    "nav menu aside footer dialog",
    "header",
    "form fieldset",
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "pre blockquote figure figcaption",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
)
# Keywords in class names, ids and roles that usually identify a page section.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo rail recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
    """.split()
)
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
HEADER_WORDS = frozenset(["head", "header", "top"])

_TAG_TO_FAMILY = {
    tag: n for n, tags in enumerate(TAG_FAMILIES, start=1) for tag in tags.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These stems also match inside longer words, such as "commentlist" or "topnav".
_BOILERPLATE_STEM = re.compile(
    r"\bads|advert|banner|comment(?!ary)|cookie|footer|menu|nav\b|sidebar"
)
_SENTENCE_ENDS = tuple('.!?…。！？"”')
_LENGTH_BIN_EDGES = (1, 12, 25, 50, 100, 200, 500, 1500)
_RATIO_BIN_EDGES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.98)
_COUNT_BIN_EDGES = (1, 2, 3, 5, 10)
TEMPLATE_VALUES = 256
N_TEMPLATES = 18


def name_hint_flags(name: str) -> int:
    """Return a bitmask of the hints in an element's names: 1 boilerplate, 2 content, 4 header."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    words.update(_BOILERPLATE_STEM.findall(name.lower()))
    vocabs = (BOILERPLATE_WORDS, CONTENT_WORDS, HEADER_WORDS)
    return sum(
        1 << bit for bit, vocab in enumerate(vocabs) if not vocab.isdisjoint(words)
    )


class Forest:
    """A batch of DOM trees flattened into arrays, with one value per feature template and node."""

    def __init__(self, trees: Sequence[DomTree]) -> None:
        def concat_attr(attribute: str) -> list:
            return list(chain.from_iterable(getattr(tree, attribute) for tree in trees))

        sizes = [len(tree.parents) for tree in trees]
        self.offsets = lengths_to_offsets(sizes)
        self.texts = concat_attr("texts")
        self.roots = np.repeat(self.offsets[:-1], sizes)
        self.parents = np.array(concat_attr("parents")) + self.roots
        depths = np.array(concat_attr("depths"))
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(run_start_mask(depths[by_depth]))
        )[2:]

        names = concat_attr("names")
        hints = {name: name_hint_flags(name) for name in set(names)}
        self.features = self._features(
            np.array([_TAG_TO_FAMILY.get(tag, 0) for tag in concat_attr("tags")]),
            np.array([hints[name] for name in names]),
            np.array(concat_attr("linked")),
        )

    def add_to_parents(
        self, totals: np.ndarray, nodes: np.ndarray, values: np.ndarray
    ) -> None:
        """Add one level's values to their parents' totals; siblings must be contiguous."""
        group_starts = np.flatnonzero(run_start_mask(self.parents[nodes]))
        totals[self.parents[nodes[group_starts]]] += np.add.reduceat(
            values, group_starts
        )

    def subtree_sums(
        self, values: np.ndarray, excluded: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum values over each subtree; ``excluded`` nodes do not propagate to their parents."""
        totals = values.astype(np.float64)
        for nodes in reversed(self.levels):
            contributions = (
                totals[nodes] if excluded is None else totals[nodes] * ~excluded[nodes]
            )
            self.add_to_parents(totals, nodes, contributions)
        return totals

    def path_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each node and its ancestors."""
        maxima = values.copy()
        for nodes in self.levels:
            maxima[nodes] = np.maximum(maxima[nodes], maxima[self.parents[nodes]])
        return maxima

    def _features(
        self, family: np.ndarray, hint: np.ndarray, own_linked: np.ndarray
    ) -> np.ndarray:
        own_length = np.array([len(text) for text in self.texts])
        is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        is_text = own_length > 0
        is_title = family == _TAG_TO_FAMILY["h1"]
        is_landmark = np.isin(
            family, [_TAG_TO_FAMILY["article"], _TAG_TO_FAMILY["main"]]
        ) | (hint == 2)
        own_stats = [
            own_length,
            own_linked,
            is_text,
            is_sentence,
            is_title,
            is_landmark & (hint != 1),
        ]
        length, link_length, n_blocks, n_sentences, n_titles, n_landmarks = (
            self.subtree_sums(np.column_stack(own_stats)).T
        )

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)

        def page_prefix_sums(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)[:-1]
            return prefix_sums - prefix_sums[self.roots]

        def locate_element(counts: np.ndarray, is_match: np.ndarray) -> np.ndarray:
            """Locate an element relative to each node: 1 inside, 2 before, 3 after, 0 absent."""
            return np.select(
                [counts > 0, page_prefix_sums(is_match) > 0, counts[self.roots] > 0],
                [1, 2, 3],
            )

        non_link_length = length - link_length
        is_aside = np.isin(
            family, [_TAG_TO_FAMILY[tag] for tag in ("aside", "header", "form")]
        )
        unmarked_length = self.subtree_sums(
            own_length - own_linked, is_aside | (hint & ~2 > 0)
        )
        title_pos = locate_element(n_titles, is_title)
        landmark_pos = locate_element(n_landmarks, own_stats[-1])
        kind = 16 * (is_text + 2 * (n_blocks > 1))
        page_ratio_bin = bin_ratio(non_link_length, non_link_length[self.roots])
        # Propagate boilerplate markers to all descendants. Messages are additive, so a long thread
        # would otherwise outweigh the single element that marks it as comments. A marker enclosing
        # a title or landmark is weaker evidence.
        is_marked = (hint == 1) | (family == _TAG_TO_FAMILY["aside"])
        marker_strength = is_marked * (
            1 + (n_titles == 0) + (n_titles + n_landmarks == 0)
        )
        templates = [
            family,
            16 * family[self.parents] + family,
            hint,
            16 * hint + 2 * page_ratio_bin + (title_pos == 1),
            16 * family + title_pos,
            kind + np.digitize(length, _LENGTH_BIN_EDGES),
            kind + bin_ratio(link_length, length),
            kind + bin_ratio(n_sentences, n_blocks),
            kind + page_ratio_bin,
            kind + bin_ratio(non_link_length, non_link_length[self.parents]),
            kind + bin_ratio(page_prefix_sums(own_length), length[self.roots] - length),
            kind + np.digitize(n_blocks, _COUNT_BIN_EDGES),
            kind + 4 * title_pos + landmark_pos,
            16 * family + bin_ratio(link_length, length),
            16 * family + bin_ratio(unmarked_length, unmarked_length[self.roots]),
            16 * hint + bin_ratio(unmarked_length, unmarked_length[self.roots]),
            kind
            + self.path_maxima(marker_strength)
            + 4 * self.path_maxima(family == _TAG_TO_FAMILY["article"]),
            16 * family + hint,
        ]
        return np.array(templates) + TEMPLATE_VALUES * np.arange(N_TEMPLATES)[:, None]


def sum_product(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Compute joint probabilities of each node's state (last axis) and its parent's (middle axis).

    ``scores`` are the log potentials in the same layout. A root's parent is treated as a wrapper.
    """
    child_messages = np.zeros((len(scores), len(STATES)))
    joint = np.empty_like(scores)

    def compute_messages(nodes: np.ndarray) -> np.ndarray:
        """Store P(state | parent state) for the nodes and return their upward log messages."""
        logits = scores[nodes] + child_messages[nodes, None, :]
        max_logit = logits.max(axis=2, keepdims=True)
        exp_logits = np.exp(logits - max_logit)
        total = exp_logits.sum(axis=2, keepdims=True)
        joint[nodes] = exp_logits / total
        return (max_logit + np.log(total))[:, :, 0]

    for nodes in reversed(forest.levels):
        forest.add_to_parents(child_messages, nodes, compute_messages(nodes))
    roots = forest.offsets[:-1]
    compute_messages(roots)
    joint[roots, WRAPPER + 1 :] = 0
    for nodes in forest.levels:
        joint[nodes] *= joint[forest.parents[nodes]].sum(axis=1)[:, :, None]
    return joint


def _log_potentials(forest: Forest, weights: np.ndarray) -> np.ndarray:
    scores = sum(weights.take(values, axis=0) for values in forest.features)
    # Hard constraints: children of boilerplate are boilerplate, and content contains no wrappers.
    scores[:, BOILERPLATE, :BOILERPLATE] = scores[:, CONTENT, WRAPPER] = -np.inf
    return scores


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return each node's marginal probability of being content."""
    return sum_product(forest, _log_potentials(forest, weights))[:, :, CONTENT].sum(
        axis=1
    )


def _ground_truth_states(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label nodes from each page's main text; content is rooted at its smallest enclosing node."""
    is_main = np.zeros(len(forest.texts), bool)
    for start, end, main_text in zip(forest.offsets, forest.offsets[1:], main_texts):
        leaves = [node for node in range(start, end) if forest.texts[node]]
        target_blocks = [" ".join(block.split()) for block in main_text.split("\n\n")]
        matcher = SequenceMatcher(
            None, [forest.texts[node] for node in leaves], target_blocks
        )
        for first, _, size in matcher.get_matching_blocks():
            is_main[leaves[first : first + size]] = True
    n_main = forest.subtree_sums(is_main)
    states = np.where(n_main > 0, CONTENT, BOILERPLATE)
    is_common_ancestor = (n_main == n_main[forest.roots]) & (n_main > 0) & ~is_main
    is_common_ancestor[forest.offsets[:-1]] = False
    states[forest.parents[is_common_ancestor]] = WRAPPER
    return states


def fit_weights(
    trees: Sequence[DomTree],
    main_texts: Sequence[str],
    n_steps: int = 400,
    batch_size: int = 48,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Maximise the L2-regularised conditional likelihood of labelled pages with AdaGrad."""
    weights = np.zeros((N_TEMPLATES * TEMPLATE_VALUES, len(STATES), len(STATES)))
    squared_grad_sum = np.ones_like(weights)
    batches = []
    for start in range(0, len(trees), batch_size):
        forest = Forest(trees[start : start + batch_size])
        batches.append(
            (
                forest,
                _ground_truth_states(forest, main_texts[start : start + batch_size]),
            )
        )
    for step in range(n_steps if batches else 0):
        forest, states = batches[step % len(batches)]
        errors = sum_product(forest, _log_potentials(forest, weights))
        parent_states = states[forest.parents]
        parent_states[forest.offsets[:-1]] = WRAPPER
        errors[np.arange(len(states)), parent_states, states] -= 1
        error_sums = [
            np.bincount(
                forest.features.ravel(), np.tile(error, N_TEMPLATES), len(weights)
            )
            for error in errors.reshape(len(states), -1).T
        ]
        gradient = (
            np.transpose(error_sums).reshape(weights.shape) + l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights

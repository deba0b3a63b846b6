"""A conditional random field over a page's DOM tree, with exact sum-product inference.

Each node is classified as boilerplate, content, or a wrapper around the content. Unary potentials come from the
node's features, and pairwise potentials link its state to its parent's. This lets the model label a short line
within an article as content, and a long paragraph in the comments section as boilerplate.
"""

from collections.abc import Sequence

import numpy as np

from offerlake.llm.page_trees import NUM_FEATURES, Forest
from offerlake.llm.training import minimize_with_adam

BOILERPLATE, CONTENT, WRAPPER = STATES = range(3)

_BATCH_PAGES = 64
_STEPS = 300
_WEIGHT_DECAY = 1e-3


class TreeModel:
    def __init__(self, num_features: int = NUM_FEATURES):
        # Log potentials, indexed by `[feature, state]` and `[child is a leaf, parent state, child state]`.
        self.node_weights = np.zeros((num_features, len(STATES)))
        self.edge_weights = np.zeros((2, len(STATES), len(STATES)))

    @classmethod
    def fit(cls, pages: Sequence[tuple[str, Sequence[str]]]) -> "TreeModel":
        """Fit to `(html, main blocks)` pairs by maximum likelihood, using mini-batch gradient descent."""
        batches, num_batches = [], -(-len(pages) // _BATCH_PAGES)
        for batch_index in range(num_batches):
            htmls, main_blocks = zip(*pages[batch_index::num_batches])
            forest = Forest(htmls)
            batches.append(
                (
                    forest,
                    *forest.features(),
                    _label_node_states(
                        forest, [set(blocks) - {""} for blocks in main_blocks]
                    ),
                )
            )
        if not batches:
            return cls()

        # Train only on the few features present in the data, to keep each step cheap.
        active_features = np.unique(
            np.concatenate([features for _, _, features, _ in batches])
        )
        batches = [
            (forest, nodes, np.searchsorted(active_features, ids), states)
            for forest, nodes, ids, states in batches
        ]
        compact_model = cls(len(active_features))
        model = cls()
        weights = [compact_model.node_weights, compact_model.edge_weights]
        minimize_with_adam(
            weights,
            lambda step: compact_model._gradients(*batches[step % num_batches]),
            _STEPS,
            rate=0.2,
        )
        model.node_weights[active_features], model.edge_weights = weights
        return model

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return self.marginals(forest, self._potentials(forest, *forest.features()))[0][
            :, CONTENT
        ]

    def marginals(
        self, forest: Forest, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the `[node, state]` and `[node, parent state, state]` marginals from unary log potentials."""
        # Upward pass: each node accumulates its subtree's messages and sends a per-state message to its parent.
        subtree_scores = potentials.copy()
        pair_beliefs = np.zeros((*potentials.shape, len(STATES)))
        for level in reversed(forest.levels):
            joint = (
                self.edge_weights[forest.is_leaf[level].astype(int)]
                + subtree_scores[level, None, :]
            )
            pair_beliefs[level], messages = _normalize_log_probs(joint)
            np.add.at(subtree_scores, forest.parents[level], messages)

        # Downward pass: the parent's belief propagates evidence from the rest of the page.
        beliefs = _normalize_log_probs(subtree_scores)[0]
        for level in forest.levels:
            pair_beliefs[level] *= beliefs[forest.parents[level], :, None]
            beliefs[level] = pair_beliefs[level].sum(axis=1)
        return beliefs, pair_beliefs

    def _potentials(
        self, forest: Forest, nodes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        return _scatter_add_rows(self.node_weights[features], nodes, len(forest.tags))

    def _gradients(
        self,
        forest: Forest,
        nodes: np.ndarray,
        features: np.ndarray,
        states: np.ndarray,
    ) -> list:
        """Return expected minus observed counts, averaged over pages, plus weight decay."""
        beliefs, pair_beliefs = self.marginals(
            forest, self._potentials(forest, nodes, features)
        )
        children = np.flatnonzero(forest.parents >= 0)
        beliefs[np.arange(len(states)), states] -= 1
        pair_beliefs[children, states[forest.parents[children]], states[children]] -= 1
        node_gradients = _scatter_add_rows(
            beliefs[nodes], features, len(self.node_weights)
        )
        edge_gradients = np.array(
            [
                pair_beliefs[~forest.is_leaf].sum(axis=0),
                pair_beliefs[forest.is_leaf].sum(axis=0),
            ]
        )
        return [
            node_gradients / len(forest.roots) + _WEIGHT_DECAY * self.node_weights,
            edge_gradients / len(forest.roots) + _WEIGHT_DECAY / 10 * self.edge_weights,
        ]


def _label_node_states(forest: Forest, main_blocks: list[set[str]]) -> np.ndarray:
    """Label nodes with main text as content up to their lowest common element, and its ancestors as wrappers."""
    main_counts = forest.subtree_sums(
        text in main_blocks[page] for text, page in zip(forest.texts, forest.pages)
    )
    contains_all = (
        (main_counts > 0)
        & (main_counts == main_counts[forest.roots[forest.pages]])
        & ~forest.is_leaf
        & (forest.parents >= 0)
    )
    states = np.where(main_counts > 0, CONTENT, BOILERPLATE)
    states[forest.parents[contains_all]] = WRAPPER
    return states


def _normalize_log_probs(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    weights = np.exp(logits - max_logit)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_logit + np.log(total))[..., 0]


def _scatter_add_rows(rows: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)

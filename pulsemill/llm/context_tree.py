"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is modeled as eight binary decisions, each identified by its bit prefix. Every decision has
a tree of contexts (the preceding bytes), and every node has a Krichevsky-Trofimov estimate. A node
averages its own estimate with the product of its children, which mixes all prunings of the tree.

These quantities depend only on counts, so the model is derived from one table of byte n-grams.
Contexts that end in the same two bytes form a branch, which one task weights independently. The
top levels, depths 0 and 1, are a table of 256 by 256 nodes regardless of corpus size.

An n-gram is packed into one integer: the predicted byte is least significant, followed by the
context from newest to oldest. Node ids use the same layout with the decision in place of the byte.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, shiftright, struct

from pulsemill.llm.batches import Batches, iter_list_chunks, texts_to_bytes
from pulsemill.llm.scoring import CountModel
from pulsemill.workspace import materialize

# This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text symbol.
BOUNDARY = 0xFF
_BRANCH_DEPTH = 2
_NGRAM_BATCH_SIZE = 2**17


def context_tree_model(depth: int = 4) -> CountModel:
    """Build a model that predicts each byte and end-of-text from up to ``depth`` preceding bytes.

    The prediction is the exact mixture given all training texts; it is not updated within the
    scored text. The outputs are ``n_symbols`` (bytes plus end-of-text) and ``score``, the log10
    probability. A branch has at most ``256 ** (depth - 1)`` n-grams, regardless of corpus size.
    """
    if not _BRANCH_DEPTH <= depth <= 6:
        raise ValueError(
            f"The depth must lie between {_BRANCH_DEPTH} and 6 bytes, not {depth}."
        )
    return CountModel(
        partial(_extract_ngrams, depth=depth), partial(_score_ngrams, depth=depth)
    )


class _Nodes(NamedTuple):
    """Bit counts and log weighted probabilities of the nodes at one depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    # The posterior weight of a node's own estimate relative to that of its children.
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
    ) -> "_Nodes":
        """Build nodes from counts and the children's summed ``log_weighted`` (None for leaves)."""
        log_kt = _log_kt_estimate(zeros, ones)
        if log_children is None:
            return cls(zeros, ones, log_kt, np.ones_like(log_kt))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total))

    @property
    def sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The arrays to sum by parent node and pass to :meth:`weigh`."""
        return self.zeros, self.ones, self.log_weighted

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's estimate with ``child_probs``."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probs


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a bit sequence with these counts."""

    def log_gamma(values: np.ndarray) -> np.ndarray:
        distinct = np.unique(values)
        return np.array([math.lgamma(value) for value in distinct])[
            distinct.searchsorted(values)
        ]

    log_beta = (
        log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1)
    )
    return log_beta - math.log(math.pi)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_bytes(texts)
    # The first boundary byte after a text marks its end; the rest left-pad the next text.
    padded = np.insert(data, offsets[1:].repeat(depth + 1), BOUNDARY)
    padded = np.concatenate([np.full(7, BOUNDARY, np.uint8), padded])
    ngrams = sliding_window_view(padded, 8).view(">i8")[:, 0] & (256 ** (depth + 1) - 1)
    ends = offsets[1:] + np.arange(len(texts)) * (depth + 1)
    return (
        np.delete(ngrams, (ends[:, None] + np.arange(1, depth + 1)).ravel()),
        np.diff(offsets) + 1,
    )


def _get_leaf_and_bit(
    ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf id and bit at ``bit_index`` of its byte (0 = most significant)."""
    byte = ngrams & 255
    return (
        ngrams - byte + ((byte | 256) >> (8 - bit_index)),
        (byte >> (7 - bit_index)) & 1,
    )


def _compute_branch_weights(
    ngrams: np.ndarray, counts: np.ndarray, bit_index: int, depth: int
) -> tuple[np.ndarray, _Nodes, np.ndarray]:
    """For complete branches, return root ids, root nodes and each n-gram's root probability."""
    leaves, bits = _get_leaf_and_bit(ngrams, bit_index)
    node_ids, indices = np.unique(leaves, return_inverse=True)
    nodes = _Nodes.weigh(
        *(np.bincount(indices, counts * (bits == value)) for value in (0, 1)), None
    )
    probs = nodes.mix(indices, bits, 0.0)
    for level in range(depth - 1, _BRANCH_DEPTH - 1, -1):
        node_ids, parent_indices = np.unique(
            node_ids & (256 ** (level + 1) - 1), return_inverse=True
        )
        nodes = _Nodes.weigh(
            *(np.bincount(parent_indices, stat) for stat in nodes.sums)
        )
        indices = parent_indices[indices]
        probs = nodes.mix(indices, bits, probs)
    return node_ids, nodes, probs


def _iter_branch_chunks(batches: Batches) -> Iterator[list[np.ndarray]]:
    for branches in iter_list_chunks(batches, "grams", _NGRAM_BATCH_SIZE):
        yield [column.to_numpy() for column in branches.flatten().flatten()]


def _compute_top_level_weights(
    branches_df: DataFrame, depth: int
) -> tuple[_Nodes, _Nodes]:
    """Compute the nodes at depths 1 and 0, indexed by node id."""
    stat_cols = ("zeros", "ones", "log_weighted")

    def compute_root_stats(batches: Batches) -> Batches:
        for ngrams, train_counts, _ in _iter_branch_chunks(batches):
            for bit_index in range(8):
                node_ids, nodes, _ = _compute_branch_weights(
                    ngrams, train_counts, bit_index, depth
                )
                yield pa.record_batch(
                    [node_ids % 256**2, *nodes.sums], ["parent", *stat_cols]
                )

    schema = "parent long, zeros double, ones double, log_weighted double"
    parent_ids, *totals = (
        branches_df.mapInArrow(compute_root_stats, schema)
        .groupBy("parent")
        .sum(*stat_cols)
        .toArrow()
    )
    sums = np.zeros((len(stat_cols), 256**2))
    sums[:, parent_ids.to_numpy()] = [total.to_numpy() for total in totals]
    depth1_nodes = _Nodes.weigh(*sums)
    return depth1_nodes, _Nodes.weigh(
        *(stat.reshape(256, 256).sum(axis=0) for stat in depth1_nodes.sums)
    )


def _score_ngrams(counts: DataFrame, depth: int) -> DataFrame:
    branch_key = shiftright("unit", 8) % 256**_BRANCH_DEPTH
    branch_ngrams = collect_list(struct("unit", "trained", "seen")).alias("grams")
    branches_df = materialize(
        counts.groupBy(branch_key).agg(branch_ngrams).select("grams")
    )
    depth1_nodes, depth0_nodes = _compute_top_level_weights(branches_df, depth)

    def predict(batches: Batches) -> Batches:
        for ngrams, train_counts, seen_counts in _iter_branch_chunks(batches):
            scores = np.zeros(len(ngrams))
            for bit_index in range(8):
                leaves, bits = _get_leaf_and_bit(ngrams, bit_index)
                _, _, probs = _compute_branch_weights(
                    ngrams, train_counts, bit_index, depth
                )
                probs = depth1_nodes.mix(leaves % 256**2, bits, probs)
                scores += np.log10(depth0_nodes.mix(leaves % 256, bits, probs))
            yield pa.record_batch(
                {"unit": ngrams, "seen": seen_counts, "score": scores}
            )

    scored_df = branches_df.mapInArrow(predict, "unit long, seen long, score double")
    return scored_df.withColumn("n_symbols", lit(1).cast("long"))

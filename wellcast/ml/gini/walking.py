"""Executor-side scoring with trees that are either broadcast or streamed one at a time.

``trees`` holds arrays indexed by node. A leaf has ``feature`` -1 and stores its class probabilities in ``shares``.
An internal node ``i`` routes a row to ``children[2 * i]`` if its feature value is at most ``threshold``, and to
``children[2 * i + 1]`` otherwise.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from wellcast.ml.gini.packing import assemble_trees
from wellcast.ml.gini.splitting import compress_arrays, expanded

Trees = Mapping[str, np.ndarray]


def iter_leaf_indices(trees: Trees, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, yield the leaf index of every row in the feature matrix."""
    flat_values, (n_rows, n_features) = values.ravel(), values.shape
    for root in trees["roots"]:
        leaves = np.full(n_rows, root)
        for _ in _descend(trees, leaves, np.arange(n_rows) * n_features, flat_values):
            pass
        yield leaves


def bin_values(rows: pa.Array, edges: np.ndarray) -> pa.Array:
    """Bin each row's feature values and pack the bin indices into a binary value."""
    bins = _compute_bin_indices(rows, edges)
    return pa.Array.from_buffers(
        pa.binary(bins[0].nbytes), len(bins), [None, pa.py_buffer(bins)]
    ).cast(pa.binary())


def bin_batches(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch as a single pickled list of column arrays.

    Feature arrays and the output of :func:`bin_values` become bin index matrices. Struct columns are only compressed.
    """

    def encode_column(column: pa.Array) -> np.ndarray | bytes:
        if pa.types.is_struct(column.type):
            return compress_arrays([column])
        if pa.types.is_nested(column.type):
            return _compute_bin_indices(column, edges)
        if pa.types.is_primitive(column.type):
            return column.to_numpy()
        return np.frombuffer(
            b"".join(column.to_pylist()), np.min_scalar_type(edges.shape[1])
        ).reshape(len(column), -1)

    for batch in batches:
        yield pa.record_batch(
            {"batch": [pickle.dumps([*map(encode_column, batch.columns)])]}
        )


def _compute_bin_indices(rows: pa.Array, edges: np.ndarray) -> np.ndarray:
    values = rows.flatten().to_numpy().reshape(len(rows), -1)
    bins = np.zeros(values.shape, np.min_scalar_type(edges.shape[1]))
    bins[:, : len(edges)] = np.column_stack([*map(np.searchsorted, edges, values.T)])
    return bins


def tally_trees(
    pairs: Iterable[tuple], n_trees: int, tally: Callable
) -> Iterator[tuple]:
    """Apply every tree to each binned batch and yield the accumulated result rows.

    ``pairs`` is the Cartesian product of indexed blocks and serialised trees. ``tally`` creates a batch's accumulator.
    """
    accumulators, tree_counts = {}, Counter()
    for (block, block_id), tree_chunks in pairs:
        if block_id not in accumulators:
            accumulators[block_id] = [tally(*pickle.loads(batch)) for (batch,) in block]
        tree = assemble_trees(tree_chunks, with_keys=False)
        for accumulator in accumulators[block_id]:
            accumulator.add(tree)
        tree_counts[block_id] += 1
        if tree_counts[block_id] == n_trees:
            for accumulator in accumulators.pop(block_id):
                yield from accumulator.rows()


class VoteAccumulator:
    """Sums a batch's class probabilities across trees. The serialised rows in ``carried`` pass through unchanged."""

    def __init__(self, passthrough: bytes, values: np.ndarray):
        self.carried = passthrough
        self.values = values
        self.votes = 0

    def add(self, trees: Trees) -> None:
        for leaves in iter_leaf_indices(trees, self.values):
            self.votes = self.votes + trees["shares"].take(leaves, axis=0)

    def rows(self) -> Iterator[tuple[bytes, bytes]]:
        yield self.carried, compress_arrays(self.votes.T)


def with_shares(
    batches: Iterable[pa.RecordBatch], n_trees: int
) -> Iterator[pa.RecordBatch]:
    """Decode :class:`VoteAccumulator` output into the passthrough rows and their mean class probabilities."""
    for batch in batches:
        for passthrough, vote_sums in zip(*batch.columns):
            votes = np.column_stack(expanded(vote_sums.as_py()))
            probs = pa.ListArray.from_arrays(
                np.arange(len(votes) + 1) * votes.shape[1], votes.ravel() / n_trees
            )
            yield pa.record_batch(
                [*expanded(passthrough.as_py()), probs], names=["row", "shares"]
            )


def count_permutation_losses(
    batches: Iterable[pa.RecordBatch], trees: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count correct predictions per batch and repeat, and the drop in that count when each feature is permuted.

    The input columns are the repeat, class index, original features and donor row's features.
    """
    for batch in batches:
        original, donor = (
            values.flatten().to_numpy().reshape(batch.num_rows, -1)
            for values in batch.columns[2:]
        )
        accumulator = PermutationLossAccumulator(
            batch[0].to_numpy(), batch[1].to_numpy(), original, donor
        )
        accumulator.add(trees.value)
        for repeat, n_correct, losses in accumulator.rows():
            yield pa.record_batch(
                {"repeat": [np.int32(repeat)], "n_right": [n_correct], "lost": [losses]}
            )


class PermutationLossAccumulator:
    """Accumulates each row's class votes, and their change when each feature in turn takes the donor row's value.

    Permuting a feature can change a tree's vote only if the row's decision path splits on it and the donor value takes
    the other branch. Each row is therefore traversed once, and only the diverging paths are evaluated further.
    """

    def __init__(
        self,
        repeats: np.ndarray,
        labels: np.ndarray,
        original: np.ndarray,
        donor: np.ndarray,
    ):
        self.repeats = repeats
        self.labels = labels
        self.own = original
        self.donor = donor
        self.votes = self.changes = None

    def add(self, trees: Trees) -> None:
        probs, original, donor, (n_rows, n_features) = (
            trees["shares"],
            self.own.ravel(),
            self.donor.ravel(),
            self.own.shape,
        )
        if self.votes is None:
            self.votes, self.changes = np.zeros((n_rows, probs.shape[1])), np.zeros(
                (len(original), probs.shape[1])
            )
        for root in trees["roots"]:
            leaves = np.full(n_rows, root)
            alternate_nodes = np.full(len(original), -1)
            for nodes, value_indices, next_nodes in _descend(
                trees, leaves, np.arange(n_rows) * n_features, original
            ):
                donor_nodes = _next_nodes(trees, nodes, donor.take(value_indices))
                diverging = np.flatnonzero(
                    (donor_nodes != next_nodes)
                    & (alternate_nodes.take(value_indices) < 0)
                )
                alternate_nodes[value_indices.take(diverging)] = donor_nodes.take(
                    diverging
                )
            permuted_indices = np.flatnonzero(alternate_nodes >= 0)
            rows = permuted_indices // n_features
            permuted_leaves = alternate_nodes.take(permuted_indices)
            for _ in _descend(
                trees,
                permuted_leaves,
                rows * n_features,
                original,
                permuted_indices,
                donor,
            ):
                pass
            vote = probs.take(leaves, axis=0)
            self.votes += vote
            self.changes[permuted_indices] += probs.take(
                permuted_leaves, axis=0
            ) - vote.take(rows, axis=0)

    def rows(self) -> Iterator[tuple[int, int, list[int]]]:
        """Yield each repeat, its number of correct predictions, and the net drop caused by permuting each feature."""
        permuted_votes = self.votes[:, None] + self.changes.reshape(*self.own.shape, -1)
        baseline_correct = self.votes.argmax(axis=1) == self.labels
        permuted_correct = permuted_votes.argmax(axis=2) == self.labels[:, None]
        for repeat in np.unique(self.repeats).tolist():
            n_correct = int(baseline_correct[self.repeats == repeat].sum())
            yield repeat, n_correct, (
                n_correct - permuted_correct[self.repeats == repeat].sum(axis=0)
            ).tolist()


def _next_nodes(trees: Trees, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        trees["children"]
        .take(2 * nodes + (values > trees["threshold"].take(nodes)))
        .astype(np.intp)
    )


def _descend(
    trees: Trees,
    current_nodes: np.ndarray,
    row_offsets: np.ndarray,
    flat_values: np.ndarray,
    permuted_indices: np.ndarray | None = None,
    donor: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Advance ``current_nodes`` to the leaves in place, yielding (nodes, tested value indices, next nodes) per step.

    Each traversal reads the row of ``flat_values`` at its offset, except for the value at its entry in
    ``permuted_indices``, which is read from ``donor``.
    """
    active = np.arange(len(current_nodes))
    nodes = current_nodes.copy()
    while len(
        non_leaf := np.flatnonzero((features := trees["feature"].take(nodes)) >= 0)
    ):
        active = active.take(non_leaf)
        nodes = nodes.take(non_leaf)
        value_indices = row_offsets.take(active) + features.take(non_leaf)
        values = flat_values.take(value_indices)
        if permuted_indices is not None:
            values = np.where(
                value_indices == permuted_indices.take(active),
                donor.take(value_indices),
                values,
            )
        next_nodes = _next_nodes(trees, nodes, values)
        yield nodes, value_indices, next_nodes
        current_nodes[active] = nodes = next_nodes

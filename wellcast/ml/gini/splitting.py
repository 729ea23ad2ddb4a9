"""Executor-side tree training: feature binning, histogram aggregation and split selection.

A block is a pair of hashed row keys and a uint8 matrix with one row of bin indices per feature, plus a final row of
class labels. A node's ``key`` is a hash of the seed, tree and path. All randomness is derived from node keys and row
keys, so the same blocks can be reused for every tree and level.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_ID_FIELDS = {"tree": pa.int32(), "path": pa.string(), "key": pa.int64()}
RANKED_SCHEMA = pa.schema(
    {
        "feature": pa.list_(pa.int32()),
        "value": pa.list_(pa.float64()),
        "n": pa.list_(pa.int32()),
        "rows": pa.binary(),
    }
)
BLOCK_SCHEMA = pa.schema({"keys": pa.binary(), "bins": pa.binary()})
NODE_SCHEMA = pa.schema(
    {
        **NODE_ID_FIELDS,
        "counts": pa.list_(pa.int64()),
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
        "last_left_bin": pa.int32(),
        "left_rows": pa.int64(),
    }
)
MAX_BINS = 256

# (tree, path, key)
Node = tuple[int, str, int]
Block = tuple[np.ndarray, np.ndarray]

_BLOCK_BYTES = 2**24

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample of a large table.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash keys with one step of SplitMix64 (Steele et al., 2014). Distinct keys never collide."""
    bits = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def root_keys(seed: int, n_trees: int) -> list[int]:
    return splitmix64(splitmix64(np.array([seed])) + np.arange(n_trees)).tolist()


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the left and right child keys of each node, interleaved."""
    return splitmix64(keys[:, None] - np.array([1, 2])).ravel()


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits."""
    return numbers.astype(np.min_scalar_type(numbers.max()))


def compress_arrays(columns: Sequence) -> bytes:
    """Serialise equal-length arrays as a zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(list(columns), names=[*map(str, range(len(columns)))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def expanded(content: bytes) -> list[pa.Array]:
    """Deserialise the arrays written by :func:`compress_arrays`."""
    return pa.ipc.open_stream(content).read_next_batch().columns


def gathered(parts: Iterable[Sequence[bytes]], n_bytes: int) -> Iterator[list[tuple]]:
    """Group rows of binary fields into chunks of roughly ``n_bytes`` bytes."""
    chunk, chunk_bytes = [], 0
    for part in parts:
        chunk.append(tuple(part))
        chunk_bytes += sum(map(len, part))
        if chunk_bytes >= n_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def rank_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank-encode each batch of (hashed key, class index, feature values) into one ``RANKED_SCHEMA`` row.

    The output lists each feature's distinct values and their counts. Its ``rows`` field holds the compressed input,
    with feature values replaced by their dense ranks.
    """
    for batch in batches:
        columns = np.add(
            batch[2].flatten().to_numpy().reshape(batch.num_rows, -1).T, 0.0, order="C"
        )
        values, counts = zip(
            *(np.unique(column, return_counts=True) for column in columns)
        )
        ranks = map(narrowed, map(np.searchsorted, values, columns))
        features = np.arange(len(values)).repeat([len(distinct) for distinct in values])
        fields = (
            features,
            np.concatenate(values),
            np.concatenate(counts),
            compress_arrays([batch[0], batch[1], *ranks]),
        )
        yield pa.record_batch(
            [[field] for field in fields], names=RANKED_SCHEMA.names
        ).cast(RANKED_SCHEMA)


def bin_rows(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Bin each ``RANKED_SCHEMA`` row into a small serialised block."""
    for batch in batches:
        for features, values, rows in zip(
            batch["feature"], batch["value"], batch["rows"]
        ):
            row_keys, labels, *ranks = (
                column.to_numpy() for column in expanded(rows.as_py())
            )
            distinct = np.split(
                values.values.to_numpy(), _find_runs(features.values.to_numpy())[0][1:]
            )
            bins = np.stack(
                [*map(np.take, map(np.searchsorted, edges, distinct), ranks), labels]
            ).astype(np.uint8)
            yield pa.record_batch(
                [[row_keys.tobytes()], [bins.tobytes()]], schema=BLOCK_SCHEMA
            )


def make_blocks(binned: Iterable[Sequence[bytes]], n_features: int) -> Iterator[Block]:
    """Merge small blocks so that, even with many nodes, each node gets enough rows to process efficiently."""
    for parts in gathered(binned, _BLOCK_BYTES):
        row_keys, bins = zip(*parts)
        matrices = [
            np.frombuffer(buffer, np.uint8).reshape(n_features + 1, -1)
            for buffer in bins
        ]
        yield np.frombuffer(b"".join(row_keys), np.int64), np.hstack(matrices)


def with_features(block: Block, features: Sequence[int]) -> Block:
    """Select the given features from a block, keeping its row keys and labels."""
    row_keys, bins = block
    return row_keys, bins[[*features, -1]]


@dataclass(frozen=True)
class Routes:
    """Routes rows from the tree roots to a set of target nodes.

    ``ends`` maps each target's (tree, path) to its key and assigned task. ``splits`` maps each ancestor's (tree, path)
    to its split feature and last left bin. ``samples`` holds each tree's bootstrap seed, or None to use every row once.
    """

    ends: Mapping[tuple[int, str], tuple[int, int]]
    splits: Mapping[tuple[int, str], tuple[int, int]]
    samples: Sequence[int] | None

    def follow(
        self, block: Block
    ) -> Iterator[tuple[int, Node, np.ndarray, np.ndarray]]:
        """Yield (task, node, row indices, bootstrap weights) for each target node with sampled rows in the block."""
        row_keys, bins = block
        all_indices = np.arange(len(row_keys))
        pending = [(tree, "", all_indices) for tree in {tree for tree, _ in self.ends}]
        while pending:
            tree, path, row_indices = pending.pop()
            if (tree, path) in self.splits:
                feature, last_left = self.splits[tree, path]
                goes_right = bins[feature].take(row_indices) > last_left
                for child, mask in (
                    ((tree, path + "L"), ~goes_right),
                    ((tree, path + "R"), goes_right),
                ):
                    if (child in self.splits or child in self.ends) and mask.any():
                        pending.append((*child, row_indices.compress(mask)))
                continue
            weights = np.ones(len(row_indices), np.uint8)
            if self.samples is not None:
                weights = _draws(row_keys.take(row_indices) ^ self.samples[tree])
            if len(in_bag := np.flatnonzero(weights > 0)):
                key, task = self.ends[tree, path]
                yield task, (tree, path, key), row_indices.take(in_bag), weights.take(
                    in_bag
                )


class _BestSplits(NamedTuple):
    """The best split of each splittable node in a level. ``merits`` is the summed weighted purity of both children."""

    nodes: np.ndarray
    features: np.ndarray
    last_left_bins: np.ndarray
    left_rows: np.ndarray
    merits: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Selects splits. ``edges[feature, bin]`` is a bin's inclusive upper bound, infinite from the last bin on."""

    edges: np.ndarray
    n_classes: int
    n_tried: int
    min_leaf_rows: int
    max_depth: int | None

    def count_rows(
        self, blocks: Iterable[Block], routes: Routes
    ) -> Iterator[tuple[int, tuple]]:
        """Yield a sparse (candidate feature, bin, class) histogram per block and node, keyed by task.

        Bin 0 is omitted because it can be derived from the node's class totals, which are sent as an extra feature.
        """
        for block in blocks:
            bins = block[1]
            for task, node, row_indices, sample_counts in routes.follow(block):
                offsets = bins[-1].take(row_indices).astype(np.intp) * MAX_BINS
                weights = sample_counts.astype(float)
                counts = np.zeros(
                    (self.n_tried + 1, MAX_BINS, self.n_classes), np.int64
                )
                for column, feature in enumerate(self._tried(np.array([node[2]]))[0]):
                    hist = np.bincount(
                        offsets + bins[feature].take(row_indices),
                        weights,
                        MAX_BINS * self.n_classes,
                    )
                    counts[column] = hist.reshape(self.n_classes, -1).T
                counts[-1, 1] = counts[0].sum(axis=0)
                counts[:, 0] = 0
                indices = np.flatnonzero(counts)
                yield task, (node, narrowed(indices), narrowed(counts.take(indices)))

    def decide_nodes(self, histograms: Iterable[tuple[int, tuple]]) -> Iterator[dict]:
        """Merge the partial histograms from :meth:`count_rows` and choose each large node's split, if any."""
        totals = defaultdict(
            lambda: np.zeros((self.n_tried + 1) * MAX_BINS * self.n_classes, np.int64)
        )
        for _, (node, indices, counts) in histograms:
            totals[node][indices] += counts
        for node, counts in totals.items():
            yield self._decide(node, counts.reshape(-1, MAX_BINS, self.n_classes))

    def deal_rows(
        self, blocks: Iterable[Block], routes: Routes
    ) -> Iterator[tuple[int, tuple]]:
        """Partition each block by node, yielding the rows and their bootstrap weights keyed by task."""
        for block in blocks:
            rows = np.ascontiguousarray(block[1].T)
            for task, node, row_indices, weights in routes.follow(block):
                yield task, (node, rows.take(row_indices, axis=0), weights)

    def finish_nodes(
        self, partitioned_rows: Iterable[tuple[int, tuple]]
    ) -> Iterator[tuple]:
        """Grow each small node's subtree from the output of :meth:`deal_rows`, yielding the node and subtree arrays."""
        parts = defaultdict(list)
        for _, (node, rows, weights) in partitioned_rows:
            parts[node].append((rows, weights))
        while parts:
            node, node_parts = parts.popitem()
            yield node, *_to_preorder(
                list(self._finish(node, *map(np.concatenate, zip(*node_parts))))
            )

    def _finish(
        self, node: Node, rows: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Grow a subtree, yielding each level's split features (-1 for a leaf), last left bins and class counts."""
        sample = _NodeSample(rows, weights, self.n_classes, self.n_tried)
        keys = np.array([node[2]])
        depth = len(node[1])
        row_indices = np.arange(len(rows))
        node_indices = np.zeros(len(rows), np.intp)
        while len(keys):
            totals = sample.totals(row_indices, node_indices, len(keys))
            features = np.full(len(keys), -1)
            last_left = np.zeros(len(keys), np.uint8)
            can_split = (np.count_nonzero(totals, axis=0) > 1) & (
                totals.sum(axis=0) >= 2 * self.min_leaf_rows
            )
            if depth != self.max_depth and len(splittable := np.flatnonzero(can_split)):
                row_indices, node_indices = _filter_rows_by_node(
                    can_split, row_indices, node_indices
                )
                candidate_features = self._tried(keys[splittable])
                split_ids, right = sample.cuts(
                    row_indices,
                    (can_split.cumsum() - 1).take(node_indices),
                    candidate_features,
                )
                best = self._best_splits(
                    candidate_features, split_ids, right, totals[:, splittable]
                )
                features[splittable[best.nodes]], last_left[splittable[best.nodes]] = (
                    best.features,
                    best.last_left_bins,
                )
            yield features, last_left, totals.T.astype(np.int64)
            is_split = features >= 0
            row_indices, node_indices = _filter_rows_by_node(
                is_split, row_indices, node_indices
            )
            goes_right = sample.bins(
                row_indices, features.take(node_indices)
            ) > last_left.take(node_indices)
            node_indices = (2 * is_split.cumsum() - 2).take(node_indices) + goes_right
            keys = child_keys(keys[is_split])
            depth = depth + 1

    def _tried(self, keys: np.ndarray) -> np.ndarray:
        """Sample the candidate features for each node."""
        features = np.arange(len(self.edges))
        if self.n_tried == len(features):
            return np.broadcast_to(features, (len(keys), len(features)))
        return splitmix64(keys[:, None] + features).argsort(axis=1)[:, : self.n_tried]

    def _decide(self, node: Node, counts: np.ndarray) -> dict:
        """Build a large node's ``NODE_SCHEMA`` record from its merged histogram."""
        hist = counts[:-1]
        totals = counts[-1, 1, :, None].astype(float)
        record = {
            **dict.fromkeys(NODE_SCHEMA.names),
            **dict(zip(NODE_ID_FIELDS, node)),
            "counts": counts[-1, 1].tolist(),
        }
        if np.count_nonzero(totals) < 2 or len(node[1]) == self.max_depth:
            return record
        split_ids = np.flatnonzero(hist.any(axis=2))
        right = (
            hist[:, ::-1]
            .cumsum(axis=1)[:, ::-1]
            .reshape(-1, self.n_classes)[split_ids]
            .T.astype(float, order="C")
        )
        best = self._best_splits(
            self._tried(np.array([node[2]])), split_ids, right, totals
        )
        if len(best.nodes):
            _, feature, last_left, left_rows, score = (field.item() for field in best)
            record.update(
                feature_index=feature, last_left_bin=last_left, left_rows=int(left_rows)
            )
            record.update(
                threshold=self.edges.item(feature, last_left),
                gain=max(score - weighted_purity(totals).item(), 0.0),
            )
        return record

    def _best_splits(
        self,
        candidate_features: np.ndarray,
        split_ids: np.ndarray,
        right: np.ndarray,
        totals: np.ndarray,
    ) -> _BestSplits:
        """Find each node's valid split with the largest decrease in weighted Gini impurity, taking the first on ties.

        ``split_ids`` is sorted, and each ID encodes a node, a candidate feature and a non-empty bin other than bin 0.
        A split sends that bin and all higher bins to the right child, whose class counts are given in ``right``.
        """
        nodes = split_ids // (self.n_tried * MAX_BINS)
        starts, lengths = _find_runs(nodes)
        left = totals.take(nodes, axis=1)
        left -= right
        left_rows = left.sum(axis=0)
        is_valid = np.minimum(left_rows, right.sum(axis=0)) >= self.min_leaf_rows
        scores = (weighted_purity(left) + weighted_purity(right)) * is_valid
        best = np.flatnonzero(
            scores == np.maximum.reduceat(scores, starts).repeat(lengths)
        )
        best = best[best.searchsorted(starts)]
        best = best[is_valid[best]]

        # If empty bins separate the two children, place the threshold at the midpoint of the gap.
        (columns, first_right), prev_ids = (
            np.divmod(split_ids[best], MAX_BINS),
            split_ids[best - 1],
        )
        last_left = np.where(
            (best > 0) & (prev_ids // MAX_BINS == columns), prev_ids % MAX_BINS, 0
        )
        features = candidate_features[nodes[best], columns % self.n_tried]
        return _BestSplits(
            nodes[best],
            features,
            (last_left + first_right - 1) // 2,
            left_rows[best],
            scores[best],
        )


class _NodeSample:
    """The training rows of a small node, each stored once with its bootstrap weight.

    In the methods, ``row_indices`` selects the active rows and ``node_indices`` gives each row's node within the level.
    """

    def __init__(
        self, rows: np.ndarray, weights: np.ndarray, n_classes: int, n_tried: int
    ):
        self._rows = rows
        self._labels = rows[:, -1].astype(np.intp)
        self._draws = weights.astype(float)
        self._n_classes = n_classes
        self._n_tried = n_tried
        # A tag encodes a row's class and weight. It occupies the low bits of the sort key, so a plain sort suffices.
        n_weights = int(weights.max()) + 1
        self._tags = self._labels * n_weights + weights
        self._tag_bits = (n_classes * n_weights - 1).bit_length()
        # Bit-pack several class counts into each 64-bit word so that one cumulative sum covers them all.
        self._count_bits = int(weights.sum()).bit_length()
        self._fields = [
            divmod(label, 64 // self._count_bits) for label in range(n_classes)
        ]
        words = np.zeros((self._fields[-1][0] + 1, n_classes, n_weights), np.uint64)
        for label, (word, field) in enumerate(self._fields):
            words[word, label] = [
                count << field * self._count_bits for count in range(n_weights)
            ]
        self._words = words.reshape(len(words), -1)
        self._filled = (
            _encode_sparse_bins(rows[:, :-1]) if n_tried == rows.shape[1] - 1 else None
        )

    def bins(self, row_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each (row, feature) pair."""
        return self._rows.ravel().take(row_indices * self._rows.shape[1] + features)

    def totals(
        self, row_indices: np.ndarray, node_indices: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return the weighted row count per class and node."""
        flat_indices = self._labels.take(row_indices) * n_nodes + node_indices
        return np.bincount(
            flat_indices, self._draws.take(row_indices), self._n_classes * n_nodes
        ).reshape(-1, n_nodes)

    def cuts(
        self,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        candidate_features: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate split IDs and the class counts of each split's right child."""
        sort_keys = self._cells(row_indices, node_indices, candidate_features)
        sort_keys.sort()
        starts, key_counts = _find_runs(sort_keys)
        sort_keys = sort_keys.take(starts).astype(np.intp)
        starts, lengths = _find_runs(sort_keys >> self._tag_bits)
        split_ids = sort_keys.take(starts) >> self._tag_bits
        ends = starts + lengths - 1
        column_starts, column_lengths = _find_runs(split_ids // MAX_BINS)
        valid_indices = np.flatnonzero(split_ids & (MAX_BINS - 1) > 0)
        prefix_sums = self._words.take(sort_keys & (2**self._tag_bits - 1), axis=1)
        prefix_sums *= key_counts.view(np.uintp)
        prefix_sums = prefix_sums.cumsum(axis=1, out=prefix_sums).take(ends, axis=1)
        packed = prefix_sums.take(column_starts + column_lengths - 1, axis=1).repeat(
            column_lengths, axis=1
        )
        packed[:, 1:] -= prefix_sums[:, :-1]
        packed = packed.take(valid_indices, axis=1).view(np.int64)
        right = np.empty((self._n_classes, len(valid_indices)))
        for label, (word, field) in enumerate(self._fields):
            right[label] = (packed[word] >> field * self._count_bits) & (
                2**self._count_bits - 1
            )
        return split_ids.take(valid_indices), right

    def _cells(
        self,
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        candidate_features: np.ndarray,
    ) -> np.ndarray:
        """Pack node, candidate feature, bin and tag into a sort key. Prefer uint32, which sorts about twice as fast."""
        node_stride = self._n_tried * MAX_BINS << self._tag_bits
        dtype = (
            np.uint32 if len(candidate_features) * node_stride <= 2**32 else np.int64
        )
        row_offsets = (
            node_indices * node_stride + self._tags.take(row_indices)
        ).astype(dtype)
        if self._filled is None:
            sort_keys = self.bins(
                row_indices, candidate_features.T.take(node_indices, axis=1)
            ).astype(dtype)
            sort_keys += np.arange(self._n_tried, dtype=dtype)[:, None] * MAX_BINS
        else:
            sort_keys = self._filled.take(row_indices, axis=0).astype(dtype)
            row_offsets = row_offsets[:, None]
        sort_keys <<= self._tag_bits
        sort_keys += row_offsets
        return sort_keys.ravel()


def _draws(keys: np.ndarray) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap weight. Only the rare weights of 4 or more need a binary search."""
    uniforms = splitmix64(keys) / 2**64 + 0.5
    weights = sum((uniforms > bound).view(np.uint8) for bound in _POISSON_CDF[:4])
    tail_indices = np.flatnonzero(weights == 4)
    weights[tail_indices] = _POISSON_CDF.searchsorted(uniforms.take(tail_indices))
    return weights


def _encode_sparse_bins(bins: np.ndarray) -> np.ndarray:
    """Encode each row's (feature, bin) pairs as integers, padded with 0. Omitting bin 0 keeps one-hot data compact."""
    offsets = (
        np.arange(bins.shape[1], dtype=np.min_scalar_type(bins.shape[1] * MAX_BINS))
        * MAX_BINS
    )
    encoded = np.sort((offsets + bins) * (bins > 0), axis=1)
    return encoded[:, encoded.any(axis=0).argmax() :].copy()


def _filter_rows_by_node(
    node_mask: np.ndarray, row_indices: np.ndarray, node_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and node indices of the rows whose node is selected by ``node_mask``."""
    selected = np.flatnonzero(node_mask.take(node_indices))
    return row_indices.take(selected), node_indices.take(selected)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def _to_preorder(levels: Sequence[tuple]) -> list[np.ndarray]:
    """Concatenate a subtree's per-level arrays and arrange the nodes in preorder."""
    sizes = [np.zeros(0, np.intp)]
    for features, *_ in reversed(levels):
        sizes.append(np.ones(len(features), np.intp))
        sizes[-1][features >= 0] += sizes[-2][::2] + sizes[-2][1::2]
    positions = [np.zeros(1, np.intp)]
    for (features, *_), child_sizes in zip(levels, sizes[-2::-1]):
        positions.append(positions[-1][features >= 0].repeat(2) + 1)
        positions[-1][1::2] += child_sizes[::2]
    order = np.concatenate(positions).argsort()
    return [np.concatenate(parts).take(order, axis=0) for parts in zip(*levels)]


def weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Compute ``n_rows * (1 - Gini impurity)`` from class counts."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


def build_child_nodes(parents: pa.Table) -> pa.Table:
    """Return the tree, path and key of each parent's left and right child, interleaved."""
    repeated = parents.take(np.arange(parents.num_rows).repeat(2))
    sides = np.arange(2 * parents.num_rows) % 2
    paths = pc.binary_join_element_wise(
        repeated["path"], pa.array(["L", "R"]).take(sides), ""
    )
    return pa.table(
        {
            "tree": repeated["tree"],
            "path": paths,
            "key": child_keys(parents["key"].to_numpy()),
        }
    )

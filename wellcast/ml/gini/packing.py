"""Compact serialisation of tree nodes, using a few bytes per node.

Sorting by path puts a tree's nodes in preorder. In that order, only each node's feature, last left bin and class
counts need to be stored: child indices, paths, keys and gains can be derived from them.
A chunk is a compressed run of consecutive nodes, identified by the tree, path and key of its first node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellcast.ml.gini.splitting import (
    NODE_ID_FIELDS,
    NODE_SCHEMA,
    child_keys,
    build_child_nodes,
    compress_arrays,
    expanded,
    narrowed,
    weighted_purity,
)

CHUNK_SCHEMA = pa.schema(
    {**NODE_ID_FIELDS, "n_nodes": pa.int64(), "nodes": pa.binary()}
)
UNPACKED_NODE_SCHEMA = pa.schema(
    [field for field in NODE_SCHEMA if field.name not in ("last_left_bin", "left_rows")]
)


def pack_nodes(nodes: pa.Table) -> tuple:
    """Pack consecutive nodes from one tree into a chunk."""
    nodes = nodes.sort_by("path")
    counts = pc.list_flatten(nodes["counts"]).to_numpy().reshape(nodes.num_rows, -1)
    splits = (
        nodes["feature_index"].fill_null(-1).to_numpy(),
        nodes["last_left_bin"].fill_null(0).to_numpy(),
    )
    return pack_arrays(
        ([nodes[name][0].as_py() for name in NODE_ID_FIELDS], *splits, counts)
    )


def pack_arrays(run: tuple) -> tuple:
    """Pack (first node ID, features, last left bins, class counts) into a chunk. Arrays must be in path order."""
    first_node_id, features, bins, counts = run
    return (
        *first_node_id,
        len(features),
        compress_arrays([narrowed(col) for col in (features + 1, bins, *counts.T)]),
    )


def pack_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per tree in each batch. Nodes must be sorted by tree and path."""
    for batch in batches:
        for tree in batch["tree"].unique():
            chunk = pack_nodes(pa.table(batch.filter(pc.equal(batch["tree"], tree))))
            yield pa.record_batch([[field] for field in chunk], schema=CHUNK_SCHEMA)


def unpack_subtrees(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Unpack chunks into one row per node. Each chunk must contain a complete subtree."""
    for batch in batches:
        for index in range(batch.num_rows):
            features, bins, counts = _columns([batch["nodes"][index].as_py()])
            children = _compute_child_indices(features)
            levels = [pa.table(batch.select(list(NODE_ID_FIELDS)).slice(index, 1))]
            level_indices = [[0]]
            while (is_internal := features[level_indices[-1]] >= 0).any():
                levels.append(build_child_nodes(levels[-1].filter(is_internal)))
                level_indices.append(children[level_indices[-1]][is_internal].ravel())
            order, purities = np.concatenate(level_indices), weighted_purity(
                counts.T.astype(float)
            )
            gains = np.maximum(
                purities[children[:, 0]] + purities[children[:, 1]] - purities, 0
            )
            split_cols = [
                pa.array(col[order], mask=features[order] < 0)
                for col in (features, edges[features, bins], gains)
            ]
            class_counts = pa.ListArray.from_arrays(
                np.arange(len(order) + 1) * counts.shape[1], counts[order].ravel()
            )
            nodes = pa.table(
                [*pa.concat_tables(levels).columns, class_counts, *split_cols],
                names=UNPACKED_NODE_SCHEMA.names,
            )
            yield from nodes.cast(UNPACKED_NODE_SCHEMA).combine_chunks().to_batches()


def assemble_trees(
    chunks: Iterable[Sequence], with_keys: bool
) -> dict[str, np.ndarray]:
    """Assemble complete trees from chunks into arrays for :mod:`walking`, with bin indices as thresholds."""
    _, paths, first_keys, sizes, payloads = zip(
        *sorted(chunks, key=lambda chunk: chunk[:2])
    )
    features, bins, counts = _columns(payloads)
    is_root = np.array([not path for path in paths])
    children = _compute_child_indices(features)
    keys = None
    level = roots = (np.cumsum(sizes) - sizes)[is_root]
    if with_keys:
        keys = np.zeros(len(features), np.int64)
        keys[roots] = np.array(first_keys)[is_root]
        while len(parents := level[features[level] >= 0]):
            level = children[parents].ravel()
            keys[level] = child_keys(keys[parents])
    return {
        "roots": roots,
        "feature": features,
        "threshold": bins,
        "children": children.ravel(),
        "shares": counts / np.einsum("ij->i", counts, dtype=float)[:, None],
        "key": keys,
    }


def _columns(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode chunk payloads into each node's feature index (-1 for a leaf), last left bin and class counts."""
    features, bins, *counts = map(np.concatenate, zip(*map(expanded, payloads)))
    return features.astype(np.int32) - 1, bins, np.column_stack(counts)


def _compute_child_indices(features: np.ndarray) -> np.ndarray:
    """Return each node's left and right child indices (0 for a leaf), given complete trees or subtrees in preorder.

    The left child directly follows its parent. The right child is the next node with as many pending subtrees.
    """
    is_internal = features >= 0
    deltas = 2 * is_internal.view(np.int8) - 1
    pending_subtrees = deltas.cumsum(dtype=np.int32) - deltas
    pending_subtrees -= pending_subtrees.min()
    order = pending_subtrees.astype(np.min_scalar_type(pending_subtrees.max())).argsort(
        kind="stable"
    )
    right_child = np.zeros(len(features), np.int32)
    right_child[order[:-1]] = order[1:]
    return np.column_stack(
        [
            np.arange(1, len(features) + 1, dtype=np.int32) * is_internal,
            right_child * is_internal,
        ]
    )

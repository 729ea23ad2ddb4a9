"""Distributed tree training on binned rows that are cached once and never collected.

The passes use RDDs because their shuffle files can be cleaned up as soon as they have been read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.ml.gini import packing, splitting
from wellcast.ml.gini.splitting import (
    MAX_BINS,
    Node,
    Routes,
    Splitter,
    child_keys,
    root_keys,
)
from wellcast.operators.frames import cached, cached_blocks, partition_count
from wellcast.operators.quantiles import equal_frequency_edges
from wellcast.operators.ranking import top_k
from wellcast.sources.storage import checkpoint, scratch_tables

_RANKED, _BLOCKS = map(
    from_arrow_schema, (splitting.RANKED_SCHEMA, splitting.BLOCK_SCHEMA)
)
_PIECES, _NODES = map(
    from_arrow_schema, (packing.CHUNK_SCHEMA, packing.UNPACKED_NODE_SCHEMA)
)
# Build subtrees for a few trees at a time, limiting shuffle data to about this many rows per core, or one tree's rows.
_DEALT_ROWS_PER_CORE = 750_000
# Every block emits counts for every large node, and the number of each grows with the input. Count each level in
# batches of nodes so that a batch's shuffle size scales only with the number of blocks.
_NODES_PER_COUNT = 1_000
# Pack and checkpoint large nodes at this level interval. Only their split conditions stay in memory afterwards.
_LEVELS_PER_PACKING = 5


class BinnedDataset(NamedTuple):
    """Binned training rows in ``blocks``, with each bin's inclusive upper bound in ``edges[feature, bin]``."""

    spark: SparkSession
    blocks: RDD
    edges: np.ndarray
    n_rows: int

    def only(self, features: list[int]) -> BinnedDataset:
        """Select a subset of features. Features are binned independently, so the existing cache is reused."""
        blocks = self.blocks.map(partial(splitting.with_features, features=features))
        return self._replace(blocks=blocks, edges=self.edges[features])


@contextmanager
def binned_rows(rows: DataFrame, max_bins: int) -> Iterator[BinnedDataset]:
    """Bin rows of (hashed key, class index, feature values) and cache them until the context exits.

    Computing the input often costs more than binning it, so it is read once and cached as ranks until binned.
    """
    with ExitStack() as stack:
        with cached(rows.mapInArrow(splitting.rank_rows, _RANKED)) as ranked_df:
            edges, n_rows = compute_bin_edges(ranked_df, max_bins)
            binned_df = ranked_df.drop("n").mapInArrow(
                partial(splitting.bin_rows, edges=edges), _BLOCKS
            )
            blocks = binned_df.rdd.mapPartitions(
                partial(splitting.make_blocks, n_features=len(edges))
            )
            stack.enter_context(cached_blocks(blocks)).count()
        yield BinnedDataset(rows.sparkSession, blocks, edges, n_rows)


def compute_bin_edges(ranked_df: DataFrame, max_bins: int) -> tuple[np.ndarray, int]:
    """Compute each feature's candidate split thresholds and the total row count from ranked batches.

    Features with at most ``max_bins`` distinct values use the midpoints between them. Others use exact quantiles.
    """
    batch_counts_df = ranked_df.select(inline(arrays_zip("feature", "value", "n")))
    with scratch_tables(ranked_df.sparkSession, "values") as materialise:
        counts_df = materialise(
            batch_counts_df.groupBy("feature", "value").agg(F.sum("n").alias("n"))
        )
        lowest_values = top_k(
            counts_df, max_bins + 1, ["value"], by=["feature"]
        ).groupBy("feature")
        values_by_feature = dict(
            lowest_values.agg(sort_array(collect_list("value"))).collect()
        )
        if not values_by_feature:
            raise ValueError("there are no rows to learn from")
        high_cardinality = [
            feature
            for feature, values in values_by_feature.items()
            if len(values) > max_bins
        ]
        quantiles = equal_frequency_edges(
            counts_df.where(col("feature").isin(high_cardinality)),
            "feature",
            max_bins,
            "n",
        )
        n_rows = counts_df.where("feature = 0").agg(F.sum("n")).first()[0]

    edges = np.full((len(values_by_feature), MAX_BINS - 1), np.inf)
    for feature, values in values_by_feature.items():
        thresholds = (
            quantiles[feature]
            if feature in quantiles
            else [a / 2 + b / 2 for a, b in zip(values, values[1:])]
        )
        edges[feature, : len(thresholds)] = thresholds
    return edges, n_rows


def grow_nodes(
    rows: BinnedDataset,
    splitter: Splitter,
    max_task_rows: int,
    n_trees: int,
    bootstrap: bool,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Train the trees and return all their nodes, both as rows and as packed chunks.

    Nodes with more than ``max_task_rows`` rows are split level by level without shuffling the rows. Only those
    few nodes are collected to the driver. The rest are assigned to tasks, whose subtrees are checkpointed as
    :mod:`packing` chunks and unpacked each time they are read as rows.
    """
    spark, keys = rows.spark, root_keys(seed, n_trees)
    grower = _Growth(spark, rows.blocks, splitter, keys if bootstrap else None)
    node_sizes = {(tree, "", key): rows.n_rows for tree, key in enumerate(keys)}
    upper_dfs = []
    levels = grower.split_levels(node_sizes, max_task_rows)
    while large_nodes := list(chain.from_iterable(islice(levels, _LEVELS_PER_PACKING))):
        upper_dfs.append(_build_node_tables(spark, large_nodes))
    trees_per_batch = max(
        1, spark.sparkContext.defaultParallelism * _DEALT_ROWS_PER_CORE // rows.n_rows
    )
    node_batches = groupby(sorted(node_sizes), lambda node: node[0] // trees_per_batch)
    subtree_dfs = [
        grower.finish({node: node_sizes[node] for node in batch})
        for _, batch in node_batches
    ]

    node_dfs = [df.select(_NODES.names) for df in upper_dfs]
    if subtree_dfs:
        unpack = partial(packing.unpack_subtrees, edges=splitter.edges)
        node_dfs.append(reduce(DataFrame.union, subtree_dfs).mapInArrow(unpack, _NODES))
    return reduce(DataFrame.union, node_dfs), reduce(
        DataFrame.union, [df.select(_PIECES.names) for df in upper_dfs + subtree_dfs]
    )


def _build_node_tables(spark: SparkSession, decided: list[dict]) -> DataFrame:
    """Checkpoint large nodes, storing each as both unpacked columns and a single-node chunk."""
    nodes = pa.Table.from_pylist(decided, splitting.NODE_SCHEMA)
    *_, sizes, packed = zip(
        *(packing.pack_nodes(nodes.slice(index, 1)) for index in range(len(decided)))
    )
    return checkpoint(
        spark.createDataFrame(
            nodes.append_column("n_nodes", [sizes]).append_column("nodes", [packed])
        )
    )


class _Growth:
    """Runs the training passes over the blocks. Each pass takes a mapping of nodes to row counts."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        splitter: Splitter,
        samples: list[int] | None,
    ):
        self._spark = spark
        self._blocks = blocks
        self._splitter = splitter
        self._samples = samples
        self._tests: dict[tuple[int, str], tuple[int, int]] = {}

    def split_levels(
        self, node_sizes: dict[Node, int], max_task_rows: int
    ) -> Iterator[list[dict]]:
        """Split large nodes from their counts and yield each level. Children replace parents in ``node_sizes``."""
        while large_nodes := sorted(
            node for node, size in node_sizes.items() if size > max_task_rows
        ):
            level = []
            for start in range(0, len(large_nodes), _NODES_PER_COUNT):
                batch = {
                    node: node_sizes.pop(node)
                    for node in large_nodes[start : start + _NODES_PER_COUNT]
                }
                with self._sent(self._splitter.count_rows, batch) as counts_rdd:
                    level += counts_rdd.mapPartitions(
                        self._splitter.decide_nodes
                    ).collect()
            for node in level:
                if node["feature_index"] is not None:
                    self._tests[node["tree"], node["path"]] = (
                        node["feature_index"],
                        node["last_left_bin"],
                    )
                    child_sizes = (
                        node["left_rows"],
                        sum(node["counts"]) - node["left_rows"],
                    )
                    for side, key, size in zip(
                        "LR", child_keys(np.array([node["key"]])).tolist(), child_sizes
                    ):
                        node_sizes[node["tree"], node["path"] + side, key] = size
            yield level

    def finish(self, node_sizes: Mapping[Node, int]) -> DataFrame:
        """Build each small node's full subtree and checkpoint it as one chunk."""
        with self._sent(self._splitter.deal_rows, node_sizes) as node_rows_rdd:
            chunks_rdd = node_rows_rdd.mapPartitions(self._splitter.finish_nodes).map(
                packing.pack_arrays
            )
            return checkpoint(self._spark.createDataFrame(chunks_rdd, _PIECES))

    @contextmanager
    def _sent(self, map_fn: Callable, node_sizes: Mapping[Node, int]) -> Iterator[RDD]:
        """Apply ``map_fn`` to the blocks and shuffle the output to each node's task. Delete shuffle files on exit."""
        n_tasks = min(
            len(node_sizes), partition_count(self._spark, sum(node_sizes.values()))
        )
        ranked_nodes = enumerate(sorted(node_sizes, key=node_sizes.get, reverse=True))
        targets = {
            (tree, path): (key, rank % n_tasks)
            for rank, (tree, path, key) in ranked_nodes
        }
        splits = {
            (tree, path[:i]): self._tests[tree, path[:i]]
            for tree, path in targets
            for i in range(len(path))
        }
        mapped_rdd = self._blocks.mapPartitions(
            partial(map_fn, routes=Routes(targets, splits, self._samples))
        )
        shuffled_rdd = mapped_rdd.partitionBy(n_tasks)
        try:
            yield shuffled_rdd
        finally:
            shuffled_rdd.cleanShuffleDependencies(blocking=True)

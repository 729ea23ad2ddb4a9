"""Scoring for tree models whose nodes are stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wellcast.functions.classes import argmax_class
from wellcast.ml.classifiers import build_feature_array
from wellcast.ml.gini import packing
from wellcast.ml.gini.splitting import gathered
from wellcast.ml.gini.walking import (
    Trees,
    VoteAccumulator,
    bin_batches,
    bin_values,
    iter_leaf_indices,
    tally_trees,
    with_shares,
)
from wellcast.ml.stage import PREDICTION, PROBABILITIES, TableBackedModel, StageParam
from wellcast.operators.frames import cached_blocks, create_local_df
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint, scratch_tables

_VOTE_RESULT = "_verdict"
# Bytes of binned rows that a task holds in memory while iterating over the trees.
_BLOCK_BYTES = 2**24
# Votes use little memory, so their blocks can be this many times larger to include the passthrough columns.
_ROOM_FOR_COLUMNS = 3


class PackedTrees(NamedTuple):
    """Nodes as :mod:`packing` chunks in ``pieces``, with their split thresholds in ``edges[feature, bin]``."""

    pieces: DataFrame
    edges: np.ndarray


class TreeModel(TableBackedModel):
    """Adds ``probabilities`` (the class proportions in the row's leaf, averaged over trees) and ``prediction``.

    ``nodes`` has one row per ``tree`` and ``path`` (a string of L and R, empty at the root), with a hashed ``key``
    and the training ``counts`` per class. An internal node also has a ``gain``, and routes rows to the left if
    the feature at ``feature_index`` is at most ``threshold``.

    Models with up to ``broadcastNodes`` nodes are broadcast, which also supports streaming. Larger forests are
    scored one tree at a time. If a single tree exceeds the limit, scoring falls back to one join per level.
    """

    inputCols = StageParam(
        "numeric or boolean feature columns and arrays of features, or a single vector"
    )
    classes = StageParam("all class names, in the order of the probabilities")
    broadcastNodes = StageParam(
        "the most nodes that a task holds; with three classes each takes 44 bytes",
        4_000_000,
    )

    table_name = "nodes"
    _sent: Broadcast | None = None
    _sizes: dict[int, int] | None = None

    def __init__(
        self,
        table: DataFrame | None = None,
        packed: PackedTrees | None = None,
        **settings: Any,
    ):
        super().__init__(table, **settings)
        self._packed = packed

    @property
    def nodes(self) -> DataFrame:
        return self.table

    @property
    def shares(self) -> Column:
        """A node's class proportions as an array column."""
        counts = [col("counts")[index] for index in range(len(self["classes"]))]
        return array(*[count / sum(counts) for count in counts])

    def packed(self) -> PackedTrees:
        """Return the packed nodes. A fitted model already has them; a loaded model packs them on first use."""
        if self._packed is None:
            self._packed = _pack_node_table(self.nodes)
        return self._packed

    def broadcast(self) -> Broadcast | None:
        """Return a cached broadcast of the node arrays for :mod:`walking`, or None above ``broadcastNodes`` nodes."""
        if (
            self._sent is None
            and sum(self._tree_sizes().values()) <= self["broadcastNodes"]
        ):
            self._sent = self.nodes.sparkSession.sparkContext.broadcast(self._arrays())
        return self._sent

    def release(self) -> None:
        """Destroy the node broadcast. DataFrames scored with it can no longer be computed."""
        if self._sent is not None:
            self._sent.destroy()
            self._sent = None

    def each_tree_fits_a_task(self) -> bool:
        return max(self._tree_sizes().values()) <= self["broadcastNodes"]

    def as_bins(self, values: Column) -> Column:
        """Bin a feature array into about one byte per value, which is sufficient for :meth:`tally_tree_by_tree`."""
        edges = self.packed().edges
        return arrow_udf(lambda batch: bin_values(batch, edges), "binary")(values)

    def tally_tree_by_tree(
        self, rows: DataFrame, tally: Callable, schema: str, room: int = 1
    ) -> DataFrame:
        """Create a ``tally`` accumulator per row batch, update it with each tree and checkpoint the results.

        Rows are neither shuffled nor duplicated per tree. This requires RDDs, whose Cartesian product
        rereads one side for each element of the other instead of buffering it.
        """
        (chunks_df, edges), tree_sizes = self.packed(), self._tree_sizes()
        batches = rows.mapInArrow(partial(bin_batches, edges=edges), "batch binary").rdd
        blocks = batches.mapPartitions(
            partial(gathered, n_bytes=room * _BLOCK_BYTES)
        ).zipWithUniqueId()
        chunks_by_tree = chunks_df.rdd.map(
            lambda chunk: (chunk.tree, tuple(chunk))
        ).groupByKey(max(tree_sizes) + 1)
        with cached_blocks(chunks_by_tree.values().map(list)) as trees_rdd:
            accumulate_trees = partial(
                tally_trees, n_trees=trees_rdd.count(), tally=tally
            )
            result_rdd = blocks.cartesian(trees_rdd.coalesce(1)).mapPartitions(
                accumulate_trees
            )
            result_df = checkpoint(
                rows.sparkSession.createDataFrame(
                    result_rdd, schema, verifySchema=False
                )
            )
        trees_rdd.cleanShuffleDependencies()
        return result_df

    def with_leaf_key(self, dataset: DataFrame, name: str) -> DataFrame:
        """Add a column with the ``key`` of each row's leaf. Only meaningful for a single tree."""
        return (
            self._judge(dataset)
            .withColumn(name, col(_VOTE_RESULT)["leaf"])
            .drop(_VOTE_RESULT)
        )

    def _tree_sizes(self) -> dict[int, int]:
        if self._sizes is None:
            node_counts_df = (
                self._packed.pieces
                if self._packed
                else self.nodes.withColumn("n_nodes", lit(1))
            )
            self._sizes = dict(node_counts_df.groupBy("tree").sum("n_nodes").collect())
        return self._sizes

    def _arrays(self) -> Trees:
        chunks_df, edges = self.packed()
        trees = packing.assemble_trees(
            chunks_df.collect(), with_keys=len(self._tree_sizes()) == 1
        )
        return {**trees, "threshold": edges[trees["feature"], trees["threshold"]]}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = (
            self._judge(dataset)
            .withColumn(PROBABILITIES, col(_VOTE_RESULT)["shares"])
            .drop(_VOTE_RESULT)
        )
        return scored_df.withColumn(
            PREDICTION, argmax_class(col(PROBABILITIES), self["classes"])
        )

    def _judge(self, dataset: DataFrame) -> DataFrame:
        features = build_feature_array(dataset, self["inputCols"])
        broadcast_trees = self.broadcast()
        if broadcast_trees is None and self.each_tree_fits_a_task():
            return self._judge_tree_by_tree(
                dataset.select(struct("*").alias("row"), features.alias("values"))
            )
        if broadcast_trees is None:
            indexed_df = checkpoint(
                dataset.withColumn("_row", monotonically_increasing_id())
            )
            scores_df = self._judge_by_joins(
                indexed_df.select("_row", features.alias("values"))
            )
            return indexed_df.join(scores_df.hint("merge"), "_row").drop("_row")

        def score_batch(rows: pa.Array) -> pa.Array:
            arrays, votes = broadcast_trees.value, 0
            for leaf_indices in iter_leaf_indices(
                arrays, rows.flatten().to_numpy().reshape(len(rows), -1)
            ):
                votes = votes + arrays["shares"].take(leaf_indices, axis=0)
            offsets = np.arange(len(rows) + 1) * votes.shape[1]
            probabilities = pa.ListArray.from_arrays(
                offsets, votes.ravel() / len(arrays["roots"])
            )
            leaf_keys = (
                leaf_indices
                if arrays["key"] is None
                else arrays["key"].take(leaf_indices)
            )
            return pa.StructArray.from_arrays(
                [probabilities, pa.array(leaf_keys)], ["shares", "leaf"]
            )

        return dataset.withColumn(
            _VOTE_RESULT,
            arrow_udf(score_batch, "struct<shares: array<double>, leaf: long>")(
                features
            ),
        )

    def _judge_tree_by_tree(self, rows: DataFrame) -> DataFrame:
        """Score one tree at a time. Compressed batches keep each ``row`` with its votes, avoiding IDs and a join."""
        votes_df = self.tally_tree_by_tree(
            rows, VoteAccumulator, "carried binary, votes binary", _ROOM_FOR_COLUMNS
        )
        schema = StructType([rows.schema["row"]]).add(
            "shares", ArrayType(DoubleType()), nullable=False
        )
        scored_df = votes_df.mapInArrow(
            partial(with_shares, n_trees=len(self._tree_sizes())), schema
        )
        return scored_df.select(
            "row.*",
            struct("shares", lit(None).cast("long").alias("leaf")).alias(_VOTE_RESULT),
        )

    def _judge_by_joins(self, rows: DataFrame) -> DataFrame:
        """Score with one join per level. Upper levels have the most rows per node but are small enough to broadcast.

        Each level's intermediate rows are deleted once the next level is materialised.
        """
        spark = rows.sparkSession
        with scratch_tables(spark, "leaves") as materialise, ExitStack() as level_stack:
            nodes_df = materialise(self.nodes.withColumn("depth", length("path")))
            max_tree_id, max_depth = nodes_df.agg(F.max("tree"), F.max("depth")).first()
            tree_ids = explode(sequence(lit(0), lit(max_tree_id))).alias("tree")
            frontier_df, leaf_dfs = (
                rows.select("*", tree_ids, lit("").alias("path")),
                [],
            )
            for depth in range(max_depth + 1):
                level_df = broadcast_if_small(
                    nodes_df.where(col("depth") == depth), 256
                )
                with level_stack.pop_all():
                    materialise_level = level_stack.enter_context(
                        scratch_tables(spark, "walks")
                    )
                    joined_df = materialise_level(
                        frontier_df.join(level_df, ["tree", "path"])
                    )
                leaf_dfs.append(
                    materialise(
                        joined_df.where("feature_index IS NULL").select(
                            "_row", "key", "counts"
                        )
                    )
                )
                child_path = "concat(path, if(values[feature_index] > threshold, 'R', 'L')) AS path"
                frontier_df = joined_df.where("feature_index IS NOT NULL").selectExpr(
                    "_row", "values", "tree", child_path
                )
            probabilities = array(
                *[avg(self.shares[index]) for index in range(len(self["classes"]))]
            )
            vote_result = struct(
                probabilities.alias("shares"), F.min("key").alias("leaf")
            ).alias(_VOTE_RESULT)
            return checkpoint(
                reduce(DataFrame.union, leaf_dfs).groupBy("_row").agg(vote_result)
            )


def _pack_node_table(nodes: DataFrame) -> PackedTrees:
    """Pack a node table, using its distinct split thresholds as bin edges."""
    splits_by_feature = nodes.where("feature_index IS NOT NULL").groupBy(
        "feature_index"
    )
    thresholds = dict(
        splits_by_feature.agg(sort_array(collect_set("threshold"))).collect()
    )
    edges = np.full(
        (max(thresholds, default=0) + 1, max(map(len, thresholds.values()), default=1)),
        np.inf,
    )
    for feature, values in thresholds.items():
        edges[feature, : len(values)] = values
    splits = [
        (feature, edge, index)
        for feature, values in thresholds.items()
        for index, edge in enumerate(values)
    ]
    bins_df = create_local_df(
        nodes.sparkSession,
        splits,
        "feature_index int, threshold double, last_left_bin int",
    )
    sorted_df = (
        nodes.drop("gain")
        .join(F.broadcast(bins_df), ["feature_index", "threshold"], "left")
        .orderBy("tree", "path")
    )
    return PackedTrees(
        checkpoint(
            sorted_df.mapInArrow(
                packing.pack_sorted, from_arrow_schema(packing.CHUNK_SCHEMA)
            )
        ),
        edges,
    )

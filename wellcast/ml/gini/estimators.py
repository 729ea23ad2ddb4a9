"""Decision tree and random forest estimators for ``pyspark.ml``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from wellcast.functions.classes import class_index
from wellcast.functions.values import named
from wellcast.ml.classifiers import Classifier, are_scalar_features, build_feature_array
from wellcast.ml.gini.growth import BinnedDataset, binned_rows, grow_nodes
from wellcast.ml.gini.model import PackedTrees, TreeModel
from wellcast.ml.gini.splitting import MAX_BINS, Splitter
from wellcast.ml.stage import StageParam


class Tree(Classifier):
    """A Gini tree grown until its leaves are pure or cannot be split. Row order and partitioning do not affect it."""

    maxDepth = StageParam("the depth limit; None or 0 for none", None)
    minLeafRows = StageParam("the fewest training rows in a leaf", 1)
    maxBins = StageParam(
        "the most bins per feature, from 2 to 256; thresholds lie between bins",
        MAX_BINS,
    )
    taskRows = StageParam(
        "a node of up to this many rows is finished by one task; it never changes the tree",
        100_000,
    )

    @contextmanager
    def refitting(
        self, dataset: DataFrame
    ) -> Iterator[Callable[[Sequence[str]], TreeModel]]:
        """Yield a function that fits on a column subset, reusing thresholds and cached bins for scalar features."""
        input_cols = list(self["inputCols"])
        if are_scalar_features(dataset, input_cols):
            with self._binned(dataset) as binned:
                yield lambda subset: self._grow(
                    binned.only([*map(input_cols.index, subset)]), list(subset)
                )
        else:
            with super().refitting(dataset) as fit:
                yield fit

    def _fit(self, dataset: DataFrame) -> TreeModel:
        with self._binned(dataset) as binned:
            return self._grow(binned, self["inputCols"])

    def _n_tried(self, n_features: int) -> int:
        return n_features

    def _sampling(self) -> tuple[int, Column | None, int]:
        """Return the number of trees, the bootstrap sampling key (None for no sampling) and the seed."""
        return 1, None, 0

    def _binned(self, dataset: DataFrame) -> AbstractContextManager[BinnedDataset]:
        classes, (_, sample_key, _) = self["classes"], self._sampling()
        if (
            not 2 <= self["maxBins"] <= MAX_BINS
            or len(classes) > MAX_BINS
            or self["minLeafRows"] < 1
        ):
            raise ValueError(
                f"trees take 2 to {MAX_BINS} bins, up to {MAX_BINS} classes and at least one row per leaf"
            )
        train_df = dataset.select(
            xxhash64(lit(0) if sample_key is None else sample_key).alias("key"),
            class_index(named(self["labelCol"]), classes).alias("label"),
            build_feature_array(dataset, self["inputCols"]).alias("values"),
        )
        return binned_rows(train_df, self["maxBins"])

    def _grow(self, binned: BinnedDataset, input_cols: Sequence[str]) -> TreeModel:
        classes, (n_trees, sample_key, seed) = self["classes"], self._sampling()
        split_params = (
            self._n_tried(len(binned.edges)),
            self["minLeafRows"],
            self["maxDepth"] or None,
        )
        splitter = Splitter(binned.edges, len(classes), *split_params)
        nodes_df, chunks_df = grow_nodes(
            binned, splitter, self["taskRows"], n_trees, sample_key is not None, seed
        )
        return TreeModel(
            nodes_df,
            PackedTrees(chunks_df, binned.edges),
            inputCols=input_cols,
            classes=classes,
        )


class Forest(Tree):
    """A random forest of Gini trees on bootstrap samples, considering sqrt(n_features) features per split.

    A row's bootstrap weight is derived from a hash of the seed, tree and row key, so training is
    deterministic across clusters and task retries.
    """

    keyCol = StageParam("the column that tells rows apart")
    numTrees = StageParam("the number of trees", 100)
    seed = StageParam("the seed of the samples of rows and features", 42)

    def _sampling(self) -> tuple[int, Column | None, int]:
        return self["numTrees"], named(self["keyCol"]), self["seed"]

    def _n_tried(self, n_features: int) -> int:
        return math.ceil(math.sqrt(n_features))

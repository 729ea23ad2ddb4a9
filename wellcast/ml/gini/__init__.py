"""Unpruned Gini decision trees and random forests that store their nodes in a DataFrame.

MLlib's trees are limited to depth 30, merge leaves that predict the same class, must fit in one process and
depend on partitioning for sampling. These have no such limits. Training follows PLANET (Panda et al., 2009): large
nodes are split level by level from distributed counts, and each small node's subtree is built in a single task.

The executor-side modules import only each other and are pickled by value, so executors do not need the library.
"""

from pyspark import cloudpickle

from wellcast.ml.gini import packing, splitting, walking
from wellcast.ml.gini.estimators import Forest, Tree
from wellcast.ml.gini.model import TreeModel

cloudpickle.register_pickle_by_value(packing)
cloudpickle.register_pickle_by_value(splitting)
cloudpickle.register_pickle_by_value(walking)

__all__ = ["Forest", "Tree", "TreeModel"]

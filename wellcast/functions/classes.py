"""Column expressions over a fixed, ordered list of class labels."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    concat,
    element_at,
    exp,
    lit,
    raise_error,
    when,
)


def class_column_name(prefix: str, class_name: str) -> str:
    """Build a per-class column name, e.g. ``("p", "needs repair")`` gives ``p_needs_repair``."""
    return prefix + "_" + re.sub(r"\W", "_", class_name)


def class_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of the label in ``classes``. An unknown or null label fails the job."""
    position = array_position(lit(list(classes)), label)
    error_message = concat(lit("unknown class: "), coalesce(label, lit("null")))
    return (
        when(position > 0, position - 1)
        .otherwise(raise_error(error_message))
        .cast("int")
    )


def argmax_class(scores: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest value in the ``scores`` array, breaking ties by class order."""
    return element_at(
        lit(list(classes)), array_position(scores, array_max(scores)).cast("int")
    )


def softmax(scores: Column, n_classes: int) -> Column:
    """Convert an array of scores to probabilities, subtracting the maximum first to avoid overflow."""
    exp_scores = [exp(scores[index] - array_max(scores)) for index in range(n_classes)]
    total = reduce(operator.add, exp_scores)
    return array(*[exp_score / total for exp_score in exp_scores])


def to_class_columns(
    prefix: str, values: Column, classes: Sequence[str]
) -> list[Column]:
    """Expand an array in class order into one column per class."""
    return [
        values[index].alias(class_column_name(prefix, name))
        for index, name in enumerate(classes)
    ]


def class_proportions(label: Column, classes: Sequence[str]) -> list[Column]:
    """Return ``p_<class>`` aggregate expressions for the proportion of a group's rows in each class."""
    return [
        avg((label == name).cast("int")).alias(class_column_name("p", name))
        for name in classes
    ]

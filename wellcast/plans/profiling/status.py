"""Jobs that profile the distribution of pump status, overall and by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wellcast.functions.classes import class_column_name
from wellcast.operators import classes
from wellcast.operators.ranking import rank_small_groups
from wellcast.plans.cleaning.rules import clean_and_derive
from wellcast.schema import (
    CLASSES,
    LABEL,
    MAX_CATEGORIES,
    NOT_WORKING,
    NON_NUMERIC_FEATURES,
)
from wellcast.sources.pump_tables import PumpTables


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each class in the train and validation splits."""
    return classes.count_classes_per_split(
        PumpTables(spark, data_dir).labelled([]), LABEL
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline accuracy of always predicting the train split's majority class."""
    return classes.majority_accuracy(PumpTables(spark, data_dir).labelled([]), LABEL)


def status_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class shares of labelled pumps by age, including unknown age."""
    return classes.class_mix(
        clean_and_derive(PumpTables(spark, data_dir).labelled()),
        ["age"],
        LABEL,
        CLASSES,
    )


def status_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class shares per category of each non-numeric feature, ranked by descending failure rate."""
    pumps = PumpTables(spark, data_dir).labelled(NON_NUMERIC_FEATURES)
    class_shares = classes.class_shares_by_category(
        pumps, NON_NUMERIC_FEATURES, LABEL, CLASSES, MAX_CATEGORIES
    )
    ranked = rank_small_groups(
        class_shares,
        [desc(class_column_name("p", NOT_WORKING)), "category"],
        by=["column_name"],
    )
    return ranked.select(
        "column_name", "rank", *class_shares.drop("column_name").columns
    )

"""Jobs that fit preprocessing stages on all training pumps and apply them to both training and test pumps."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellcast import schema
from wellcast.ml.classifiers import find_stage
from wellcast.ml.design import FEATURES, DesignMatrixModel
from wellcast.ml.indicators import IndicatorEncoder
from wellcast.ml.numbers import NumericImputer, Scaler
from wellcast.ml.ordinal import OrdinalEncoder, build_dictionary
from wellcast.operators.cardinality import assign_feature_roles, count_unseen_values
from wellcast.plans.cleaning.rules import (
    MODEL_FEATURES,
    CoordinateCleaner,
    clean_placeholders,
)
from wellcast.plans.features import preparations
from wellcast.schema import CATEGORICAL_FEATURES, KEY, MAX_CATEGORIES, NUMERIC_FEATURES
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each column a role in the linear model, based on its type and exact cardinality.

    The role is ``unused``, ``numeric``, ``category`` (one-hot encoded) or ``high_cardinality``
    (excluded).
    """
    return assign_feature_roles(
        PumpTables(spark, data_dir).features,
        schema.ATTRIBUTES,
        schema.UNUSED_COLUMNS,
        MAX_CATEGORIES,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categorical values in the test set that do not appear in the training set."""
    tables = PumpTables(spark, data_dir)
    return count_unseen_values(tables.features, tables.test, CATEGORICAL_FEATURES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the low-cardinality columns and count each pump's unseen values.

    Every training value has an indicator, including null. Indicators are ordered by column, then by the
    smallest id with that value.
    """
    encoder = IndicatorEncoder(
        inputCols=schema.NON_NUMERIC_FEATURES, keyCol=KEY, maxCategories=MAX_CATEGORIES
    )
    return _fit_transform(PumpTables(spark, data_dir), [encoder]).select(
        "is_test", KEY, "indicators", "n_unseen"
    )


def ordinal_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ordinal code of every categorical value to ``dictionary``, for encoding in later runs.

    A column's values, including null, are numbered consecutively from 1 in order of the smallest id with
    each value. There is no cardinality limit.
    """
    dictionary_df = build_dictionary(
        PumpTables(spark, data_dir).features, CATEGORICAL_FEATURES, KEY
    )
    return Outputs(spark, output_dir).table("dictionary").replace(dictionary_df)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical features, with -1 for an unseen value and -2 for an unseen null."""
    encoder = OrdinalEncoder(inputCols=CATEGORICAL_FEATURES, keyCol=KEY)
    return _fit_transform(PumpTables(spark, data_dir), [encoder]).select(
        "is_test", KEY, *CATEGORICAL_FEATURES
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and placeholder numeric values with the training mean."""
    return _filled(PumpTables(spark, data_dir), "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and placeholder numeric values with the exact training median."""
    return _filled(PumpTables(spark, data_dir), "median")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features with a single-pass approximate training median (at most 0.1% rank error)."""
    return _filled(PumpTables(spark, data_dir), "approximate_median")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the numeric features using training statistics."""
    stages = [CoordinateCleaner(), Scaler(inputCols=NUMERIC_FEATURES)]
    return _fit_transform(PumpTables(spark, data_dir), stages).select(
        "is_test", KEY, *NUMERIC_FEATURES
    )


def linear_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, source, centre and scale of every feature in the linear model's design matrix."""
    pipeline_model = Pipeline(
        stages=preparations.build_linear_stages(standardise=True)
    ).fit(PumpTables(spark, data_dir).features)
    return find_stage(pipeline_model, DesignMatrixModel).catalog(spark)


def linear_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model's design matrix: imputed numeric features and one-hot indicators, all standardised.

    :func:`linear_feature_catalog` names the elements of ``features``.
    """
    stages = preparations.build_linear_stages(standardise=True)
    return _fit_transform(PumpTables(spark, data_dir), stages).select(
        "is_test", KEY, FEATURES
    )


def ensemble_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree ensembles' design matrix: derived features and ordinal codes, with median imputation.

    Missing-value flags reflect the data before imputation. Nothing is scaled, since trees only compare values.
    """
    features_df = _fit_transform(
        PumpTables(spark, data_dir), preparations.build_ensemble_stages("median")
    )
    return features_df.select(
        "is_test", KEY, *[col(name).cast("double") for name in MODEL_FEATURES]
    )


def _fit_transform(tables: PumpTables, stages: list) -> DataFrame:
    return (
        Pipeline(stages=stages)
        .fit(tables.features)
        .transform(tables.features_and_test())
    )


def _filled(tables: PumpTables, strategy: str) -> DataFrame:
    imputer_model = NumericImputer(inputCols=NUMERIC_FEATURES, strategy=strategy).fit(
        clean_placeholders(tables.features)
    )
    n_missing = sum(col(name).isNull().cast("int") for name in NUMERIC_FEATURES)
    pumps_df = clean_placeholders(tables.features_and_test())
    return imputer_model.transform(
        pumps_df.select("is_test", KEY, *NUMERIC_FEATURES, n_missing.alias("n_missing"))
    )

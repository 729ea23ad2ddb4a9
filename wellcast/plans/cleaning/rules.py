"""Cleaning rules for pump records, shared by batch jobs, streaming jobs and saved models."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from wellcast.functions.dates import ISO_DATE
from wellcast.ml.stage import StageParam, Stage
from wellcast.operators import cleaning
from wellcast.schema import COORDINATES, PLACEHOLDERS, FEATURE_COLUMNS

MISSING_FLAG_COLUMNS = [f"{name}_missing" for name in PLACEHOLDERS]
DATE_PARTS = ["year_recorded", "month_recorded", "day_recorded"]
MODEL_FEATURES = [
    *(name for name in FEATURE_COLUMNS if name != "date_recorded"),
    *MISSING_FLAG_COLUMNS,
    *DATE_PARTS,
    "age",
    "age_missing",
]


def clean_coordinates(pumps: DataFrame) -> DataFrame:
    """Replace placeholder coordinates, which put a pump in the ocean at (0, 0), with null."""
    return cleaning.placeholders_to_null(
        pumps, {name: PLACEHOLDERS[name] for name in COORDINATES}
    )


def clean_placeholders(pumps: DataFrame) -> DataFrame:
    """Replace placeholders in the coordinates, construction year, height and population with null."""
    return cleaning.placeholders_to_null(pumps, PLACEHOLDERS)


def clean_and_derive(pumps: DataFrame, date_pattern: str = ISO_DATE) -> DataFrame:
    """Null out NaNs and placeholders, flag missing values, and derive date parts and age from ``date_recorded``."""
    return (
        pumps.transform(cleaning.nans_to_null)
        .transform(clean_placeholders)
        .transform(cleaning.add_missing_flags, PLACEHOLDERS)
        .transform(cleaning.split_date_text, "date_recorded", "recorded", date_pattern)
        .transform(cleaning.add_age, "age", "construction_year", "year_recorded")
        .transform(cleaning.add_missing_flags, ["age"])
    )


def prepare_model_features(
    pumps: DataFrame, leading_cols: list[str], date_pattern: str = ISO_DATE
) -> DataFrame:
    """Return ``leading_cols`` followed by the cleaned and derived features, in the feature table schema."""
    derived_df = clean_and_derive(pumps, date_pattern)
    return cleaning.booleans_to_int(derived_df, ["public_meeting"]).select(
        *leading_cols, *MODEL_FEATURES
    )


class CoordinateCleaner(Stage, Transformer):
    """Pipeline stage that applies :func:`clean_coordinates`, so that a saved model accepts raw records."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_coordinates(dataset)


class FeatureDeriver(Stage, Transformer):
    """Pipeline stage that applies :func:`clean_and_derive`, so that a saved model accepts raw records."""

    datePattern = StageParam("how the day of a visit is written", ISO_DATE)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_and_derive(dataset, self["datePattern"])

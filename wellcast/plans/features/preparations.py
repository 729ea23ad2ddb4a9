"""Unfitted preprocessing stages that turn raw pump records into each model family's features."""

from __future__ import annotations

from collections.abc import Sequence

from wellcast.functions.dates import ISO_DATE
from wellcast.ml.design import DesignMatrix
from wellcast.ml.numbers import NumericImputer
from wellcast.ml.ordinal import OrdinalEncoder
from wellcast.plans.cleaning.rules import (
    DATE_PARTS,
    MODEL_FEATURES,
    CoordinateCleaner,
    FeatureDeriver,
)
from wellcast.schema import (
    CATEGORICAL_FEATURES,
    COORDINATES,
    KEY,
    MAX_CATEGORIES,
    FEATURE_COLUMNS,
    NUMERIC_FEATURES,
)

_NULLABLE_FEATURES = [*NUMERIC_FEATURES, *DATE_PARTS, "age"]


def build_linear_stages(standardise: bool) -> list:
    """Build stages that clean coordinates and assemble mean-imputed and one-hot values into the ``features`` array."""
    design_matrix = DesignMatrix(
        inputCols=FEATURE_COLUMNS,
        keyCol=KEY,
        maxCategories=MAX_CATEGORIES,
        standardise=standardise,
    )
    return [CoordinateCleaner(), design_matrix]


def build_ensemble_stages(
    fill: str | None,
    features: Sequence[str] = MODEL_FEATURES,
    date_pattern: str = ISO_DATE,
) -> list:
    """Build stages for feature derivation, numeric imputation (unless ``fill`` is None) and ordinal encoding."""
    categorical_cols = [name for name in features if name in CATEGORICAL_FEATURES]
    numeric_cols = [name for name in features if name in _NULLABLE_FEATURES]
    stages = [FeatureDeriver(datePattern=date_pattern)]
    if fill and numeric_cols:
        stages.append(NumericImputer(inputCols=numeric_cols, strategy=fill))
    if categorical_cols:
        stages.append(OrdinalEncoder(inputCols=categorical_cols, keyCol=KEY))
    return stages


def build_location_stages() -> list:
    """Build stages that impute missing and placeholder longitudes and latitudes with the mean."""
    return [CoordinateCleaner(), NumericImputer(inputCols=COORDINATES)]

"""Rule-based models with fixed coefficients. They need no labels and can be checked by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellcast.ml.classifiers import Scorecard
from wellcast.schema import FUNCTIONAL, NEEDS_REPAIR, NOT_WORKING
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

# The only columns that the age-and-flow scorecard reads.
SCORECARD_INPUTS = ["construction_year", "quantity"]

_BREAK_EVEN_YEAR = 1975


def imputed_construction_year_sql(train_df: DataFrame) -> str:
    """Return a SQL expression for the construction year, imputing missing values with the training mean."""
    year_sql = "nullif(construction_year, 0)"
    (mean_year,) = train_df.selectExpr(
        f"coalesce(avg({year_sql}), {_BREAK_EVEN_YEAR})"
    ).first()
    return f"coalesce({year_sql}, {mean_year!r}D)"


def age_and_flow_scorecard(train_df: DataFrame) -> Scorecard:
    """Build a scorecard that rates newer pumps as more likely to work and dry pumps as more likely to fail."""
    return Scorecard(
        scores={
            FUNCTIONAL: f"0.05D * ({imputed_construction_year_sql(train_df)} - {_BREAK_EVEN_YEAR})",
            NEEDS_REPAIR: "-2",
            NOT_WORKING: "IF(quantity = 'dry', 3, 0)",
        }
    )


def load_or_create_scorecard(tables: PumpTables, outputs: Outputs) -> Scorecard:
    """Load the age-and-flow scorecard, creating it on the first run so later runs score consistently without a scan."""
    scores = outputs.record("scorecard").read_or_build(
        lambda: age_and_flow_scorecard(tables.features)["scores"]
    )
    return Scorecard(scores=scores)


def location_scorecard() -> Scorecard:
    """Build a scorecard that rates eastern pumps as more likely to work and northern pumps as more likely to fail."""
    return Scorecard(
        scores={
            FUNCTIONAL: "0.2D * (longitude - 35)",
            NEEDS_REPAIR: "-2",
            NOT_WORKING: "0.3D * (latitude + 6)",
        }
    )

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sequence

from wellcast.operators import numeric
from wellcast.operators.frames import create_local_df
from wellcast.operators.quantiles import exact_quantiles, order_statistics

FRACTIONS = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tail": rng.standard_cauchy(20_000) ** 3,
        "narrow": 1e9 + rng.random(50_000) / 1000,
        "hot value": np.concatenate(
            [np.full(10_000, 5.0), 5 + rng.normal(0, 1e-9, 20_000)]
        ),
        "tiny": rng.random(5_000) * 10.0 ** rng.integers(-30, -5, 5_000),
        None: np.array([-0.0, 0.0, 7.0]),
        "single": np.array([3.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(
        spark, [*rows, ("no values", None)], "g string, x double"
    ).repartition(5)
    actual = exact_quantiles(df, "x", ["g"], FRACTIONS)
    assert set(actual) == {(name,) for name in groups}
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name,], np.quantile(values, FRACTIONS), rtol=1e-14
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 40),
        min_size=1,
        max_size=40,
    )
)
def test_order_statistics_are_exact_for_integers(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x bigint")
    actual = order_statistics(df, "x", [], lambda n: sequence(lit(0), n - 1))
    assert actual == {(): (len(values), sorted(values))}


def test_weighted_quantiles_match_repeated_rows(spark):
    values = np.random.default_rng(1).normal(50, 0.1, 3000)
    weights = np.arange(3000) % 40 + 1
    df = create_local_df(spark, zip(values, weights), "x double, n bigint")
    expected = np.quantile(np.repeat(values, weights), FRACTIONS)
    np.testing.assert_allclose(
        exact_quantiles(df, "x", [], FRACTIONS, weight="n")[()], expected, rtol=1e-14
    )


def test_describe_ignores_missing_values_and_handles_all_null_column(spark):
    df = create_local_df(
        spark,
        [(value, None) for value in (1.0, 2.0, 3.0, 4.0, None, float("nan"))],
        "x double, y int",
    )
    x_stats, y_stats = (
        numeric.describe(df, ["x", "y"])
        .orderBy("column_name")
        .select("n_values", *numeric.SUMMARY_STATS)
        .collect()
    )
    assert tuple(x_stats) == pytest.approx((4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4))
    assert y_stats == (0, *[None] * 7)


def test_skewness_kurtosis_and_mad_match_pandas(spark):
    df = spark.range(1, 500).selectExpr("exp(id / 100) AS x")
    values = df.toArrow().to_pandas().x
    stats = numeric.describe_distribution(df, ["x"]).first()
    expected = (values.skew(), values.kurt(), (values - values.median()).abs().median())
    assert (stats.skewness, stats.kurtosis, stats.mad) == pytest.approx(expected)

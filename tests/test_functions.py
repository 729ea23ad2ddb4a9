import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType

from wellcast.functions import classes, csv_fields, dates, geo
from wellcast.functions.values import as_number, named
from wellcast.operators.frames import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each value in a list."""

    def run(expression, values, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return run


def test_column_names_can_contain_dots_and_backticks(spark):
    df = spark.range(1).select(lit(float("nan")).alias("a.`b`"))
    assert df.select(named("a.`b`")).columns == ["a.`b`"]
    assert df.select(as_number("a.`b`")).first()[0] is None


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2022-3-14",
        "2022-03-14\n",
        " 2022-03-14",
        "2022-03-14T00",
        "2022",
        "",
        None,
    ]
    assert evaluate(dates.parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_accepts_custom_pattern(evaluate):
    assert evaluate(
        lambda text: dates.parse_date(text, "dd/MM/yyyy"), ["14/03/2011", "x"]
    ) == [date(2011, 3, 14), None]


def test_month_is_independent_of_time_zone(evaluate):
    timestamps = [datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 2, 1)]
    assert evaluate(dates.month_of, timestamps, "timestamp_ntz") == [
        "2024-01",
        "2024-02",
    ]


def test_fields_are_unquoted_and_null_tokens_become_null(evaluate):
    # Synthetic CSV lines mapped to their expected fields.
    lines = {
        'NA,,"a ""x"", b"': [None, None, 'a "x", b'],
        '"NA","",Na, NA': [None, None, "Na", " NA"],
        'a"b,c\\,"d\\"': ['a"b', "c\\", "d\\"],
        '"""",': ['"', None],
        '"open,b': None,
        '"closed"then,b': None,
    }
    assert evaluate(csv_fields.field_values, list(lines)) == list(lines.values())


def test_long_quoted_field_does_not_cause_stack_overflow(evaluate):
    assert evaluate(csv_fields.split_fields, ['"' + '"",' * 200_000 + '"']) == [
        ['",' * 200_000]
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            LongType(),
            {"+7": 7, "007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1\n", "1e3", "-"],
        ),
        (
            DoubleType(),
            {"-2e-08": -2e-08, "1.": 1.0, ".5": 0.5, "3": 3.0},
            ["1e400", "Infinity", "1d", "0x1p3", "."],
        ),
        (BooleanType(), {"TRUE": True, "fAlSe": False}, ["t", "yes", "1", "true "]),
    ],
)
def test_try_cast_text_accepts_only_strict_literals(evaluate, data_type, good, bad):
    values = evaluate(
        lambda text: csv_fields.try_cast_text(text, data_type), [*good, *bad]
    )
    assert values == [*good.values(), *[None] * len(bad)]


def test_softmax_is_numerically_stable_for_large_scores(evaluate):
    scores = [[0.0, math.log(3)], [1e6, 0.0]]
    moderate_probs, saturated_probs = evaluate(
        lambda values: classes.softmax(values, 2), scores, "array<double>"
    )
    assert moderate_probs == pytest.approx([0.25, 0.75])
    assert saturated_probs == [1.0, 0.0]


def test_argmax_breaks_ties_by_class_order(evaluate):
    scores = [[0.4, 0.2, 0.4], [0.0, 0.5, 0.5]]
    assert evaluate(
        lambda values: classes.argmax_class(values, "abc"), scores, "array<double>"
    ) == ["a", "b"]


def test_class_index_raises_on_unknown_class(evaluate):
    assert evaluate(lambda label: classes.class_index(label, "ab"), ["b", "a"]) == [
        1,
        0,
    ]
    with pytest.raises(Exception, match="unknown class: c"):
        evaluate(lambda label: classes.class_index(label, "ab"), ["c"])


def test_grid_cell_floors_negative_coordinates(evaluate):
    assert evaluate(
        lambda x: geo.grid_cell(x, 0.25), [-0.26, -0.25, -3e-08, 0.25], "double"
    ) == [-2, -1, -1, 1]


def test_tile_coordinates_match_known_location(evaluate):
    assert evaluate(lambda x: geo.tile_x(x, 10), [13.4], "double") == [550]
    assert evaluate(lambda y: geo.tile_y(y, 10), [52.52], "double") == [335]

import pytest
from wellcast.ml.indicators import IndicatorEncoder
from wellcast.ml.numbers import NumericImputer, Scaler
from wellcast.ml.ordinal import OrdinalEncoder
from wellcast.operators.frames import create_local_df


@pytest.fixture
def table(spark):
    return lambda values, data_type="string": create_local_df(
        spark, enumerate(values), f"id bigint, x {data_type}"
    )


def collect_ordered_column(df, column="x"):
    return [row[column] for row in df.orderBy("id").collect()]


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4.0), ("median", 2.5), ("approximate_median", 2.0)]
)
def test_imputer_fitted_on_integers_does_not_round_fill_value(table, strategy, fill):
    model = NumericImputer(inputCols=["x"], strategy=strategy).fit(
        table([1, 2, 3, 10, None], "int")
    )
    assert collect_ordered_column(
        model.transform(table([99.0, None, float("nan")], "double"))
    ) == [99.0, fill, fill]


@pytest.mark.parametrize(
    "stage",
    [
        NumericImputer(inputCols=["x"]),
        NumericImputer(inputCols=["x"], strategy="median"),
        Scaler(inputCols=["x"]),
    ],
)
def test_all_null_training_column_transforms_to_null(table, stage):
    assert collect_ordered_column(
        stage.fit(table([None], "int")).transform(table([1, None], "int"))
    ) == [None, None]


def test_scaler_uses_population_standard_deviation(table):
    df = table([1, 2, 3, 4, None], "int")
    scaled = collect_ordered_column(Scaler(inputCols=["x"]).fit(df).transform(df))
    assert scaled == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641, None], abs=1e-6
    )


def test_constant_column_is_centred_but_not_scaled(table):
    model = Scaler(inputCols=["x"]).fit(table([0.1] * 7, "double"))
    assert collect_ordered_column(model.transform(table([0.1, 2.1], "double"))) == [
        0.0,
        2.0,
    ]


def test_indicator_encoder_distinguishes_null_from_unseen_category(table):
    model = IndicatorEncoder(inputCols=["x"], keyCol="id").fit(table(["b", "a", None]))
    encoded = model.transform(table(["a", None, "z"]))
    assert collect_ordered_column(encoded, "indicators") == [
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]
    assert collect_ordered_column(encoded, "n_unseen") == [0, 0, 1]


def test_indicator_encoder_skips_column_exceeding_max_categories(table):
    encoder = IndicatorEncoder(inputCols=["x"], keyCol="id", maxCategories=2)
    assert encoder.fit(table(["a", "b", None]))["categories"] == {"x": ["a", "b", None]}
    assert collect_ordered_column(
        encoder.fit(table("abc")).transform(table("a")), "indicators"
    ) == [[]]


def test_ordinal_codes_are_ordered_by_min_key(table):
    model = OrdinalEncoder(inputCols=["x"], keyCol="id").fit(table(["b", "a", "b"]))
    assert collect_ordered_column(model.transform(table(["a", "b", "z", None]))) == [
        2,
        1,
        -1,
        -2,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize(("extra", "null_code"), [([], -2), ([None], 302)])
def test_high_cardinality_codes_match_with_and_without_broadcast(
    spark, broadcast_bytes, extra, null_code
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    categories = ["hot", *(f"name {n}" for n in range(300)), *extra, *["hot"] * 150]
    train_df = create_local_df(
        session, enumerate(categories), "id bigint, `x.y` string"
    )
    test_df = create_local_df(
        session, enumerate(["hot", "name 299", "other", None]), train_df.schema
    )
    encoded = (
        OrdinalEncoder(inputCols=["x.y"], keyCol="id", broadcastBytes=broadcast_bytes)
        .fit(train_df)
        .transform(test_df)
    )
    assert collect_ordered_column(encoded, "x.y") == [1, 301, -1, null_code]
    assert (
        "Broadcast" in encoded._jdf.queryExecution().executedPlan().toString()
    ) == bool(broadcast_bytes)

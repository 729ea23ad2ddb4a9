import os
from pathlib import Path

import numpy as np
import pytest

from tests import made_up
from wellcast.operators.frames import create_local_df
from wellcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wellcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of test tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    """Path to a dataset of about 900 pumps."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    """Path to a dataset of about 9,000 pumps, enough for models to beat the baseline reliably."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    """Path to a dataset of about 90,000 pumps."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a synthetic dataset of a few hundred pumps covering edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(made_up.SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def points(spark):
    """Three-class dataset whose noisy labels depend on ``x`` and ``y``; ``noise`` and ``fixed`` are uninformative."""
    rng = np.random.default_rng(0)
    x, y, noise = rng.integers(0, 20, (3, 900)).astype(float)
    labels = np.argmax(
        np.stack([x / 3, y / 3, 3 + 0 * x]) + rng.gumbel(size=(3, 900)), axis=0
    )
    rows = [
        (
            n,
            x[n],
            y[n],
            noise[n],
            1.0,
            "pqr"[n % 3],
            "abc"[labels[n]],
            "train" if n % 4 else "validation",
        )
        for n in range(900)
    ]
    schema = "id int, x double, y double, noise double, fixed double, kind string, label string, split string"
    return create_local_df(spark, rows, schema).coalesce(2)

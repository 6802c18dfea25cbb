from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hamsieve.queries.dataset import Dataset
from hamsieve.session import build_session
from tests import sample_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Write a dataset of hand-crafted edge cases with the supplied encoder, models and dictionaries."""
    return sample_tables.write_dataset(
        tmp_path_factory.mktemp("awkward"),
        small_dir,
        sample_tables.make_edge_case_rows(),
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Write a dataset with the supplied encoder, models and dictionaries but no messages or vectors."""
    empty_tables = dict.fromkeys(sample_tables.make_edge_case_rows(), ())
    return sample_tables.write_dataset(
        tmp_path_factory.mktemp("empty"), small_dir, empty_tables
    )


@pytest.fixture(scope="session")
def small(spark, small_dir) -> Dataset:
    return Dataset(spark, small_dir)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the queries listed by dataset in the module's ``RUNS`` and yield a ``result_of(query, data_dir)`` lookup.

    Iterative jobs on small tables leave most cores idle, so several run concurrently.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {}
        for fixture_name, queries in request.module.RUNS.items():
            data_dir = request.getfixturevalue(fixture_name)
            futures |= {
                (query, data_dir): pool.submit(query, spark, data_dir)
                for query in queries
            }
        yield lambda query, data_dir: futures[query, data_dir].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected to the driver during the test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def collect_and_record_size(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", collect_and_record_size)
    return sizes


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written since the test began."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    baseline_bytes = get_shuffle_write_bytes()
    return lambda: get_shuffle_write_bytes() - baseline_bytes

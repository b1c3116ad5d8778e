"""Fixtures for a local SparkSession and low limits that run large-graph code paths on tiny graphs."""

import os
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from edgeframe.operators import components
from edgeframe.plans.checkpoints import CHECKPOINT_DIR
from edgeframe.sources import filesystem
from tests.helpers import TINY_LIMITS, session_settings
from tests.tables import make_empty_tables, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Reduce per-job overhead, since the tests run thousands of tiny jobs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), make_empty_tables())


@pytest.fixture
def tiny_limits(spark):
    """Lower the block, hot-key, piece and broadcast limits so a few hundred rows exceed them."""
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def edge_blocks(monkeypatch) -> list[int]:
    """Record the number of blocks used to contract the edges in each connected components run."""
    original_contract = components.contract
    block_counts = []

    def contract_spy(*args, **kwargs):
        levels = original_contract(*args, **kwargs)
        block_counts.append(levels[0].metrics["blocks"])
        return levels

    monkeypatch.setattr(components, "contract", contract_spy)
    return block_counts


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that fails the nth commit between its data and marker writes."""

    @contextmanager
    def fail_nth_commit(commit_number: int):
        original_create_file = filesystem.create_file
        commit_counter = count(1)

        def create_or_fail(spark, path, *args):
            if path.endswith("_COMMITTED") and next(commit_counter) == commit_number:
                raise OSError("storage is unavailable")
            original_create_file(spark, path, *args)

        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "create_file", create_or_fail)
            yield

    return fail_nth_commit

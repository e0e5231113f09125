"""Shared pytest fixtures for the Spark session and test datasets."""

import pytest
from pyspark.sql import SparkSession

from monthlake.defaults import AS_OF, METASTORE_ID
from monthlake.export import ExportConfig
from monthlake.session import settings
from monthlake.storage.billing_lake import BillingLake
from monthlake.storage.retry import RetryPolicy
from tests.comparison import require_data_folder
from tests.odd_tables import generate_edge_case_tables
from tests.rows import NO_COALESCE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a time zone far from UTC to expose time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable shuffle partition coalescing so small inputs span multiple tasks like large ones."""
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="session")
def generated():
    return require_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "odd", "empty"])
def tables(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def config(tmp_path):
    """Return the export config for a run on 2025-06-15 against an empty lake."""
    retry = RetryPolicy(pause_seconds=0)
    return ExportConfig(
        str(tmp_path / "lake"), METASTORE_ID, run_time=AS_OF, retry=retry
    )


@pytest.fixture
def lake(spark, config):
    return BillingLake.under(spark, config.root)

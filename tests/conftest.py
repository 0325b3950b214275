import pytest

from spendcurve.session import build_session
from tests.support.datasets import Dataset, read_tables, sample_dir
from tests.support.odd_rows import make_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        metavar="NAME",
        help="check the jobs on this folder of TEST_DATA_DIR, or on 'empty' tables; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables", None) or ["mixed"]
        metafunc.parametrize("data", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone to check that results are time zone independent."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Small batches force segments and periods to span Arrow batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "211",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    """Return the input dataset, by default the smallest sample plus edge-case rows."""
    if request.param == "empty":
        return Dataset.write(tmp_path_factory.mktemp("empty"))
    if request.param == "mixed":
        sample = read_tables(sample_dir())
        edge_cases = make_edge_case_tables()
        tables = {name: rows + edge_cases[name] for name, rows in sample.items()}
        return Dataset.write(tmp_path_factory.mktemp("mixed"), **tables)
    return Dataset(sample_dir(request.param))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a dataset containing only the handwritten edge-case rows."""
    return Dataset.write(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Force small inputs to be shuffled across many partitions, as large inputs would be."""
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

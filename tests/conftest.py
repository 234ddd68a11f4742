import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import get_data_dir

# Test-only salt that the SQL statements use to compute pseudonyms.
SQL_SALT = "sal-teste"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session, deliberately not in UTC, that writes only under pytest's temporary directory.

    The JVM's optimizing compiler is disabled because its overhead outweighs the gain on such small tables.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.boletim.secret.salt", SQL_SALT)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the small edge-case input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["awkward", "sf0.001"])
def tables(request) -> str:
    return (
        request.getfixturevalue("awkward")
        if request.param == "awkward"
        else get_data_dir(request.param)
    )


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)

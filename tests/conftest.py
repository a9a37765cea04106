import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortline.sources.tables import VersionedTable
from tests.odd_forms import generate_edge_case_tables
from tests.support import write_snapshot

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        # Tiny jobs are dominated by code compilation and spawning processes for file permissions.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_snapshot():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_snapshot():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def snapshot(tmp_path_factory):
    """Return a factory that writes the given tables to a snapshot folder and returns its path."""
    return lambda **tables: write_snapshot(
        tmp_path_factory.mktemp("snapshot"), **tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def opened_parts(monkeypatch):
    """Record the names of the partitions scanned by each ``VersionedTable`` lookup."""
    scanned_partitions = []

    def spy_on(lookup):
        def wrapper(table, keys):
            df = lookup(table, keys)
            table_files = (
                file for file in df.inputFiles() if table.folder.path in file
            )
            scanned_partitions.append({Path(file).parent.name for file in table_files})
            return df

        return wrapper

    for name in ("lookup", "lookup_spans"):
        monkeypatch.setattr(VersionedTable, name, spy_on(getattr(VersionedTable, name)))
    return scanned_partitions


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

"""Shared fixtures: Spark sessions and the sample, edge-case (``odd``) and empty extracts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siftmill.session import build_session
from tests import odd_shop
from tests.comparing import SqlChecker

# Use only the C1 JIT compiler, which works best for thousands of tiny jobs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Session in a time zone with a midnight DST gap, which must not shift dates or timestamps."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Session that plans small inputs like large ones: no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> SqlChecker:
    return SqlChecker(str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> SqlChecker:
    return SqlChecker(
        odd_shop.write(tmp_path_factory.mktemp("odd"), odd_shop.generate_extracts())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> SqlChecker:
    return SqlChecker(odd_shop.write(tmp_path_factory.mktemp("empty"), {}))

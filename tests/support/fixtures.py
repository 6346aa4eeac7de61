"""Pytest fixtures for the Spark session, an empty warehouse and the export datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellmart.session import build_session
from cellmart.sources.warehouse import Warehouse
from tests.support.exports import ExportFolder
from tests.support.odd import ALL_FEEDS, generate_edge_case_exports
from tests.support.rows import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("cellmart-tests", "local[*]", spark_conf)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def exports(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[ExportFolder]:
    """Yield a query runner for each of the sample, synthetic edge-case and empty datasets.

    Every ``query`` parameter of the module's selected tests is submitted up front.
    """
    if request.param == "sample":
        path = request.getfixturevalue("data_root") / "sf0.001"
    else:
        path = tmp_path_factory.mktemp(request.param)
        feed_rows = generate_edge_case_exports() if request.param == "odd" else {}
        for feed in ALL_FEEDS:
            write_parquet(
                path / f"{feed.name}.parquet", feed, feed_rows.get(feed.name, [])
            )

    with closing(ExportFolder(spark, path)) as runner:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if (
                test.module is request.module
                and params.get("exports") == request.param
                and "query" in params
            ):
                runner.start(params["query"])
        yield runner

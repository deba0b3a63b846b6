import os
from concurrent.futures import Future
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from offerlake.plans.warehouse import Warehouse
from offerlake.session import build_session, create_scratch_folder
from tests.support import large_input_paths, submit_selected_queries


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield


@pytest.fixture
def arrow_tasks(spark, monkeypatch) -> list:
    """Capture the functions passed to `mapInArrow`, so that a test can also call them directly."""
    dataframe_cls = type(spark.range(0))
    captured_funcs = []
    original = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df: DataFrame, func, schema) -> DataFrame:
        captured_funcs.append(func)
        return original(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return captured_funcs


@pytest.fixture
def losing_shuffles(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output after writing half of each scratch table's partitions."""

    def write_with_shuffle_loss(df: DataFrame) -> str:
        path = create_scratch_folder(spark, "rows")
        rdd = df._jdf.queryExecution().toRdd()
        rdd_backed_df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(rdd, df._jdf.schema(), False),
            spark,
        )
        rdd_backed_df.filter(spark_partition_id() % 2 == 0).write.parquet(
            path, mode="append"
        )
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            spark.conf.get("spark.executor.id")
        )
        rdd_backed_df.filter(spark_partition_id() % 2 == 1).write.parquet(
            path, mode="append"
        )
        return path

    monkeypatch.setattr("offerlake.session.write_scratch", write_with_shuffle_loss)
    # AQE would otherwise coalesce a small shuffle into one partition, leaving nothing for the second write.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def results(request, spark, data_dir) -> dict[str, Future]:
    return submit_selected_queries(request, spark, data_dir)


@pytest.fixture
def result(results, name) -> DataFrame:
    """Return the result of the query selected by the test's `name` parameter, run on `data_dir`."""
    return results[name].result()

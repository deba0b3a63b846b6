"""Helpers for building input rows and comparing results. All test offers, companies and pages are synthetic."""

import json
import tracemalloc
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from offerlake.operators.skew import BROADCAST_BYTES_CONF, ROWS_PER_SLICE_CONF
from offerlake.queries.catalog import QUERIES
from offerlake.schema import INPUT_SCHEMAS
from offerlake.sources.tables import table_path

BASE_OFFER = {
    "title": "Data Engineer",
    "company": "Acme",
    "location": "łódź",
    "category": "data",
    "position": None,
    "date_add": "2023-01-01 10:00:00",
    "salary": '{"b2b": {"from": 10000, "to": 15000, "currency": "pln"}}',
    "experience": "mid",
    "employment": "b2b",
    "operating_mode": "remote",
    "tech_stack": '{"SQL": 3, "Airflow": 2}',
    "link": "https://jobs.example.com/job-offer/acme",
    "source": "jobs.example.com",
}


def make_stored_rows(*overrides: dict) -> list[dict]:
    """Build one stored offer per override of `BASE_OFFER`, with offer IDs starting at 1."""
    return [
        {"offer_id": offer_id, **BASE_OFFER, **override}
        for offer_id, override in enumerate(overrides, 1)
    ]


def make_feed_rows(*overrides: dict) -> list[dict]:
    """Build one feed row per override of `BASE_OFFER`, with arrival IDs starting at 1."""
    metadata = {"batch_id": 1, "seen_at": datetime(2023, 1, 1)}
    return [
        {"arrival_id": arrival_id, **metadata, **BASE_OFFER, **override}
        for arrival_id, override in enumerate(overrides, 1)
    ]


def salary_override(**ranges: tuple) -> dict:
    """Build an override that sets an offer's salary from `contract=(from, to, currency)` entries."""
    return {
        "salary": json.dumps(
            {
                contract: dict(zip(("from", "to", "currency"), pay_range))
                for contract, pay_range in ranges.items()
            }
        )
    }


def skills_override(*skill_names: str) -> dict:
    """Build an override that sets an offer's tech stack to the given skills."""
    return {"tech_stack": json.dumps(dict.fromkeys(skill_names, 3))}


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from rows. `schema` is either an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_input_tables(data_dir, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def submit_selected_queries(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the query given by the `name` parameter of each selected test that uses the calling fixture.

    Planning dominates the runtime on small tables, so the queries run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name: str) -> DataFrame:
        return QUERIES[name](spark, data_dir).checkpoint()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small inputs: sliced windows and salted joins without broadcasting."""
    conf_overrides = {
        ROWS_PER_SLICE_CONF: "10",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(status_store.lastStageAttempt, stage_ids)


def measure_rows_and_peak_bytes(
    batch_func: Callable, batch: pa.RecordBatch
) -> tuple[int, int]:
    """Run an Arrow batch function and return its output row count and peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return sum(map(len, batch_func([batch]))), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def parametrize_queries(*query_names: str):
    """Parametrize a test by query name. The `result` fixture provides each query's output."""
    return pytest.mark.parametrize("name", query_names)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Only the columns in `actual` are compared. Floats are rounded to 9 significant digits.
    """
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    columns = list(actual[0]) if actual else []
    actual_counts, expected_counts = [
        Counter(_round_if_float([row[column] for column in columns]) for row in rows)
        for rows in (actual, expected)
    ]
    assert (
        actual_counts == expected_counts
    ), f"{columns}\nunexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _round_if_float(value):
    if isinstance(value, dict):
        return _round_if_float(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value

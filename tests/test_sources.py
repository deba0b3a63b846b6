import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit

from offerlake.session import (
    CHECKPOINT_DIR_CONF,
    run_in_parallel,
    materialize,
    scratch_scope,
    write_scratch,
)
from offerlake.sources.files import read_dump_files, read_lines, read_pages, write_pages
from offerlake.sources.filesystem import Location
from offerlake.sources.folders import list_files
from offerlake.sources.selectors import SiteSelectors
from offerlake.sources.tables import read_table
from offerlake.sources.versioned import VersionedTable
from tests.support import (
    collect_sorted_column,
    create_dataframe,
    measure_rows_and_peak_bytes,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tmp_path) -> Path:
    root = tmp_path / "in put"
    # The last file deliberately contains invalid UTF-8.
    files = {
        "top.json": "[]".encode(),
        "a=1/deep/100% (x).txt": "ż\r\n".encode(),
        "broken.htm": b"\xff\xfe",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return root


def test_dump_folders_are_read_recursively(spark, folder):
    expected = [
        ("a=1/deep/100% (x).txt", "ż\r\n"),
        ("broken.htm", None),
        ("top.json", "[]"),
    ]
    assert (
        collect_sorted_tuples(read_dump_files(spark, f"file://{folder}/")) == expected
    )


def test_read_pages_is_non_recursive_and_handles_special_names_and_empty_files(
    spark, folder
):
    extra_pages = {
        ".html": "a",
        "_padded_title.html": "<p>",
        "empty.html": "",
        "q?#[*]:.gz": "b",
    }
    for name, html in extra_pages.items():
        (folder / name).write_text(html)
    assert dict(collect_sorted_tuples(read_pages(spark, folder))) == extra_pages | {
        "broken.htm": None,
        "top.json": "[]",
    }


def test_saved_pages_round_trip_without_overwriting(spark, data_dir, tmp_path):
    pages_df = read_table(spark, data_dir, "saved_pages")
    assert collect_sorted_tuples(
        write_pages(pages_df, tmp_path)
    ) == collect_sorted_tuples(pages_df.filter("html IS NULL"), "file_name")
    write_pages(
        pages_df.withColumn("html", concat("html", lit("never written"))), tmp_path
    )
    assert collect_sorted_tuples(read_pages(spark, tmp_path)) == collect_sorted_tuples(
        pages_df.dropna()
    )


def test_large_folder_is_fully_listed_with_bounded_memory(spark, tmp_path, arrow_tasks):
    names = [f"żółw {i}.html" for i in range(30_001)]
    for name in names:
        (tmp_path / name).touch()
    assert collect_sorted_column(
        list_files(spark, tmp_path, recursive=False), "path"
    ) == sorted(names)
    row_count, peak_bytes = measure_rows_and_peak_bytes(
        arrow_tasks[0], pa.record_batch({"prefix": [""]})
    )
    assert row_count == len(names) and peak_bytes < 4 << 20


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}" * (i % 3) for i in range(1, 601)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:500]))
    (tmp_path / "b.txt").write_text("\r\n".join(lines[500:]) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert collect_sorted_tuples(read_lines(spark, tmp_path)) == list(
            enumerate(lines, 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_selectors_load_from_table_or_file(spark, tmp_path):
    rows = [
        ("b", 1, "title", "h2", "x"),
        ("a", 2, "detail_label", "dt", "y z"),
        ("a", 2, "detail_value", "dd", "v"),
    ]
    details = {"tag": "dt", "class": "y z", "child_tag": "dd", "child_class": "v"}
    sites = {"b": {"title": {"tag": "h2", "class": "x"}}, "a": {"details": details}}
    (tmp_path / "sites.json").write_text(json.dumps(sites))
    selectors = SiteSelectors.from_table(
        create_dataframe(spark, "site_selectors", rows)
    )
    assert selectors == SiteSelectors.from_file(spark, tmp_path / "sites.json")
    assert selectors.sites == ["b", "a"]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_location = Location(spark, write_scratch(spark.range(1)))
    with scratch_scope():
        (scoped_path,) = run_in_parallel(spark, [lambda: write_scratch(spark.range(1))])
        assert Location(spark, scoped_path).exists()
    assert unscoped_location.exists() and not Location(spark, scoped_path).exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    assert all(
        file.startswith(f"file://{tmp_path}/")
        for file in materialize(session.range(3)).inputFiles()
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, tmp_path / "table")
        table.replace(spark.range(3))
        return table

    def test_reads_have_snapshot_isolation(self, spark, table):
        original_df = table.read()
        assert collect_sorted_column(
            table.replace(original_df.select((col("id") * 10).alias("id"))), "id"
        ) == [0, 10, 20]
        assert (
            collect_sorted_column(original_df, "id")
            == collect_sorted_column(table.read(table.snapshot(1)), "id")
            == [0, 1, 2]
        )

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
        with pytest.raises(PySparkException):
            table.replace(failing_df)
        assert collect_sorted_column(table.read(), "id") == [0, 1, 2]

    def test_append_is_idempotent_per_load_id(self, spark, table):
        table.append(spark.range(1), load_id="monday")
        assert collect_sorted_column(
            table.append(spark.range(1), load_id="monday"), "id"
        ) == [0, 0, 1, 2]

    def test_append_stays_idempotent_after_many_loads(self, spark, table, monkeypatch):
        df = table.append(spark.range(1), load_id="first")
        base_snapshot = table.snapshot()
        with monkeypatch.context() as patch:
            # Stub out data I/O for the intermediate loads to avoid running a thousand Spark jobs.
            patch.setattr(table, "_write_folders", lambda *_: [])
            patch.setattr(table, "read", lambda snapshot: snapshot)
            for i in range(1001):
                base_snapshot = table.write(
                    df, base_snapshot, base_snapshot.folders, f"load {i}"
                )
        assert collect_sorted_column(
            table.append(spark.range(1), load_id="first"), "id"
        ) == [0, 0, 1, 2]

    def test_only_new_keys_are_appended(self, spark, table):
        incoming_df = create_dataframe(spark, "id bigint", [(2,), (3,), (None,)])
        assert collect_sorted_column(table.append_new(incoming_df, ["id"]), "id") == [
            None,
            3,
        ]
        assert table.append_new(incoming_df, ["id"]).isEmpty()
        assert collect_sorted_column(table.read(), "id") == [None, 0, 1, 2, 3]

    def test_concurrent_write_from_stale_snapshot_fails(self, spark, table):
        base_snapshot = table.snapshot()
        table.replace(spark.range(1))
        with pytest.raises(FileExistsError):
            table.write(spark.range(2), base_snapshot, [])
        assert collect_sorted_column(table.read(), "id") == [0]

    def test_append_rejects_schema_mismatch(self, spark, table):
        with pytest.raises(ValueError):
            table.append(spark.range(1).toDF("other"))

    def test_superseded_folders_are_listed_but_not_deleted(self, spark, table):
        assert table.unused_folders() == []
        table.replace(spark.range(1))
        (superseded_folder,) = table.unused_folders()
        assert spark.read.parquet(superseded_folder).count() == 3

    def test_missing_table_reads_as_empty_only_with_schema(self, spark, tmp_path):
        assert (
            VersionedTable(spark, tmp_path, spark.range(1).schema).read().collect()
            == []
        )
        with pytest.raises(FileNotFoundError):
            VersionedTable(spark, tmp_path).read()

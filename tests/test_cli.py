import json

import pytest

from offerlake.cli import main
from tests.made_up import FIELD_SELECTORS, SITE, make_dump, page
from tests.support import (
    collect_sorted_column,
    make_feed_rows,
    collect_sorted_tuples,
    write_input_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that returns the command's output as a DataFrame, or None if `to_stdout` is set."""

    def run_command(*args, to_stdout: bool = False):
        output_path = tmp_path / f"output-{len(list(tmp_path.iterdir()))}"
        main([*map(str, args), *([] if to_stdout else ["--output", str(output_path)])])
        return None if to_stdout else spark.read.parquet(str(output_path))

    return run_command


def test_end_to_end_from_files_to_reports(run, tmp_path, capsys):
    selectors = {
        SITE: {
            name: {"tag": tag, "class": css_class}
            for name, (tag, css_class) in FIELD_SELECTORS.items()
        }
    }
    files = {
        "dumps/a.json": make_dump({}),
        "pages/a.html": page("Tester"),
        "config/sites.json": json.dumps(selectors),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content, encoding="utf-8")
    write_input_tables(tmp_path, offer_feed=make_feed_rows({"title": "Analyst"}))
    warehouse_dir = tmp_path / "warehouse"

    source_args = "--dumps", tmp_path / "dumps", "--pages", tmp_path / "pages"
    run(
        "load",
        warehouse_dir,
        *source_args,
        "--selectors",
        tmp_path / "config/sites.json",
        to_stdout=True,
    )
    run("upsert", warehouse_dir, tmp_path / "offer_feed.parquet", to_stdout=True)
    charts_df = run(
        "report",
        warehouse_dir,
        "--date-from",
        "2023-02-01",
        "--experiences",
        "mid",
        "senior",
    )
    assert collect_sorted_tuples(
        charts_df.filter("report = 'experience'"), "label", "amount"
    ) == [("senior", 2)]
    run("sql", warehouse_dir, "SELECT min(title) FROM job_offers", to_stdout=True)
    assert "Analyst" in capsys.readouterr().out
    assert collect_sorted_column(
        run("stream", "dumps", tmp_path / "dumps", tmp_path / "job"), "title"
    ) == ["Data Engineer"]


def test_rewrite_links_extracts_urls(run, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing\nsee https://jobs.example.com/a\n")
    assert collect_sorted_tuples(
        run("rewrite-links", tmp_path / "links", tmp_path / "notes.txt")
    ) == [(2, "https://jobs.example.com/a")]


def test_runs_catalog_query(run, data_dir):
    assert collect_sorted_column(
        run("query", "top_locations", data_dir), "place"
    ) == list(range(1, 26))


@pytest.mark.parametrize(
    "command, options, message",
    [
        ("report", ["--date-from", "yesterday"], "YYYY-MM-DD"),
        ("report", [], "No offers have been loaded"),
        ("load", ["--dumps", "/no/such/folder"], "does not exist"),
        ("load", ["--pages", "pages"], "selectors"),
    ],
)
def test_reports_usage_errors_without_traceback(
    run, tmp_path, capsys, command, options, message
):
    with pytest.raises(SystemExit, match="2"):
        run(command, tmp_path, *options, to_stdout=True)
    assert message in capsys.readouterr().err

from datetime import datetime
from pathlib import Path

import pytest

from offerlake.operators.charts import build_market_charts
from offerlake.plans import ingest, links, reporting
from offerlake.plans.warehouse import Warehouse
from offerlake.queries.catalog import QUERIES
from offerlake.sources.files import read_lines
from offerlake.sources.filesystem import Location
from offerlake.sources.selectors import SiteSelectors
from tests.made_up import SELECTORS, make_dump, page
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    collect_dicts,
    parametrize_queries,
    create_dataframe,
    make_stored_rows,
    collect_sorted_tuples,
)

BASE_URL = "https://jobs.example.com/"


def write_files(base_dir: Path, files: dict[str, str]) -> Path:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content, encoding="utf-8")
    return base_dir


def create_fetch_log(spark, *fetches: tuple):
    """Create a fetch log from (URL suffix, day in January, status, HTML) tuples, duplicating the first row."""
    rows = [
        (fetch_id, BASE_URL + suffix, datetime(2023, 1, day), status, html)
        for fetch_id, (suffix, day, status, html) in enumerate(fetches, 1)
    ]
    return create_dataframe(spark, "page_fetches", rows + rows[:1])


@pytest.fixture
def dump_folder(tmp_path) -> Path:
    files = {
        "05/b.json": make_dump({}, {"title": "Analyst"}),
        "04/again/a.json": make_dump({}),
        "bad.json": make_dump({"title": None}),
    }
    return write_files(tmp_path / "dumps", files)


def test_dump_ingestion_is_idempotent(warehouse, dump_folder):
    load_result = ingest.ingest_dumps(warehouse, dump_folder)
    assert (load_result.files_loaded, load_result.rejected) == (
        2,
        {("dump", "no_title"): 1},
    )
    assert collect_sorted_tuples(load_result.offers, "title", "origin_file") == [
        ("Analyst", "05/b.json"),
        ("Data Engineer", "04/again/a.json"),
    ]
    assert collect_sorted_tuples(
        ingest.ingest_dumps(warehouse, dump_folder).offers
    ) == collect_sorted_tuples(load_result.offers)
    assert warehouse.quarantine.read().count() == 1


def test_hidden_and_empty_files_load_identically_from_directory_and_dataframe(
    spark, tmp_path
):
    files = {
        "_x.json": make_dump({"title": "X"}),
        "m/.y.json": make_dump({"title": "Y"}),
        "_dir/z.json": make_dump({"title": "Z"}),
    }
    files |= {"m/empty.json": ""}
    for i, source in enumerate(
        [
            write_files(tmp_path / "dumps", files),
            create_dataframe(spark, "dump_files", files.items()),
        ]
    ):
        warehouse = Warehouse(spark, tmp_path / str(i))
        assert collect_sorted_column(
            ingest.ingest_dumps(warehouse, source).offers, "title"
        ) == ["X", "Y", "Z"]
        assert collect_sorted_tuples(warehouse.quarantine.read()) == [
            ("dump", "m/empty.json", None, "bad_file", "")
        ]


def test_partially_loaded_file_counts_as_loaded(spark, warehouse):
    files_df = create_dataframe(
        spark,
        "dump_files",
        [("a.json", make_dump({"title": None}, {}, {"title": "Other"}))],
    )
    assert ingest.ingest_dumps(warehouse, files_df, whole_files=False).files_loaded == 1


def test_load_interrupted_before_commit_can_be_retried(
    warehouse, dump_folder, monkeypatch
):
    rows_before = collect_sorted_tuples(
        ingest.ingest_dumps(warehouse, dump_folder).offers
    )
    write_files(
        dump_folder,
        {"06/c.json": make_dump({"published_at": "2023-06-01"}), "06/d.json": "["},
    )
    original_create_file = Location.create_file

    def fail_on_offer_commit(location: Location, *args):
        if "/offers/" in location.path:
            raise InterruptedError
        original_create_file(location, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_file", fail_on_offer_commit)
        ingest.ingest_dumps(warehouse, dump_folder)
    assert collect_sorted_tuples(warehouse.offers.read()) == rows_before

    offers_df = ingest.ingest_dumps(warehouse, dump_folder).offers
    assert collect_sorted_column(offers_df, "offer_id") == [
        row[0] for row in rows_before
    ]
    assert collect_sorted_column(offers_df, "origin_file") == ["05/b.json", "06/c.json"]
    assert collect_sorted_column(warehouse.quarantine.read(), "origin_file") == [
        "06/d.json",
        "bad.json",
    ]


def test_restart_after_load_resumes_at_reporting(warehouse, dump_folder):
    chart_rows = collect_sorted_tuples(
        reporting.dumps_to_market_report(warehouse, dump_folder).charts
    )
    assert ("salary", "senior", "PLN", "B2B", 23000) in chart_rows
    assert (
        collect_sorted_tuples(
            reporting.dumps_to_market_report(warehouse, dump_folder).charts
        )
        == chart_rows
    )
    assert warehouse.offers.versions.snapshot().version == 1
    write_files(dump_folder, {"bad.json": make_dump({"title": "Mended"})})
    chart_rows = collect_sorted_tuples(
        reporting.dumps_to_market_report(warehouse, dump_folder).charts
    )
    assert ("location", "łódź", None, None, 3) in chart_rows


def test_incremental_ingestion_loads_each_page_once(warehouse, tmp_path):
    files = {
        "b.html": page(),
        "a.txt": page(),
        "nowhere.html": page(location=None),
        "junk.html": "x",
        "sub/c.html": page("C"),
    }
    pages_dir = write_files(tmp_path / "pages", files)
    ingest.ingest_saved_pages(warehouse, pages_dir, SELECTORS)
    write_files(pages_dir, {"nowhere (copy).html": page(location=None)})
    offers_df = ingest.ingest_saved_pages(warehouse, pages_dir, SELECTORS).offers
    assert collect_sorted_column(offers_df, "origin_file") == [
        "a.txt",
        "nowhere (copy).html",
        "nowhere.html",
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "origin_file", "reason"
    ) == [("junk.html", "missing_field")]


def test_nothing_is_written_without_selectors(spark, warehouse, caplog):
    pages_df = create_dataframe(spark, "saved_pages", [("a.html", page())])
    assert ingest.ingest_saved_pages(
        warehouse, pages_df, SiteSelectors()
    ).offers.isEmpty()
    assert [record.levelname for record in caplog.records] == ["ERROR"]
    with pytest.raises(ValueError, match="selectors"):
        ingest.refresh_all_sources(warehouse, saved_pages=pages_df)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("large", [False, True])
def test_links_are_routed_archived_and_merged(
    request, spark, warehouse, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    lines = [
        f" {BASE_URL}a ",
        "",
        "no link",
        "https://other.example.org/",
        f"{BASE_URL}gone",
        f"{BASE_URL}junk",
        f"{BASE_URL}saved",
        f"{BASE_URL}a",
    ]
    fetches_df = create_fetch_log(
        spark,
        ("a", 2, 200, page("Latest")),
        ("a", 1, 200, page("Earlier")),
        ("a", 3, 500, page("Error")),
        ("gone", 1, None, None),
        ("junk", 1, 200, "<p>expired</p>"),
        ("saved", 1, 200, page("Saved")),
    )
    link_file = write_files(tmp_path, {"links.txt": "\n".join(lines)}) / "links.txt"
    for _ in range(2):
        load_result = ingest.ingest_linked_offers(
            warehouse,
            link_file,
            fetches_df,
            SELECTORS,
            create_dataframe(spark, "saved_pages", [("saved.html", "")]),
        )
        assert collect_sorted_tuples(
            load_result.offers, "title", "origin_id", "fetch_id", "link"
        ) == [
            ("Latest", 1, 1, BASE_URL + "a"),
            ("Saved", 7, 6, BASE_URL + "saved"),
        ]
        assert collect_sorted_tuples(warehouse.archive.read(), "slug", "html") == [
            ("latest", page("Latest")),
            ("no_title", "<p>expired</p>"),
        ]
        expected_reasons = [
            (3, "invalid_url"),
            (4, "unsupported_site"),
            (5, "not_fetched"),
            (6, "missing_field"),
        ]
        assert (
            collect_sorted_tuples(warehouse.quarantine.read(), "origin_id", "reason")
            == expected_reasons
        )


def test_archived_page_is_never_overwritten(spark, warehouse):
    initial_fetches_df = create_fetch_log(
        spark, ("a", 1, 200, page("A B!")), ("b", 1, 200, page("a b"))
    )
    assert collect_sorted_tuples(
        links.archive_pages(warehouse, initial_fetches_df)
    ) == [("a_b", 1, BASE_URL + "a", 1)]
    assert links.archive_pages(
        warehouse, create_fetch_log(spark, ("c", 1, 200, page("A b")))
    ).isEmpty()
    assert collect_sorted_column(warehouse.archive.read(), "html") == [page("A B!")]


def test_refresh_treats_every_source_as_optional(spark, warehouse, dump_folder):
    assert ingest.refresh_all_sources(warehouse).offers.isEmpty()
    stored_df = create_dataframe(
        spark,
        "stored_offers",
        make_stored_rows({"offer_id": 7}, {"title": "Old", "offer_id": 8}),
    )
    assert ingest.refresh_all_sources(
        warehouse, stored=stored_df
    ).offers_per_origin() == {"stored": 2}
    refresh_result = ingest.refresh_all_sources(warehouse, dumps=dump_folder)
    assert refresh_result.offers_per_origin() == {"stored": 1, "dump": 2}
    assert collect_sorted_tuples(refresh_result.offers, "offer_id", "origin")[:2] == [
        (7, "dump"),
        (8, "stored"),
    ]


class TestLinkList:
    OLD = [(1, " https://old.example.com "), (2, ""), (3, "prose")]
    NOTES = [
        (30, "b https://b.example.com."),
        (20, "none"),
        (10, "https://a.example.com https://c.example.com"),
    ]

    def test_rewrite_backs_up_previous_list_unchanged(self, spark, warehouse):
        link_list = warehouse.link_list()
        links.rewrite_link_list(
            link_list,
            create_dataframe(spark, "link_notes", self.NOTES),
            previous=create_dataframe(spark, "link_list", self.OLD),
        )
        written_text = "".join(
            part_file.read_text()
            for part_file in sorted(Path(link_list.current_path()).glob("part-*"))
        )
        assert written_text == "https://a.example.com\nhttps://b.example.com.\n"
        (backup_path,) = link_list.backup_paths()
        assert collect_sorted_tuples(read_lines(spark, backup_path)) == self.OLD

    def test_backup_can_be_disabled(self, spark, warehouse):
        link_list = warehouse.link_list()
        for notes in (self.NOTES, self.NOTES[:1]):
            links.rewrite_link_list(
                link_list, create_dataframe(spark, "link_notes", notes), backup=False
            )
        assert (collect_sorted_tuples(link_list.read()), link_list.backup_paths()) == (
            [(1, "https://b.example.com.")],
            [],
        )

    def test_missing_notes_file_leaves_list_unchanged(self, spark, warehouse, tmp_path):
        link_list = warehouse.link_list()
        link_list.replace(
            create_dataframe(spark, "link_list", self.OLD), text="line_text"
        )
        with pytest.raises(FileNotFoundError):
            links.rewrite_link_list(link_list, tmp_path / "absent.txt")
        assert collect_sorted_tuples(link_list.read()) == self.OLD

    def test_writes_crawl_backlog_as_link_list(self, spark, warehouse):
        links_df = create_dataframe(
            spark,
            "link_list",
            enumerate(
                [BASE_URL + suffix for suffix in ("new", "failed", "done", "new")]
            ),
        )
        fetches_df = create_fetch_log(
            spark,
            ("failed", 1, 404, ""),
            ("failed", 2, None, None),
            ("done", 1, 200, ""),
            ("done", 2, 500, ""),
        )
        backlog_df = links.write_crawl_backlog(
            warehouse.link_list(), links_df, fetches_df, SELECTORS
        )
        assert collect_sorted_tuples(
            backlog_df, "first_line_no", "times_listed", "attempts", "last_status"
        ) == [
            (0, 2, 0, None),
            (1, 1, 2, None),
        ]
        assert collect_sorted_tuples(warehouse.link_list().read()) == [
            (1, BASE_URL + "new"),
            (2, BASE_URL + "failed"),
        ]


@parametrize_queries("dumps_to_market_report")
def test_report_from_dumps_matches_charts_of_ingested_offers(result, spark, data_dir):
    expected_df = build_market_charts(QUERIES["ingest_dumps"](spark, data_dir))
    assert_same_rows(result, collect_dicts(expected_df))

"""Tests for reprocessing saved pages: backfills, table rebuilds and selector proposals after a site redesign."""

from datetime import datetime

from offerlake.operators.selector_proposals import propose_selectors
from offerlake.plans import archive
from offerlake.schema import OFFER_KEY
from offerlake.sources.selectors import SiteSelectors
from tests.made_up import FIELD_SELECTORS, SELECTORS, SITE, page
from tests.support import (
    collect_sorted_column,
    create_dataframe,
    make_stored_rows,
    collect_sorted_tuples,
)

OFFER_VERSION_KEY = (*OFFER_KEY, "date_add")


def test_backfill_fills_only_nulls_of_matching_version_and_is_idempotent(
    spark, warehouse
):
    same_version = {"company": "Acme & Co", "date_add": "2023-04-05 08:07:08.9+02:00"}
    overrides = (
        same_version | {"salary": "{", "link": ""},
        same_version | {"position": ""},
        same_version | {"date_add": None},
    )
    pages = [
        (name, f'{page()}<i class="role"> {role} </i>')
        for name, role in [("b", "Second"), ("a", "First")]
    ]
    table = warehouse.table("filled")
    selectors = SELECTORS.with_field(SITE, "position", "i", "role")
    pages_df = create_dataframe(spark, "saved_pages", pages)
    stored_df = create_dataframe(spark, "stored_offers", make_stored_rows(*overrides))
    backfilled_df = archive.backfill_from_pages(
        table, pages_df, selectors, offers=stored_df
    )
    assert collect_sorted_tuples(
        backfilled_df, "offer_id", "position", "file_name", "filled_columns"
    ) == [
        (1, "First", "a", "position,salary"),
        (2, "", "a", ""),
        (3, None, None, ""),
    ]
    assert collect_sorted_tuples(
        archive.backfill_from_pages(table, pages_df, selectors)
    ) == collect_sorted_tuples(backfilled_df)


def test_export_and_rebuild_report_outcome_for_every_file(spark, warehouse, tmp_path):
    selectors = SiteSelectors(
        {
            SITE: FIELD_SELECTORS,
            "other.example.org": FIELD_SELECTORS | {"company": ("title", "")},
        }
    )
    other_site_page = page(
        "Far", head='<link rel="canonical" href="https://other.example.org/a">'
    )
    saved_pages = [
        ("_a.html", page()),
        (".b", page()),
        ("empty", ""),
        ("far", other_site_page),
        ("a/b", "x"),
        ("lost", None),
    ]
    fetches = [
        (fetch_id, "u", datetime(2023, 1, 1), 200, page(title))
        for fetch_id, title in enumerate(["?", "ż" * 130])
    ]
    input_dfs = create_dataframe(spark, "page_fetches", fetches), create_dataframe(
        spark, "saved_pages", saved_pages
    )
    for _ in range(2):
        unwritten_df = archive.export_archive(warehouse, *input_dfs, tmp_path / "pages")
        assert collect_sorted_column(unwritten_df, "file_name") == [
            "a/b",
            "lost",
            "ż" * 130 + ".html",
        ]
        outcomes_df = archive.rebuild_from_archive(
            warehouse, tmp_path / "pages", selectors
        )
        assert collect_sorted_tuples(
            outcomes_df, "file_name", "outcome", "company"
        ) == [
            (".b", "stored", "Acme & Co"),
            (".html", "stored", "Acme & Co"),
            ("_a.html", "superseded", "Acme & Co"),
            ("empty", "missing_field", None),
            ("far", "stored", "Far"),
        ]
        assert sorted(
            file.name for file in (tmp_path / "pages").iterdir()
        ) == collect_sorted_column(outcomes_df, "file_name")
        assert (
            warehouse.offers.read().count(),
            collect_sorted_column(warehouse.quarantine.read(), "origin_file"),
        ) == (3, ["empty"])


def test_proposes_selector_with_highest_support(spark):
    selectors = SiteSelectors(
        {SITE: {"company": ("h2", "firm"), "title": ("p", "gone")}}
    )
    redesigned_html = (
        '<DIV class=" new\tfirm">\xa0A&amp;B</div>' * 2 + '<b class="x"></b><i>A&B</i>'
    )
    pages = [
        '<h2 class="firm">A&B</h2><h2 class="firm"> </h2>',
        redesigned_html + '<a class="ad">A&B',
        redesigned_html,
        "<",
    ]
    fetches = [
        (fetch_id, f"https://{SITE}/", datetime(2023, 1, 9 - fetch_id), 200, html)
        for fetch_id, html in enumerate(pages)
    ]
    assert collect_sorted_tuples(
        propose_selectors(
            create_dataframe(spark, "page_fetches", fetches * 2), selectors
        )
    ) == [
        (SITE, "company", 3, "div", "new firm", 2, datetime(2023, 1, 7)),
        (SITE, "title", 4, None, None, 0, None),
    ]

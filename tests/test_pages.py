import random
import time
from datetime import datetime

import pyarrow as pa
import pytest

from offerlake.functions import markup
from offerlake.functions.markup import PageScanner
from offerlake.operators import pages
from offerlake.operators.crawl import compute_selector_match_rates
from offerlake.operators.quality import reconcile_offers
from offerlake.plans.ingest import ingest_saved_pages
from offerlake.schema import PORTAL_COLUMNS
from offerlake.session import ARROW_BATCH_BYTES_CONF
from offerlake.sources.selectors import SiteSelectors
from tests import made_up
from tests.made_up import SELECTORS, SITE, page
from tests.support import (
    create_dataframe,
    measure_rows_and_peak_bytes,
    make_stored_rows,
    collect_sorted_tuples,
)


def collect_extracted_offers(spark, *html_pages: str | None, site: str = SITE) -> list:
    pages_df = create_dataframe(spark, "number int, html string", enumerate(html_pages))
    offers_df = pages.extract_offers(
        pages.parse_pages(pages_df, SELECTORS, site)
    ).withColumns(pages.original_url())
    return offers_df.withColumn("slug", pages.page_slug()).orderBy("number").collect()


def test_page_parsing_uses_bounded_memory(spark, arrow_tasks):
    isolated_session = spark.newSession()
    pages.parse_pages(
        create_dataframe(isolated_session, "html string", [(page(),)]), SELECTORS, SITE
    )
    batch = pa.record_batch(
        {"html": [page()] * 3001, "_site": [SITE] * 3001, "published_at": [""] * 3001}
    )
    row_count, peak_bytes = measure_rows_and_peak_bytes(arrow_tasks[0], batch)
    assert row_count == 3001 and peak_bytes < 2 << 20
    assert int(isolated_session.conf.get(ARROW_BATCH_BYTES_CONF)) <= 4 << 20


def test_extracts_typed_offer_from_page(spark):
    (offer,) = collect_extracted_offers(
        spark,
        page(head='<link href="https://jobs.example.com/a?b&amp;c" rel="canonical"/>'),
    )
    assert {name: offer[name] for name in ("status", *PORTAL_COLUMNS)} == {
        "status": "ok",
        "title": "Data Engineer",
        "company": "Acme & Co",
        "location": "łódź",
        "category": "data",
        "date_add": datetime(2023, 4, 5, 6, 7, 8, 900000),
        "salary": [("b2b", 20000, 26000, "pln")],
        "experience": "senior",
        "employment": "b2b",
        "operating_mode": "remote",
        "tech_stack": [("Go", 0), ("SQL", 4)],
        "link": "https://jobs.example.com/a?b&c",
        "source": "file",
    }


def test_first_invalid_salary_block_determines_status(spark):
    valid = ("10\xa0000 - 12&nbsp;000 zł", "x - B2B")
    single_amount = ("18 000 PLN", "x - B2B")
    incomplete = ("10 - 20 PLN", None)
    cases = [
        [],
        [("10-20 EUR", "- b2b"), valid],
        [valid, single_amount, incomplete],
        [incomplete, single_amount],
        [("10 - 20 PLN", "x - Any contract")],
    ]
    actual = [
        (o.salary_status, o.salary, o.status)
        for o in collect_extracted_offers(
            spark, *[page(salaries=case) for case in cases]
        )
    ]
    assert actual == [
        ("none", [], "ok"),
        ("ok", [("b2b", 10000, 12000, "zł")], "ok"),
        ("bad_format", None, "bad_salary"),
        ("incomplete", None, "ok"),
        ("bad_format", None, "bad_salary"),
    ]


def test_detail_parsing_stops_at_label_without_value(spark):
    details = [
        ("Experience", "Mid"),
        ("Experience", "Senior"),
        ("Operating mode", ""),
        ("Other", None),
        ("Employment Type", "B2B"),
    ]
    (offer,) = collect_extracted_offers(spark, page(details=details))
    assert (offer.experience, offer.operating_mode, offer.employment, offer.status) == (
        "senior",
        "",
        None,
        "missing_field",
    )


def test_site_selector_extracts_detail_field_directly(spark):
    selectors = SiteSelectors(
        {SITE: made_up.FIELD_SELECTORS | {"experience": ("b", "grade")}}
    )
    pages_df = create_dataframe(
        spark, "html string", [(page(details=[]) + '<b class="grade"> Lead </b>',)]
    )
    assert (
        pages.extract_offers(pages.parse_pages(pages_df, selectors, SITE))
        .first()
        .experience
        == "Lead"
    )


def test_supports_position_selector_and_ignores_self_closing_slash(spark, warehouse):
    html = (
        page(location=None)
        + '<span class="city"/>Lodz</span><b class="role"> Team Lead </b>'
    )
    selectors = SELECTORS.with_field(SITE, "position", "b", "role")
    ingest_result = ingest_saved_pages(
        warehouse, create_dataframe(spark, "saved_pages", [("a.html", html)]), selectors
    )
    assert collect_sorted_tuples(ingest_result.offers, "location", "position") == [
        ("lodz", "Team Lead")
    ]


def test_decodes_numeric_character_references_of_any_length(spark):
    # Deliberately malformed numeric character references.
    (offer,) = collect_extracted_offers(
        spark, page(f"&#{'1' * 5000};&#{'0' * 5000}65;")
    )
    assert (offer.status, offer.title) == ("ok", "�A")


def test_scanner_error_does_not_affect_other_pages(spark, monkeypatch):
    class FailingScanner(PageScanner):
        def scan(self, html):
            return super().scan(html) if html else int(html)

    FailingScanner.__module__ = PageScanner.__module__
    monkeypatch.setattr(markup, "PageScanner", FailingScanner)
    assert [offer.status for offer in collect_extracted_offers(spark, "", page())] == [
        "unreadable",
        "ok",
    ]


def test_original_url_follows_fallback_order(spark):
    meta = '<meta property="og:url" content="">'
    comment = "<!-- Saved from a tab --><p>Saved from x Saved from http://a&amp;b </p>"
    heads = [
        '<link rel="canonical"><link rel="canonical" href="second">' + meta + comment,
        comment,
        "",
    ]
    actual = [
        (offer.link, offer.found_in)
        for offer in collect_extracted_offers(
            spark, *[page(head=head) for head in heads]
        )
    ]
    assert actual == [("", "og_url"), ("http://a&b", "saved_from"), (None, None)]


def test_unreadable_pages_and_unknown_sites_do_not_raise(spark):
    # Synthetic invalid input, plus a page truncated inside a tag.
    html_pages = [None, "", "plain text", "<<<!-- </ <![x <a b='", page()[:100]]
    assert [offer.status for offer in collect_extracted_offers(spark, *html_pages)] == [
        "unreadable",
        *["missing_field"] * 4,
    ]
    assert (
        collect_extracted_offers(spark, page(), site="unknown.example.org")[0].title
        is None
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<div>",
        "</i>",
        "<!--",
        '<a b="',
        "<script>",
        "<script ",
        '<div class="label">x</div>',
    ],
)
def test_scan_time_is_linear_in_page_size(piece):
    start_time = time.monotonic()
    PageScanner(made_up.FIELD_SELECTORS).scan("<b>" * 50_000 + piece * 50_000)
    assert time.monotonic() - start_time < 5


def test_reconciles_pages_against_latest_stored_offer(spark):
    matching_fields = {
        "company": "Acme & Co",
        "experience": "senior",
        "tech_stack": '{"SQL": 4.5, "Go": "0"}',
    }
    stored_rows = make_stored_rows(
        matching_fields | {"date_add": None},
        matching_fields | {"date_add": "2023-04-05 08:07:08.9+02:00"},
        matching_fields
        | {
            "title": "Bare",
            "experience": "mid",
            "tech_stack": "{",
            "date_add": "recently",
        },
        matching_fields | {"location": None},
    )
    html_pages = [
        page(),
        page(published="soon"),
        page("Bare", skills=[("SQL", None)]),
        page(location=None),
        "",
        None,
    ]
    parsed_df = pages.parse_pages(
        create_dataframe(spark, "saved_pages", zip("abcdef", html_pages)),
        SELECTORS,
        SITE,
    )
    assert collect_sorted_tuples(
        reconcile_offers(
            pages.extract_offers(parsed_df),
            create_dataframe(spark, "stored_offers", stored_rows),
        )
    ) == [
        ("a", 2, "same_date", False, False),
        ("b", 2, "store_newer", False, False),
        ("c", 3, "page_newer", True, False),
        ("d", None, "not_stored", None, None),
    ]


def test_selector_match_rates_count_each_successful_fetch_once(spark):
    selectors = SiteSelectors(
        {SITE: {"company": ("h2", "firm"), "title": ("p", "gone")}}
    )
    url = f"https://{SITE}/a"
    matching_html = '<h2 class="firm">'
    commented_html = '<!-- <h2 class="firm"> -->'
    fetched_at = datetime(2023, 5, 1)
    fetches = [
        (1, url, fetched_at, 200, matching_html),
        (1, url, fetched_at, 200, matching_html),
        (2, url, fetched_at, 301, commented_html),
        (3, url, fetched_at, 404, matching_html),
    ]
    fetches += [
        (4, url, fetched_at, None, matching_html),
        (5, url, fetched_at, 200, None),
        (6, "https://other.example.org", fetched_at, 200, matching_html),
    ]
    assert collect_sorted_tuples(
        compute_selector_match_rates(
            create_dataframe(spark, "page_fetches", fetches), selectors
        )
    ) == [
        (SITE, "2023-05", "company", 2, 1, 0.5),
        (SITE, "2023-05", "title", 2, 0, 0),
    ]

import random
from datetime import datetime

from offerlake.operators import dumps
from offerlake.operators.dumps import Portal
from offerlake.plans.ingest import quarantine_dumps
from tests.made_up import make_dump
from tests.support import collect_sorted_column, create_dataframe, collect_sorted_tuples

# Synthetic dump files, most of them deliberately malformed.
DUMP_FILES = [
    ("a/good.json", make_dump({}, {"title": "Analyst"}, {})),
    (
        "a/mixed.json",
        make_dump(
            {"title": "Tester"},
            {"title": None, "company_name": None},
            {"company_name": None},
        ),
    ),
    (
        "a/odd.json",
        '[null, 7, "{}", {"title": "", "company_name": "", "skills": [{"name": "Go"}, 5]}]',
    ),
    ("b/cut.json", make_dump({})[:-1]),
    ("b/empty.json", "[]"),
    ("b/object.json", '{"title": "x", "company_name": "y"}'),
    ("b/trailing.json", make_dump({}) + "[]"),
    ("b/unreadable.json", None),
    ("b/upper.JSON", make_dump({})),
]


def test_normalizes_record_to_typed_offer(spark):
    files_df = create_dataframe(spark, "dump_files", [("d.json", make_dump({}))])
    offer = dumps.normalize_offers(
        files_df, Portal("portal", "https://example.org/o/")
    ).first()
    assert offer.asDict() == {
        "file_path": "d.json",
        "record_no": 0,
        "title": "Data Engineer",
        "company": "Acme",
        "location": "łódź",
        "category": "data",
        "date_add": datetime(2023, 4, 5, 6, 7, 8, 900000),
        "salary": [("b2b", 20000, 26001, "pln"), ("permanent", None, None, None)],
        "experience": "senior",
        "employment": "permanent, b2b",
        "operating_mode": "remote",
        "tech_stack": [("SQL", 4)],
        "link": "https://example.org/o/acme-data-engineer",
        "source": "portal",
    }


def test_missing_fields_get_defaults(spark):
    files_df = create_dataframe(
        spark,
        "dump_files",
        [("d.json", '[{"title": " T ", "company_name": 7, "city": null}]')],
    )
    offer = dumps.normalize_offers(files_df).first()
    assert offer[2:] == (
        " T ",
        "7",
        "",
        "",
        None,
        [],
        "",
        "",
        "",
        [],
        Portal.link_prefix,
        Portal.source,
    )


def test_quarantines_invalid_files_and_records_once_with_content(spark, warehouse):
    files_df = create_dataframe(spark, "dump_files", DUMP_FILES)
    quarantine_dumps(warehouse, files_df)
    quarantine_df = quarantine_dumps(warehouse, files_df)
    assert collect_sorted_tuples(
        quarantine_df, "origin_file", "origin_id", "reason"
    ) == [
        ("a/mixed.json", 1, "no_title"),
        ("a/mixed.json", 2, "no_company"),
        ("a/odd.json", 0, "not_object"),
        ("a/odd.json", 1, "not_object"),
        ("a/odd.json", 2, "not_object"),
        ("a/odd.json", 3, "no_skill_name"),
        *[
            (f"b/{name}.json", None, "bad_file")
            for name in ("cut", "object", "trailing", "unreadable")
        ],
    ]
    content_by_origin = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            quarantine_df, "origin_file", "origin_id", "content"
        )
    }
    assert content_by_origin["b/cut.json", None] == dict(DUMP_FILES)["b/cut.json"]
    assert (
        content_by_origin["a/odd.json", 3]
        == '{"title":"","company_name":"","skills":[{"name":"Go"},5]}'
    )


def test_rejects_invalid_records_at_record_or_file_level(spark):
    files_df = create_dataframe(spark, "dump_files", DUMP_FILES)
    valid_file_titles = ["Analyst", "Data Engineer", "Data Engineer"]
    assert collect_sorted_column(dumps.normalize_offers(files_df), "title") == [
        *valid_file_titles,
        "Tester",
    ]
    assert (
        collect_sorted_column(
            dumps.normalize_offers(files_df, whole_files=True), "title"
        )
        == valid_file_titles
    )


def test_summary_includes_every_file(spark):
    assert collect_sorted_tuples(
        dumps.summarize_files(create_dataframe(spark, "dump_files", DUMP_FILES))
    ) == [
        ("a/good.json", "loaded", 3, 0, 2),
        ("a/mixed.json", "bad_records", 3, 2, 0),
        ("a/odd.json", "bad_records", 4, 4, 0),
        ("b/cut.json", "bad_file", 0, 0, 0),
        ("b/empty.json", "empty", 0, 0, 0),
        ("b/object.json", "bad_file", 0, 0, 0),
        ("b/trailing.json", "bad_file", 0, 0, 0),
        ("b/unreadable.json", "bad_file", 0, 0, 0),
        ("b/upper.JSON", "ignored", 0, 0, 0),
    ]


def test_schema_drift_classifies_quoted_values_as_strings(spark):
    records_json = '[{"a": 1, "a": "1"}, {"a": "true"}, {"a": "[]"},'
    records_json += '{"a": -1.5, "7": null}, {"a": {"b": []}, "7": false}, 3]'
    assert collect_sorted_tuples(
        dumps.summarize_schema_drift(
            create_dataframe(spark, "dump_files", [("top.json", records_json)])
        )
    ) == [
        ("", "7", "boolean", 1, 1, 0.2),
        ("", "7", "null", 1, 1, 0.2),
        ("", "a", "number", 1, 1, 0.2),
        ("", "a", "object", 1, 1, 0.2),
        ("", "a", "string", 3, 1, 0.6),
    ]

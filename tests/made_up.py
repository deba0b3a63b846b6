"""Synthetic JSON dumps and HTML pages, including deliberately malformed ones."""

import json
import random

from offerlake.sources.selectors import SiteSelectors

SITE = "jobs.example.com"
FIELD_SELECTORS = {
    "title": ("div", "box head"),
    "company": ("h2", "firm"),
    "location": ("span", "city"),
    "category": ("div", "kind"),
    "salary_block": ("div", "pay"),
    "salary_range": ("span", "range"),
    "salary_contract": ("span", "terms"),
    "detail_label": ("div", "label"),
    "detail_value": ("div", "value"),
    "skill_block": ("div", "skill"),
    "skill_name": ("h4", "name"),
    "skill_level": ("span", "level"),
}
SELECTORS = SiteSelectors({SITE: FIELD_SELECTORS})

BASE_RECORD = {
    "id": "acme-data-engineer",
    "title": "Data Engineer",
    "company_name": "Acme",
    "city": "Łódź",
    "marker_icon": "Data",
    "published_at": "2023-04-05T06:07:08.900Z",
    "experience_level": "Senior",
    "workplace_type": "Remote",
    "employment_types": [
        {"type": "permanent", "salary": None},
        {"type": "b2b", "salary": {"from": 20000, "to": 26001, "currency": "pln"}},
    ],
    "skills": [{"name": "SQL", "level": 3}, {"name": "SQL", "level": 4}],
}


def make_dump(*overrides: dict) -> str:
    """Return a JSON dump with one record per override, each applied to `BASE_RECORD`."""
    return json.dumps([BASE_RECORD | override for override in overrides])


def make_element(field: str, content: str | None) -> str:
    tag, css_class = FIELD_SELECTORS[field]
    return "" if content is None else f'<{tag} class="{css_class}">{content}</{tag}>'


def page(
    title="Data Engineer",
    location="Łódź",
    published="2023-04-05T06:07:08.900Z",
    salaries=(("20 000 - 26 000 PLN", "Net/month - B2B"),),
    details=(
        ("Experience", "Senior"),
        ("Employment Type", "B2B"),
        ("Operating mode", "Remote"),
    ),
    skills=(("SQL", "advanced"), ("Go", "Advanced")),
    head="",
) -> str:
    body = [
        make_element("title", f"<h1> {title} </h1>"),
        make_element("company", "Acme &amp; Co"),
        make_element("location", location),
        make_element("category", "Data"),
        *[
            make_element(
                "salary_block",
                make_element("salary_range", pay_range)
                + make_element("salary_contract", contract),
            )
            for pay_range, contract in salaries
        ],
        *[
            f"<div>{make_element('detail_label', label)}{make_element('detail_value', value)}</div>"
            for label, value in details
        ],
        *[
            make_element(
                "skill_block",
                make_element("skill_name", name) + make_element("skill_level", level),
            )
            for name, level in skills
        ],
        rf'<script>load("{{\"publishedAt\":\"{published}\"}}")</script>',
    ]
    return f"<html><head><title>{title}</title>{head}</head><body>{''.join(body)}</body></html>"


def random_malformed_html(rng: random.Random) -> str:
    """Return a page with random markup inserted between tags and random tags removed."""
    noise = [
        *[
            f'<{tag} class="{css_class}">'
            for tag, css_class in FIELD_SELECTORS.values()
        ],
        *[
            f"<{tag.upper()} title='a>b' CLASS=\" x {css_class}\">"
            for tag, css_class in FIELD_SELECTORS.values()
        ],
        *[
            "</div>",
            "</span>",
            "</H2>",
            "</p>",
            "<p>",
            "<br>",
            "<br/>",
            "<div/>",
            "</br>",
            "<h1>",
            "<img src=x>",
        ],
        *[
            "&nbsp;",
            "&lt;b&gt;",
            " 1 < 2 ",
            "Ż",
            "\n",
            "<!-- <div class='pay'> -->",
            "<style>b>i{}</style>",
        ],
        *[
            "<script>'<h2 class=\"firm\">'</script>",
            "<!-- Saved from http://a.example.com -->",
            "Saved from x",
        ],
        *[
            '<link rel="x canonical" href="?a&amp;b">',
            "<link rel=canonical>",
            '<meta property="og:url" content>',
        ],
    ]
    fragments = page().replace("><", ">\0<").split("\0")
    return "".join(
        rng.choice(noise) * (rng.random() < 0.15) + fragment * (rng.random() < 0.97)
        for fragment in fragments
    )


def random_json_value(rng: random.Random, keys: list[str], depth: int = 2) -> str:
    """Return a random JSON value of any type. Object keys are drawn from `keys` and may be duplicated."""
    scalars = [
        *[
            "null",
            "true",
            "0",
            "3",
            "-7",
            "2.9",
            "12500.5",
            "1e3",
            "4000000000",
            '""',
            '"pln"',
            '"Żółw"',
            '"a\\"1"',
        ],
        *[
            '"3"',
            '"-2.5"',
            '"1e3"',
            '"1.5E7"',
            '" 3"',
            '"+3"',
            '".5"',
            '"3."',
            '"\\u0033"',
            '"true"',
            '"null"',
        ],
        *[
            '"[]"',
            '"{}"',
            '"{\\"from\\": 1}"',
            '"[{\\"name\\": \\"x\\"}]"',
            '"2023-01-01"',
            '"x\\\\"',
            '"-"',
        ],
        *[
            "1.50",
            "12345678.5",
            "0.00001",
            "-2E+2",
            '"\ufdd0"',
            '"1\\uFDD0#"',
            '"\\\\ufdd0!"',
            '"1.50]"',
        ],
    ]
    type_draw = rng.random() if depth else 0
    if type_draw < 0.5:
        return rng.choice(scalars)
    if type_draw < 0.7:
        return (
            "["
            + ", ".join(
                random_json_value(rng, keys, depth - 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    return random_json_object(rng, keys, keys, depth - 1)


def random_json_object(
    rng: random.Random, keys: list[str], nested_keys: list[str], depth: int
) -> str:
    members = [
        f'"{rng.choice(keys)}": {random_json_value(rng, nested_keys, depth)}'
        for _ in range(rng.randrange(5))
    ]
    return "{" + ", ".join(members) + "}"


def maybe_corrupt(rng: random.Random, text: str) -> str:
    """Corrupt the text 15% of the time; otherwise return it unchanged or padded with whitespace."""
    corrupted_variants = [
        text[: rng.randrange(len(text))],
        text + " x",
        text + text,
        f"{text},{text}",
        text + "]",
        text + ",null]} x",
        text + '},"pair":{"":' + text,
        text.replace('"', "'"),
    ]
    return (
        rng.choice(corrupted_variants)
        if rng.random() < 0.15
        else rng.choice([text, f" {text}\n"])
    )

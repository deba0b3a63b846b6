"""Configuration of the supported sites and the HTML selectors used to extract each field."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.filesystem import Location

# The configuration is serialized with every task, so it must stay small. This allows for about 4,000 sites.
MAX_SELECTORS = 50_000

# Config entries that define several fields: entry name -> prefix of the "tag" and "class" keys -> field name.
_GROUPED_ENTRIES = {
    "salary": {
        "": "salary_block",
        "salary_": "salary_range",
        "contract_": "salary_contract",
    },
    "details": {"": "detail_label", "child_": "detail_value"},
    "technology_level": {
        "": "skill_block",
        "technology_": "skill_name",
        "level_": "skill_level",
    },
}


@dataclass(frozen=True)
class SiteSelectors:
    """Maps site name -> field name -> (tag name, CSS class). If a URL matches several sites, the first is used.

    The fields are `title`, `company`, `location`, `category`, `salary_block`, `salary_range`,
    `salary_contract`, `detail_label`, `detail_value`, `skill_block`, `skill_name` and `skill_level`. Sites
    without labels for `experience`, `employment` and `operating_mode` can select them directly, and any site
    can select `position`. An element matches if it has the tag, and the CSS class equals either one of its
    classes or its full class list in order.
    """

    fields: Mapping[str, Mapping[str, tuple[str, str]]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> "SiteSelectors":
        """Load a `site_selectors` table, with the sites ordered by `site_rank` and then by name."""
        rows = df.limit(MAX_SELECTORS + 1).collect()
        if len(rows) > MAX_SELECTORS:
            raise ValueError(
                f"A site configuration may hold at most {MAX_SELECTORS} selectors"
            )
        fields = {}
        for row in sorted(
            rows, key=lambda row: (row.site_rank, row.site, row.field_name)
        ):
            fields.setdefault(row.site, {})[row.field_name] = (
                row.tag_name,
                row.css_class,
            )
        return cls(fields)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "SiteSelectors":
        """Load JSON such as `{"jobs.example.com": {"company": {"tag": "h2", "class": "employer"}}}`.

        Blocks and the elements inside them may be written as one entry; see `_GROUPED_ENTRIES`.
        """
        sites = json.loads(Location(spark, path).read_text())
        return cls(
            {
                site: dict(_iter_entry_selectors(entries))
                for site, entries in sites.items()
            }
        )

    @property
    def sites(self) -> list[str]:
        return list(self.fields)

    def with_field(
        self, site: str, name: str, tag_name: str, css_class: str
    ) -> "SiteSelectors":
        """Return a copy with the given field's selector added or replaced."""
        return SiteSelectors(
            {
                **self.fields,
                site: {**self.fields.get(site, {}), name: (tag_name, css_class)},
            }
        )


def _iter_entry_selectors(
    entries: Mapping[str, Mapping[str, str]],
) -> Iterator[tuple[str, tuple[str, str]]]:
    for name, entry in entries.items():
        for prefix, field_name in _GROUPED_ENTRIES.get(name, {"": name}).items():
            yield field_name, (entry[f"{prefix}tag"], entry[f"{prefix}class"])

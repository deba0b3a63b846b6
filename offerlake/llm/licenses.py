"""Detects license text in documents by running template automata over their words. Requires no shuffle."""

import re
import tomllib
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, sort_array, transform, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.llm.batches import rebatch_by_bytes, frees_memory, to_utf8_bytes
from offerlake.llm.documents import select_texts
from offerlake.llm.template_automata import TemplateAutomaton, iter_words

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "is_phrase": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class Template(NamedTuple):
    label: str
    markup: str
    # True if the template only names a license, as opposed to a notice or license text that grants it.
    is_phrase: bool = False


def load_templates(path: str | Path | None = None) -> list[Template]:
    """Load templates from a TOML file, defaulting to the bundled `license_templates.toml`."""
    config = tomllib.loads(
        Path(path or Path(__file__).with_name("license_templates.toml")).read_text(
            "utf-8"
        )
    )
    return [
        Template(
            label,
            re.sub(r"\{([a-z]\w*)\}", lambda match: config["shared"][match[1]], markup),
            section == "phrases",
        )
        for section in ("phrases", "notices")
        for label, markups in config.get(section, {}).items()
        for markup in markups
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, sorted `matches` as (start, end, label, is_phrase) and `score` for each document.

    A match is a minimal span of words (zero-indexed) accepted by a template; every required word must match.
    The score is 1 if a notice or license text matches, 0.5 if only a phrase matches, and 0 otherwise.
    Null and empty texts have no words and no matches.
    """
    templates = load_templates() if templates is None else templates
    automaton = TemplateAutomaton([template.markup for template in templates])
    template_metadata = [(template.label, template.is_phrase) for template in templates]

    @frees_memory
    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            word_counts, raw_matches = zip(
                *(
                    automaton.scan(iter_words(text))
                    for text in to_utf8_bytes(batch["text"])
                )
            )
            matches = [
                [
                    (start, end, *template_metadata[index])
                    for index, start, end in doc_matches
                ]
                for doc_matches in raw_matches
            ]
            yield pa.record_batch(
                [batch["doc_id"], word_counts, matches], _SCAN_RESULT_SCHEMA
            )

    match_scores = transform(
        "matches", lambda match: when(match.is_phrase, 0.5).otherwise(1.0)
    )
    scanned = select_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
    return scanned.withColumns(
        {"matches": sort_array("matches"), "score": zeroifnull(array_max(match_scores))}
    )

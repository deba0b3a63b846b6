"""Small test corpora. All texts, names, addresses and credentials in them are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """doc_rank doc_digest row start end data runs spans score count n_bytes n_tokens n_words term position
fingerprint component_id kept labels bucket node _hash _salt""".split()

_SYLLABLES = "ka lo mi ré su ta ne vo ßa di pe 語 ru an or il".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words, a few of which are very frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Nulls, empty and blank texts, a duplicate row, two texts sharing an id, boundary ids, and easily corrupted characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n "),
    (904, generate_text(904, 60)),
    (904, generate_text(904, 60)),
    (905, generate_text(905, 40)),
    (905, generate_text(906, 40)),
    (None, generate_text(907, 40)),
    (None, None),
    (-(2**63), "É\x00İ ß 😀 x ▁ <s> </s> <unk>\r\nK"),
    (2**63 - 1, "one"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `(doc_id, text)` rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id long, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(folder, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            components[source] |= components[target]
            components |= dict.fromkeys(components[target], components[source])
    return {node: min(component) for node, component in components.items()}

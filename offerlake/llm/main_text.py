"""Extracts the main text of web pages with a tree-structured graphical model. Extraction requires no shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from offerlake.llm.batches import rebatch_by_bytes, frees_memory
from offerlake.llm.documents import text_or_empty
from offerlake.llm.page_layouts import generate_example_pages
from offerlake.llm.page_trees import Forest
from offerlake.llm.training import bounded_sample
from offerlake.llm.tree_model import TreeModel


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return `page_id`, `url` and the main text `blocks`, in document order, for each `(page_id, url, html)` row.

    A block is the text between two block-level tags, with character references decoded and whitespace collapsed.
    It is kept if its content probability is at least 0.5. Null, empty and malformed pages yield whatever text
    they contain, which may be none.
    """

    @frees_memory
    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            forest = Forest(batch["html"].to_pylist())
            content_blocks = forest.blocks(model.content_marginals(forest) >= 0.5)
            yield batch.drop_columns("html").append_column(
                "blocks", pa.array(content_blocks, pa.list_(pa.string()))
            )

    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return rows.mapInArrow(
        extract_batches, "page_id long, url string, blocks array<string>"
    )


def train_extractor(
    pages: DataFrame,
    blocks_column: str | None = None,
    max_pages: int = 300,
    max_chars: int = 100_000,
    layouts: int = 1_000,
) -> TreeModel:
    """Fit a model on a sample of `pages` plus synthetic labelled pages, whose number is set by `layouts`.

    The sample contains at most `max_pages` pages of at most `max_chars` characters each. `blocks_column` names an
    array column with the main text blocks of each page's `html`. If omitted, labels are derived from pages with
    exactly one `article` element, and the model generalizes to the remaining pages.
    """
    blocks = col(blocks_column) if blocks_column else lit(None).cast("array<string>")
    candidates = pages.select(
        text_or_empty("html").alias("html"), blocks.alias("blocks")
    )
    sample = bounded_sample(
        candidates.filter(length("html") <= max_chars), max_pages
    ).collect()
    labelled = [
        (html, blocks if blocks_column else _extract_article_blocks(html))
        for html, blocks in sample
    ]
    return TreeModel.fit(
        [page for page in labelled if page[1] is not None]
        + generate_example_pages(layouts)
    )


def _extract_article_blocks(html: str) -> list[str] | None:
    """Return the `article` element's text blocks, excluding boilerplate, or None unless the page has exactly one."""
    forest = Forest([html])
    in_article = np.array([tag.name == "article" for tag in forest.tags])
    if in_article.sum() != 1:
        return None
    is_boilerplate = np.array([tag.marks_side_part() for tag in forest.tags])
    for level in forest.levels:
        in_article[level] |= in_article[forest.parents[level]] & ~is_boilerplate[level]
    return forest.blocks(in_article)[0]

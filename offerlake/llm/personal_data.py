"""PII detection by bootstrapped pattern extraction, based on Snowball (Agichtein and Gravano, 2000).

Entities recognizable by their format are the seeds. The words around each mention are its context patterns, which
gives a bipartite graph of patterns and instances. Confidence is propagated iteratively: a pattern is accepted if
the distinct instances it matches are mostly of one known type, and an instance if accepted patterns match it. This
detects identifiers that no rule covers, such as a local phone number after "call me at".
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.llm.batches import rebatch_by_bytes, frees_memory
from offerlake.llm.documents import (
    DOC_KEY_COLUMNS,
    build_key_columns,
    select_keyed_texts,
)
from offerlake.llm.identifiers import (
    BASE_PII_TYPES,
    PII_TYPES,
    PII_PREFILTER_PATTERN,
    extract_mentions,
)
from offerlake.operators.skew import lookup
from offerlake.session import materialize

# Unlabeled votes may still be PII, so they count against a pattern or an instance with only this weight.
_CONFIDENCE_SMOOTHING = 0.25
_MIN_INSTANCE_CONFIDENCE = 0.5

_MENTIONS_SCHEMA = pa.schema(
    {
        "doc_rank": pa.int64(),
        "doc_digest": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "seed": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class PersonalData:
    # (DOC_KEY_COLUMNS, spans) for documents with at least one PII span.
    found: DataFrame
    # (pattern, kind, confidence): the patterns accepted in the final pass.
    patterns: DataFrame

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `spans` as (start, end, kind, is_base), sorted by start, then kind.

        Offsets are in code points, and `end` is exclusive. A base span is a valid email address, IPv4 address,
        card number or international phone number. Null and empty texts have no spans.
        """
        joined = lookup(
            select_keyed_texts(docs).drop("text"), self.found, DOC_KEY_COLUMNS, "left"
        )
        return joined.select("doc_id", coalesce("spans", array()).alias("spans"))

    def mask(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, keeping all columns.

        Overlapping spans merge into one placeholder. Texts without spans, including nulls, are unchanged. If given,
        `length_column` is updated to the new character count of each masked text.
        """
        joined = lookup(
            docs.select(struct("*").alias("row"), *build_key_columns()),
            self.found,
            DOC_KEY_COLUMNS,
            "left",
        )
        text_to_mask = when(col("spans").isNotNull(), col("row.text").cast("string"))
        joined = joined.withColumn(
            "masked", arrow_udf(_mask_batches, "string")(text_to_mask, "spans")
        )
        row = col("row").withField("text", coalesce("masked", "row.text"))
        if length_column:
            row = row.withField(
                length_column, coalesce(length("masked"), col("row")[length_column])
            )
        return joined.select(row.alias("row")).select("row.*")


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, max_passes: int = 5
) -> PersonalData:
    """Detect PII by bootstrapping until no more patterns reach `min_confidence`, for at most `max_passes`.

    Each pass builds on the results of the previous one, so capping the passes limits semantic drift.
    """
    texts = select_keyed_texts(docs).where(col("text").rlike(PII_PREFILTER_PATTERN))
    mentions = texts.mapInArrow(_find_mentions, from_arrow_schema(_MENTIONS_SCHEMA))
    # From here on, instances are identified only by hash. Duplicate texts add nothing to the graph.
    mentions = materialize(
        mentions.withColumn("instance", xxhash64("value")).drop("value")
    )
    contexts = mentions.select("instance", "seed", "patterns").distinct()
    context_id = xxhash64("seed", "patterns").alias("context")
    graph = materialize(
        contexts.select(
            "instance", "seed", context_id, explode_outer("patterns").alias("pattern")
        )
    )

    patterns = docs.sparkSession.createDataFrame(
        [], "pattern string, kind string, confidence double"
    )
    n_patterns = 0
    instances = _score_instances(
        graph.withColumns({"kind": col("seed"), "confidence": lit(None).cast("double")})
    )
    for _ in range(max_passes):
        patterns = materialize(
            _score_patterns(graph, instances).where(col("confidence") >= min_confidence)
        )
        if n_patterns == (n_patterns := patterns.count()):
            break
        instances = _score_instances(lookup(graph, patterns, ["pattern"], "left"))
    return PersonalData(
        materialize(_collect_spans(lookup(mentions, instances, ["instance"], "left"))),
        patterns,
    )


def _score_instances(edges: DataFrame) -> DataFrame:
    """Return the accepted `(instance, kind, confidence)` rows. Each context votes by its seed or best pattern."""
    confidence = (
        when(col("seed").isNotNull(), 1.0)
        .otherwise(col("confidence"))
        .alias("confidence")
    )
    best_vote = F.max(struct(confidence, coalesce("seed", "kind").alias("kind"))).alias(
        "best"
    )
    votes = (
        edges.groupBy("instance", "context").agg(best_vote).select("instance", "best.*")
    )
    return materialize(
        _aggregate_votes(votes, "instance", prior=0).where(
            col("confidence") >= _MIN_INSTANCE_CONFIDENCE
        )
    )


def _score_patterns(graph: DataFrame, instances: DataFrame) -> DataFrame:
    """Return `(pattern, kind, confidence)`. Each distinct instance votes once, and the prior penalizes low support."""
    edges = graph.select("pattern", "instance").dropna().distinct()
    return _aggregate_votes(
        lookup(edges, instances, ["instance"], "left"), "pattern", prior=1
    )


def _aggregate_votes(votes: DataFrame, key_column: str, prior: float) -> DataFrame:
    """Return the top `kind` among each key's `(kind, confidence)` votes, and its share of the total weight."""
    support = zeroifnull("confidence")
    weight = support + _CONFIDENCE_SMOOTHING * (1 - support)
    return (
        votes.groupBy(key_column, "kind")
        .agg(F.sum(support).alias("support"), F.sum(weight).alias("weight"))
        .groupBy(key_column)
        .agg(
            max_by("kind", struct("support", "kind")).alias("kind"),
            F.round(F.max("support") / (F.sum("weight") + prior), 9).alias(
                "confidence"
            ),
        )
    )


def _collect_spans(mentions: DataFrame) -> DataFrame:
    kind = coalesce("seed", "kind")
    is_base = coalesce(col("seed").isin(*BASE_PII_TYPES), lit(False))
    kind_order = array_position(lit(list(PII_TYPES)), kind).alias("order")
    spans = sort_array(collect_list(struct("start", "order", "end", "kind", "is_base")))
    return (
        mentions.where(kind.isNotNull())
        .select(
            *DOC_KEY_COLUMNS,
            "start",
            kind_order,
            "end",
            kind.alias("kind"),
            is_base.alias("is_base"),
        )
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(transform(spans, lambda span: span.dropFields("order")).alias("spans"))
    )


@frees_memory
def _find_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        rows = [
            row | mention._asdict()
            for row in batch.to_pylist()
            for mention in extract_mentions(row["text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)


@frees_memory
def _mask_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    for texts, span_lists in batches:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        yield pa.array(
            [mask_text(text, spans) if spans else None for text, spans in pairs],
            pa.string(),
        )

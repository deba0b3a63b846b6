"""SentencePiece encoding and decoding of DataFrames. Neither operation requires a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from offerlake.llm.batches import rebatch_by_bytes, frees_memory
from offerlake.llm.documents import select_texts
from offerlake.llm.piece_model import PieceModel
from offerlake.llm.piece_transducer import PieceTransducer

# Bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
_BLOCK_BYTES = 3 << 20
_DECODE_ROWS = 500


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document into `doc_id`, `token_ids` (without BOS/EOS tokens), `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. It is false only for a text that contains the
    model's whitespace marker, which decodes to a space. Null and empty texts have no tokens.
    """
    transducer = PieceTransducer(model)

    @frees_memory
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            token_ids = transducer.encode(batch["text"])
            round_trip = pc.equal(transducer.decode(token_ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "round_trip": round_trip,
                }
            )

    encoded = select_texts(docs).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>, round_trip boolean"
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `(doc_id, token_ids)` rows into `(doc_id, text)`.

    A null or empty list decodes to an empty string, and control tokens produce no output. A null or out-of-range id
    decodes as the unknown token, and each invalid UTF-8 byte as a replacement character.
    """
    transducer = PieceTransducer(model)

    @frees_memory
    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                chunk = batch.slice(start, _DECODE_ROWS)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": transducer.decode(chunk["token_ids"]),
                    }
                )

    rows = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<long>")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, text string")

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from offerlake.llm import queries
from offerlake.llm.piece_encoding import decode_documents, encode_documents
from offerlake.llm.piece_model import load_piece_model
from offerlake.llm.piece_transducer import PieceTransducer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_dataframe, collect_sorted_tuples


@pytest.fixture(scope="module")
def transducer(piece_model):
    return PieceTransducer(piece_model)


def reference_encodings(processor, rows):
    for doc_id, text in rows:
        ids = processor.encode(text or "")
        yield dict(
            doc_id=doc_id,
            token_ids=ids,
            n_tokens=len(ids),
            round_trip="▁" not in (text or ""),
        )


def test_full_corpus_matches_sentencepiece_and_round_trips(
    spark, data_dir, corpus, library, piece_model
):
    encoded_df = queries.piece_encoding(spark, data_dir)
    assert_same_rows(encoded_df, reference_encodings(library, corpus))
    assert collect_sorted_tuples(decode_documents(encoded_df, piece_model)) == sorted(
        corpus
    )


def test_handles_edge_cases_and_long_documents(spark, piece_model, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 100_000)),
        (2, "a" * 500_001),
        (3, " " * 3_003 + "x"),
        (4, "語言𓀀" * 20_000),
    ]
    assert_same_rows(
        encode_documents(documents(spark, rows), piece_model),
        reference_encodings(library, rows),
    )


def test_encode_matches_sentencepiece_on_all_pieces_and_random_sequences(
    transducer, library, piece_model
):
    rng = random.Random(0)
    pieces = list(piece_model.ids)
    texts = pieces + [
        "".join(rng.choices(pieces[: rng.choice([50, 1000, 32000])], k=8))
        for _ in range(20_000)
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab =-▁\n"), min_size=1))
def test_encode_matches_sentencepiece_on_arbitrary_text(transducer, library, texts):
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(transducer, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices(range(rng.choice([5, 300, 32000])), k=rng.randint(0, 6))
        for _ in range(5000)
    ]
    assert transducer.decode(pa.array(id_sequences)).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_decode_handles_null_and_out_of_range_ids(spark, piece_model):
    encoded_df = create_dataframe(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, None), (2, []), (3, [None]), (None, [-1, 32000])],
    )
    assert collect_sorted_tuples(decode_documents(encoded_df, piece_model)) == [
        (None, " ⁇  ⁇ "),
        (1, ""),
        (2, ""),
        (3, " ⁇ "),
    ]


def test_unigram_model_segments_by_piece_scores(piece_model, tmp_path):
    # Reuse the vocabulary as a unigram model with random scores.
    proto = ModelProto.FromString(piece_model.serialized)
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 12)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        "the quick brown fox",
        "jumps over 𓀀 lazy dogs",
        "unbelievable tokenization",
    ]
    actual = PieceTransducer(load_piece_model(tmp_path / "unigram.model")).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    ).encode(texts)


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    ("squeezes", "prefix"), [(True, True), (True, False), (False, False)]
)
def test_normalizer_variants_match_sentencepiece(
    piece_model, tmp_path, rules, squeezes, prefix
):
    proto = ModelProto.FromString(piece_model.serialized)
    rng = random.Random(0)
    proto.normalizer_spec.ParseFromString(
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    )
    normalizer = proto.normalizer_spec
    normalizer.escape_whitespaces, normalizer.remove_extra_whitespaces = True, squeezes
    normalizer.add_dummy_prefix = prefix
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    transducer = PieceTransducer(load_piece_model(tmp_path / "other.model"))

    texts = [
        "".join(
            rng.choices(
                "  \t\n▁aeÉß\u0301\u200bﬁ①Ａ㍿ｶﾞ´\x01\x00😀", k=rng.randint(0, 8)
            )
        )
        for _ in range(3000)
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == processor.encode(texts)
    id_sequences = [
        rng.choices([0, 1, *map(piece_model.ids.get, [" ", "  ", " a", "a"])], k=4)
        for _ in range(1000)
    ]
    assert transducer.decode(pa.array(id_sequences)).to_pylist() == processor.decode(
        id_sequences
    )


def test_rejects_model_without_byte_fallback(piece_model, tmp_path):
    proto = ModelProto.FromString(piece_model.serialized)
    proto.trainer_spec.byte_fallback = False
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no byte fallback"):
        load_piece_model(tmp_path / "other.model")

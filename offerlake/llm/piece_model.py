"""What the token operators need to know about a SentencePiece model file."""

import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"

# What a model writes for a space. In a text it means a space, too.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback. It is read once and travels with the tasks."""

    serialized: bytes
    is_bpe: bool
    # How texts are normalized: by compiled rewriting rules, if any, by dropping spaces at the ends and after
    # other spaces, and by putting a space before every text that isn't empty.
    character_map: bytes
    squeezes_spaces: bool
    adds_prefix: bool
    # The id of every ordinary piece, spelled with plain spaces.
    ids: dict[str, int]
    scores: list[float]
    # The id of the fallback piece for each byte value.
    byte_ids: list[int]
    unknown_id: int
    unknown_surface: str

    @property
    def longest_piece(self) -> int:
        return max(map(len, self.ids))


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Read a `.model` file; by default `DEFAULT_MODEL` in the folder that `TOKENIZER_DIR` names.

    A model with features that the operators would not reproduce exactly is refused with a `ValueError`.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    serialized = path.read_bytes()
    proto = ModelProto.FromString(serialized)
    kinds = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids = {
        p.piece.replace(SPACE_MARK, " "): i
        for i, p in enumerate(proto.pieces)
        if p.type == kinds.NORMAL
    }
    unsupported = {
        "a type other than BPE or unigram": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "no byte fallback": not trainer.byte_fallback,
        "a character map for decoding": proto.denormalizer_spec.precompiled_charsmap,
        "unescaped or trailing spaces": not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": any(
            p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces
        ),
        "characters that are no piece themselves": not {" ", *"".join(ids)}
        <= ids.keys(),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise ValueError(
            f"{path} is not supported, because it has {' and '.join(found)}"
        )

    byte_ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
    return PieceModel(
        serialized=serialized,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        character_map=normalizer.precompiled_charsmap,
        squeezes_spaces=normalizer.remove_extra_whitespaces,
        adds_prefix=normalizer.add_dummy_prefix,
        ids=ids,
        scores=[piece.score for piece in proto.pieces],
        byte_ids=[byte_ids[f"<0x{value:02X}>"] for value in range(256)],
        unknown_id=trainer.unk_id,
        unknown_surface=trainer.unk_surface,
    )

"""Helpers for writing small synthetic unigram vocabularies as SentencePiece model files."""

import struct
from pathlib import Path

from sendscope.llm.pieces import PieceVocabulary

# Values of the SentencePiece piece type enum.
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def write_vocabulary(
    output_dir: Path, scores: dict[str, float], byte_fallback: bool = False
) -> PieceVocabulary:
    entries = [("<unk>", 0, _UNKNOWN), *((*entry, _NORMAL) for entry in scores.items())]
    if byte_fallback:
        entries += [(f"<0x{byte:02X}>", 0, _BYTE) for byte in range(256)]
    encoded_pieces = b"".join(
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = _encode_protobuf_field(2, bytes([0x18, 1, 0x98, 2, byte_fallback]))
    normalizer_spec = _encode_protobuf_field(
        3, _encode_protobuf_field(1, b"identity") + bytes([0x20, 0])
    )
    (output_dir / "made_up.model").write_bytes(
        encoded_pieces + trainer_spec + normalizer_spec
    )
    return PieceVocabulary.load(str(output_dir / "made_up.model"))


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload

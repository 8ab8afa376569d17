"""Parse the vocabulary and options from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

SPACE_MARK = "▁"

# Piece types, model types and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """Text, score and type of each piece, indexed by id. `SPACE_MARK` is replaced with a space."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a lossless BPE or unigram model, which must have byte fallback and no normaliser."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            texts=tuple(
                piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ),
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds=tuple(piece.get(_KIND, NORMAL) for piece in pieces),
            algorithm=trainer.get(_MODEL_TYPE, UNIGRAM),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )
        ids = model.normal_ids()
        unsupported = {
            "another algorithm than BPE or unigram": model.algorithm
            not in (BPE, UNIGRAM),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "a normaliser": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "user-defined or unused pieces": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "pieces that span words": any(" " in text.lstrip(" ") for text in ids),
            "characters that are only part of longer pieces": set("".join(ids))
            - ids.keys(),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"unsupported SentencePiece model: it has {', '.join(found)}"
            )
        return model

    def normal_ids(self) -> dict[str, int]:
        """Map text to id for NORMAL pieces, the only ones that can match input text."""
        return {
            text: id_
            for id_, text in enumerate(self.texts)
            if self.kinds[id_] == NORMAL
        }

    def surface(self, id_: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        text, kind = self.texts[id_], self.kinds[id_]
        if kind == BYTE:
            return bytes([int(text[1:-1], 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, text).encode()


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file from any file system that Spark can read."""
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a Protocol Buffers message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1

"""Parse a SentencePiece model file and rebuild it with ``tokenizers`` components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Tokenizer, models, normalizers

METASPACE = "▁"

# Field numbers from the published SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types: varint, length-delimited, and fixed-width (mapped to their sizes in bytes).
_VARINT, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}

# Appending these fields to a model file disables all normalization except metaspace escaping.
_IDENTITY_NORMALIZER_SPEC = [
    _CHARACTER_MAP << 3 | _SIZED,
    0,
    _DUMMY_PREFIX << 3,
    0,
    _SQUEEZE_SPACES << 3,
    0,
]
WITHOUT_NORMALIZER = bytes(
    [
        _NORMALIZER << 3 | _SIZED,
        len(_IDENTITY_NORMALIZER_SPEC),
        *_IDENTITY_NORMALIZER_SPEC,
    ]
)


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a model, raising ValueError unless it is unigram or BPE with a leading metaspace."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        try:
            for field_number, message in _fields(model_bytes):
                if field_number == _PIECES:
                    pieces.append(_parse_piece(dict(_fields(message))))
                elif field_number in specs:
                    specs[field_number].update(_fields(message))
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("this is not a SentencePiece model") from error
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_leading_metaspace = normalizer.get(
            _ESCAPE_SPACES, True
        ) and not trainer.get(_SPACE_AS_SUFFIX)
        if (
            not pieces
            or model_type not in (_UNIGRAM, _BPE)
            or not has_leading_metaspace
        ):
            raise ValueError(
                "only unigram and BPE models with a leading metaspace are supported"
            )
        return cls(
            pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text, with metaspace escaping and byte fallback."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        symbols = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=True) for symbol in symbols]
        )
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        special_surfaces = {
            PieceType.UNKNOWN: self.unknown_surface,
            PieceType.CONTROL: b"",
        }
        return special_surfaces.get(
            piece.kind, piece.text.replace(METASPACE, " ").encode()
        )

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs that no piece spans and whose second byte is itself a piece."""
        surfaces = [
            self.surface(p)
            for p in self.pieces
            if p.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        ]
        can_split = np.zeros((256, 256), bool)
        can_split[:, [surface[0] for surface in surfaces if len(surface) == 1]] = True
        for pair in {pair for surface in surfaces for pair in pairwise(surface)}:
            can_split[pair] = False
        return can_split

    def _unknown_id(self) -> int:
        return next(
            token_id
            for token_id, p in enumerate(self.pieces)
            if p.kind == PieceType.UNKNOWN
        )

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Control and byte pieces score below any regular tokenization of their literal names.
        """
        score_floor = min(piece.score for piece in self.pieces) - 1
        vocab = [
            (text, score if kind == PieceType.NORMAL else score_floor * len(text))
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model. The file stores no merges, so rank them by the merged piece's score.

        SentencePiece breaks ties by merging leftmost first. In runs of spaces, where such ties
        occur, this is equivalent to preferring the merge with the longest left piece.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a message in protobuf wire format."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _SIZED):
            value, offset = _read_varint(message, offset)
        if wire_type != _VARINT:
            size = value if wire_type == _SIZED else _FIXED_SIZES[wire_type]
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
    if offset > len(message):
        raise IndexError("the last field is cut off")


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset

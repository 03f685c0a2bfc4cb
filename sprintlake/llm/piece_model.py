"""Parse a SentencePiece model file and build an equivalent tokenizer with the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

# The character that represents a space within pieces.
SPACE_MARKER = "▁"


class Algorithm(IntEnum):
    """Segmentation algorithm. Values match the enum in the model file."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """Type of a vocabulary piece. Values match the enum in the model file."""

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
    """The fields of a SentencePiece model that determine how text is encoded and decoded."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized ``ModelProto``. Field numbers and defaults follow SentencePiece's published schema."""
        fields = list(_fields(content))
        fields_by_number = dict(fields)
        trainer_spec, normalizer_spec = (
            dict(_fields(fields_by_number.get(field_number, b"")))
            for field_number in (2, 3)
        )
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespaces = normalizer_spec.get(5, True)
        if not entries or whitespace_as_suffix or not escape_whitespaces:
            raise ValueError(
                "only SentencePiece models whose marker starts a word are supported"
            )
        return cls(
            pieces=[
                Piece(
                    entry[1].decode(),
                    *struct.unpack("<f", entry.get(2, bytes(4))),
                    PieceType(entry.get(3, PieceType.NORMAL)),
                )
                for entry in entries
            ],
            algorithm=Algorithm(trainer_spec.get(3, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_whitespace=bool(normalizer_spec.get(4, True)),
        )

    def ids_of(self, *kinds: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in kinds
        }

    def keeps_words_apart(self) -> bool:
        """Return True if no piece can span a word boundary, so words can be encoded independently."""
        text_pieces = self.ids_of(PieceType.NORMAL, PieceType.USER_DEFINED)
        return SPACE_MARKER in text_pieces and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in text_pieces
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer applied to the whole text before spaces are escaped, or return None if there is none."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes and decodes normalized text using the space marker, scores and byte fallback."""
        (unk_id,) = self.ids_of(PieceType.UNKNOWN).values()
        # Escaped text has no spaces, so prefixing a token with one prevents literal input text from matching it.
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        tokens = [
            f" {piece.text}" if piece.kind in reserved_types else piece.text
            for piece in self.pieces
        ]
        # The default unknown surface already contains a space, so using it as the token avoids a slow Replace decoder.
        unk_decoders = (
            []
            if " " in self.unknown_surface
            else [decoders.Replace(tokens[unk_id], self.unknown_surface)]
        )
        tokens[unk_id] = tokens[unk_id] if unk_decoders else self.unknown_surface
        tokenizer = Tokenizer(
            (self._bpe if self.algorithm is Algorithm.BPE else self._unigram)(
                tokens, unk_id
            )
        )
        metaspace_options = {
            "replacement": SPACE_MARKER,
            "prepend_scheme": "never",
            "split": False,
        }
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(**metaspace_options)
        tokenizer.decoder = decoders.Sequence(
            [
                *unk_decoders,
                decoders.Metaspace(**metaspace_options),
                decoders.ByteFallback(),
            ]
        )
        if user_defined_pieces := self.ids_of(PieceType.USER_DEFINED):
            # Added tokens are matched before the pre-tokenizer runs, so spaces must already be escaped.
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            tokenizer.add_tokens(
                [AddedToken(text, normalized=True) for text in user_defined_pieces]
            )
        return tokenizer

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Unigram:
        # Byte pieces cannot be renamed, so score them below any other segmentation to stop literal text matching them.
        penalty_score = min(-1.0, *(piece.score for piece in self.pieces)) * 100
        scores = (
            penalty_score if piece.kind is PieceType.BYTE else piece.score
            for piece in self.pieces
        )
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build a BPE model that merges any two pieces forming a third, by highest score and then longest left piece."""
        normal_pieces = self.ids_of(PieceType.NORMAL)
        splits = sorted(
            (
                -self.pieces[piece_id].score,
                -split_pos,
                text[:split_pos],
                text[split_pos:],
            )
            for text, piece_id in normal_pieces.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in normal_pieces and text[split_pos:] in normal_pieces
        )
        vocabulary = {token: piece_id for piece_id, token in enumerate(tokens)}
        merges = [split[2:] for split in splits]
        return models.BPE(
            vocabulary,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_bytes(size: int) -> bytes:
        if stream.tell() + size > len(message):
            raise ValueError("the model file is cut short")
        return stream.read(size)

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 0x80 else byte - 0x80 | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("the model file is not a protocol buffer")
        yield field_number, readers[wire_type]()

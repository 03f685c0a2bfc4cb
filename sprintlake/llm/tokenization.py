"""Encode and decode documents with a SentencePiece model, using the ``tokenizers`` library.

The model file is broadcast and the tokenizer is rebuilt once per worker (:mod:`sprintlake.llm.piece_model`). If no
piece crosses a word boundary, only words missing from the worker's cache are sent to the tokenizer. Each piece is
decoded once, and a text is decoded by concatenating the bytes of its pieces. No shuffle is required.
"""

import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from sprintlake.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from sprintlake.llm.documents import valid_text
from sprintlake.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from sprintlake.llm.runtime import make_arrow_udf, prepare_python_tasks

THREADS = 2
MAX_MODEL_BYTES = 64 << 20
# Size limit for each worker's cache of encoded words.
MEMO_BYTES = 32 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Limit the words per call to keep the tokenizer's intermediate objects small.
_WORDS_PER_CALL = 8192
_WORDS_PER_PACK = 128
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = True, threads: int = THREADS
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. A null or empty text has no tokens.

    No control tokens are added, and text that matches one is encoded as ordinary text. With ``verify``, ``parity``
    reports whether the ``sentencepiece`` library gives the same ids for the whole text, and ``round_trip`` whether
    the ids decode back to the text. The round trip fails if normalization changes the text, or if the text contains
    the space marker, which decodes as a space.
    Each task encodes with ``threads`` threads; set ``spark.task.cpus`` to match on a busy cluster.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(broadcast_model.value, threads)
        ids = codec.encode(texts)
        fields = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        if verify:
            fields |= {
                "parity": codec.agrees(texts, ids),
                "round_trip": pc.equal(codec.decode(ids), texts),
            }
        return to_struct_array(**fields)

    return_type = (
        "token_ids array<int>, n_tokens bigint"
        + ", parity boolean, round_trip boolean" * verify
    )
    encoded = make_arrow_udf(encode_batch, return_type)(valid_text())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(
    encoded: DataFrame, model_path: str, threads: int = THREADS
) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids`` for each row.

    A null list decodes to an empty string. Control ids, nulls and out-of-vocabulary ids are skipped. Each byte
    piece that is not part of a valid UTF-8 character becomes U+FFFD, as in SentencePiece.
    """
    broadcast_model = _broadcast_model(encoded.sparkSession, model_path)
    decode_udf = make_arrow_udf(
        lambda ids: _get_codec(broadcast_model.value, threads).decode(ids), "string"
    )
    return encoded.select(
        "doc_id", decode_udf(col("token_ids").cast("array<int>")).alias("text")
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    content = Path(path).read_bytes()
    PieceModel.parse(content)
    prepare_python_tasks(spark)
    return spark.sparkContext.broadcast(content)


class Codec:
    """Encodes and decodes Arrow batches with one SentencePiece model."""

    def __init__(self, content: bytes):
        self._content = content
        self._model = PieceModel.parse(content)
        self._normalizer, self._tokenizer = (
            self._model.normalizer(),
            self._model.tokenizer(),
        )
        self._by_word = self._model.keeps_words_apart()
        self._encoded = _WordCache(self._encode_words, _TOKEN_IDS_TYPE)
        self._markers = np.array(
            [piece.text.count(SPACE_MARKER) for piece in self._model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        content, offsets = to_byte_buffer(texts)
        if self._model.add_dummy_prefix:
            non_empty = np.diff(offsets) > 0
            content = np.insert(content, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        words, word_offsets = _dictionary_encode_words(
            content, offsets, self._word_starts(content)
        )
        encoded = self._encoded.answers(words)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[word_offsets])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._model.pieces)
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        content, byte_offsets = to_byte_buffer(
            self._spellings.take(
                np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
            )
        )
        texts = _decode_utf8(to_binary_array(content, byte_offsets[offsets]))
        return (
            pc.replace_substring_regex(texts, "^ ", "")
            if self._model.add_dummy_prefix
            else texts
        )

    def agrees(self, texts: pa.Array, token_ids: pa.ListArray) -> pa.Array:
        """Return, for each text, whether the reference SentencePiece library encodes it to the same ids."""
        expected = (
            self._original.encode(text, return_type="numpy")
            for text in texts.to_pylist()
        )
        return pa.array(
            map(np.array_equal, token_ids.to_numpy(zero_copy_only=False), expected),
            pa.bool_(),
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to decoded bytes, with a final empty entry for out-of-vocabulary ids."""
        decoded = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(len(self._model.pieces))]
        )
        token_bytes = [text.encode() for text in decoded]
        for piece, token_id in self._model.ids_of(PieceType.BYTE).items():
            token_bytes[token_id] = bytes([int(piece.strip("<>"), 16)])
        for token_id in self._model.ids_of(
            PieceType.CONTROL, PieceType.UNUSED
        ).values():
            token_bytes[token_id] = b""
        return pa.array([*token_bytes, b""], pa.large_binary())

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the split points that preserve token ids: spaces not preceded by a space or marker."""
        is_word_start = (content == ord(" ")) & self._by_word
        is_word_start[1:] &= (content[:-1] != ord(" ")) & (
            content[:-1] != SPACE_MARKER.encode()[-1]
        )
        return is_word_start

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in packs to amortize per-sequence overhead, then split the ids by counting space markers."""
        content, offsets = to_byte_buffer(words)
        is_pack_start = np.append(~self._word_starts(content)[offsets[:-1]], True)
        is_pack_start[::_WORDS_PER_PACK] = True
        packs = (
            to_binary_array(content, offsets[is_pack_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(packs, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        marker_offsets = lengths_to_offsets(
            sum(
                pc.count_substring(words, marker).to_numpy()
                for marker in (" ", SPACE_MARKER)
            )
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._markers[ids.values]), marker_offsets, side="right"
        )
        token_offsets[is_pack_start] = ids.offsets
        return to_list_array(ids.values, token_offsets)


class _WordCache:
    """Memoizes a per-word function across batches. Above ``MEMO_BYTES``, only the current batch is retained."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], return_type: pa.DataType
    ):
        self._function = function
        self._words = pa.array([], pa.large_binary())
        self._answers = pa.array([], return_type)

    def answers(self, words: pa.DictionaryArray) -> pa.Array:
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = [
            self._function(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._answers = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._answers, *computed])
        batch_results = self._answers.take(cache_indices)
        if self._words.nbytes + self._answers.nbytes > MEMO_BYTES:
            self._words, self._answers = words.dictionary, batch_results
        return batch_results.take(words.indices)


@lru_cache(maxsize=1)
def _get_codec(content: bytes, threads: int) -> Codec:
    # The tokenizers library sizes its thread pool from the environment on first use in each worker.
    os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
    return Codec(content)


def _dictionary_encode_words(
    content: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word starts, and return the dictionary-encoded words and each text's offset into them."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _decode_utf8(contents: pa.Array) -> pa.Array:
    try:
        return contents.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            content.decode(errors="surrogateescape") for content in contents.to_pylist()
        )
        return pa.array(
            (text.translate(_SURROGATE_REPLACEMENTS) for text in escaped), pa.string()
        )

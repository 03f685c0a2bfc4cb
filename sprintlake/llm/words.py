"""Vectorized text tokenization. A word is a maximal run of non-separator bytes, with ASCII letters lowercased."""

from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sprintlake.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Byte sets that can be used as word separators.
WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_LETTERS = bytes(range(128)).translate(None, ascii_letters.encode())
ASCII_NON_ALPHANUMERICS = ASCII_NON_LETTERS.translate(None, digits.encode())

# Approximate number of bytes hashed per slice, chosen so that the arrays fit in the CPU cache.
_HASHED_AT_ONCE = 1 << 18


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. ``ids`` index into ``vocabulary``; ``offsets`` mark text boundaries."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Replace each run of non-ASCII characters other than letters and marks with a space, and lowercase all scripts."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " "))


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize and dictionary-encode the texts, so that later steps run once per distinct word in the batch."""
    lowercased, _, lengths, offsets = _find_words(texts, separators)
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, stable across batches, and the word offsets of the texts."""
    _, offsets = to_byte_buffer(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // _HASHED_AT_ONCE)) + 1
    hashes, counts = zip(
        *(
            _hash_slice(texts[start:end], separators)
            for start, end in pairwise([0, *boundaries, len(texts)])
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def _hash_slice(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the word count of each text."""
    lowercased, starts, lengths, offsets = _find_words(texts, separators)
    byte_windows = np.ndarray(
        len(lowercased), "<u8", lowercased + bytes(8), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each position, together with the number of bytes remaining in the word."""
        chunks = byte_windows[positions] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.diff(offsets)


def _find_words(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, the start and length of each word in them, and the word offsets of the texts."""
    content, offsets = to_byte_buffer(texts)
    lowercased = content.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return lowercased, starts, ends + 1 - starts, np.searchsorted(starts, offsets)

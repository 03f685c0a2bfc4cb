"""External-memory suffix sorting for a collection of byte strings, column by column with sequential I/O.

Implements the construction of Bauer, Cox and Rosone, with the LCP extension of Cox, Garofalo, Rosone and Sciortino.
Each round extends the latest suffix of every string by one symbol. It streams the previous round's Burrows-Wheeler
transform (BWT) and longest-common-prefix (LCP) array from a file, block by block, and writes them to the next file
with the new rows inserted. The same pass computes the insert positions for the following round.

Strings are left-aligned, so shorter ones enter in later rounds. Every string ends in a unique terminator, so no
common prefix extends past its end.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from sprintlake.llm.arrays import lengths_to_offsets, offsets_to_slice_ids

BLOCK_ROWS = 1 << 17
_SYMBOLS = np.arange(256, dtype=np.uint8)


class SortedSuffixes(NamedTuple):
    """Sorted suffixes: source ``string`` index, ``start`` offset, and LCP with the previous suffix (``shared``)."""

    string: np.ndarray
    start: np.ndarray
    shared: np.ndarray


class _RoundUpdates(NamedTuple):
    """The ``rows`` that a round inserts for ``strings``, and the ``lcp`` values that it sets at ``lcp_rows``."""

    rows: np.ndarray
    strings: np.ndarray
    lcp_rows: np.ndarray
    lcp: np.ndarray


def sort_long_suffixes(
    content: np.ndarray, offsets: np.ndarray, min_length: int, work_dir: str
) -> SortedSuffixes:
    """Sort the suffixes of at least ``min_length`` bytes, capping LCP values at that length.

    ``shared`` refers to the preceding suffix of any length. Intermediate files go to a unique temporary directory
    under the URI ``work_dir``, deleted afterwards, so retried or speculative tasks never collide.
    """
    lengths = np.diff(offsets)
    empty = np.zeros(0, np.int64)
    updates = _RoundUpdates(empty, empty, empty, empty)
    num_rows = 0
    num_active = 0
    # Sorted row indices of the long suffixes so far, and their start positions in ``content``.
    rows, positions = empty, empty
    with _temp_directory(work_dir) as temp_fs:
        files = _RoundFiles(temp_fs, min_length)
        for column in range(lengths.max(initial=0), -1, -1):
            new_strings = np.flatnonzero(lengths == column)
            updates = _with_terminators(updates, num_active, new_strings)
            num_rows, num_active = num_rows + len(updates.rows), num_active + len(
                new_strings
            )
            starts = offsets[updates.strings] + column
            rows, positions = _update_tracked_rows(
                rows,
                positions,
                updates.rows,
                starts,
                lengths[updates.strings] - column >= min_length,
            )
            # Full strings have no preceding symbol. They get a placeholder that no later round reads.
            symbols = content[starts - 1] if column else np.zeros(num_active, np.uint8)
            extender = _SuffixExtender(min_length)
            for block in files.rewrite(num_rows, updates, symbols):
                extender.read(*block)
            updates = (
                extender.changes(updates.strings[np.argsort(symbols, kind="stable")])
                if column
                else None
            )
        string_ids = offsets_to_slice_ids(offsets)[positions]
        return SortedSuffixes(
            string_ids, positions - offsets[string_ids], files.lcp_at(rows)
        )


def _update_tracked_rows(
    rows: np.ndarray,
    positions: np.ndarray,
    new_rows: np.ndarray,
    new_positions: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Shift the sorted ``rows`` to account for ``new_rows``, and insert the new rows selected by ``mask``."""
    insert_at = np.searchsorted(rows, new_rows - np.arange(len(new_rows)))
    shifted = rows + np.cumsum(np.bincount(insert_at, minlength=len(rows) + 1)[:-1])
    return np.insert(shifted, insert_at[mask], new_rows[mask]), np.insert(
        positions, insert_at[mask], new_positions[mask]
    )


@contextmanager
def _temp_directory(parent: str) -> Iterator[FileSystem]:
    fs, path = FileSystem.from_uri(f"{parent}/rounds-{uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


def _with_terminators(
    updates: _RoundUpdates, num_active: int, new_strings: np.ndarray
) -> _RoundUpdates:
    """Add the empty suffixes of the strings that enter in this round. Empty suffixes sort before all others."""
    terminators = num_active + np.arange(len(new_strings))
    first_nonempty_row = num_active + len(new_strings)
    return _RoundUpdates(
        np.concatenate([terminators, updates.rows + first_nonempty_row]),
        np.concatenate([new_strings, updates.strings]),
        updates.lcp_rows + first_nonempty_row,
        updates.lcp,
    )


class _RoundFiles:
    """Manages the latest round's file, which is only read sequentially. Each row is packed as ``lcp << 8 | symbol``."""

    def __init__(self, fs: FileSystem, max_lcp: int):
        self._folder, self._round = fs, 0
        self._lcp_type = np.min_scalar_type(max_lcp)
        self._row_type = np.min_scalar_type(max_lcp << 8)
        fs.open_output_stream("0").close()

    def rewrite(
        self, num_rows: int, updates: _RoundUpdates, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Write the next round's ``num_rows`` rows, yielding each block's symbols, LCP values and new-row mask."""
        prev_path, self._round = str(self._round), self._round + 1
        with self._folder.open_input_stream(
            prev_path
        ) as source, self._folder.open_output_stream(str(self._round)) as sink:
            for low in range(0, num_rows, BLOCK_ROWS):
                high = min(low + BLOCK_ROWS, num_rows)
                inserted, updated = (
                    slice(*np.searchsorted(rows, [low, high]))
                    for rows in (updates.rows, updates.lcp_rows)
                )
                inserted_rows, updated_rows = (
                    updates.rows[inserted] - low,
                    updates.lcp_rows[updated] - low,
                )
                block, is_new = np.empty(high - low, self._row_type), np.zeros(
                    high - low, bool
                )
                block[inserted_rows], is_new[inserted_rows] = symbols[inserted], True
                block[~is_new] = self._next_rows(
                    source, len(block) - len(inserted_rows)
                )
                bwt = block.astype(np.uint8)
                block[updated_rows] = updates.lcp[updated] << 8 | bwt[updated_rows]
                sink.write(block)
                yield bwt, (block >> 8).astype(self._lcp_type), is_new
        self._folder.delete_file(prev_path)

    def lcp_at(self, rows: np.ndarray) -> np.ndarray:
        """Return the LCP values at ``rows``, which must be in ascending order."""
        values = np.zeros(len(rows), self._lcp_type)
        with self._folder.open_input_stream(str(self._round)) as stream:
            for low in range(0, rows.max(initial=-1) + 1, BLOCK_ROWS):
                in_block = slice(*np.searchsorted(rows, [low, low + BLOCK_ROWS]))
                values[in_block] = (
                    self._next_rows(stream, BLOCK_ROWS)[rows[in_block] - low] >> 8
                )
        return values

    def _next_rows(self, stream: pa.NativeFile, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(count * self._row_type.itemsize), self._row_type
        )


class _SuffixExtender:
    """Computes, in a single pass, the insert positions of the latest suffixes after extending them by one symbol.

    By LF mapping, the k-th row with symbol c maps to the k-th suffix that starts with c. That suffix's LCP is one
    more than the minimum LCP value since the previous row with c. A value therefore changes only for a new row
    and for the next row with the same symbol.
    """

    def __init__(self, max_lcp: int):
        self._most_shared = max_lcp
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1)
        self._last_was_new = np.zeros(256, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def read(self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray) -> None:
        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _SYMBOLS, sorter=by_symbol), len(bwt))
        present_symbols = np.flatnonzero(np.diff(bounds))
        first_indices = bounds[present_symbols]
        last_indices = bounds[present_symbols + 1] - 1
        is_new_sorted = is_new.take(by_symbol)
        follows_new = np.roll(is_new_sorted, 1)
        follows_new[first_indices] = self._last_was_new[present_symbols]
        affected = np.flatnonzero(is_new_sorted | follows_new)
        rows = by_symbol[affected]
        symbols = bwt[rows]
        rank = affected - bounds[symbols]
        rmq = _RangeMinQuery(lcp, self._most_shared)
        min_lcp = rmq.between(
            np.where(rank > 0, by_symbol[affected - 1] + 1, 0), rows + 1
        )
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, self._least_since[symbols])
        )
        self._found.append(
            (symbols, rank + self._seen[symbols], min_lcp, is_new_sorted[affected])
        )
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present_symbols] = rmq.between(
            by_symbol[last_indices] + 1, np.full(len(last_indices), len(bwt) + 1)
        )
        self._last_was_new[present_symbols] = is_new_sorted[last_indices]
        self._seen += np.diff(bounds)

    def changes(self, strings: np.ndarray) -> _RoundUpdates:
        """Return the next round's updates, with row indices relative to the first non-empty suffix."""
        symbols, ranks, min_lcp, is_new = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        rows = (lengths_to_offsets(self._seen)[symbols] + ranks)[order]
        return _RoundUpdates(
            rows[is_new[order]],
            strings,
            rows,
            np.minimum(min_lcp[order] + 1, self._most_shared),
        )


class _RangeMinQuery:
    """Range minimum queries over ``values``, padded at the end with ``sentinel``.

    Most ranges are short and take two lookups in a sparse table of power-of-two spans. Longer ranges are scanned.
    """

    _LEVELS = 7

    def __init__(self, values: np.ndarray, sentinel: int):
        self._table = np.empty((self._LEVELS, len(values) + 2), values.dtype)
        self._table[0, :-2], self._table[0, -2:] = values, sentinel
        for level, (prev_row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=next_row[: -(1 << level)],
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        levels = (
            np.minimum(np.frexp(ends - starts)[1], self._LEVELS).astype(np.int64) - 1
        )
        row_starts = levels * self._table.shape[1]
        minima = np.minimum(
            self._table.take(row_starts + starts),
            self._table.take(row_starts + ends - (1 << levels)),
        )
        long_ranges = np.flatnonzero(ends - starts > 1 << self._LEVELS)
        # Sort by descending start so that reduceat does not also scan the gaps between consecutive ranges.
        long_ranges = long_ranges[np.argsort(-starts[long_ranges])]
        minima[long_ranges] = np.minimum.reduceat(
            self._table[0],
            np.column_stack([starts[long_ranges], ends[long_ranges]]).ravel(),
        )[::2]
        return minima

"""Multi-string Burrows-Wheeler transforms (BWTs) of small shards, and BWT merging by interleave refinement.

A BWT has one row per suffix of its strings, in sorted order. Each string ends in a unique sentinel that sorts before
all bytes, so the first rows are the empty suffixes and no match crosses a string boundary.

Merging preserves the row order within each shard and only determines how the shards' rows interleave. See Holt and
McMillan, "Merging of Multi-String BWTs with Applications" (2014), and, for common prefixes and for skipping resolved
rows, Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017). Their algorithms extend the
sorted prefix by one symbol per pass. Here each pass uses the block ranks of later suffixes to multiply its length, as
in prefix doubling.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Symbols encode a sentinel as 0 and a byte as its value plus one.
_SYMBOL_BITS = 9
_KEY_BITS = 63
MAX_SHARD_ROWS = (1 << _KEY_BITS // 3) - 1


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of one shard.

    `preceding` holds the byte before each row's suffix. `heads` holds the row indices of the full strings, which have
    no preceding byte.
    """

    preceding: bytes
    heads: np.ndarray


class MergeResult(NamedTuple):
    """Per-suffix merge output, in text order: the shards' strings concatenated, each followed by a sentinel.

    Suffixes with the same first `depth` bytes form an interval of the merged order, which starts at `interval`.
    `common` is the greatest depth at which the suffix was still tied with another. It is a lower bound on the longest
    common prefix (LCP), and equals `depth` if and only if the suffix's first `depth` bytes also occur elsewhere.
    """

    lengths: np.ndarray
    interval: np.ndarray
    common: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard."""
    lengths = np.array([len(string) for string in strings])
    ends = np.cumsum(lengths + 1) - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    if len(text) > MAX_SHARD_ROWS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_ROWS} bytes and markers")
    symbols = text.astype(np.uint16) + 1
    symbols[ends] = 0
    index_bits = len(text).bit_length()

    def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Packing each key's index into its low bits makes the sort stable, and is much faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        return packed >> index_bits, packed & ((1 << index_bits) - 1)

    ranks, _ = _sort_tied_suffixes(
        symbols,
        np.arange(len(text)),
        int(lengths.max()) + 1,
        sort_keys,
        _KEY_BITS - index_bits,
    )
    preceding = np.empty(len(text), np.uint8)
    preceding[ranks] = np.roll(text, 1)
    return BurrowsWheelerTransform(
        preceding.tobytes(), ranks[ends - lengths].astype(np.int64)
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergeResult:
    """Interleave the shards' rows by the first `depth` bytes of their suffixes, using only the BWTs."""

    def interleave(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Keys are already sorted within each shard, so this only merges the sorted runs.
        order = np.argsort(keys, kind="stable")
        return keys.take(order), order

    first_column, successor, heads = _build_first_column(shards)
    lengths, suffixes = _traverse_strings(first_column, successor, heads)
    symbols = np.empty_like(first_column)
    symbols[suffixes] = first_column
    return MergeResult(
        lengths, *_sort_tied_suffixes(symbols, suffixes, depth, interleave, _KEY_BITS)
    )


def _sort_tied_suffixes(
    symbols: np.ndarray, tied: np.ndarray, depth: int, sort_fn: Callable, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the `tied` suffixes by their first `depth` symbols, and return `interval` and `common` as in `MergeResult`.

    Suffixes that are still tied form a block, whose rank is its starting row. Each pass splits the blocks by the ranks
    of later suffixes and skips singleton blocks. `sort_fn` must sort stably and return the sorted keys and the sorting
    permutation.
    """
    size = len(symbols)
    rank_bits = len(symbols).bit_length()
    ranks = np.zeros(size + depth, np.int32)
    lcp_bounds = np.zeros(size, np.int32)
    sorted_depth = min(key_bits // _SYMBOL_BITS, depth)
    keys, order = sort_fn(_pack_prefix_symbols(symbols, sorted_depth).take(tied))
    # Sentinels are unique, so a suffix that ends within its key is never tied.
    is_boundary = (keys[1:] != keys[:-1]) | (keys[1:] & ((1 << _SYMBOL_BITS) - 1) == 0)
    rows = np.arange(size, dtype=np.int32)
    while True:
        is_block_start = np.concatenate(([True], is_boundary, [True]))
        suffixes = tied.take(order)
        ranks[suffixes] = np.maximum.accumulate(rows * is_block_start[:-1])
        unresolved = np.flatnonzero(~(is_block_start[:-1] & is_block_start[1:]))
        lcp_bounds[suffixes.take(unresolved)] = sorted_depth
        if sorted_depth == depth or not len(unresolved):
            return ranks[:size], lcp_bounds
        rows = rows.take(unresolved)
        tied = tied.compress(lcp_bounds.take(tied) == sorted_depth)
        next_depth = min(sorted_depth * (key_bits // rank_bits), depth)
        keys = np.zeros(len(tied), np.int64)
        for offset in range(0, next_depth, sorted_depth):
            keys <<= rank_bits
            keys |= ranks[min(offset, next_depth - sorted_depth) :].take(tied)
        keys, order = sort_fn(keys)
        sorted_depth = next_depth
        is_boundary = keys[1:] != keys[:-1]


def _pack_prefix_symbols(symbols: np.ndarray, prefix_length: int) -> np.ndarray:
    """Pack the first `prefix_length` symbols of each suffix into one integer, zero-padded after a sentinel."""
    keys, current = symbols.astype(np.int64), symbols
    for offset in range(1, prefix_length):
        current = np.roll(symbols, -offset) * (current > 0)
        keys <<= _SYMBOL_BITS
        keys |= current
    return keys


def _build_first_column(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first column, the successor rows and the strings' head rows, each concatenated across shards.

    A row's successor is the row of the same suffix without its first symbol (the inverse LF mapping).
    """
    first_columns = []
    successors = []
    heads = []
    offset = 0
    for shard in shards:
        symbols = np.frombuffer(shard.preceding, np.uint8).astype(np.uint16) + 1
        symbols[shard.heads] = 0
        successor = np.argsort(symbols, kind="stable")
        first_columns.append(symbols.take(successor))
        successors.append(successor + offset)
        heads.append(shard.heads + offset)
        offset += len(symbols)
    return (
        np.concatenate(first_columns),
        np.concatenate(successors),
        np.concatenate(heads),
    )


def _traverse_strings(
    first_column: np.ndarray, successor: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse all strings from their head rows in lockstep, and return their lengths and each row's suffix offset."""
    steps = []
    string_ids = np.arange(len(heads))
    rows = heads
    lengths = np.zeros(len(heads), np.int64)
    while len(rows):
        steps.append((string_ids, rows))
        if not (is_active := first_column.take(rows) > 0).all():
            lengths[string_ids[~is_active]] = len(steps) - 1
            string_ids = string_ids[is_active]
            rows = rows[is_active]
        rows = successor.take(rows)
    starts = np.cumsum(lengths + 1) - lengths - 1
    suffixes = np.empty(len(first_column), np.int64)
    for offset, (string_ids, rows) in enumerate(steps):
        suffixes[rows] = starts.take(string_ids) + offset
    return lengths, suffixes

"""Suffix array construction (SA-IS) and permuted longest common prefix (LCP) arrays for one shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting"
(DCC 2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (CPM 2009).
"""

import numpy as np

from dewpoint.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from dewpoint.llm.words import sliding_uint64

_PENDING = -1
_MIN_LOOKAHEAD = 1024


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=symbols[:-1], dtype=np.uint16)
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous suffix in `order`.

    Bytes are compared only where the two suffixes are preceded by different bytes. Everywhere else
    the common prefix ends at the same offset as that of the previous position.
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[order[1:]] = order[:-1]
    prev_bytes = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    positions = np.flatnonzero(prev_bytes[:size] != prev_bytes[prev_suffix])

    blocks = sliding_uint64(data)
    prefix_ends = np.zeros(size, np.int32)
    left, right = positions, prev_suffix[positions]
    while len(positions):
        diff_bits = blocks[left] ^ blocks[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        advance = np.minimum(equal_bytes, size - np.maximum(left, right))
        prefix_ends[positions] = left + advance
        is_active = advance == 8
        positions = positions[is_active]
        left = left[is_active] + 8
        right = right[is_active] + 8
    return np.maximum.accumulate(prefix_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string terminated by a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    lms_names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if lms_names.max() + 1 < len(lms_names):
        lms_order = _sort_suffixes(lms_names)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix."""
    offsets = run_offsets(symbols)
    run_symbols = symbols[offsets[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(offsets)
    )


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank in `lms_order`."""
    starts = lms_positions[lms_order]
    sizes = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    differs = sizes[1:] != sizes[:-1]
    pairs = np.flatnonzero(~differs)
    left, right = (
        symbols[concat_ranges(starts[side], sizes[pairs])]
        for side in (pairs, pairs + 1)
    )
    differs[pairs] = np.logical_or.reduceat(
        left != right, sizes_to_offsets(sizes[pairs])[:-1]
    )
    ranks = sizes_to_offsets(differs)
    lms_names = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    lms_names[lms_order] = ranks
    return lms_names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffix order from sorted `lms_positions`, then S-type from L-type."""
    alphabet_size = int(symbols.max()) + 1
    type_counts = np.bincount(
        2 * symbols.astype(np.int64) + is_s_type, minlength=2 * alphabet_size
    )
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
    bucket_offsets = sizes_to_offsets(type_counts)[::2]

    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for slots that stay empty.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_counts = np.bincount(symbols[lms_positions], minlength=len(bucket_offsets) - 1)
    order[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_positions
    _induce_pass(order, np.roll(symbols * ~is_s_type, 1), bucket_offsets[:-1].copy())

    order[1:][is_s_slot[1:]] = _PENDING
    _induce_pass(
        order[::-1], np.roll(symbols * is_s_type, 1), len(symbols) - bucket_offsets[1:]
    )
    return order


def _induce_pass(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `order` once, appending each suffix's predecessor to the bucket given by `prev_symbols`.

    A zero in `prev_symbols` means that this pass skips the predecessor. All slots up to the next
    pending slot are processed as one batch, which is equivalent to processing them sequentially.
    """
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(order):
        batch = order[cursor : cursor + lookahead]
        batch = batch[: (batch == _PENDING).argmax() or len(batch)]
        cursor = cursor + len(batch)
        lookahead = max(_MIN_LOOKAHEAD, 2 * len(batch))

        symbols = prev_symbols.take(batch)
        indices = symbols.nonzero()[0]
        if len(indices):
            indices = indices[symbols[indices].argsort(kind="stable")]
            symbols = symbols[indices]
            offsets = run_offsets(symbols)
            buckets = symbols[offsets[:-1]]
            counts = offsets[1:] - offsets[:-1]
            slots = np.arange(len(indices)) + (
                bucket_heads[buckets] - offsets[:-1]
            ).repeat(counts)
            order[slots] = batch[indices] - 1
            bucket_heads[buckets] += counts

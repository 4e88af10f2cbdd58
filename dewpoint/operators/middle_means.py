"""Exact median and trimmed mean in pure Python, as reference examples of custom aggregates.

Both trim the same number of values from each tail and average the rest. The state is a histogram
whose bins are widened whenever there are too many. If a trim boundary falls inside a bin with
multiple distinct values, another pass refines only that bin.
"""

import math
import struct
from bisect import bisect_right
from collections.abc import Callable
from functools import partial

from dewpoint.operators.custom_aggregates import NextPass, CustomAggregate

MAX_BANDS = 4096

HistogramBin = tuple[int, int, int, float]
"""A bin's minimum and maximum ordinal (see `_position`), value count and sum."""


def _position(value: float) -> int:
    """Map a float to an order-preserving integer ordinal, with NaN sorting last."""
    (bits,) = struct.unpack(
        "q", struct.pack("d", abs(value) if value == value else math.nan)
    )
    return -bits if value < 0 else bits


def _ordinal_to_float(position: int) -> float:
    return math.copysign(
        struct.unpack("d", struct.pack("q", abs(position)))[0], position
    )


def _create_state(focus: tuple[int, ...] = (-(1 << 63),)) -> dict:
    """Create an empty state. `focus` alternates the start and end ordinals of ranges to refine."""
    return {"focus": focus, "coarseness": 0, "bands": {}}


def _add_bin(state: dict, band: HistogramBin) -> dict:
    low, high, count, total = band
    range_index = bisect_right(state["focus"], low)
    bin_key = (range_index, low >> state["coarseness"] if range_index % 2 else 0)
    if existing := state["bands"].get(bin_key):
        band = (
            min(low, existing[0]),
            max(high, existing[1]),
            count + existing[2],
            total + existing[3],
        )
    state["bands"][bin_key] = band
    if len(state["bands"]) <= MAX_BANDS:
        return state
    return _merge_states(
        state | {"coarseness": state["coarseness"] + 2, "bands": {}}, state
    )


def _add_value(state: dict, value: float, times: int) -> dict:
    position = _position(value)
    return _add_bin(state, (position, position, times, value * times))


def _add_if_finite(state: dict, value: float, times: int) -> dict:
    return _add_value(state, value, times) if math.isfinite(value) else state


def _merge_states(one: dict, other: dict) -> dict:
    finer_state, state = sorted((one, other), key=lambda s: s["coarseness"])
    for band in finer_state["bands"].values():
        state = _add_bin(state, band)
    return state


def _finalize_state(state: dict, cut: Callable[[int], int]) -> float | NextPass | None:
    """Return the trimmed mean, `NextPass` if a bin needs refining, or None if no values remain.

    `cut` maps the value count to the number of values to trim from each tail.
    """
    bins = sorted(state["bands"].values())
    value_count = sum(count for _, _, count, _ in bins)
    start = cut(value_count)
    end = value_count - cut(value_count)
    offset, sums, focus, is_exact = 0, [], [], True
    for low, high, count, total in bins:
        overlap = min(offset + count, end) - max(offset, start)
        if overlap > 0:
            sums.append(total if overlap == count else _ordinal_to_float(low) * overlap)
            is_exact &= overlap == count or low == high
            if offset <= start or offset + count >= end:
                focus += [low, high + 1]
        offset += count
    if not is_exact:
        return NextPass(_create_state(tuple(focus)))
    if not sums:
        return None
    return (
        _ordinal_to_float(focus[0])
        if focus[0] + 1 == focus[-1]
        else sum(sums) / (end - start)
    )


EXACT_MEDIAN = CustomAggregate(
    _create_state,
    _add_value,
    _merge_states,
    partial(_finalize_state, cut=lambda n: (n - 1) // 2),
)
"""The middle value, or the mean of the two middle values. NaN sorts last."""

TRIMMED_MEAN = CustomAggregate(
    _create_state,
    _add_if_finite,
    _merge_states,
    partial(_finalize_state, cut=lambda n: n // 4),
)
"""The mean of the finite values, excluding the lowest and highest 25%."""

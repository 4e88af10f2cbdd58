"""Vectorised tokenisation, word n-grams and 64-bit hashing for all texts in a chunk."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewpoint.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    combine,
    is_duplicated,
    mix64,
    concat_ranges,
    row_indices,
    row_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# A low estimate used to size buckets. A word plus its separator takes at least half this size.
BYTES_PER_WORD = 4


def to_utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating null as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_byte_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `members`."""
    table = bytes(value in members for value in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each `data[start:end]` slice."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_slices = np.flatnonzero(sizes > 8)
    counts = (sizes[long_slices] - 1) // 8
    slice_idx = np.repeat(long_slices, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail = (
        blocks[starts[slice_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[slice_idx] - offsets, 8)]
    )
    hashes[long_slices] += row_sums(
        combine(mix64(tail), offsets), sizes_to_offsets(counts)
    )
    return combine(hashes, sizes)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each `length`-hash window, in time independent of `length`."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix64(window_sums * np.cumprod(np.full(len(window_sums), inverse)))


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, where word `i` is `data[starts[i]:ends[i]]`.

    `bounds` holds each text's word offsets, and `byte_bounds` its byte offsets into `data`. Each
    text in `data` is newline-terminated. Null texts are treated as empty.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, preserving case and punctuation."""
        data, byte_bounds = _newline_terminated_bytes(texts)
        return cls._runs(
            data, byte_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split into lowercase alphanumeric words, dropping whitespace and punctuation.

        Outside ASCII, Latin-1 symbols and general and CJK punctuation also act as separators.
        """
        data, byte_bounds = _newline_terminated_bytes(pc.utf8_lower(texts))
        is_word_byte = is_byte_in(data, ALPHANUMERIC)
        lead_byte_idx = np.flatnonzero(is_byte_in(data, b"\xc2\xe2\xe3"))
        sizes = np.where(
            data[lead_byte_idx] == 0xC2, 2, 3 * (data[lead_byte_idx + 1] == 0x80)
        )
        is_word_byte[concat_ranges(lead_byte_idx, sizes)] = False
        return cls._runs(data, byte_bounds, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, byte_bounds: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every n-gram of `length` words."""
        counts = np.maximum(self.counts - length + 1, 0)
        ngram_starts = concat_ranges(self.bounds[:-1], counts)
        return (
            row_indices(counts),
            ngram_starts,
            rolling_hashes(self.hashes, length)[ngram_starts],
        )

    def in_repeats(self, length: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of `length` words repeated within its text."""
        rows, ngram_starts, hashes = self.windows(length)
        covered = np.zeros(len(self.starts), bool)
        covered[
            ngram_starts[is_duplicated(combine(hashes, rows)), None] + np.arange(length)
        ] = True
        return covered

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's end position in `data`, and the word offsets of the lines."""
        ends = np.flatnonzero(self.data == 0x0A)
        return ends, np.concatenate(([0], np.searchsorted(self.starts, ends)))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by `mask` with single spaces."""
        byte_offsets = np.concatenate(
            ([0], np.stack((self.starts, self.ends), axis=1).ravel())
        )
        gaps_and_words = pa.StringArray.from_buffers(
            len(byte_offsets) - 1,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        selected_idx = np.flatnonzero(mask)
        list_offsets = np.searchsorted(selected_idx, self.bounds).astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            list_offsets, gaps_and_words.take(2 * selected_idx + 1)
        )
        return pc.binary_join(word_lists, " ")


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row in a ragged array of hashes."""
    return mix64(row_sums(combine(hashes, concat_ranges(0, np.diff(offsets))), offsets))


def _newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )

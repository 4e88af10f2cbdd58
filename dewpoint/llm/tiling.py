"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from typing import NamedTuple

import numpy as np

from dewpoint.llm.arrays import sizes_to_offsets, concat_ranges
from dewpoint.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A run of `length` tokens shared by a benchmark item and a document, with its start in each."""

    item_start: int
    doc_start: int
    length: int


class _MarkedTokens:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)

    def longest_free(self) -> int:
        boundaries = np.flatnonzero(np.concatenate(([True], self.marked, [True])))
        return int(np.diff(boundaries).max()) - 1

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, rolling_hashes(self.tokens, length)[starts]


def greedy_tiles(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    seed_starts: np.ndarray,
    min_length: int,
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to `min_length`.

    Tokens are 64-bit hashes. Ties are broken by earliest position in the item, then in the
    document. Tiles never overlap in either text, and their order in the two may differ.

    `seed_starts` lists every document position where a `min_length`-token match with the item
    starts. Only the spans they cover are searched, so the rest of a long document adds no cost.
    """
    starts = np.sort(seed_starts)
    # Each span includes one extra, pre-marked separator token so no tile crosses into the next.
    sizes = np.minimum(np.diff(starts, append=len(doc_tokens)), min_length + 1)
    positions = concat_ranges(starts, sizes)
    doc = _MarkedTokens(doc_tokens[positions])
    doc.marked[concat_ranges(0, sizes) == min_length] = True
    tiles = _mark_tiles(_MarkedTokens(item_tokens), doc, min_length)
    return [tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles]


def _mark_tiles(item: _MarkedTokens, doc: _MarkedTokens, min_length: int) -> list[Tile]:
    tiles = []
    while length := _longest_match(item, doc, min_length):
        doc_starts, doc_hashes = doc.free_windows(length)
        item_starts, item_hashes = item.free_windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for start, item_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            # Earlier tiles are at least this long, so checking both endpoints detects any overlap.
            candidates = doc_starts[doc_hashes == item_hash]
            candidates = candidates[
                ~(doc.marked[candidates] | doc.marked[candidates + length - 1])
            ]
            if len(candidates) and not item.marked[start]:
                tiles.append(Tile(start, int(candidates[0]), length))
                item.marked[start : start + length] = True
                doc.marked[candidates[0] : candidates[0] + length] = True
    return tiles


def _longest_match(item: _MarkedTokens, doc: _MarkedTokens, min_length: int) -> int:
    """Return the length of the longest unmarked common run, or 0 if it is below `min_length`.

    The binary search tries the upper bound first, so an exact copy takes a single iteration.
    """
    low = min_length - 1
    high = min(item.longest_free(), doc.longest_free())
    length = high
    while low < high:
        if np.isin(item.free_windows(length)[1], doc.free_windows(length)[1]).any():
            low = length
        else:
            high = length - 1
        length = (low + high + 1) // 2
    return low if low >= min_length else 0

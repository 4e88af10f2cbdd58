"""Detect documents that contain benchmark items, including fragmented or reordered copies.

Documents are joined with items on seeds: hashes of token n-grams of the minimum match length.
If the shared seeds could cover enough of an item, greedy string tiling computes its coverage.
Items are broadcast in blocks of bounded size, so document text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dewpoint.llm.arrays import concat_ranges, row_sums, run_offsets
from dewpoint.llm.corpus import (
    broadcast_object,
    documents,
    map_chunks,
    exclude_documents,
)
from dewpoint.llm.tiling import Tile, greedy_tiles
from dewpoint.llm.words import Words, rolling_hashes
from dewpoint.sources.scratch import materialize_to_parquet

_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    An item has leaked if tiles of at least `min_tile` tokens cover at least `min_coverage` of it.
    Each pass over the documents processes about `block_bytes` of item text.
    """

    min_tile: int = 5
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20


@dataclass(frozen=True)
class _Block:
    """A block of items as a ragged token array, with sorted seeds and their start offsets."""

    item_ids: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_starts: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: dict[int, str], min_tile: int) -> "_Block":
        words = Words.folded(pa.array(items.values(), pa.string()))
        _, starts, seeds = words.windows(min_tile)
        order = np.argsort(seeds)
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[seeds >> 64 - _FILTER_BITS] = True
        ids = np.array(list(items), np.int64)
        return cls(
            ids, words.hashes, words.bounds, seeds[order], starts[order], occupied
        )

    def candidates(self, seeds: np.ndarray, matching: MatchConfig) -> np.ndarray:
        """Return indices of items with enough seed coverage, an upper bound on tile coverage."""
        starts = np.sort(self.seed_starts[_find_seed_matches(self.seeds, seeds)])
        item_indices = np.searchsorted(self.bounds, starts, "right") - 1
        newly_covered = np.minimum(
            np.diff(starts, prepend=-matching.min_tile), matching.min_tile
        )
        group_offsets = run_offsets(item_indices)
        items = item_indices[group_offsets[:-1]]
        coverage = row_sums(newly_covered, group_offsets) / (
            self.bounds[items + 1] - self.bounds[items]
        )
        return items[coverage >= matching.min_coverage]

    def knows(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the `seeds` that occur in any item in this block."""
        filter_hits = np.flatnonzero(self.occupied[seeds >> 64 - _FILTER_BITS])
        nearest = self.seeds[
            np.searchsorted(self.seeds, seeds[filter_hits], "right") - 1
        ]
        return filter_hits[nearest == seeds[filter_hits]]


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each item found in a document.

    `items` has an integer `item_id` and a `text`; both inputs are read via `corpus.documents`.
    Tokens are case-insensitive runs of letters and digits. Null or empty texts and texts shorter
    than a tile match nothing. Texts are never truncated, and an empty input produces no rows.
    """
    docs, leak_dfs = documents(docs), []
    for block in _iter_item_blocks(items, matching):
        broadcast_block = broadcast_object(docs.sparkSession, block)
        leak_dfs.append(
            map_chunks(
                docs,
                partial(_find_chunk_leaks, items=broadcast_block, matching=matching),
                _LEAKS_SCHEMA,
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate leaks per document: `doc_id`, `contaminated`, maximum `coverage` and `n_items`."""
    leaks_by_doc = find_leaks(docs, items, matching).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        F.max("coverage").alias("coverage"), count("*").alias("n_items")
    )
    flagged = (
        documents(docs).select("doc_id").join(leak_stats, "doc_id", "left").fillna(0)
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "coverage", "n_items")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all columns."""
    contaminated_ids = materialize_to_parquet(
        find_leaks(docs, items, matching).select("doc_id").distinct()
    )
    return exclude_documents(docs, contaminated_ids)


def _iter_item_blocks(items: DataFrame, matching: MatchConfig) -> Iterator[_Block]:
    buffer, buffer_bytes = {}, 0
    items_df = documents(items.select(col("item_id").alias("doc_id"), "text")).dropna()
    for item_id, text in items_df.toLocalIterator():
        if buffer_bytes >= matching.block_bytes:
            yield _Block.of(buffer, matching.min_tile)
            buffer, buffer_bytes = {}, 0
        buffer[item_id] = text
        buffer_bytes += len(text.encode()) + 1
    yield _Block.of(buffer, matching.min_tile)


def _find_chunk_leaks(
    chunk: pa.RecordBatch, items: Broadcast, matching: MatchConfig
) -> dict:
    block = items.value
    words = Words.folded(chunk["text"])
    rows, starts, seeds = words.windows(matching.min_tile)
    hits = block.knows(seeds)
    hits = hits[np.lexsort((seeds[hits], rows[hits]))]
    leaks = []
    for start, end in pairwise(run_offsets(rows[hits])):
        doc_hits, row = hits[start:end], rows[hits[start]]
        doc_seeds = seeds[doc_hits]
        doc_starts = starts[doc_hits] - words.bounds[row]
        doc_tokens = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        for item in block.candidates(doc_seeds, matching):
            item_tokens = block.tokens[block.bounds[item] : block.bounds[item + 1]]
            match_starts = doc_starts[
                _find_seed_matches(
                    doc_seeds, rolling_hashes(item_tokens, matching.min_tile)
                )
            ]
            tiles = greedy_tiles(
                item_tokens, doc_tokens, match_starts, matching.min_tile
            )
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= matching.min_coverage:
                leaks.append(
                    (
                        chunk["doc_id"][row].as_py(),
                        block.item_ids[item],
                        coverage,
                        tiles,
                    )
                )
    types = {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": _TILES_TYPE,
    }
    return dict(zip(types, pa.array(leaks, pa.struct(types)).flatten()))


def _find_seed_matches(sorted_seeds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of all entries of `sorted_seeds` that occur in `seeds`."""
    seeds = np.unique(seeds)
    starts, ends = (
        np.searchsorted(sorted_seeds, seeds, side) for side in ("left", "right")
    )
    return concat_ranges(starts, ends - starts)

"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents with the same band hash share a bucket. Buckets are never truncated or expanded into all
their pairs:

1. Exact duplicates are collapsed into one representative.
2. Each member of a bucket is verified against the bucket's most central member, its pivot. This
   resolves a group of close variants of any size in linear time.
3. Members that are still unconnected are compared in tiles of bounded size, which emit only
   spanning edges. Documents with too much unique text to match any other are pruned first.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dewpoint.llm.arrays import concat_ranges, row_sums, run_offsets
from dewpoint.llm.corpus import (
    documents,
    map_chunks,
    never_broadcast,
    total_text_bytes,
    exclude_documents,
)
from dewpoint.llm.exchange import DuplicateFinder, bucket_count, make_records, scatter
from dewpoint.llm.probminhash import Shingles
from dewpoint.llm.words import BYTES_PER_WORD, hash_sequences
from dewpoint.operators.components import connected_components
from dewpoint.operators.lookup import lookup, split_join
from dewpoint.sources.scratch import materialize_to_parquet, temporary_tables

_LINKS = "a long, b long"
_SHINGLE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("position", "i4"), ("weight", "f8")]
)

# Floating-point tolerance, so that a sum of weights equal to the threshold still passes it.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their probability Jaccard similarity over shingles of `words` words is at
    least `threshold`. With the default `bands` and `rows` per band, LSH misses a pair at exactly
    0.8 three times in a million. A tile is limited to roughly `tile_documents` documents or
    `tile_bytes` of text.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    rows: int = 5
    tile_documents: int = 400
    tile_bytes: int = 2 << 20

    def reached_by(
        self, similarities: Column | np.ndarray | float
    ) -> Column | np.ndarray | bool:
        """Return whether each similarity meets the threshold."""
        return similarities >= self.threshold - _ROUNDING


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document (see `corpus.documents`) to a cluster of near duplicates.

    Returns one row per document with `doc_id`, `class_id` and `kept`. A cluster is a connected
    component of the similarity graph. Its `class_id` is its minimum `doc_id`, and that document is
    marked as `kept`.

    Words are split on ASCII whitespace, and shingles are weighted by frequency. A text shorter than
    one shingle matches only texts with the same words, so null and blank texts form one cluster.
    Texts are never truncated, and empty input returns no rows.
    """
    docs = documents(docs)
    with temporary_tables(docs.sparkSession) as stored:
        sketch_fn = partial(_sketch_chunk, similarity=similarity)
        sketches = stored(
            map_chunks(docs, sketch_fn, "doc_id long, digest binary, bands array<long>")
        )
        representatives = stored(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        members = _bucket_members(
            sketches.join(representatives, "doc_id", "left_semi"), stored
        )
        texts = stored(
            lookup(docs, members.select("doc_id").distinct(), ["doc_id"], "left_semi")
        )

        pivot_edges = stored(_find_pivot_edges(members, texts, similarity))
        unresolved_groups = _find_unresolved_groups(
            members, pivot_edges, texts, similarity, stored
        )
        edges = pivot_edges.select("a", "b").union(
            stored(_tile_links(unresolved_groups, similarity))
        )

        components = connected_components(edges)
        min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
        clusters = split_join(components, min_ids, ["component"]).drop("component")
        nodes = representatives.withColumnRenamed("doc_id", "node")
        doc_nodes = split_join(sketches.select("doc_id", "digest"), nodes, ["digest"])
        class_id = coalesce("least", "node")
        return materialize_to_parquet(
            split_join(doc_nodes, clusters, ["node"], "left").select(
                "doc_id",
                class_id.alias("class_id"),
                (col("doc_id") == class_id).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster from `near_duplicate_classes`, preserving all columns."""
    return exclude_documents(
        docs, near_duplicate_classes(docs, similarity).filter("NOT kept")
    )


def _sketch_chunk(chunk: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    shingles = Shingles.of(chunk["text"], similarity.words)
    num_slots = similarity.bands * similarity.rows
    slots = (
        shingles.signatures(num_slots) + np.arange(num_slots, dtype=np.uint64)
    ).ravel()
    bands = hash_sequences(slots, np.arange(0, len(slots) + 1, similarity.rows)).view(
        np.int64
    )
    offsets = np.arange(0, len(bands) + 1, similarity.bands, dtype=np.int32)
    return {
        "doc_id": chunk["doc_id"],
        "digest": pa.array([digest.tobytes() for digest in shingles.digests()]),
        "bands": pa.ListArray.from_arrays(offsets, bands),
    }


def _bucket_members(
    sketches: DataFrame, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `bucket`, `doc_id`, `pivot` and the pivot's `centrality` for non-singleton buckets.

    Centrality is the total size of a document's shared buckets, so it tends to be high for the
    original of many variants.
    """
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = stored(
        split_join(entries, shared_buckets, ["bucket"]).withColumn(
            "centrality", centrality
        )
    )
    most_central = F.max(struct("centrality", col("doc_id").alias("pivot"))).alias(
        "best"
    )
    pivots = members.groupBy("bucket").agg(most_central).select("bucket", "best.*")
    return stored(split_join(members.select("bucket", "doc_id"), pivots, ["bucket"]))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from a member `a` to a pivot `b`, with the pivot's `centrality`."""

    def verify_pairs(chunk: pa.RecordBatch) -> dict:
        _, first_rows, pivot_indices = np.unique(
            chunk["pivot"], return_index=True, return_inverse=True
        )
        all_texts = pa.concat_arrays(
            [chunk["text"], chunk["pivot_text"].take(first_rows)]
        )
        shingles = Shingles.of(all_texts, similarity.words)
        scores = [
            shingles.similarity(*pair) for pair in enumerate(pivot_indices + len(chunk))
        ]
        edges = chunk.filter(similarity.reached_by(np.array(scores)))
        return {
            "a": edges["doc_id"],
            "b": edges["pivot"],
            "centrality": edges["centrality"],
        }

    pairs = members.filter("doc_id != pivot").drop("bucket").distinct()
    pivots = members.select(col("pivot").alias("doc_id")).distinct()
    pivot_texts = _join_texts(pivots, texts).toDF("pivot", "pivot_text")
    text_pairs = split_join(
        _join_texts(pairs, texts), never_broadcast(pivot_texts), ["pivot"]
    )
    return map_chunks(text_pairs, verify_pairs, f"{_LINKS}, centrality long")


def _join_texts(rows: DataFrame, texts: DataFrame, how: str = "inner") -> DataFrame:
    return lookup(never_broadcast(texts), rows, ["doc_id"], how)


def _find_unresolved_groups(
    members: DataFrame,
    pivot_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `crowd, party, doc_id, text` for members that the pivot edges leave unconnected.

    A `party` is a subcluster of a pivot and documents matched to it, so its members need not be
    compared with each other. A `crowd` is a comparison group that merges all buckets whose pivots
    are in the same subcluster, which avoids comparing a pair once per band.
    """
    subclusters = pivot_edges.groupBy("a").agg(max_by("b", struct("centrality", "b")))
    non_pivots = (
        members.filter("doc_id != pivot")
        .join(subclusters.toDF("doc_id", "party"), "doc_id", "left")
        .withColumn("party", coalesce("party", "doc_id"))
    )
    unresolved = non_pivots.groupBy("bucket", "pivot").agg(
        (F.min("party") < F.max("party")).alias("open")
    )
    unresolved = split_join(
        unresolved.filter("open"), subclusters.toDF("pivot", "crowd"), ["pivot"], "left"
    )
    unresolved = unresolved.select("bucket", coalesce("crowd", "pivot").alias("crowd"))
    groups = split_join(non_pivots, unresolved, ["bucket"]).select(
        "crowd", "party", "doc_id"
    )
    groups = stored(groups.distinct())

    group_texts = stored(_join_texts(groups, texts, "left_semi"))
    overlap_stats = stored(
        groups.join(_filter_by_shared_weight(group_texts, similarity), "doc_id")
    )

    # Upper bound: assume all of a text's shared shingles occur in the member that weights them most.
    max_weights = overlap_stats.groupBy("crowd").agg(
        *(F.max(name).alias(name) for name in ("unit", "surplus"))
    )
    max_other_share = least(col("shingles") * col("unit") + col("surplus"), lit(1))
    candidates = split_join(
        overlap_stats.drop("unit", "surplus"), max_weights, ["crowd"]
    ).filter(similarity.reached_by(1 / (1 / col("share") + 1 / max_other_share - 1)))
    return stored(_join_texts(stored(candidates.select(groups.columns)), group_texts))


def _filter_by_shared_weight(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return overlap statistics for texts whose total shared shingle weight meets the threshold.

    `shingles` counts the shingles that also occur in another text, `share` is their total weight,
    `unit` is their minimum weight, and `surplus` is `share - shingles * unit`.
    """

    def extract_shingles(chunk: pa.RecordBatch) -> np.ndarray:
        shingles = Shingles.of(chunk["text"], similarity.words)
        sizes = np.diff(shingles.bounds)
        return make_records(
            key=shingles.hashes,
            doc_id=np.repeat(chunk["doc_id"].to_numpy(), sizes),
            position=concat_ranges(0, sizes).astype(np.int32),
            weight=shingles.weights,
        )

    def aggregate_and_filter(shared: np.ndarray) -> pa.Table:
        offsets = run_offsets(shared["doc_id"])
        shares = row_sums(shared["weight"], offsets)
        counts = np.diff(offsets)
        min_weights = np.minimum.reduceat(shared["weight"], offsets[:-1])
        columns = [
            shared["doc_id"][offsets[:-1]],
            counts,
            shares,
            min_weights,
            shares - counts * min_weights,
        ]
        names = ["doc_id", "shingles", "share", "unit", "surplus"]
        return pa.table(columns, names=names).filter(similarity.reached_by(shares))

    num_buckets = bucket_count(
        texts.sparkSession, total_text_bytes(texts) // BYTES_PER_WORD
    )
    finder = DuplicateFinder(_SHINGLE, num_buckets)
    shared = finder.repeated(scatter(texts, extract_shingles, finder.send))
    schema = "doc_id long, shingles long, share double, unit double, surplus double"
    return finder.per_document(shared, aggregate_and_filter, schema)


def _tile_links(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges connecting subclusters (`party`) with similar members in each group (`crowd`).

    The group's internal subcluster (`party == crowd`) is assigned the last tiles, which are
    compared only with the tiles of external subclusters.
    """
    is_external = col("party") != col("crowd")
    effective_bytes = greatest(
        octet_length("text"), lit(similarity.tile_bytes // similarity.tile_documents)
    )
    tile_counts = crowds.groupBy("crowd").agg(
        *(
            ceil(
                F.sum(when(condition, effective_bytes).otherwise(0))
                / similarity.tile_bytes
            ).alias(name)
            for name, condition in (
                ("guest_tiles", is_external),
                ("home_tiles", ~is_external),
            )
        ),
        (F.min("party") < F.max("party")).alias("open"),
    )
    external_tiles = col("guest_tiles")
    doc_hash = xxhash64("doc_id")
    tile = when(is_external, pmod(doc_hash, external_tiles)).otherwise(
        external_tiles + pmod(doc_hash, "home_tiles")
    )
    partners = sequence(
        lit(0), external_tiles + when(is_external, col("home_tiles")).otherwise(0) - 1
    )
    tiled_docs = lookup(
        never_broadcast(crowds), tile_counts.filter("open"), ["crowd"]
    ).select(
        "crowd",
        "party",
        "doc_id",
        "text",
        tile.alias("tile"),
        explode(partners).alias("partner"),
    )
    low = least("tile", "partner")
    high = greatest("tile", "partner")
    tile_pairs = tiled_docs.groupBy("crowd", low.alias("low"), high.alias("high"))
    return tile_pairs.applyInArrow(
        lambda tiles: _find_spanning_edges(tiles, similarity), _LINKS
    )


def _find_spanning_edges(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare two tiles, or one tile with itself, skipping pairs that are already connected."""
    ids, tile, partner = (
        tiles[name].to_numpy() for name in ("doc_id", "tile", "partner")
    )
    left = np.flatnonzero(tile <= partner)
    right = np.flatnonzero(tile >= partner)
    shingles = Shingles.of(tiles["text"].combine_chunks(), similarity.words)
    candidate_mask = similarity.reached_by(shingles.similarity_limits(left, right))

    subclusters = tiles["party"].to_numpy().copy()
    edges = []
    for row, row_mask in zip(left, candidate_mask):
        candidates = right[row_mask]
        while len(
            candidates := candidates[subclusters[candidates] != subclusters[row]]
        ):
            if similarity.reached_by(shingles.similarity(row, candidates[0])):
                edges.append((ids[row], ids[candidates[0]]))
                subclusters[subclusters == subclusters[candidates[0]]] = subclusters[
                    row
                ]
            candidates = candidates[1:]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])

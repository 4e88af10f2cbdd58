"""Weighted shingles, their probability Jaccard similarity, and signatures that estimate it.

See Ertl, "ProbMinHash" (IEEE TKDE 2020), and Moulton and Jiang, "Maximally consistent sampling and
the Jaccard index of probability distributions" (ICDM 2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dewpoint.llm.arrays import GOLDEN_GAMMA, mix64, row_indices, row_sums, run_offsets
from dewpoint.llm.words import Words, hash_sequences

_MAX_DRAWS_PER_BATCH = 64
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Shingles:
    """The sorted hashes of each text's distinct shingles, weighted by relative frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Build shingles of `length` consecutive words. A shorter or empty text is one shingle."""
        words = Words.verbatim(texts)
        rows, _, hashes = words.windows(length)
        short_rows = np.flatnonzero(words.counts < length)
        short_text_words = Words.verbatim(texts.take(short_rows))
        rows = np.concatenate((rows, short_rows)).astype(np.min_scalar_type(len(texts)))
        hashes = np.concatenate(
            (hashes, hash_sequences(short_text_words.hashes, short_text_words.bounds))
        )

        order = np.argsort(hashes)
        order = order[np.argsort(rows[order], kind="stable")]
        runs = run_offsets(rows[order], hashes[order])
        unique_indices = order[runs[:-1]]
        weights = (
            np.diff(runs)
            / np.maximum(words.counts - length + 1, 1)[rows[unique_indices]]
        )
        return cls(hashes[unique_indices], weights, run_offsets(rows[unique_indices]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per text, equal for texts with identical weighted shingles."""
        terms = mix64(self.hashes ^ mix64(self.weights))
        return np.stack(
            [row_sums(half, self.bounds) for half in (terms, mix64(terms))], axis=1
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return a ProbMinHash signature of `num_slots` shingle hashes for each text.

        The probability that two texts match in a slot equals their similarity. Each shingle drives
        a Poisson process whose rate is its weight. Each arrival is assigned to a random slot, which
        keeps the shingle that arrives earliest. A process stops once it can no longer improve any
        of its text's slots, so a long text costs about one arrival per shingle.
        """
        min_arrivals = np.full(len(self) * num_slots, np.inf)
        slot_hashes = np.zeros(len(self) * num_slots, np.uint64)
        hashes = self.hashes
        rates = self.weights
        rows = row_indices(np.diff(self.bounds))
        last_arrivals = np.zeros(len(hashes))
        total_draws = 0
        while len(hashes):
            num_draws = min(max(total_draws // 2, 1), _MAX_DRAWS_PER_BATCH)
            random_bits = mix64(
                np.arange(total_draws, total_draws + num_draws, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_GAMMA
                + hashes
            )
            interarrival_times = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / rates
            )
            arrivals = last_arrivals + np.cumsum(interarrival_times, axis=0)
            slots = rows * num_slots + (
                (random_bits & 0xFFFFFF).view(np.int64) * num_slots >> 24
            )
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            is_earliest = min_arrivals[slots] == arrivals
            slot_hashes[slots[is_earliest]] = np.broadcast_to(
                hashes, is_earliest.shape
            )[is_earliest]

            active = np.flatnonzero(
                arrivals[-1] < min_arrivals.reshape(-1, num_slots).max(axis=1)[rows]
            )
            hashes = hashes[active]
            rates = rates[active]
            rows = rows[active]
            last_arrivals = arrivals[-1, active]
            total_draws = total_draws + num_draws
        return slot_hashes.reshape(-1, num_slots)

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return the exact probability Jaccard similarity of two texts.

        With weights x and y, it sums `1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)` over the
        shared shingles i. If no shingle repeats, this equals the standard Jaccard index.
        """
        left, right = (
            slice(self.bounds[row], self.bounds[row + 1])
            for row in (left_row, right_row)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left],
            self.hashes[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        # After sorting by x / y, the max is the y term for j <= i and the x term for j > i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def similarity_limits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a matrix of similarity upper bounds for all pairs of `left` and `right` texts.

        If the shared shingles have total weights a and b in the two texts, the bound is
        `1 / (1 / a + 1 / b - 1)`.
        """
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_offsets(self.hashes[order]))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        columns = row_indices(doc_freqs[doc_freqs > 1])
        rows = row_indices(np.diff(self.bounds))[order]
        weights = self.weights[order]

        a, b = np.full((2, len(left), len(right)), 1e-12)
        block_offsets = run_offsets(columns // _MATRIX_COLUMNS)
        for block in map(slice, block_offsets, block_offsets[1:]):
            block_columns = columns[block] % _MATRIX_COLUMNS
            matrix = np.zeros((len(self), block_columns[-1] + 1))
            matrix[rows[block], block_columns] = weights[block]
            a += matrix[left] @ np.sign(matrix[right]).T
            b += np.sign(matrix[left]) @ matrix[right].T
        return 1 / (1 / a + 1 / b - 1)

"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner-product search within score windows.

Vectors are split into two subvectors, each with its own codebook, and assigned to the cell of their two nearest
codewords. A subvector's score is at most `query . codeword + |query| * radius`, so the sum of the two bounds is an
upper bound for the cell. A query scans cells in descending bound order and stops once the next cell cannot improve
the results in any of its windows.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np

from tablewright.llm.words import run_start_mask

KMEANS_PASSES = 8

# Number of rows scored per batch, and number of hits that can be buffered before ranking.
SCORE_BATCH_ROWS = 512
MAX_PENDING_HITS = 1 << 18

# Relative tolerance added to the bounds, well above any floating-point rounding error.
TOLERANCE = 1e-9

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class Points(NamedTuple):
    """Rows with unique integer `ids`, integer `labels`, and integer-valued `vectors` stored as doubles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Points:
        return Points(*(column[indices] for column in self))


class Hits(NamedTuple):
    """Search results. `windows` holds flat, row-major indices into the (query, window) matrix."""

    windows: np.ndarray
    scores: np.ndarray
    ids: np.ndarray


def fit_codebooks(sample: np.ndarray, max_codewords: int) -> list[np.ndarray]:
    """Fit up to `max_codewords` per subspace with k-means, initialised from the first rows of a shuffled sample."""
    codebooks = []
    for subvectors in _split_halves(sample):
        codewords = subvectors[:max_codewords]
        for _ in range(KMEANS_PASSES):
            codes = _nearest(subvectors, codewords)
            codewords = np.array(
                [subvectors[codes == code].mean(axis=0) for code in np.unique(codes)]
            )
        codebooks.append(codewords)
    return codebooks


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield the (bound, cell) pairs `(first[i] + second[j], i * len(second) + j)` in descending bound order.

    With both inputs sorted, a cell can only come after its neighbour, so the heap holds just the frontier.
    """
    rows, columns = (np.argsort(-bounds).tolist() for bounds in (first, second))
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        negated_bound, row, column = heapq.heappop(frontier)
        yield -negated_bound, rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_costs[row + 1] + column_costs[0], row + 1, 0))


class MultiIndex:
    """A two-codebook index over a non-empty set of points. `scored` counts the inner products computed by searches."""

    def __init__(self, points: Points, codebooks: Sequence[np.ndarray]):
        self.codebooks = []
        self.radii = []
        self.scored = 0
        cells = np.zeros(len(points.ids), np.intp)
        for subvectors, codewords in zip(_split_halves(points.vectors), codebooks):
            used_codes, codes = np.unique(
                _nearest(subvectors, codewords), return_inverse=True
            )
            self.codebooks.append(codewords[used_codes])
            self.radii.append(np.zeros(len(used_codes)))
            np.maximum.at(
                self.radii[-1],
                codes,
                _l2_norms(subvectors - codewords[used_codes][codes]),
            )
            cells = cells * len(used_codes) + codes
        self.points = points.take(np.lexsort((points.ids, cells)))
        cell_sizes = np.bincount(
            cells, minlength=len(self.radii[0]) * len(self.radii[1])
        )
        self.cell_starts = [0, *np.cumsum(cell_sizes).tolist()]
        self.longest = _l2_norms(points.vectors).max()

    def search(
        self,
        queries: Points,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
        same_label: bool,
    ) -> Hits:
        """Return the top `count` rows per window by descending score and then id, excluding the query itself.

        Rows must have the query's label if `same_label` is true, and a different label otherwise.
        `min_scores` and `max_scores` have one row of inclusive limits per query. Queries advance together in
        rounds of doubling size, so that those reaching the same cell are scored in one matrix multiplication.
        """
        top_k = _TopKBuffer(min_scores, max_scores, count)
        cell_iters = dict(
            enumerate(map(multi_sequence, *self._bounds(queries.vectors)))
        )
        fits_double = _l2_norms(queries.vectors).max() * self.longest < 2.0**52
        n_cells = 1
        while cell_iters:
            queries_by_cell, cutoffs = defaultdict(list), top_k.least_needed().tolist()
            for query, cell_iter in list(cell_iters.items()):
                cells = list(
                    takewhile(
                        lambda x, cutoff=cutoffs[query]: x[0] >= cutoff,
                        islice(cell_iter, n_cells),
                    )
                )
                for _, cell in cells:
                    queries_by_cell[cell].append(query)
                if len(cells) < n_cells:
                    del cell_iters[query]
            for cell, query_indices in queries_by_cell.items():
                self._visit(
                    cell,
                    queries,
                    np.array(query_indices),
                    top_k,
                    same_label,
                    fits_double,
                )
            n_cells *= 2
        return top_k.settle()

    def _bounds(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for subvectors, codewords, radii in zip(
            _split_halves(vectors), self.codebooks, self.radii
        ):
            yield subvectors @ codewords.T + np.outer(
                _l2_norms(subvectors),
                radii + TOLERANCE * (radii + _l2_norms(codewords)),
            )

    def _visit(
        self,
        cell: int,
        queries: Points,
        indices: np.ndarray,
        top_k: _TopKBuffer,
        same_label: bool,
        fits_double: bool,
    ) -> None:
        start, end = self.cell_starts[cell : cell + 2]
        for offset in range(start, end, SCORE_BATCH_ROWS):
            batch = queries.take(indices)
            rows = self.points.take(slice(offset, min(offset + SCORE_BATCH_ROWS, end)))
            operands = batch.vectors, rows.vectors.T
            scores = np.matmul(
                *(operands if fits_double else map(np.frompyfunc(int, 1, 1), operands))
            ).astype(np.int64)
            is_eligible = ((batch.labels[:, None] == rows.labels) == same_label) & (
                batch.ids[:, None] != rows.ids
            )
            top_k.offer(indices, scores, rows.ids, is_eligible)
            self.scored += scores.size


class _TopKBuffer:
    """Tracks the top-k rows per window. A row is accepted only if it meets the window's (score, id) cutoff."""

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, count: int):
        self.ceilings, self.count = max_scores, count
        self.bar_scores = np.where(min_scores > max_scores, HIGHEST, min_scores)
        self.bar_ids = np.full(min_scores.shape, HIGHEST)
        self.hits = [Hits(*np.zeros((3, 0), np.int64))]
        self.waiting = 0

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        rows, columns = np.nonzero(
            is_eligible
            & (scores >= self.bar_scores[query_indices].min(axis=1, keepdims=True))
        )
        query_indices = query_indices[rows]
        scores = scores[rows, columns, None]
        ids = ids[columns, None]
        cutoffs = self.bar_scores[query_indices]
        meets_cutoff = (scores > cutoffs) | (
            (scores == cutoffs) & (ids <= self.bar_ids[query_indices])
        )
        hits, windows = np.nonzero(
            meets_cutoff & (scores <= self.ceilings[query_indices])
        )
        self.hits.append(
            Hits(
                query_indices[hits] * self.ceilings.shape[1] + windows,
                scores[hits, 0],
                ids[hits, 0],
            )
        )
        self.waiting += len(hits)
        if self.waiting > MAX_PENDING_HITS:
            self.settle()

    def settle(self) -> Hits:
        """Reduce the buffered hits to the top k per window, and raise each full window's cutoff to its k-th hit."""
        windows, scores, ids = map(np.concatenate, zip(*self.hits))
        order = np.lexsort((ids, ~scores, windows))
        positions = np.arange(len(order))
        ranks = positions - np.maximum.accumulate(
            positions * run_start_mask(windows[order])
        )
        top_k = order[ranks < self.count]
        kth = order[ranks == self.count - 1]
        self.bar_scores.flat[windows[kth]], self.bar_ids.flat[windows[kth]] = (
            scores[kth],
            ids[kth],
        )
        self.hits, self.waiting = [Hits(windows[top_k], scores[top_k], ids[top_k])], 0
        return self.hits[0]

    def least_needed(self) -> np.ndarray:
        """Return each query's minimum score cutoff across its windows."""
        self.settle()
        return self.bar_scores.min(axis=1)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _nearest(vectors: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ codewords.T - _l2_norms(codewords) ** 2 / 2, axis=1)

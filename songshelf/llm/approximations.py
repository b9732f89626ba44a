"""Page format and exact top-k search for a vector-approximation file (VA-file; Weber, Schek and Blott, 1998).

Each dimension of a page is quantized into equal-frequency cells. A vector is approximated by its cell index in every
dimension, a few bits each. The resulting bounding box bounds its score for any query, so a search scans the boxes and
reads exact vectors in descending order of upper bound, stopping once no bound can reach the k-th best score.

Higher scores mean nearer vectors. Distances are negated, so a lower bound on distance gives an upper bound on score.
"""

from typing import NamedTuple

import numpy as np

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
_MAX_SCORE = 2**63 - 1


class Page(NamedTuple):
    """A serialized batch of vectors with the same dimensionality.

    ``marks`` holds the cell boundaries and ``cells`` the bit-packed approximations. ``copies_before`` counts, for
    each row, the smaller ids in the page that have an identical vector.
    """

    dimensions: int
    bits: int
    component_type: str
    ids: bytes
    copies_before: bytes
    marks: bytes
    cells: bytes
    vectors: bytes


def quantize_vectors(ids: np.ndarray, vectors: np.ndarray, bits: int) -> Page:
    """Quantize one or more vectors into a page. Cell boundaries depend only on them, so no training is needed."""
    num_rows, num_cells = len(ids), 1 << bits
    boundaries = np.sort(vectors, axis=0)[
        np.linspace(0, num_rows - 1, num_cells + 1).astype(int)
    ]
    cells = np.zeros(vectors.shape, np.uint8)
    for dimension in range(vectors.shape[1]):
        cells[:, dimension] = np.searchsorted(
            boundaries[1:-1, dimension], vectors[:, dimension], side="right"
        )
    packed = np.packbits(
        np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
    )
    downcast = _downcast_lossless(vectors)
    arrays = (
        ids,
        _count_preceding_duplicates(ids, downcast),
        boundaries.astype(np.float64),
        packed,
        downcast,
    )
    return Page(
        vectors.shape[1],
        bits,
        downcast.dtype.str,
        *(array.tobytes() for array in arrays)
    )


class BoundingBoxes:
    """A page's unpacked approximations, limited to rows that can be among a query's ``k`` nearest neighbours.

    Identical vectors tie and the smaller id wins, so only the first k + 1 ids in each group of duplicates are kept.
    """

    def __init__(self, page: Page, k: int):
        ids = np.frombuffer(page.ids, np.int64)
        shape = len(ids), page.dimensions
        self._rows = np.flatnonzero(np.frombuffer(page.copies_before, np.int32) <= k)
        self._vectors = np.frombuffer(page.vectors, page.component_type).reshape(shape)
        self.ids = ids[self._rows]
        cell_bits = np.unpackbits(
            np.frombuffer(page.cells, np.uint8), count=self._vectors.size * page.bits
        )
        cells = cell_bits.reshape(*shape, page.bits)[self._rows] @ (
            1 << np.arange(page.bits, dtype=np.uint16)
        )
        boundaries = np.frombuffer(page.marks, np.float64).reshape(
            (1 << page.bits) + 1, page.dimensions
        )
        low = np.take_along_axis(boundaries, cells, 0)
        high = np.take_along_axis(boundaries, cells + 1, 0)
        self._centres = (high + low) / 2
        self._radii = (high - low) / 2

    def bounds(self, queries: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query and row, widened to allow for floating-point error."""
        queries = queries.astype(np.float64)
        centres = self._centres
        radii = self._radii
        shared_dims = min(queries.shape[1], centres.shape[1])
        max_abs = np.abs(centres) + radii
        tolerance = (
            4 * (queries.shape[1] + centres.shape[1] + 4) * np.finfo(np.float64).eps
        )
        centre_dots = queries[:, :shared_dims] @ centres[:, :shared_dims].T
        margin = (
            np.abs(queries[:, :shared_dims])
            @ (radii + tolerance * max_abs)[:, :shared_dims].T
        )
        if metric == INNER_PRODUCT:
            return centre_dots - margin, centre_dots + margin
        query_sq_norms = np.square(queries).sum(1)[:, None]
        min_abs = np.maximum(np.abs(centres) - radii, 0)
        return (
            2 * (centre_dots - margin)
            - (1 + tolerance) * (query_sq_norms + np.square(max_abs).sum(1)),
            2 * (centre_dots + margin)
            - (1 - tolerance) * (query_sq_norms + np.square(min_abs).sum(1)),
        )

    def read(self, row_idx: np.ndarray) -> np.ndarray:
        """Return the exact vectors at the given row indices."""
        return self._vectors[self._rows[row_idx]]


class TopKSearch:
    """Running top ``k`` results per query, in the parallel arrays ``askers`` (query index), ``ids`` and ``scores``."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        metric: str,
        skip_own_id: bool,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._metric = metric
        self._skip_own_id = skip_own_id
        self._kth_scores = np.full(len(queries), -np.inf)
        self.askers = np.empty(0, int)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, queries.dtype)
        self.vectors_read = 0

    def scan(self, boxes: BoundingBoxes) -> None:
        """Update the top k from a page. Scores from earlier pages prune most rows before any vector is read."""
        query_idx, row_idx, upper_bounds = self._candidates(boxes)
        ranks = _positions_within_groups(query_idx)
        rank_limit = self._k
        while len(query_idx):
            in_batch = ranks < rank_limit
            self._offer(
                query_idx[in_batch],
                boxes.ids[row_idx[in_batch]],
                boxes.read(row_idx[in_batch]),
            )
            pending = ~in_batch & (upper_bounds >= self._kth_scores[query_idx])
            query_idx = query_idx[pending]
            row_idx = row_idx[pending]
            upper_bounds = upper_bounds[pending]
            ranks = ranks[pending]
            rank_limit += self._k

    def _candidates(
        self, boxes: BoundingBoxes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and upper bound of each unpruned pair, highest bound first per query."""
        lower_bounds, upper_bounds = boxes.bounds(self._queries, self._metric)
        if self._skip_own_id:
            is_self_match = self._query_ids[:, None] == boxes.ids
            lower_bounds[is_self_match], upper_bounds[is_self_match] = -np.inf, np.nan
        thresholds = self._kth_scores
        if len(boxes.ids) >= self._k:
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -self._k, axis=1)[:, -self._k]
            )
        query_idx, row_idx = np.nonzero(upper_bounds >= thresholds[:, None])
        candidate_bounds = upper_bounds[query_idx, row_idx]
        order = np.lexsort((-candidate_bounds, query_idx))
        return query_idx[order], row_idx[order], candidate_bounds[order]

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.vectors_read += len(vectors)
        scores = np.concatenate(
            [self.scores, exact_scores(self._queries[query_idx], vectors, self._metric)]
        )
        query_idx = np.concatenate([self.askers, query_idx])
        ids = np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores, query_idx))
        ranks = _positions_within_groups(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.askers, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]
        self._kth_scores[query_idx[kth]] = scores[kth]


def exact_scores(queries: np.ndarray, vectors: np.ndarray, metric: str) -> np.ndarray:
    """Score each query against the vector in the same row, zero-padding the shorter of the two."""
    dtype = queries.dtype
    num_dims = max(queries.shape[1], vectors.shape[1])
    padded = np.zeros((2, len(queries), num_dims), dtype)
    padded[0, :, : queries.shape[1]], padded[1, :, : vectors.shape[1]] = (
        queries,
        vectors,
    )
    may_overflow = (
        dtype.kind == "i"
        and 4 * num_dims * np.square(padded, dtype=float).max(initial=0) >= _MAX_SCORE
    )
    left, right = padded.astype(object) if may_overflow else padded
    scores = (
        (left * right).sum(1)
        if metric == INNER_PRODUCT
        else -((left - right) ** 2).sum(1)
    )
    return (
        np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(dtype)
        if may_overflow
        else scores
    )


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal values. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _downcast_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to the smallest dtype that represents every component exactly."""
    with np.errstate(over="ignore"):
        dtypes = (
            (np.int8, np.int16, np.int32)
            if vectors.dtype.kind == "i"
            else (np.float32,)
        )
        return next(
            (
                downcast
                for downcast in map(vectors.astype, dtypes)
                if np.array_equal(downcast, vectors)
            ),
            vectors,
        )


def _count_preceding_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(ids), np.int32)
    ids_by_vector = {}
    for row in np.argsort(ids).tolist():
        duplicate_ids = ids_by_vector.setdefault(vectors[row].tobytes(), set())
        duplicate_ids.add(ids[row])
        counts[row] = len(duplicate_ids) - 1
    return counts

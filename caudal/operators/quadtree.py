"""Quadtree index for batched aggregation of events by radius and time window.

Locations are grouped into square cells that double in size at each level, with each cell's events
sorted by time. A query uses prefix sums for cells fully inside its radius, and descends only into
cells that cross the boundary or may contain the nearest event. Query cost therefore scales with the
radius rather than the number of events.
"""

from typing import NamedTuple

import numpy as np

from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

_QUADRANT_OFFSETS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
_NO_MATCH = np.iinfo(np.int64).max


class RadiusSearchResult(NamedTuple):
    """Per-query total weight and row indices of the earliest and nearest matching events, if any."""

    weight: np.ndarray
    first: np.ndarray
    nearest: np.ndarray


class Quadtree:
    """Index of weighted events at integer `coords` (one row per axis), presorted by `times`."""

    def __init__(
        self,
        coords: np.ndarray,
        times: np.ndarray,
        weights: np.ndarray,
        ids: np.ndarray,
    ):
        self.origin = coords.min(axis=1, keepdims=True)
        self.times = times
        self.ids = ids
        coords = coords - self.origin
        self.depth = int(coords.max()).bit_length() or 1
        self.levels = []
        for shift in range(self.depth):
            keys = np.sort(self._first_key(coords >> shift) + np.arange(len(times)))
            self.levels.append((keys, np.r_[0, weights[keys % len(times)].cumsum()]))

    def search(
        self,
        centres: np.ndarray,
        sq_radius: float,
        start_times: np.ndarray,
        end_times: np.ndarray,
    ) -> RadiusSearchResult:
        """Run a radius query per centre over its inclusive time window; ties go to the smallest id."""
        centres, num_queries, num_events = (
            centres - self.origin,
            centres.shape[1],
            len(self.times),
        )
        row_bounds = np.array(
            [
                self.times.searchsorted(start_times),
                self.times.searchsorted(end_times, "right"),
            ]
        )
        result = RadiusSearchResult(
            np.zeros(num_queries, np.int64),
            np.full(num_queries, _NO_MATCH),
            np.full(num_queries, _NO_MATCH),
        )
        nearest_sq_bound = np.full(num_queries, int(sq_radius))
        query_ids = np.arange(num_queries)
        cells = np.zeros((2, num_queries), np.int64)
        counted = np.zeros(num_queries, bool)
        for shift, (keys, prefix_sums) in reversed(list(enumerate(self.levels))):
            query_ids = query_ids.repeat(4)
            counted = counted.repeat(4)
            cells = (2 * cells[:, :, None] + _QUADRANT_OFFSETS[:, None]).reshape(2, -1)
            low = (cells << shift) - centres[:, query_ids]
            high = low + (1 << shift) - 1
            min_sq_dist = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=0)
            max_sq_dist = (np.maximum(-low, high) ** 2).sum(axis=0)
            start, end = keys.searchsorted(
                self._first_key(cells) + row_bounds[:, query_ids]
            )
            is_candidate = (start < end) & (min_sq_dist <= sq_radius)

            to_count = is_candidate & ~counted & (max_sq_dist <= sq_radius)
            np.add.at(
                result.weight,
                query_ids[to_count],
                prefix_sums[end[to_count]] - prefix_sums[start[to_count]],
            )
            np.minimum.at(
                result.first, query_ids[to_count], keys[start[to_count]] % num_events
            )
            np.minimum.at(
                nearest_sq_bound, query_ids[is_candidate], max_sq_dist[is_candidate]
            )
            counted |= to_count
            to_expand = is_candidate & (
                ~counted | (min_sq_dist <= nearest_sq_bound[query_ids])
            )
            query_ids = query_ids[to_expand]
            cells = cells[:, to_expand]
            counted = counted[to_expand]

        for query_id, start, end in zip(query_ids, start[to_expand], end[to_expand]):
            candidate_rows = keys[start:end] % num_events
            candidate = candidate_rows[self.ids[candidate_rows].argmin()]
            current_best = result.nearest[query_id]
            if (
                current_best == _NO_MATCH
                or self.ids[candidate] < self.ids[current_best]
            ):
                result.nearest[query_id] = candidate
        return result

    def _first_key(self, cells: np.ndarray) -> np.ndarray:
        return (cells[0] << self.depth | cells[1]) * len(self.times)

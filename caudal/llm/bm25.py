"""A BM25 inverted index that uses block-max WAND to retrieve all entries above a score threshold.

Spark computes posting weights from global statistics, so scores are consistent across index shards.
Each entry's weights are normalized by its self-score, so a score is the fraction of the entry that
the query contains, with rare terms weighted highest.

Entries are grouped into blocks of consecutive IDs, and each term stores its maximum weight per
block (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). Blocks are
aligned across terms, so search is vectorized over many queries, in three steps:

1. Select candidate blocks using only *essential* terms. An entry's most common terms cannot reach
   the threshold on their own, so their long posting lists are never scanned.
2. Prune a block if the maximum weights of the terms it shares with the query sum to less than the
   threshold.
3. Run WAND on the remaining blocks in lockstep, choosing pivots from the same maximum weights.

Every entry that reaches the threshold is returned.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.frames import checkpoint_to_storage
from caudal.operators.joins import lookup_join_materialized
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_ENTRIES = 4
# An entry's most common terms are assumed to match any query, up to this fraction of the threshold.
_PRESUMED_SCORE_FRACTION = 0.5
_BOUNDS_PER_BATCH = 2**16
_RUNS_PER_BATCH = 2**17
_ROUNDING_TOLERANCE = 1e-9
_NO_ENTRY = 2**62


def build_weighted_postings(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute BM25-weighted `postings` from the `words` of each `entry`, which is a unique key.

    Each posting has a `word`, its `weight`, and `with_commoner`, the cumulative weight of that word
    and the entry's more common words. Entries without words are omitted. The input is scanned
    several times.
    """
    length, term_freq, doc_freq, weight = map(
        F.col, ("length", "count", "holders", "weight")
    )
    entries = entries.select("entry", "words", F.size("words").alias("length"))
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(length)).first()
    term_counts = (
        entries.select("entry", length, F.explode("words").alias("word"))
        .groupBy("entry", length, "word")
        .count()
    )
    vocabulary = checkpoint_to_storage(
        term_counts.groupBy("word").agg(F.count("*").alias("holders"))
    )

    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_weight = (
        term_freq
        * (k1 + 1)
        / (term_freq + k1 * (1 - b + b * length / (mean_length or 1)))
    )
    entry_window = Window.partitionBy("entry")
    cumulative_window = entry_window.orderBy(doc_freq.desc(), "word")
    posting = F.struct("word", "weight", "with_commoner")
    return (
        lookup_join_materialized(term_counts, vocabulary, ["word"], "inner")
        .withColumn("weight", idf * tf_weight)
        .withColumn("weight", weight / F.sum(weight).over(entry_window))
        .withColumn("with_commoner", F.sum(weight).over(cumulative_window))
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(posting)).alias("postings"))
    )


class Bm25Index:
    """An inverted index sorted by term and entry. A *run* is one term's postings in one block.

    `entries` is any subset of the `postings` from `build_weighted_postings`; entry IDs follow input
    order. Optional `scales` must be positive and multiply the search threshold for each entry.
    """

    def __init__(
        self,
        entries: pa.ListArray,
        block_entries: int = BLOCK_ENTRIES,
        scales: np.ndarray | None = None,
    ):
        postings = entries.flatten()
        words = postings.field("word").dictionary_encode()
        self.terms = {
            word: term_id for term_id, word in enumerate(words.dictionary.to_pylist())
        }
        term_ids = words.indices.to_numpy().astype(np.int64)
        term_order = np.argsort(term_ids, kind="stable")
        self.entry = entries.value_parent_indices().to_numpy()[term_order]
        self.scales = np.ones(len(entries)) if scales is None else scales
        scale = self.scales[self.entry]
        self.weight = postings.field("weight").to_numpy()[term_order] / scale
        self.with_commoner = (
            postings.field("with_commoner").to_numpy()[term_order] / scale
            + _ROUNDING_TOLERANCE
        )

        self.blocks = len(entries) // block_entries + 1
        run_keys = term_ids[term_order] * self.blocks + self.entry // block_entries
        self.runs, starts = np.unique(run_keys, return_index=True)
        self.run_max = np.maximum.reduceat(self.weight, starts)
        self.run_start = np.r_[starts, len(term_ids)]
        self.by_block = np.argsort(self.runs % self.blocks, kind="stable")
        runs_per_block = np.bincount(self.runs % self.blocks, minlength=self.blocks)
        self.block_start = np.r_[0, runs_per_block.cumsum()]
        self._cells_at_a_time = _RUNS_PER_BATCH // runs_per_block.max(initial=1) + 1
        self._leads: dict[float, tuple] = {}

    def term_numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the term ID of each word, or -1 if it is not indexed."""
        return np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Given (query, term) ID pairs, yield each (query, entry, score) reaching `threshold`."""
        if not len(query_ids):
            return
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        min_score = threshold - _ROUNDING_TOLERANCE
        for cells in self._led_cells(query_ids, term_ids, min_score):
            for cell, entry, score in self._wand(
                *self._live_runs(cells, pairs, min_score), min_score
            ):
                yield cell // self.blocks, entry, min(
                    score * self.scales.item(entry), 1.0
                )

    def _led_cells(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate *cells*: (query, block) pairs selected by essential terms."""
        presumed_score = _PRESUMED_SCORE_FRACTION * max(threshold, 0)
        term_offsets, block_ids, max_weights = self._leading_runs(presumed_score)
        batch_size = max(_BOUNDS_PER_BATCH // self.blocks, 1)
        pending = np.empty(0, np.int64)
        for start in range(0, query_ids[-1] + 1, batch_size):
            batch = slice(*query_ids.searchsorted([start, start + batch_size]))
            runs, counts = _expand_group_ranges(term_offsets, term_ids[batch])
            cells = ((query_ids[batch] - start) * self.blocks).repeat(
                counts
            ) + block_ids[runs]
            candidates = np.flatnonzero(
                np.bincount(cells, max_weights[runs]) >= threshold - presumed_score
            )
            pending = np.concatenate([pending, start * self.blocks + candidates])
            while len(pending) > self._cells_at_a_time:
                yield pending[: self._cells_at_a_time]
                pending = pending[self._cells_at_a_time :]
        yield pending

    def _leading_runs(
        self, presumed_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term offsets, block IDs and maximum weights for runs of essential postings."""
        if presumed_score not in self._leads:
            weights = self.weight * (self.with_commoner > presumed_score)
            max_weights = np.maximum.reduceat(weights, self.run_start[:-1])
            term_ids, block_ids = np.divmod(self.runs[max_weights > 0], self.blocks)
            term_offsets = term_ids.searchsorted(np.arange(len(self.terms) + 1))
            self._leads[presumed_score] = (
                term_offsets,
                block_ids,
                max_weights[max_weights > 0],
            )
        return self._leads[presumed_score]

    def _live_runs(
        self, cells: np.ndarray, pairs: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells whose score upper bound reaches the threshold, with their matching runs.

        Block terms are looked up in the query, so long queries don't increase the cost per cell.
        """
        indices, counts = _expand_group_ranges(self.block_start, cells % self.blocks)
        cells = cells.repeat(counts)
        runs = self.by_block[indices]
        lookup_keys = (cells // self.blocks) << 32 | self.runs[runs] // self.blocks
        in_query = (
            pairs.take(pairs.searchsorted(lookup_keys), mode="clip") == lookup_keys
        )
        cells, runs = cells[in_query], runs[in_query]
        group_ids = (np.diff(cells, prepend=-1) > 0).cumsum()
        is_live = (np.bincount(group_ids, self.run_max[runs]) >= threshold)[group_ids]
        return cells[is_live], runs[is_live]

    def _wand(
        self, cells: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND with one cursor per run, skipping entries whose upper bound is too low."""
        cursors = np.stack([cells, runs, self.run_start[runs]])
        while cursors.size:
            cursors = cursors[:, np.lexsort((self.entry[cursors[2]], cursors[0]))]
            cells, runs, postings = cursors
            entries = self.entry[postings]
            max_weights = self.run_max[runs]
            offsets = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
            starts, ends, sizes = offsets[:-1], offsets[1:], np.diff(offsets)

            # Entries before the pivot, or in a cell with no pivot, cannot reach the threshold.
            bounds = max_weights.cumsum()
            pivots = bounds.searchsorted(
                bounds[starts] - max_weights[starts] + threshold
            )
            targets = np.where(
                pivots < ends, entries[pivots.clip(starts, ends - 1)], _NO_ENTRY
            )
            aligned = entries[starts] == targets
            on_target = entries == np.where(aligned, targets, _NO_ENTRY).repeat(sizes)
            scores = np.add.reduceat(self.weight[postings] * on_target, starts)
            hits = aligned & (scores >= threshold)
            yield from zip(
                *(values[hits].tolist() for values in (cells[starts], targets, scores))
            )
            cursors = self._advanced(cursors, (targets + aligned).repeat(sizes))

    def _advanced(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance (cell, run, posting) cursors to or past their targets; drop exhausted cursors."""
        cursors = cursors[:, targets < _NO_ENTRY]
        targets = targets[targets < _NO_ENTRY]
        postings = cursors[2]
        ends = self.run_start[cursors[1] + 1]
        get_entries = partial(self.entry.take, mode="clip")
        while (
            needs_advance := (postings < ends) & (get_entries(postings) < targets)
        ).any():
            postings += needs_advance
        return cursors[:, postings < ends]


def _expand_group_ranges(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated index ranges of `groups` and the length of each range."""
    ends = offsets[groups + 1]
    counts = ends - offsets[groups]
    return np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(counts), counts

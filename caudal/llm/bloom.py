"""A distributed pair of Bloom filters for finding candidate duplicate hashes.

Each hash maps to a few bits in one 64-bit word. Inserting it sets those bits in the *once* filter,
and also in the *twice* filter if they were already set in *once*. Filter pairs merge by the same
rule, so insertion order doesn't matter. A hash inserted twice always matches *twice*, and the false
positive rate is below 1%.

The filters are sized by the number of hashes and split into segments, one per row. Each task
shuffles only the words it modified, and the full *once* filter is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import checkpoint_to_storage
from caudal.operators.joins import salted_join
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

_BITS_PER_HASH = 16
_PROBES = 5
_SEGMENT_WORDS = 64
_HASHES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class TwiceSeen:
    """The *twice* filter. It has `size` segments, and `segments` stores only those in use."""

    segments: DataFrame
    size: int

    @classmethod
    def of(cls, hashes: DataFrame) -> "TwiceSeen":
        """Build the filters from the `hash` column. The input is scanned twice."""
        num_segments = max(
            ceil(hashes.count() * _BITS_PER_HASH / 64 / _SEGMENT_WORDS), 1
        )
        segments = (
            hashes.select(
                (_segment_index(num_segments) * _SEGMENT_WORDS + _word_index()).alias(
                    "word"
                ),
                _probe_mask(),
            )
            .mapInArrow(_build_partial_filters, "word long, once long, twice long")
            .repartition(F.expr(f"word div {_SEGMENT_WORDS}"))
            .sortWithinPartitions("word")
            .mapInArrow(_merge_segments, "segment long, words array<long>")
        )
        return cls(checkpoint_to_storage(segments), num_segments)

    @property
    def size_in_bytes(self) -> int:
        """Upper bound on the filter's size in bytes."""
        return self.size * _SEGMENT_WORDS * 8

    def suspects(self, df: DataFrame, broadcast: bool) -> DataFrame:
        """Return rows whose `hash` may be a duplicate, using a broadcast join or a salted join."""
        probe_df = df.withColumn("segment", _segment_index(self.size))
        if broadcast:
            joined = probe_df.join(F.broadcast(self.segments), "segment")
        else:
            joined = salted_join(probe_df, self.segments, ["segment"], "inner")
        all_bits_set = (
            F.col("words")[_word_index()].bitwiseAND(_probe_mask()) == _probe_mask()
        )
        return joined.filter(all_bits_set).select(df.columns)


def _segment_index(num_segments: int) -> Column:
    return F.pmod(F.xxhash64("hash"), num_segments)


def _word_index() -> Column:
    return (F.shiftrightunsigned("hash", 6 * _PROBES) % _SEGMENT_WORDS).cast("int")


def _probe_mask() -> Column:
    probes = [
        F.expr(f"shiftleft(1L, int(hash >> {6 * probe} & 63))")
        for probe in range(_PROBES)
    ]
    return reduce(Column.bitwiseOR, probes)


def _merge_filters(filters: np.ndarray) -> np.ndarray:
    """Merge the (word, once, twice) columns that share a word index, and sort them by it."""
    word, once, twice = filters[:, np.argsort(filters[0], kind="stable")]
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    prefix_or, step = once.copy(), 1
    while (same_word := word[step:] == word[:-step]).any():
        prefix_or[step:] |= prefix_or[:-step] * same_word
        step *= 2
    twice[1:] |= once[1:] & prefix_or[:-1] * (word[1:] == word[:-1])
    return np.stack(
        [word[starts], *np.bitwise_or.reduceat([once, twice], starts, axis=1)]
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(_merge_filters(np.hstack(buffer))), ["word", "once", "twice"]
        )

    buffer, num_hashes = [], 0
    for batch in batches:
        buffer.append(np.stack([*batch.columns, np.zeros(batch.num_rows, np.int64)]))
        num_hashes += batch.num_rows
        if num_hashes >= _HASHES_PER_BATCH:
            yield flush(buffer)
            buffer, num_hashes = [], 0
    if num_hashes:
        yield flush(buffer)


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial filters, buffering each batch's last segment as it may span batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        filters = _merge_filters(np.hstack([pending, np.stack(batch.columns)]))
        is_complete = filters[0] // _SEGMENT_WORDS < filters[0, -1] // _SEGMENT_WORDS
        yield _to_dense_segments(filters[:, is_complete])
        pending = filters[:, ~is_complete]
    yield _to_dense_segments(pending)


def _to_dense_segments(filters: np.ndarray) -> pa.RecordBatch:
    word, _, twice = filters
    segments, row_indices = np.unique(word // _SEGMENT_WORDS, return_inverse=True)
    dense = np.zeros((len(segments), _SEGMENT_WORDS), np.int64)
    dense[row_indices, word % _SEGMENT_WORDS] = twice
    offsets = np.arange(len(segments) + 1, dtype=np.int32) * _SEGMENT_WORDS
    words = pa.ListArray.from_arrays(offsets, dense.ravel())
    return pa.record_batch({"segment": segments, "words": words})

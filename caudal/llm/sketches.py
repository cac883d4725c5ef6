"""Document fingerprints as bottom-k sketches of shingle hashes, using only Spark built-ins.

A sketch is the sorted array of the `k` smallest distinct hashes of a text's word shingles. It is a
uniform sample of the shingles, drawn consistently across texts, so sketches can be merged and used
to estimate similarity (Broder, "On the resemblance and containment of documents", 1997) and
distinct shingle counts (Beyer et al., "On synopses for distinct-value estimation under multiset
operations", 2007). With fewer than `k` shingles a sketch is complete and the results are exact;
otherwise, their standard error is at most about 1 / sqrt(k).

Sketches that are merged or compared must use the same `k` and shingle length. A null sketch is
treated as empty. The column functions are row-wise and read only the columns passed to them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column
from caudal.llm.frames import only
from caudal.llm.texts import ascii_lower, let, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_SHINGLES_PER_CHUNK = 4096
_MAX_HASH = 2**63 - 1


def sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text, merging chunk by chunk to avoid sorting a large array.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as a single shingle; a null text or one without words yields an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")

    def build_sketch(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = [F.get(words, start + offset) for offset in range(shingle_words)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK))
        merged = F.aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        return F.when(F.size(words) > 0, merged).otherwise(_empty_sketch())

    return let(split_words(ascii_lower(text)), build_sketch)


def merge(a: ColumnOrName, b: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(
        F.sort_array(F.array_union(_sketch_or_empty(a), _sketch_or_empty(b))), 1, k
    )


def merge_sketches_by(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge `sketch` values grouped by `keys` (such as book or source), including null keys.

    Duplicate rows do not affect the result. Each task emits at most `k` hashes per group,
    regardless of the group's size.
    """
    hashes = (
        only(sketches, *keys, "sketch")
        .select(F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash"))
        .distinct()
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        hashes.withColumn("place", hash_rank)
        .filter(F.col("place") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def resemblance(a: ColumnOrName, b: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    return _overlap_fraction(
        merge(a, b, k),
        F.array_intersect(_sketch_or_empty(a), _sketch_or_empty(b)),
        of_nothing=F.lit(1.0),
    )


def containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles contained in `reference`; 1 if `query` is empty.

    Only hashes within the range of the `reference` sketch can be looked up, so the estimate loses
    precision as `reference` grows relative to `query`, and is null if no hash is in range.
    """
    query, reference = _sketch_or_empty(query), _sketch_or_empty(reference)
    hash_threshold = F.coalesce(F.get(reference, k - 1), F.lit(_MAX_HASH))
    sample = let(
        hash_threshold, lambda limit: F.filter(query, lambda value: value <= limit)
    )
    return _overlap_fraction(
        sample, reference, of_nothing=F.when(F.size(query) == 0, 1.0)
    )


def estimate_distinct_shingles(
    sketch_col: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the number of distinct shingles from a sketch."""
    estimate = F.try_divide(
        F.lit((k - 1) * float(_MAX_HASH)), F.get(_sketch_or_empty(sketch_col), k - 1)
    )
    return F.coalesce(estimate, F.size(_sketch_or_empty(sketch_col)).cast("double"))


def to_hex(sketch_col: ColumnOrName) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    hex_hashes = F.transform(
        _sketch_or_empty(sketch_col), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_hex(text: ColumnOrName) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hex_hashes = F.regexp_extract_all(column(text), F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _overlap_fraction(sample: Column, reference: Column, of_nothing: Column) -> Column:
    fraction = let(
        sample,
        lambda hashes: F.try_divide(
            F.size(F.array_intersect(hashes, reference)), F.size(hashes)
        ),
    )
    return F.coalesce(fraction, of_nothing)


def _sketch_or_empty(sketch_col: ColumnOrName) -> Column:
    return F.coalesce(column(sketch_col), _empty_sketch())


def _empty_sketch() -> Column:
    return F.array().cast("array<long>")

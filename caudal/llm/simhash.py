"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as
a wildcard. Similar fingerprints then share a signature, so an equi-join finds the candidate pairs,
which are verified by their exact distance (Zhang et al., "HmSearch", 2013).

Fingerprints are deduplicated first. Oversized signature buckets are not joined directly: their
members can differ only in the other segments, so those bits are split and indexed recursively until
every bucket is small. No matching pair is missed.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caudal.functions.columns import ColumnOrName
from caudal.llm.batches import batched_udf
from caudal.llm.frames import (
    preserve_other_columns,
    only,
    row_key,
    checkpoint_to_storage,
)
from caudal.llm.texts import utf8
from caudal.operators.graphs import connected_components
from caudal.operators.joins import salted_join
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 32
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's min `doc_id`).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. Null
    texts and texts without words have fingerprint zero and are matched like any other. Duplicate
    rows are all returned. `component_id` is null only if every `doc_id` in the group is null.
    """
    return _cluster_documents(
        only(docs, "doc_id", "text"), shingle_words, max_distance
    ).select(
        "row.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


@preserve_other_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `find_near_duplicate_groups` group.

    Ties between different texts are broken by text hash. Only one copy of a duplicate row is kept.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    representatives = checkpoint_to_storage(
        clustered.filter("row = leader").select("row").distinct()
    )
    # Cast the key to the exact checkpointed type so the join reuses the dropDuplicates shuffle.
    return (
        docs.withColumn("row", row_key().cast(representatives.schema["row"].dataType))
        .dropDuplicates(["row"])
        .join(representatives.hint("shuffle_hash"), "row", "left_semi")
        .drop("row")
    )


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts,
    and a text shorter than `shingle_words` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return batched_udf(partial(_fingerprint, shingle_words=shingle_words), "long")(
        utf8(text)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs `a` < `b` of distinct `fingerprint`s within Hamming distance `max_distance`.

    A pair may appear more than once. Buckets with more than `bucket_size` values are split further.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    n_segments = max_distance // 2 + 1
    members = fingerprints.selectExpr("fingerprint", "0L AS signature", "-1L AS free")
    free_masks, pair_dfs = [-1], []
    while free_masks:
        shared_variants = checkpoint_to_storage(
            _find_shared_variants(members, free_masks, n_segments)
        )
        should_split = (F.col("size") > bucket_size) & (
            F.bit_count("free") >= 2 * n_segments
        )
        pair_dfs.append(
            _verify_pairs(shared_variants.filter(~should_split), max_distance)
        )
        members = shared_variants.filter(should_split).select(members.columns)
        free_masks = [row.free for row in members.select("free").distinct().collect()]
    return reduce(DataFrame.unionByName, pair_dfs)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `row`, `fingerprint` and `leader` (the first `row` in its group)."""
    doc_fingerprints = checkpoint_to_storage(
        docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row")
    fingerprints = checkpoint_to_storage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    fingerprints = checkpoint_to_storage(
        fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = fingerprints.groupBy("component").agg(
        F.min("rank")["row"].alias("leader")
    )
    representative_lookup = salted_join(
        fingerprints.drop("rank"), representatives, ["component"], "inner"
    ).drop("component")
    return salted_join(
        doc_fingerprints, representative_lookup, ["fingerprint"], "inner"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _find_shared_variants(
    members: DataFrame, free_masks: list[int], n_segments: int
) -> DataFrame:
    """Index each bucket's members by the variants of its `free` bits and keep the shared variants.

    Members with an identical segment share all of its variants, so the first variant is enough to
    match them. Any other variant is kept only if its members differ in the wildcard bit.
    """
    map_entries_sql = ", ".join(
        f"{free_mask}L, array({_wildcard_masks_sql(free_mask, n_segments)})"
        for free_mask in free_masks
    )
    variants = members.selectExpr(
        "fingerprint",
        "signature",
        f"inline(map({map_entries_sql})[free]) AS (fixed, wild, free, first)",
    ).selectExpr(
        "fingerprint",
        "xxhash64(signature, wild, fingerprint & fixed) AS signature",
        "fingerprint & wild != 0 AS side",
        "free",
        "first",
    )
    buckets = (
        variants.groupBy("signature")
        .agg(
            F.count("*").alias("size"),
            F.expr("any(first) OR min(side) < max(side) AS matters"),
        )
        .filter("size > 1 AND matters")
        .drop("matters")
    )
    return salted_join(variants, buckets, ["signature"], "inner")


def _wildcard_masks_sql(free_mask: int, n_segments: int) -> str:
    """Build a SQL struct of masks for each choice of wildcard bit in `free_mask`.

    The masks select the rest of the bit's segment, the bit itself, and the remaining free bits.
    """

    def to_long_literal(mask: int) -> str:
        return f"{(mask + 2**63) % 2**64 - 2**63}L"

    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    variants = []
    for index in range(n_segments):
        segment = bits[
            len(bits) * index // n_segments : len(bits) * (index + 1) // n_segments
        ]
        for wildcard in segment:
            masks = map(
                to_long_literal,
                (sum(segment) - wildcard, wildcard, sum(bits) - sum(segment)),
            )
            variants.append(f"struct({', '.join(masks)}, {wildcard == segment[0]})")
    return ", ".join(variants)


def _verify_pairs(variants: DataFrame, max_distance: int) -> DataFrame:
    left = variants.selectExpr(
        "signature", "fingerprint AS a", "side AS side_a", "first"
    )
    right = variants.selectExpr("signature", "fingerprint AS b", "side AS side_b")
    return (
        left.join(right.hint("merge"), "signature")
        .filter(
            f"a < b AND (first OR side_a != side_b) AND bit_count(a ^ b) <= {max_distance}"
        )
        .select("a", "b")
    )

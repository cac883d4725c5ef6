"""Sort-merge range join that matches keys to all their prefixes, for inputs of any size.

Keys that share a prefix form a contiguous range in sort order, and any two such ranges are either
nested or disjoint. A single sorted pass over both inputs therefore only needs a stack of active
prefixes. The key space is split into roughly balanced range partitions, and each prefix is
replicated to every partition its range overlaps. Only the partition boundaries are broadcast.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.batches import batched_udf, map_rows
from caudal.llm.frames import checkpoint_to_storage
from caudal.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Sentinel bytes that never occur in UTF-8: a separator for key components, a key terminator, and an
# upper bound that sorts after every extension of a prefix.
SEPARATOR = b"\xfd"
_END_MARKER = b"\xfe"
_UPPER_BOUND_MARKER = b"\xff"
_SAMPLES_PER_PARTITION = 20
_BOUNDARY_BYTES = 2048


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Inner join `points` to `prefixes` where `points.key` starts with `prefixes.key`.

    Keys must be non-null binary values made up of UTF-8 and `SEPARATOR` bytes. The result contains
    the non-key columns of both inputs.
    """
    point, prefix = (F.struct(*df.drop("key").columns) for df in (points, prefixes))
    # Salt the key with a hash suffix so rows with the same key can be split across partitions.
    salted_key = F.concat("key", F.lit(_END_MARKER), F.unhex(F.hex(F.xxhash64(point))))
    events_df = checkpoint_to_storage(
        points.select(salted_key.alias("key"), point.alias("point")).unionByName(
            prefixes.select("key", prefix.alias("prefix")), allowMissingColumns=True
        )
    )
    boundaries = _sample_range_boundaries(
        events_df, get_shuffle_partitions(points.sparkSession)
    )
    partition_ids_udf = batched_udf(
        partial(_partitions_for_key, boundaries), "array<int>"
    )
    sorted_df = (
        events_df.withColumn(
            "slice", F.explode(partition_ids_udf("key", F.col("point").isNull()))
        )
        .repartitionById(len(boundaries) + 1, "slice")
        .sortWithinPartitions("slice", "key")
    )
    dtypes = dict(events_df.dtypes)
    matches_df = map_rows(
        sorted_df, _sweep, f"point {dtypes['point']}, prefix {dtypes['prefix']}"
    )
    return matches_df.select("point.*", "prefix.*")


def _sample_range_boundaries(events: DataFrame, num_partitions: int) -> list[bytes]:
    """Sample boundary keys that split `events` into about `num_partitions` equal ranges.

    The boundaries only affect load balancing, not the join result.
    """
    fraction = min(
        num_partitions * _SAMPLES_PER_PARTITION / max(events.count(), 1), 1.0
    )
    sample_df = events.select(F.substring("key", 1, _BOUNDARY_BYTES)).sample(
        fraction, seed=0
    )
    keys = sorted(sample_df.toArrow().column(0).to_pylist())
    return keys[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]


def _partitions_for_key(
    boundaries: list[bytes], key: bytes, is_prefix: bool
) -> list[int]:
    first = bisect_right(boundaries, key)
    last = bisect_right(boundaries, key + _UPPER_BOUND_MARKER) if is_prefix else first
    return list(range(first, last + 1))


def _sweep(events: Iterator[dict]) -> Iterator[tuple]:
    for _, partition_events in groupby(events, itemgetter("slice")):
        prefix_stack = []
        for event in partition_events:
            while prefix_stack and not event["key"].startswith(prefix_stack[-1]["key"]):
                prefix_stack.pop()
            if event["point"] is None:
                prefix_stack.append(event)
            else:
                for prefix_event in prefix_stack:
                    yield event["point"], prefix_event["prefix"]

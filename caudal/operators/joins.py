"""Lookup joins that handle skewed join keys by broadcasting or salting."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.session import materialize, get_shuffle_partitions

STREAM_SALTS = 16
_KEY_SAMPLE_FRACTION = 0.05
# A key is hot if it exceeds this fraction of an average partition, given enough samples to tell.
_HOT_KEY_LOAD_THRESHOLD = 0.5
_MIN_SAMPLE_COUNT = 8
_WORD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be streaming, to `lookup_df`. `how` is 'left' or 'inner'.

    The lookup table is materialized and measured first. It is broadcast if it fits within the
    session's broadcast threshold, and joined with `salted_join` otherwise.
    """
    return lookup_join_materialized(df, materialize(lookup_df), on, how, keys_like)


def lookup_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a lookup table that is already cheap to scan twice."""
    if size_in_bytes(lookup_df) <= broadcast_limit(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, keys_like)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in `df` to spread it across tasks.

    Hot keys are detected by sampling, and only their rows in `lookup_df` are replicated. If `df` is
    expensive to compute, pass a cheaper DataFrame with similar keys to sample as `keys_like`.
    A stream can't be sampled, so without `keys_like` all its keys are salted, across fewer tasks.
    """
    keys_df = df if keys_like is None else keys_like
    num_salts = F.lit(STREAM_SALTS) if keys_df.isStreaming else salt_count(keys_df, on)
    # The partition ID distinguishes duplicate rows and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *map(quoted, df.columns)), num_salts)
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimates ignore replication and could pick a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def salt_count(keys_df: DataFrame, on: Sequence[str]) -> Column:
    """Return the salt count for a row's key: 1, or a power of two based on its sampled frequency.

    Fewer than two keys per shuffle partition can be hot, which bounds what the driver collects.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, on))})"
    sample_df = keys_df.selectExpr(f"{hash_expr} AS key").sample(
        _KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = sample_df.groupBy("key").count()
    key_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    load_factor = (
        key_fraction
        * get_shuffle_partitions(keys_df.sparkSession)
        / _HOT_KEY_LOAD_THRESHOLD
    )
    hot_keys_df = counts_df.filter(
        (F.col("count") >= _MIN_SAMPLE_COUNT) & (load_factor > 1)
    )
    keys_by_salt_count = defaultdict(list)
    for key, exponent in hot_keys_df.select(
        "key", F.ceil(F.log2(load_factor))
    ).collect():
        keys_by_salt_count[2**exponent].append(f"{key}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a flat-schema DataFrame in Spark's row format by scanning its values."""
    fixed_bytes = _WORD_BYTES * (1 + len(df.columns))
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}) + {_WORD_BYTES}L, 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        df.selectExpr(f"sum({' + '.join([str(fixed_bytes), *length_exprs])})").first()[
            0
        ]
        or 0
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")

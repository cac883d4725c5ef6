"""Deduplication of versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the highest `order_by` values for each key; nulls sort lowest.

    Map-side aggregation means each task shuffles one row per key, however many duplicates it has.
    Every column of `df` is shuffled, so select only the required columns first.
    """
    return _deduplicate_by_key("max", df, key_cols, order_by)


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the lowest `order_by` values for each key; see `get_latest_records`."""
    return _deduplicate_by_key("min", df, key_cols, order_by)


def get_new_records(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the records to insert: the earliest incoming record for each key not in `existing_df`."""
    return get_earliest_records(incoming_df, key_cols, order_by).join(
        existing_df.select(*key_cols), list(key_cols), "left_anti"
    )


def _deduplicate_by_key(
    agg_func: str, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    struct_cols = [
        *order_by,
        *(name for name in columns if name not in (*key_cols, *order_by)),
    ]
    agg_expr = F.expr(
        f"{agg_func}(struct({', '.join(map(quoted, struct_cols))})) AS _chosen"
    )
    select_exprs = [
        quoted(name) if name in key_cols else f"_chosen.{quoted(name)}"
        for name in columns
    ]
    return df.groupBy(*key_cols).agg(agg_expr).selectExpr(*select_exprs)

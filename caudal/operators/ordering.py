"""Global ranks and running sums that avoid a single-partition window.

Rows are range-partitioned. Each partition evaluates its own window, offset by the totals of the
preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName
from caudal.functions.numbers import sum_or_zero
from caudal.session import materialize

_PARTITION_ID_COL = "_slice"


def with_running_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName], values: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add an inclusive running sum for each of `values`, and also return the grand totals.

    `order_by` must define a total order with no ties.
    """
    result_df, totals = _add_running_sums(
        _range_partition(df, order_by), order_by, values
    )
    return result_df.drop(_PARTITION_ID_COL), totals


def with_ranks(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    group_ranks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based global rank as `rank_col`, plus optional per-group ranks.

    `group_ranks` maps each additional rank column to its grouping column; nulls form their own
    group. Large groups span multiple partitions. `order_by` must define a total order with no ties.
    """
    partitioned_df = _range_partition(df, order_by)
    ranked_df, _ = _add_running_sums(partitioned_df, order_by, {rank_col: F.lit(1)})
    for name, group_col in (group_ranks or {}).items():
        offset_window = Window.partitionBy("_group").orderBy(_PARTITION_ID_COL)
        offsets = (
            partitioned_df.groupBy(
                F.struct(group_col).alias("_group"), _PARTITION_ID_COL
            )
            .count()
            .withColumn("_before", F.sum("count").over(offset_window) - F.col("count"))
            .drop("count")
        )
        local_rank = F.row_number().over(
            Window.partitionBy(_PARTITION_ID_COL, group_col).orderBy(*order_by)
        )
        ranked_df = (
            ranked_df.withColumns({name: local_rank, "_group": F.struct(group_col)})
            .join(offsets, ["_group", _PARTITION_ID_COL])
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_group", "_before")
        )
    return ranked_df.drop(_PARTITION_ID_COL)


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition ids stable across actions.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COL, F.spark_partition_id()
        )
    )


def _add_running_sums(
    partitioned_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, float]]:
    sum_exprs = [sum_or_zero(value).alias(name) for name, value in values.items()]
    partition_sums = {
        row[_PARTITION_ID_COL]: row
        for row in partitioned_df.groupBy(_PARTITION_ID_COL).agg(*sum_exprs).collect()
    }
    partition_ids = range(max(partition_sums, default=0) + 1)
    running_window = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_sums, totals = {}, {}
    for name, value in values.items():
        subtotals = [
            partition_sums[i][name] if i in partition_sums else 0 for i in partition_ids
        ]
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        running_sums[name] = F.lit(offsets)[F.col(_PARTITION_ID_COL)] + F.sum(
            value
        ).over(running_window)
    return partitioned_df.withColumns(running_sums), totals

"""DataFrame union helpers. A union followed by an aggregation can often replace a join."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        *[df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )

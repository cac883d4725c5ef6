"""DataFrame helpers for preserving passthrough columns and joining results back to documents."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.session import with_settings, write_out

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def only(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by exact name, even if other names are duplicates or differ only by case."""
    return df.toDF(*_alias_passthrough_columns(df.columns, columns)).select(*columns)


def preserve_other_columns(*input_cols: str) -> Callable:
    """Decorate an operator so that columns other than `input_cols` pass through unchanged.

    Passthrough columns of its first argument get positional aliases to avoid name collisions. Their
    names are restored afterwards, unless the operator added a column of that name to replace them.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            aliases = _alias_passthrough_columns(df.columns, input_cols)
            result = operator(df.toDF(*aliases), *args, **kwargs)
            added_cols = [name for name in result.columns if name not in aliases]
            restored_cols = [
                F.col(alias).alias(name)
                for alias, name in zip(aliases, df.columns)
                if name.lower() not in added_cols
            ]
            return result.select(*restored_cols, *added_cols)

        return wrapper

    return decorate


def _alias_passthrough_columns(
    columns: Sequence[str], input_cols: Sequence[str]
) -> list[str]:
    return [
        name if name in input_cols and name not in columns[:i] else f"_other_{i}"
        for i, name in enumerate(columns)
    ]


def row_key() -> Column:
    """Build the `row` join key, which identifies documents even with null or duplicate `doc_id`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")


def join_to_docs(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to narrow `results` on `row`. Texts are shuffled once and never sorted."""
    return (
        docs.select("*", row_key())
        .join(results.hint("shuffle_hash"), "row", how)
        .drop("row")
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_out(df)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Join `docs` on `doc_id` to a hash-based sample of up to `max_labels` distinct `labels` rows.

    The limit allows the labels to be broadcast, which avoids shuffling the texts.
    """
    matched_labels = checkpoint_to_storage(
        labels.distinct().join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    row_hash = F.xxhash64(*labels.columns)
    # Downsample first so the final limit doesn't collect `max_labels` rows from every partition.
    sampled_labels = matched_labels.filter(
        F.pmod(row_hash, max(matched_labels.count() // (2 * max_labels), 1)) == 0
    )
    return docs.join(
        F.broadcast(sampled_labels.orderBy(row_hash).limit(max_labels)), "doc_id"
    )

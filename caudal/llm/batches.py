"""Wrappers that run Python functions in Spark tasks over size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Limit the rows held as Python objects, so Spark's batch size has little effect on memory usage.
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 2**21


def batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row."""
    return list_udf(lambda *columns: list(map(func, *columns)), return_type)


def list_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF whose `func` maps a chunk (one list per column) to one result per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in _split_batch(
            pa.record_batch(list(columns), list(map(str, range(len(columns)))))
        ):
            arguments = [values.to_pylist() for values in chunk.columns]
            results.append(pa.array(func(*arguments), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows to `func` in order, as dicts. `func` yields output tuples."""
    schema = DataType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(_split_batch, batches))
        input_rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for output_rows in batched(func(input_rows), _MAX_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve the batch until each chunk fits the size limits or has one row, preserving order."""
    half = batch.num_rows // 2
    if half and (batch.num_rows > _MAX_BATCH_ROWS or batch.nbytes > _MAX_BATCH_BYTES):
        yield from _split_batch(batch.slice(0, half))
        yield from _split_batch(batch.slice(half))
    else:
        yield batch

"""Helpers for reading file streams and running streaming jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caudal import schemas
from caudal.session import scratch
from caudal.sources.tables import LoadId


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the declared schema of `table`."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row the first time it arrives.

    Spark's streaming deduplication sends all copies of a row to one task, so each task deduplicates
    locally before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Create a writer that checkpoints its progress and state in the job's folder."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def create_incremental_writer(
    stream: DataFrame, folder: str, batch_handler: Callable[[DataFrame, LoadId], None]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's new or changed rows to `batch_handler`.

    A batch replayed after a restart gets the same load ID. Scratch directories are removed when
    the batch finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            batch_handler(batch_df, LoadId("stream", batch_id))

    return (
        create_checkpointed_writer(stream, folder)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

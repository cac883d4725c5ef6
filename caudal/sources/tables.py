"""Parquet tables with atomic commits.

Each write goes to a new directory under the table path. A small versioned commit file, written
last, lists the directories that make up the table. A failed write creates no commit, so readers
continue to see the previous snapshot. All files are immutable.
"""

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, fields
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caudal.functions.columns import cast_to_field_sql, quoted
from caudal.session import create_empty_df
from caudal.sources.files import HadoopFileSystem


class LoadId(NamedTuple):
    """Idempotency key used to check whether a batch has already been committed to a table.

    Loads with the same name, such as streaming micro-batches, must have increasing `number` values.
    """

    name: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """A table snapshot and its writer's metadata (`notes`). Version 0 means no commits yet."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    last_load: str | None = None
    notes: dict = field(default_factory=dict)

    @property
    def is_whole(self) -> bool:
        """Whether this commit wrote the entire table."""
        return self.added == self.folders


class Table:
    """A Parquet table supporting overwrite, append and dynamic partition overwrite.

    If `schema` is given, rows are cast to it on write and a table with no commits reads as empty.
    `partition_by` should be a low-cardinality column, such as the billing period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._files = HadoopFileSystem(spark)
        self._written: set[str] = set()

    def head(self) -> Commit:
        """Return the latest commit, using binary search to avoid listing the full commit log."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        commit_data = (
            self._files.read_json(self._commit_path(version)) if version else {}
        )
        known_fields = commit_data.keys() & {f.name for f in fields(Commit)}
        return Commit(**{name: commit_data[name] for name in known_fields})

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.exists(self._commit_path(1))

    def has(self, load: LoadId) -> bool:
        """Return whether `load` has already been committed."""
        return self.head().loads.get(load.name, -1) >= load.number

    def last_load(self) -> str | None:
        """Return the load name recorded in the latest commit."""
        return self.head().last_load

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories, for non-Spark readers."""
        return [f"{self.path}/{folder}" for folder in self.head().folders]

    def superseded(self) -> list[str]:
        """Return unreferenced directories from earlier writes, for retention cleanup."""
        head = self.head()
        referenced = {folder.partition("/")[0] for folder in head.folders}
        unreferenced = sorted(
            set(self._files.names(f"{self.path}/write=*")) - referenced
        )
        return [
            f"{self.path}/{name}"
            for name in unreferenced
            if name < f"write={head.version + 1:08d}"
        ]

    def expire(self) -> None:
        """Delete superseded directories written by this instance, leaving those of other runs."""
        for folder in self._written.intersection(self.superseded()):
            self._files.discard(folder)
            self._written.remove(folder)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        head = self.head()
        return self._scan(head, head.folders)

    def read_last_change(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        head = self.head()
        return self._scan(head, head.added)

    def touched_by(self, rows: DataFrame) -> Column:
        """Build a filter that prunes the table to the partitions present in `rows`."""
        if self.partition_by not in rows.columns:
            return F.lit(True)
        partition_col = F.col(self.partition_by)
        values = [row[0] for row in rows.select(partition_col).distinct().collect()]
        return partition_col.isin(values) | (
            partition_col.isNull() & F.lit(None in values)
        )

    def around(self, keys_df: DataFrame) -> Column:
        """Build a partition filter like `touched_by`, adding key ranges for Parquet data skipping.

        Keys must be non-null.
        """
        range_cols = [
            name
            for name, dtype in keys_df.dtypes
            if dtype in ("int", "bigint", "string")
        ]
        range_aggs = [F.array(F.min(name), F.max(name)) for name in range_cols]
        has_partition_col = self.partition_by in keys_df.columns
        partition_agg = F.collect_set(
            self.partition_by if has_partition_col else F.lit(0)
        )
        values, *bounds = keys_df.agg(partition_agg, *range_aggs).first()
        predicate = (
            F.col(self.partition_by).isin(values)
            if has_partition_col
            else F.lit(bool(values))
        )
        for name, (min_value, max_value) in zip(range_cols, bounds):
            predicate &= F.col(name).between(min_value, max_value)
        return predicate

    def replace(
        self, rows: DataFrame, load: LoadId | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with `rows`."""
        head = self.head()
        self._commit(head, [], *self._write(head, rows), load, notes)

    def append(
        self, rows: DataFrame, load: LoadId | None = None, notes: dict | None = None
    ) -> None:
        """Append `rows` to the table."""
        head = self.head()
        self._commit(head, head.folders, *self._write(head, rows), load, notes)

    def compact(
        self, merge_func: Callable[[DataFrame], DataFrame], min_writes: int
    ) -> None:
        """Compact partitions with at least `min_writes` writes by applying `merge_func`.

        Superseded directories aren't expired until the next compaction, giving in-flight readers
        time to finish.
        """
        head = self.head()
        write_counts = Counter(map(_parse_partition, head.folders))
        to_compact = [
            folder
            for folder in head.folders
            if write_counts[_parse_partition(folder)] >= min_writes
        ]
        if to_compact:
            self.expire()
            retained = [folder for folder in head.folders if folder not in to_compact]
            self._commit(
                head,
                retained,
                *self._write(head, merge_func(self._scan(head, to_compact))),
                None,
            )

    def replace_partitions(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the partitions present in `rows`, leaving other partitions unchanged."""
        head = self.head()
        added, schema = self._write(head, rows)
        overwritten_partitions = set(map(_parse_partition, added))
        retained = [
            folder
            for folder in head.folders
            if _parse_partition(folder) not in overwritten_partitions
        ]
        self._commit(head, retained, added, schema, load)

    def _scan(self, head: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(head.schema) if head.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _write(self, head: Commit, rows: DataFrame) -> tuple[list[str], StructType]:
        if self.schema:
            rows = rows.selectExpr(
                *[cast_to_field_sql(quoted(f.name), f) for f in self.schema]
            )
        folder = f"write={head.version + 1:08d}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        added = [folder]
        self._written.add(output_path)
        rows.write.parquet(output_path, partitionBy=self.partition_by)
        if self.partition_by:
            partitions = self._files.names(f"{output_path}/{self.partition_by}=*")
            added = [f"{folder}/{partition}" for partition in partitions]
        return added, self.schema or rows.schema

    def _commit(
        self,
        head: Commit,
        retained: list[str],
        added: list[str],
        schema: StructType,
        load: LoadId | None,
        notes: dict | None = None,
    ) -> None:
        commit = Commit(
            version=head.version + 1,
            schema=schema.jsonValue(),
            folders=retained + added,
            added=added,
            loads={**head.loads, load.name: load.number} if load else head.loads,
            last_load=load.name if load else None,
            notes=notes or head.notes,
        )
        self._files.create_json(self._commit_path(commit.version), asdict(commit))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]

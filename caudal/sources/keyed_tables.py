"""Merge-on-read tables with one current row per key. Upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caudal import schemas
from caudal.operators.unions import union_all
from caudal.operators.versions import get_latest_records
from caudal.sources.tables import LoadId, Table

_CHANGE_COLUMN = "_change"
_LIVE_COLUMN = "_live"
_BASE = 0


class KeyedTable:
    """A base snapshot plus a change log. The latest change to a key determines its current row.

    A partition is compacted into a new base after `fold_every` writes to keep reads fast.
    Key columns must be non-null, and `partition_by` must be one of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        fold_every: int = 24,
    ):
        self.key = list(key)
        self.columns = schema.names
        self.fold_every = fold_every
        change_field = StructField(
            _CHANGE_COLUMN, schemas.LONG, metadata={"key": self.key}
        )
        live_field = StructField(_LIVE_COLUMN, schemas.BOOLEAN)
        self.log = Table(
            spark, path, StructType([*schema, change_field, live_field]), partition_by
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.exists()

    def has(self, load: LoadId) -> bool:
        """Return whether `load` has already been committed."""
        return self.log.has(load)

    def read(self) -> DataFrame:
        """Read the current rows, filling nulls from any `defaults` in the latest commit's notes."""
        head, log_df = self.log.head(), self.log.read()
        current_df = (
            self._fold(log_df)
            if head.version > 1
            else log_df.drop(_CHANGE_COLUMN, _LIVE_COLUMN)
        )
        return (
            current_df.fillna(head.notes["defaults"])
            if "defaults" in head.notes
            else current_df
        )

    def read_last_change(self) -> DataFrame:
        """Read the rows inserted or updated by the latest commit."""
        return (
            self.log.read_last_change()
            .filter(_LIVE_COLUMN)
            .drop(_CHANGE_COLUMN, _LIVE_COLUMN)
        )

    def matching(
        self, keys_df: DataFrame, key_filter: Column | bool = True
    ) -> DataFrame:
        """Look up current rows by the full or partial keys in `keys_df`, without applying defaults.

        `key_filter` is an additional predicate on key columns. `keys_df` is evaluated twice.
        """
        history = self._history(keys_df).filter(F.lit(key_filter))
        return (
            get_latest_records(history, self.key, [_CHANGE_COLUMN])
            .filter(_LIVE_COLUMN)
            .drop(_CHANGE_COLUMN, _LIVE_COLUMN)
        )

    def replace(
        self, rows: DataFrame, load: LoadId | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        self.log.expire()
        self.log.replace(self._as_base(rows), load, notes)

    def upsert(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        keep: Column | bool = True,
        notes: dict | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key. Delete keys where `keep` is false or null."""
        self._record(
            rows.withColumn(_LIVE_COLUMN, F.lit(keep).eqNullSafe(True)), load, notes
        )

    def follow(
        self, source_table: "KeyedTable", condition: Column, load: LoadId | None = None
    ) -> None:
        """Replicate the latest commit of `source_table`, filtered by `condition`."""
        self._record(source_table.log.read_last_change().filter(condition), load)

    def merge_latest(
        self, rows: DataFrame, order_cols: Sequence[str], load: LoadId | None = None
    ) -> None:
        """Upsert the latest row per key by `order_cols`, if it ranks above the stored row.

        If the table has a `replaced` struct column, it stores the previous values, `order_cols`
        first. The keys of `rows` are scanned up front, so materialize expensive inputs.
        """
        value_cols = [
            *order_cols,
            *(name for name in rows.columns if name not in (*self.key, *order_cols)),
        ]
        version = F.struct(*value_cols)
        is_stored = F.isnotnull(_CHANGE_COLUMN)
        latest_stored = F.max(
            F.when(
                is_stored,
                F.struct(_CHANGE_COLUMN, _LIVE_COLUMN, version.alias("version")),
            )
        )
        history = self._history(rows.select(*self.key))
        candidates = (
            union_all(rows, history)
            .groupBy(*self.key)
            .agg(
                F.max(F.when(~is_stored, version)).alias("offered"),
                F.when(latest_stored[_LIVE_COLUMN], latest_stored["version"]).alias(
                    "replaced"
                ),
            )
        )
        upserts = candidates.filter("replaced IS NULL OR offered > replaced")
        self.upsert(upserts.select(*self.key, "offered.*", "replaced"), load)

    def _history(self, keys_df: DataFrame) -> DataFrame:
        log_df = self.log.read()
        if not self.exists():
            return log_df
        return log_df.filter(self.log.around(keys_df)).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def _record(
        self, changes: DataFrame, load: LoadId | None, notes: dict | None = None
    ) -> None:
        self.log.compact(
            lambda log_df: self._as_base(self._fold(log_df)), self.fold_every
        )
        version = self.log.head().version
        if version == _BASE:
            changes = changes.filter(_LIVE_COLUMN)
        versioned_changes = changes.withColumn(_CHANGE_COLUMN, F.lit(version))
        self.log.append(self._in_key_order(versioned_changes), load, notes)

    def _as_base(self, rows: DataFrame) -> DataFrame:
        return self._in_key_order(
            rows.withColumns({_CHANGE_COLUMN: F.lit(_BASE), _LIVE_COLUMN: F.lit(True)})
        )

    def _in_key_order(self, rows: DataFrame) -> DataFrame:
        """Sort by key within partitions so key range scans can skip most Parquet pages."""
        sort_cols = sorted(self.key, key=lambda name: name != self.log.partition_by)
        return rows.sortWithinPartitions(*sort_cols)

    def _fold(self, log_df: DataFrame) -> DataFrame:
        changes = log_df.filter(F.col(_CHANGE_COLUMN) > _BASE)
        unchanged_df = log_df.filter(F.col(_CHANGE_COLUMN) == _BASE).join(
            changes, self.key, "left_anti"
        )
        changed_df = get_latest_records(changes, self.key, [_CHANGE_COLUMN]).filter(
            _LIVE_COLUMN
        )
        return unchanged_df.unionByName(changed_df).select(*self.columns)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `Table` or `KeyedTable` at `path`."""
    table = Table(spark, path)
    df = table.read()
    if _CHANGE_COLUMN not in df.columns:
        return df
    key_cols = StructType.fromJson(table.head().schema)[_CHANGE_COLUMN].metadata["key"]
    return KeyedTable(
        spark, path, df.drop(_CHANGE_COLUMN, _LIVE_COLUMN).schema, key_cols
    ).read()

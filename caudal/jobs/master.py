"""Full and incremental builds of the master table."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caudal import schemas
from caudal.operators.unions import union_all
from caudal.plans.master import (
    MASTER_SCHEMA,
    MEASURE_COLUMNS,
    REFERENCE_TABLES,
    TOTALS_SCHEMA,
    ZERO_FILL_COLUMNS,
    ZoneReferenceData,
    join_sources,
    build_master_table,
    sum_by_raw_zone_name,
    with_ratios,
)
from caudal.plans.zones import sum_by_zone
from caudal.session import materialize
from caudal.sources.datasets import Dataset, read_source
from caudal.sources.exports import CsvExport, export_csv
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import LoadId, Table

_NEW_ROW_COUNTS_SCHEMA = schemas.schema(
    new_consumo_rows=schemas.LONG, new_report_rows=schemas.LONG
)
_AMOUNTS_SCHEMA = StructType([*TOTALS_SCHEMA, *_NEW_ROW_COUNTS_SCHEMA])
_CHANGE_TRACKING_SCHEMA = schemas.schema(
    changed_in=schemas.LONG, follows_means=schemas.BOOLEAN
)
_MEAN_FILLED = [name for name in MEASURE_COLUMNS if name not in ZERO_FILL_COLUMNS]
_UNUSED_BY_MODELS = ("vocacion_principal", "superficie_km2")


def write_master(data: Dataset, path: str, load_id: LoadId | None = None) -> CsvExport:
    """Overwrite the CSV at `path` with the master table, including all census columns.

    The table is fully computed before anything is written.
    """
    return export_csv(build_master_table(data, whole_census=True), path, load_id)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_master`, or any CSV or Parquet with the columns the models need."""
    required_columns = [
        name for name in MASTER_SCHEMA.names if name not in _UNUSED_BY_MODELS
    ]
    return read_source(spark, path, MASTER_SCHEMA, required_columns)


class IncrementalMaster:
    """A master table updated from new consumption and reports without rereading earlier loads.

    The `master` table stores zones without imputation, and each load writes only the affected
    zones. Commit metadata tracks running sums of the measures, whose means impute nulls on read.

    The `totals` table stores amounts per raw zone name. The master is rebuilt from these totals
    every `fold_every` loads and whenever the areas, census or aliases in `data` have changed, so
    new aliases and zones also apply to historical data.
    """

    def __init__(self, data: Dataset, folder: str, fold_every: int = 24):
        zone_schema = StructType(
            [*MASTER_SCHEMA, *_NEW_ROW_COUNTS_SCHEMA, *_CHANGE_TRACKING_SCHEMA]
        )
        self.fold_every = fold_every
        self.register = ZoneReferenceData(*data.read_all(*REFERENCE_TABLES))
        self.totals = Table(data.spark, f"{folder}/totals", _AMOUNTS_SCHEMA)
        self.master = KeyedTable(
            data.spark,
            f"{folder}/master",
            zone_schema,
            ["alcaldia"],
            fold_every=fold_every,
        )

    def apply(self, activity_df: DataFrame, load_id: LoadId) -> None:
        """Apply a load idempotently, resuming it if a previous attempt was interrupted."""
        if not self.totals.has(load_id):
            self._add_to_totals(activity_df, load_id)
        totals_commit = self.totals.head()
        metadata = self.master.log.head().notes
        version_lag = totals_commit.version - metadata.get("totals", 0)
        if (
            version_lag == 1
            and not totals_commit.is_whole
            and metadata["register"] == self._register_digest
        ):
            self._update_zones(totals_commit.version, metadata["sums"])
        elif version_lag:
            self._derive_zones(totals_commit.version)

    def read(self) -> DataFrame:
        """Return the master with each zone's consumption and report counts from the latest load."""
        is_changed = self._changed_last()
        new_row_counts = [
            F.when(is_changed, F.col(name)).otherwise(0).alias(name)
            for name in _NEW_ROW_COUNTS_SCHEMA.names
        ]
        return self.master.read().select(*MASTER_SCHEMA.names, *new_row_counts)

    def read_moved(self) -> DataFrame:
        """Return zones that the latest load updated or whose imputed values it may have changed."""
        return self.master.read().filter(self._changed_last() | F.col("follows_means"))

    def was_derived_anew(self) -> bool:
        """Return whether the latest load rewrote the whole table, which may have removed zones."""
        return self.master.log.head().is_whole

    def _changed_last(self) -> Column:
        return F.col("changed_in") == self.master.log.head().notes.get("totals", 0)

    def _add_to_totals(self, activity_df: DataFrame, load_id: LoadId) -> None:
        incoming_df = activity_df.selectExpr(
            "* EXCEPT (consumo_rows)",
            "consumo_rows AS new_consumo_rows",
            "total_reportes AS new_report_rows",
        )
        if len(self.totals.folders()) < self.fold_every:
            self.totals.append(sum_by_raw_zone_name(incoming_df), load_id)
        else:
            self.totals.expire()
            existing_df = self.totals.read().select(*TOTALS_SCHEMA.names)
            self.totals.replace(
                sum_by_raw_zone_name(union_all(existing_df, incoming_df)), load_id
            )

    def _derive_zones(self, version: int) -> None:
        new_counts_df = self.totals.read_last_change().select(
            "alcaldia", *_NEW_ROW_COUNTS_SCHEMA.names
        )
        amounts_df = union_all(
            self.totals.read().select(*TOTALS_SCHEMA.names), new_counts_df
        )
        zones_df = materialize(
            _add_ratios_and_change_tracking(
                join_sources(self.register, amounts_df), version
            )
        )
        signed_df = zones_df.withColumn("sign", F.lit(1))
        self.master.replace(zones_df, notes=self._notes(version, signed_df, {}))

    def _update_zones(self, version: int, sums: dict) -> None:
        amount_columns = _AMOUNTS_SCHEMA.names[1:]
        delta_columns = {f"more_{name}": F.col(name) for name in amount_columns}
        raw_deltas_df = self.totals.read_last_change()
        zone_deltas_df = materialize(
            sum_by_zone(raw_deltas_df, self.register.aliases, delta_columns)
        )
        existing_df = self.master.matching(zone_deltas_df.select("alcaldia"))
        previous_df = materialize(existing_df.join(zone_deltas_df, "alcaldia"))
        updates = {name: F.col(f"more_{name}") for name in amount_columns}
        for name in TOTALS_SCHEMA.names[1:]:
            updates[name] = F.coalesce(updates[name] + F.col(name), updates[name], name)
        updated_df = _add_ratios_and_change_tracking(
            previous_df.withColumns(updates), version
        )
        signed_df = union_all(
            updated_df.withColumn("sign", F.lit(1)),
            previous_df.withColumn("sign", F.lit(-1)),
        )
        self.master.upsert(updated_df, notes=self._notes(version, signed_df, sums))

    def _notes(self, version: int, signed_df: DataFrame, sums: dict) -> dict:
        """Build commit metadata, adding each row to `sums` or subtracting it based on `sign`."""
        measure_deltas = signed_df.selectExpr(
            *[
                f"array(sum(nvl2({name}, sign, 0)), sum(sign * {name}))"
                for name in _MEAN_FILLED
            ]
        ).first()
        sums = {
            name: [
                previous + (delta or 0.0)
                for previous, delta in zip(sums.get(name, (0, 0)), deltas)
            ]
            for name, deltas in zip(_MEAN_FILLED, measure_deltas)
        }
        means = {
            name: total / count if count else 0.0
            for name, (count, total) in sums.items()
        }
        return {
            "totals": version,
            "register": self._register_digest,
            "sums": sums,
            "defaults": means
            | dict.fromkeys([*ZERO_FILL_COLUMNS, *_NEW_ROW_COUNTS_SCHEMA.names], 0),
        }

    @cached_property
    def _register_digest(self) -> str:
        row_hash = "cast(xxhash64(*) AS decimal(20)) AS hash"
        hash_dfs = [df.selectExpr(row_hash) for df in self.register]
        return str(union_all(*hash_dfs).agg(F.sum("hash")).first()[0])


def _add_ratios_and_change_tracking(zones_df: DataFrame, version: int) -> DataFrame:
    """Add ratio and change-tracking columns. Of the imputed means, loads only affect consumption."""
    tracking_columns = {
        "changed_in": F.lit(version),
        "follows_means": F.isnull("consumo_per_capita"),
    }
    return with_ratios(zones_df).withColumns(tracking_columns)

"""Billed and supplied water per zone and period, accounting for duplicates and corrections.

A correction must retract the earlier reading's contribution, which a streaming aggregate can't do.
Instead, a ledger stores the latest version of each record, and each batch yields the changed
records along with their previous versions. The resulting deltas are applied to the totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType, StructType

from caudal.functions.numbers import is_non_negative
from caudal.operators.unions import union_all
from caudal.plans.balance import with_unaccounted_water
from caudal.plans.readings import READING_VERSION_COLUMNS, drop_null_keys
from caudal.plans.zones import with_zone_key_skewed
from caudal.schemas import DATE, DOUBLE, BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, schema
from caudal.session import materialize
from caudal.sources.datasets import Dataset
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import LoadId, Table
from caudal.streaming.feeds import create_incremental_writer

_ZONE_PERIOD_COLUMNS = ["alcaldia", "periodo"]
_RECORD_KEY_SCHEMA = schema(record=LONG, periodo=DATE, is_supply=BOOLEAN)
_RECORD_SCHEMA = schema(
    fecha_carga=TIMESTAMP_NTZ, id_lectura=LONG, volume=DOUBLE, zone_key=TEXT
)
_GROUP_KEY_SCHEMA = schema(alcaldia=TEXT, periodo=DATE, is_supply=BOOLEAN)
_BILLING_SCHEMA = schema(alcaldia=TEXT, periodo=DATE, meters=LONG, billed_m3=DOUBLE)
_LOSS_SCHEMA = schema(
    alcaldia=TEXT,
    periodo=DATE,
    supplied_m3=DOUBLE,
    billed_m3=DOUBLE,
    unaccounted_pct=DOUBLE,
)

# Decimals keep additions and retractions exact. Volumes that overflow go to `outsized_m3`.
_VOLUME_TYPE = DecimalType(28, 12)
_SUMS_SCHEMA = schema(records=LONG, exact_m3=DecimalType(38, 12), outsized_m3=DOUBLE)


class RunningTotals:
    """Maintain the `ledger` and `totals` tables, applying each load once to each, ledger first.

    Both are partitioned by period. Each batch appends its deltas to the totals, and a partition is
    compacted after `fold_every` appends.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = 24):
        ledger_schema = StructType(
            [*_RECORD_KEY_SCHEMA, *_RECORD_SCHEMA, *schema(replaced=_RECORD_SCHEMA)]
        )
        self.fold_every = fold_every
        self.ledger = KeyedTable(
            spark,
            f"{folder}/ledger",
            ledger_schema,
            _RECORD_KEY_SCHEMA.names,
            "periodo",
            fold_every,
        )
        self.totals = Table(
            spark,
            f"{folder}/totals",
            StructType([*_GROUP_KEY_SCHEMA, *_SUMS_SCHEMA]),
            "periodo",
        )

    def take_in(self, batch_df: DataFrame, load_id: LoadId) -> DataFrame:
        """Merge a batch, pruning reads to its periods and its meter and zone key ranges.

        Returns the changed zones and periods with their `meters`, `billed_m3` and `supplied_m3`.
        The billed or supplied volume is null if that side has no records.
        """
        if not self.ledger.has(load_id):
            incoming_df = materialize(
                batch_df.select(*_RECORD_KEY_SCHEMA.names, *_RECORD_SCHEMA.names)
            )
            self.ledger.merge_latest(incoming_df, READING_VERSION_COLUMNS, load_id)
        if not self.totals.has(load_id):
            self.totals.compact(
                lambda df: _sum_by_group(df).filter("records > 0"), self.fold_every
            )
            self.totals.append(
                _sum_by_group(_build_signed_deltas(self.ledger.read_last_change())),
                load_id,
            )
        changed_keys_df = self.totals.read_last_change().select(*_ZONE_PERIOD_COLUMNS)
        pruned_df = self.totals.read().filter(self.totals.around(changed_keys_df))
        return _pivot_billing_and_supply(
            pruned_df.join(changed_keys_df, _ZONE_PERIOD_COLUMNS, "left_semi")
        )


class StreamingBillingTotals:
    """Maintain billed totals per zone key and period."""

    FEEDS = ("consumo",)

    def __init__(self, data: Dataset, folder: str):
        self.data = data
        self.folder = folder
        self.running = RunningTotals(data.spark, folder)
        self.billing = KeyedTable(
            data.spark,
            f"{folder}/billing",
            _BILLING_SCHEMA,
            _ZONE_PERIOD_COLUMNS,
            "periodo",
        )

    def writer(self, consumption_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for the consumption stream."""
        records_df = with_zone_key_skewed(
            _to_billing_records(consumption_df), self.data.read("aliases")
        )
        return create_incremental_writer(records_df, self.folder, self._take_in)

    def read(self) -> DataFrame:
        """Return the billed totals as of the last batch."""
        return self.billing.read()

    def _take_in(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self.billing.upsert(
            self.running.take_in(batch_df, load_id), load_id, keep=F.col("meters") > 0
        )


class LiveLosses:
    """Track the zones and periods that lose more than `limit_pct` of their supplied water."""

    FEEDS = ("suministro", "consumo")

    def __init__(self, data: Dataset, folder: str, limit_pct: float = 40.0):
        self.data = data
        self.folder = folder
        self.limit_pct = limit_pct
        self.running = RunningTotals(data.spark, folder)
        self.losses = KeyedTable(
            data.spark,
            f"{folder}/losses",
            _LOSS_SCHEMA,
            _ZONE_PERIOD_COLUMNS,
            "periodo",
        )

    def writer(
        self, supply_df: DataFrame, consumption_df: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer for both streams. Either side may arrive first."""
        records_df = union_all(
            _to_billing_records(consumption_df), _to_supply_records(supply_df)
        )
        keyed_df = with_zone_key_skewed(records_df, self.data.read("aliases"))
        return create_incremental_writer(keyed_df, self.folder, self._take_in)

    def read(self) -> DataFrame:
        """Return the zones and periods above the loss threshold as of the last batch."""
        return self.losses.read()

    def _take_in(self, batch_df: DataFrame, load_id: LoadId) -> None:
        changed_df = with_unaccounted_water(self.running.take_in(batch_df, load_id))
        self.losses.upsert(
            changed_df, load_id, keep=F.round("unaccounted_pct", 6) > self.limit_pct
        )


def _to_billing_records(consumption_df: DataFrame) -> DataFrame:
    return drop_null_keys(consumption_df).selectExpr(
        "false AS is_supply",
        "id_toma AS record",
        "periodo",
        *READING_VERSION_COLUMNS,
        "consumo_total AS volume",
        "alcaldia",
    )


def _to_supply_records(supply_df: DataFrame) -> DataFrame:
    return supply_df.filter("periodo IS NOT NULL").selectExpr(
        "true AS is_supply",
        "id_entrega AS record",
        "periodo",
        "volumen_m3 AS volume",
        "alcaldia",
    )


def _build_signed_deltas(changes_df: DataFrame) -> DataFrame:
    """Return deltas that add each new version to its group and retract the old one from its own."""
    deltas_df = changes_df.selectExpr(
        "periodo",
        "is_supply",
        "stack(2, 1, zone_key, volume, -1, replaced.zone_key, replaced.volume)"
        " AS (records, alcaldia, m3)",
    )
    signed_volume = F.col("records") * F.col("m3")
    decimal_volume = signed_volume.try_cast(_VOLUME_TYPE)
    return deltas_df.filter(
        F.isnotnull("alcaldia") & is_non_negative("m3")
    ).withColumns(
        {
            "exact_m3": F.zeroifnull(decimal_volume),
            "outsized_m3": F.nvl2(decimal_volume, F.lit(0.0), signed_volume),
        }
    )


def _sum_by_group(deltas_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
    return (
        deltas_df.groupBy(*_GROUP_KEY_SCHEMA.names)
        .agg(*sums)
        .sortWithinPartitions("periodo", "alcaldia")
    )


def _pivot_billing_and_supply(totals_df: DataFrame) -> DataFrame:
    def sum_for_side(name: str, is_supply: bool) -> Column:
        return F.sum(F.when(F.col("is_supply") == is_supply, F.col(name)))

    def sum_volume(is_supply: bool) -> Column:
        total = sum_for_side("exact_m3", is_supply).cast("double") + sum_for_side(
            "outsized_m3", is_supply
        )
        return F.when(sum_for_side("records", is_supply) > 0, total)

    return totals_df.groupBy(*_ZONE_PERIOD_COLUMNS).agg(
        sum_for_side("records", is_supply=False).alias("meters"),
        sum_volume(is_supply=False).alias("billed_m3"),
        sum_volume(is_supply=True).alias("supplied_m3"),
    )

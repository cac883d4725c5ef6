"""Water billing with an increasing block tariff for each usage type."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column
from caudal.functions.text import normalize_name
from caudal.plans.readings import usable_readings

# Maps each normalized usage type to its blocks, as (upper limit in cubic metres, price per cubic
# metre). The last block is unbounded.
TariffSchedule = Mapping[str, Sequence[tuple[float | None, float]]]
DEFAULT_SCHEDULE: TariffSchedule = {
    "DOMESTICO": [(30, 6), (100, 15), (250, 28), (None, 40)],
    "MIXTO": [(50, 12), (150, 24), (None, 42)],
    "NO DOMESTICO": [(200, 30), (None, 55)],
}


def compute_charge(
    volume: ColumnOrName, schedule: TariffSchedule = DEFAULT_SCHEDULE
) -> Column:
    """Return the sum of the volume's per-block charges, or null if `uso` is not in the schedule."""
    volume, amount = column(volume), F.lit(None).cast("double")
    for usage_type, blocks in schedule.items():
        block_charges = [
            F.greatest(F.least(volume, F.lit(upper)) - lower, F.lit(0.0)) * price
            for (lower, upper), (_, price) in zip(
                pairwise(_get_block_limits(usage_type, blocks)), blocks
            )
        ]
        amount = F.when(F.col("uso") == usage_type, sum(block_charges)).otherwise(
            amount
        )
    return F.when(volume.isNotNull(), amount)


def get_highest_tariff_block(
    volume: ColumnOrName, schedule: TariffSchedule = DEFAULT_SCHEDULE
) -> Column:
    """Return the highest block (1-based) that the volume reaches. Upper limits are inclusive."""
    block_number = F.lit(None).cast("int")
    for usage_type, blocks in schedule.items():
        exceeded = [
            (column(volume) > limit).cast("int")
            for limit in _get_block_limits(usage_type, blocks)[1:]
        ]
        block_number = F.when(F.col("uso") == usage_type, 1 + sum(exceeded)).otherwise(
            block_number
        )
    return block_number


def bill_readings(
    consumption: DataFrame,
    schedule: TariffSchedule = DEFAULT_SCHEDULE,
    *extra_columns: str,
) -> DataFrame:
    """Return valid readings with their normalized `uso`, top block, charge and `extra_columns`."""
    readings = usable_readings(consumption, "uso", *extra_columns)
    return readings.withColumn("uso", normalize_name("uso")).select(
        "id_toma",
        "periodo",
        "id_lectura",
        "uso",
        "consumo_total",
        get_highest_tariff_block("consumo_total", schedule).alias("top_block"),
        compute_charge("consumo_total", schedule).alias("amount"),
        *extra_columns,
    )


def _get_block_limits(
    usage_type: str, blocks: Sequence[tuple[float | None, float]]
) -> list[float]:
    limits = [
        0.0,
        *(math.inf if limit is None else float(limit) for limit, _ in blocks),
    ]
    if limits[-1] < math.inf or not all(
        lower < upper for lower, upper in pairwise(limits)
    ):
        raise ValueError(
            f"The blocks of {usage_type} must rise, and end with one that has no limit"
        )
    return limits

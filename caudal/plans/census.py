"""Census cleaning and demographic rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import percent
from caudal.plans.zones import with_zone_key_skewed
from caudal.schemas import CENSUS_DENOMINATORS


def clean_census(census: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace `alcaldia` with its zone key, keeping every census row."""
    return (
        with_zone_key_skewed(census, aliases)
        .withColumn("alcaldia", F.col("zone_key"))
        .drop("zone_key")
    )


def demographic_rates(census: DataFrame, aliases: DataFrame) -> DataFrame:
    """Convert each count `p_X` to `t_X`, a percentage of its base population, for every row."""
    rates = [
        percent(count_col, denominator_col).alias(f"t_{count_col.removeprefix('p_')}")
        for count_col, denominator_col in CENSUS_DENOMINATORS.items()
    ]
    return clean_census(census, aliases).select("alcaldia", "poblacion", *rates)

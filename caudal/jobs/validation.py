"""Quarantine invalid consumption records before they reach the models."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.plans.readings import validate_records
from caudal.sources.datasets import Dataset
from caudal.sources.tables import Table


class ValidationResult(NamedTuple):
    """Stored validation output. Each record appears once, with all its columns and its zone key."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_consumption(dataset: Dataset, path: str) -> ValidationResult:
    """Write each record as either accepted or quarantined with a rejection reason.

    Both outputs are partitions of one table, so they are written in one pass and committed
    atomically. Values that don't parse as their column's type are kept as raw text in `mistyped`.
    """
    consumption_df = dataset.read("consumo", lenient=True)
    validated_df = validate_records(
        consumption_df, *dataset.read_all("superficie", "aliases")
    )
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    table = Table(dataset.spark, path, partition_by="verdict")
    table.replace(validated_df.withColumn("verdict", verdict))
    stored_df = table.read()
    return ValidationResult(
        accepted=stored_df.filter("verdict = 'accepted'").drop("verdict", "reason"),
        quarantined=stored_df.filter("verdict = 'quarantined'").drop("verdict"),
    )

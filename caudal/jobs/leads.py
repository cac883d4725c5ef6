"""Lead storage, updated from batches of contact forms and status changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caudal import schemas
from caudal.operators.versions import get_latest_records
from caudal.plans.leads import (
    first_missing_field,
    get_new_leads,
    rejected_changes,
    filter_valid_changes,
    apply_status_changes,
)
from caudal.session import run_concurrently, materialize
from caudal.sources.keyed_tables import KeyedTable


class LeadStore:
    """The tables `leads`, `last_changes`, `rejected_forms` and `rejected_changes` in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_quarantine_table(
            name: str, schema: StructType, key: str
        ) -> KeyedTable:
            quarantine_schema = StructType(
                [*schema, *schemas.schema(reason=schemas.TEXT)]
            )
            return KeyedTable(spark, f"{folder}/{name}", quarantine_schema, [key])

        self.spark = spark
        self.leads = KeyedTable(spark, f"{folder}/leads", schemas.LEADS, ["id"])
        self.last_changes = KeyedTable(
            spark, f"{folder}/last_changes", schemas.STATUS_CHANGES, ["id"]
        )
        self.rejected_forms = make_quarantine_table(
            "rejected_forms", schemas.LEAD_FORMS, "id_envio"
        )
        self.rejected_changes = make_quarantine_table(
            "rejected_changes", schemas.STATUS_CHANGES, "seq"
        )

    def start_from(self, leads_df: DataFrame) -> None:
        """Seed the leads table from `leads_df` if it does not exist yet."""
        if not self.leads.exists():
            self.leads.upsert(leads_df)

    def take_in(self, forms_df: DataFrame, run_time: datetime | None = None) -> None:
        """Insert a lead for each new id and quarantine forms that are missing a required field."""
        checked_df = forms_df.withColumn(
            "reason", F.concat(F.lit("no_"), first_missing_field())
        )
        run_concurrently(
            self.spark,
            lambda: self.rejected_forms.upsert(
                checked_df.filter("reason IS NOT NULL").distinct()
            ),
            lambda: self.leads.upsert(
                get_new_leads(self.leads.read(), forms_df, run_time)
            ),
        )

    def change_statuses(self, changes_df: DataFrame) -> DataFrame:
        """Apply each lead's latest valid status change and quarantine invalid changes.

        A late or replayed batch never overwrites a newer change. Returns every lead with its
        previous status, its current status and the sequence number of the applied change.
        """
        leads_df = self.leads.read()

        def apply_changes() -> DataFrame:
            valid_df = filter_valid_changes(changes_df).select(
                *self.last_changes.columns
            )
            accepted_df = materialize(
                get_latest_records(valid_df, ["id"], ["seq"]).join(
                    leads_df, "id", "left_semi"
                )
            )
            self.last_changes.merge_latest(accepted_df, ["seq"])
            latest_changes_df = self.last_changes.matching(accepted_df.select("id"))
            updated_df = materialize(apply_status_changes(leads_df, latest_changes_df))
            self.leads.upsert(updated_df.filter("NOT status <=> previous_status"))
            return updated_df.select("id", "previous_status", "status", "applied_seq")

        result_df, _ = run_concurrently(
            self.spark,
            apply_changes,
            lambda: self.rejected_changes.upsert(
                rejected_changes(leads_df, changes_df).distinct()
            ),
        )
        return result_df

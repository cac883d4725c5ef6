"""Streaming upserts to the leads table from contact forms and status changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caudal import schemas
from caudal.operators.unions import union_all
from caudal.plans.leads import (
    filter_complete_forms,
    registration_time,
    filter_valid_changes,
)
from caudal.session import materialize
from caudal.sources.datasets import Dataset
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import LoadId
from caudal.streaming.feeds import create_incremental_writer

_LINEAGE_SCHEMA = schemas.schema(id_envio=schemas.LONG, applied_seq=schemas.LONG)


class LiveLeads:
    """Maintain the dataset's leads and those from forms, applying the latest valid status change.

    The state holds the earliest form and the latest change seen for each ID. A change is therefore
    buffered until its form arrives, and a late-arriving earlier form still takes precedence.
    `id_envio` identifies a lead's source form. It is null for the original leads, which forms never
    overwrite.
    """

    FEEDS = ("lead_forms", "status_changes")

    def __init__(self, data: Dataset, folder: str):
        lead_schema = StructType([*schemas.LEADS, *_LINEAGE_SCHEMA])
        self.data = data
        self.folder = folder
        self.leads = KeyedTable(data.spark, f"{folder}/leads", lead_schema, ["id"])

    def writer(self, forms_df: DataFrame, changes_df: DataFrame) -> DataStreamWriter:
        """Seed the leads table if needed and return an unstarted writer for both streams."""
        if not self.leads.exists():
            null_lineage = dict.fromkeys(_LINEAGE_SCHEMA.names, F.lit(None))
            self.leads.upsert(self.data.read("leads").withColumns(null_lineage))
        complete_forms_df = filter_complete_forms(forms_df).select(
            "id", F.struct(*schemas.LEAD_FORMS.names).alias("form")
        )
        valid_changes_df = filter_valid_changes(changes_df).selectExpr(
            "id", "struct(seq, nuevo_estatus) AS change"
        )
        updates_df = (
            union_all(complete_forms_df, valid_changes_df)
            .groupBy("id")
            .agg(F.min("form").alias("form"), F.max("change").alias("change"))
        )
        return create_incremental_writer(updates_df, self.folder, self._take_in)

    def read(self) -> DataFrame:
        """Return the leads as of the last batch."""
        return self.leads.read()

    def _take_in(self, batch_df: DataFrame, load_id: LoadId) -> None:
        updates_df = materialize(batch_df)
        stored_df = self.leads.matching(updates_df.select("id")).selectExpr(
            "id", "struct(*) AS stored"
        )
        is_original = F.isnotnull("stored") & F.isnull("stored.id_envio")
        use_stored = is_original | (F.col("stored.id_envio") == F.col("form.id_envio"))
        form_fields = {
            name: F.col(f"form.{name}")
            for name in ("id_envio", *schemas.CONTACT_FIELDS)
        }
        form_fields["fecha_registro"] = registration_time("form.recibido_utc")
        merged_fields = {
            name: F.when(use_stored, F.col(f"stored.{name}")).otherwise(value)
            for name, value in form_fields.items()
        }
        merged_fields["status"] = F.coalesce(
            "change.nuevo_estatus", merged_fields["status"]
        )
        merged_fields["applied_seq"] = F.col("change.seq")
        known_leads_df = stored_df.join(updates_df, "id", "right").filter(
            is_original | F.isnotnull("form")
        )
        self.leads.upsert(known_leads_df.withColumns(merged_fields), load_id)

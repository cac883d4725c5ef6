"""Create sales leads from contact forms and track their follow-up status."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal import schemas
from caudal.functions.text import or_unknown, slug
from caudal.functions.times import local_time, run_timestamp
from caudal.operators.joins import lookup_join
from caudal.operators.versions import get_new_records, get_latest_records

# Valid lead statuses: new, in follow-up and handled.
STATUSES = ["Nuevo", "En Seguimiento", "Atendido"]
NEW_STATUS = STATUSES[0]

# Fields that must be non-null for a form to become a lead.
REQUIRED_FIELDS = ["id", "nombre", "email"]


def first_missing_field() -> Column:
    """Return the name of a form's first missing required field, or null if it is complete."""
    return F.coalesce(*[F.when(F.isnull(name), name) for name in REQUIRED_FIELDS])


def filter_complete_forms(forms: DataFrame) -> DataFrame:
    """Keep forms with all required fields, defaulting a null status to `NEW_STATUS`."""
    return forms.dropna(subset=REQUIRED_FIELDS).fillna({"status": NEW_STATUS})


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null lead id and a status that exactly matches one of `STATUSES`."""
    return changes.filter(F.isnotnull("id") & F.col("nuevo_estatus").isin(STATUSES))


def registration_time(
    received_utc_col: str, run_time: datetime | None = None
) -> Column:
    """Convert the received timestamp to the utility's time zone, falling back to `run_time`."""
    return F.coalesce(local_time(received_utc_col), run_timestamp(run_time))


def get_new_leads(
    leads: DataFrame, forms: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the leads to insert: the first complete form for each id not already in `leads`."""
    first_forms = get_new_records(
        leads, filter_complete_forms(forms), ["id"], ["id_envio"]
    )
    registered_at = registration_time("recibido_utc", run_time)
    return first_forms.withColumn("fecha_registro", registered_at).select(
        *schemas.LEADS.names
    )


def apply_status_changes(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each lead's latest valid status change, adding `previous_status` and `applied_seq`."""
    valid_changes = filter_valid_changes(changes).selectExpr(
        "id", "seq AS applied_seq", "nuevo_estatus"
    )
    return (
        leads.join(
            get_latest_records(valid_changes, ["id"], ["applied_seq"]), "id", "left"
        )
        .withColumn("previous_status", F.col("status"))
        .withColumn("status", F.coalesce("nuevo_estatus", "status"))
        .drop("nuevo_estatus")
    )


def rejected_changes(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the status changes that can't be applied, with the rejection `reason`."""
    unmatched_ids = changes.select("id").distinct().join(leads, "id", "left_anti")
    reason = (
        F.when(F.isnull("id"), "no_lead")
        .when(~F.col("nuevo_estatus").isin(STATUSES).eqNullSafe(True), "invalid_status")
        .when(F.col("is_unknown"), "unknown_lead")
    )
    return (
        lookup_join(
            changes, unmatched_ids.withColumn("is_unknown", F.lit(True)), ["id"]
        )
        .select(*schemas.STATUS_CHANGES.names, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def count_leads(leads: DataFrame) -> DataFrame:
    """Return one row with the counts of new leads and of all leads."""
    return leads.agg(
        F.count_if(F.col("status") == NEW_STATUS).alias("leads_pendientes"),
        F.count("*").alias("leads_totales"),
    )


def build_lead_listing(leads: DataFrame) -> DataFrame:
    """Format all leads for the admin view."""
    return leads.select(
        "id",
        F.upper("nombre").alias("nombre"),
        "status",
        slug("status").alias("status_slug"),
        "email",
        "mensaje",
    )


def find_leads(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per distinct requested `id`, with the matching lead if it exists."""
    existing_leads = leads.select(
        "id", F.lit(True).alias("found"), "nombre", "email", "status"
    )
    requested_ids = requests.select("id").filter("id IS NOT NULL").distinct()
    return requested_ids.join(existing_leads, "id", "left").fillna({"found": False})


def lead_funnel(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Count leads by registration month, interest and current status."""
    month = or_unknown(
        F.substring_index(F.to_date("fecha_registro").cast("string"), "-", 2)
    )
    interest = or_unknown(F.nullif(F.trim(F.lower("interes")), F.lit("")))
    status = F.col("status")
    status_counts = [
        F.count_if(status == name).alias(name.lower().replace(" ", "_"))
        for name in STATUSES
    ]
    return (
        apply_status_changes(leads, changes)
        .groupBy(month.alias("registration_month"), interest.alias("interes"))
        .agg(
            F.count("*").alias("leads"),
            *status_counts,
            (F.count("*") - F.count_if(status.isin(STATUSES))).alias("otro"),
        )
    )

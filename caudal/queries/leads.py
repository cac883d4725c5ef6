"""Queries on sales leads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caudal.jobs.leads import LeadStore
from caudal.plans import leads
from caudal.session import new_scratch_path
from caudal.sources.datasets import Dataset

INTAKE_TIME = datetime(2026, 1, 15, 12, tzinfo=UTC)


def lead_intake(
    spark: SparkSession, folder: str, run_time: datetime = INTAKE_TIME
) -> DataFrame:
    """Return a working copy of the leads table after ingesting the contact forms."""
    return _ingest_forms(Dataset(spark, folder), run_time).leads.read()


def lead_append(
    spark: SparkSession, folder: str, run_time: datetime = INTAKE_TIME
) -> DataFrame:
    """Return only the leads appended by contact form ingestion, with defaults applied."""
    return _ingest_forms(Dataset(spark, folder), run_time).leads.read_last_change()


def lead_status_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge status changes into a working copy and return each lead's old and new status."""
    data = Dataset(spark, folder)
    return _create_working_copy(data).change_statuses(data.read("status_changes"))


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored lead for each id in the status changes, keeping unmatched ids."""
    data = Dataset(spark, folder)
    return leads.find_leads(*data.read_all("leads", "status_changes"))


def lead_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admin lead listing, with display names and status slugs."""
    return leads.build_lead_listing(Dataset(spark, folder).read("leads"))


def lead_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate leads by registration month, interest and current status."""
    data = Dataset(spark, folder)
    return leads.lead_funnel(*data.read_all("leads", "status_changes"))


def _create_working_copy(data: Dataset) -> LeadStore:
    store = LeadStore(data.spark, new_scratch_path(data.spark, "leads"))
    store.start_from(data.read("leads"))
    return store


def _ingest_forms(data: Dataset, run_time: datetime) -> LeadStore:
    store = _create_working_copy(data)
    store.take_in(data.read("lead_forms"), run_time)
    return store

"""Streaming daily counts and burst detection for fault reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.grid import cell_index
from caudal.functions.times import epoch_micros, micros
from caudal.operators.unions import union_all
from caudal.plans.zones import with_zone_key_skewed
from caudal.schemas import DATE, LONG, TEXT, TIMESTAMP_NTZ, schema
from caudal.session import materialize
from caudal.sources.datasets import Dataset
from caudal.sources.keyed_tables import KeyedTable
from caudal.sources.tables import LoadId
from caudal.streaming.feeds import first_seen, create_incremental_writer


class DailyReports:
    """Count distinct reports per zone key and day, and those first loaded after `grace` elapsed."""

    FEEDS = ("reportes",)

    def __init__(
        self, data: Dataset, folder: str, grace: timedelta = timedelta(hours=168)
    ):
        daily_schema = schema(
            alcaldia=TEXT, report_date=DATE, reports=LONG, late_reports=LONG, month=DATE
        )
        self.data = data
        self.folder = folder
        self.grace = grace
        self.days = KeyedTable(
            data.spark,
            f"{folder}/days",
            daily_schema,
            ["alcaldia", "report_date", "month"],
            "month",
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for the reports stream.

        Each report emits one marker when first seen, and another if any of its versions was loaded
        on time. Markers are never retracted, so their counts do not depend on arrival order.
        """
        is_on_time = F.col("fecha_carga") - F.col("fecha_reporte") <= F.lit(self.grace)
        markers = F.sequence(F.lit(0), is_on_time.eqNullSafe(True).cast("int"))
        total_count = F.count_if(F.col("mark") == 0)
        on_time_count = F.count_if(F.col("mark") == 1)
        counts_df = (
            _filter_reports_with_zone_and_time(reports_df, self.data.read("aliases"))
            .select(
                "alcaldia",
                F.to_date("fecha_reporte").alias("report_date"),
                "folio",
                F.explode(markers).alias("mark"),
            )
            .transform(first_seen)
            .groupBy("alcaldia", "report_date")
            .agg(
                total_count.alias("reports"),
                (total_count - on_time_count).alias("late_reports"),
            )
            .withColumn("month", _truncate_to_month(F.col("report_date")))
        )
        return create_incremental_writer(counts_df, self.folder, self.days.upsert)

    def read(self) -> DataFrame:
        """Return the daily counts as of the last batch."""
        return self.days.read().drop("month")


class ReportBursts:
    """Detect sessions of at least `min_reports` reports in a zone, each within `gap` of the last.

    The `runs` table stores sessions of any size, partitioned by end month. Each batch is
    pre-aggregated into gap-sized time buckets and merged with the stored sessions it could extend,
    so even a skewed zone's row count is bounded by the time range. Only sessions that gain a report
    are written, and those with enough reports are propagated to `bursts`.
    """

    FEEDS = ("reportes",)

    def __init__(
        self,
        data: Dataset,
        folder: str,
        gap: timedelta = timedelta(hours=24),
        min_reports: int = 3,
    ):
        session_schema = schema(
            alcaldia=TEXT,
            first_report=TIMESTAMP_NTZ,
            last_report=TIMESTAMP_NTZ,
            reports=LONG,
            month=DATE,
        )
        key_columns = ["alcaldia", "last_report", "month"]
        self.data = data
        self.folder = folder
        self.gap = gap
        self.min_reports = min_reports
        self.runs = KeyedTable(
            data.spark, f"{folder}/runs", session_schema, key_columns, "month"
        )
        self.bursts = KeyedTable(
            data.spark, f"{folder}/bursts", session_schema, key_columns, "month"
        )

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for the reports stream."""
        valid_df = _filter_reports_with_zone_and_time(
            reports_df, self.data.read("aliases")
        )
        events_df = first_seen(valid_df.select("alcaldia", "folio", "fecha_reporte"))
        return create_incremental_writer(events_df, self.folder, self._take_in)

    def read(self) -> DataFrame:
        """Return the bursts as of the last batch, including those still open."""
        return self.bursts.read().drop("month")

    def _take_in(self, events_df: DataFrame, load_id: LoadId) -> None:
        time_bucket = cell_index(epoch_micros("fecha_reporte"), micros(self.gap) + 1)
        buckets_df = materialize(
            events_df.groupBy("alcaldia", time_bucket.alias("slot")).agg(
                F.min("fecha_reporte").alias("first_report"),
                F.max("fecha_reporte").alias("last_report"),
                F.count("*").alias("reports"),
            )
        )
        if not self.runs.has(load_id):
            (start_month,) = buckets_df.agg(
                _truncate_to_month(F.min("first_report") - F.lit(self.gap))
            ).first()
            candidates_df = self.runs.matching(
                buckets_df.select("alcaldia"), F.col("month") >= F.lit(start_month)
            )
            self.runs.upsert(
                self._strung(union_all(buckets_df, candidates_df)),
                load_id,
                keep=F.col("stays"),
            )
        self.bursts.follow(self.runs, F.col("reports") >= self.min_reports, load_id)

    def _strung(self, intervals_df: DataFrame) -> DataFrame:
        """Return merged sessions containing a new bucket, and the stored sessions they supersede."""
        zone_window = Window.partitionBy("alcaldia").orderBy("first_report")
        previous_end = F.max("last_report").over(
            zone_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        format_session_struct = (
            "struct(first_report, last_report, reports, {} AS stays)".format
        )
        superseded_expr = "filter(stored, run -> run.last_report < last_report)"
        return (
            intervals_df.withColumn(
                "starts_anew", F.col("first_report") - previous_end > F.lit(self.gap)
            )
            .withColumn("number", F.count_if("starts_anew").over(zone_window))
            .groupBy("alcaldia", "number")
            .agg(
                F.min("first_report").alias("first_report"),
                F.max("last_report").alias("last_report"),
                F.sum("reports").alias("reports"),
                F.count("slot").alias("new_slots"),
                F.collect_list(
                    F.when(F.isnull("slot"), F.expr(format_session_struct(False)))
                ).alias("stored"),
            )
            .filter("new_slots > 0")
            .selectExpr(
                "alcaldia",
                f"inline(array_append({superseded_expr}, {format_session_struct(True)}))",
            )
            .withColumn("month", _truncate_to_month(F.col("last_report")))
        )


def _truncate_to_month(time_col: Column) -> Column:
    return F.trunc(time_col.cast("date"), "month")


def _filter_reports_with_zone_and_time(
    reports_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    keyed_df = with_zone_key_skewed(
        reports_df.filter("fecha_reporte IS NOT NULL"), aliases_df
    )
    return keyed_df.filter("zone_key IS NOT NULL").withColumn(
        "alcaldia", F.col("zone_key")
    )

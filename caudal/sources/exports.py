"""Export plain CSV to a stable path for downstream tools.

Each export is fully written to a staging directory before its part files overwrite those with the
same names. Stale part files are truncated to the header row. Unrelated files are never modified,
so a mistyped path can't wipe out a directory.
"""

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caudal.sources.csv_files import build_csv_writer, read_csv_with_schema
from caudal.sources.files import HadoopFileSystem
from caudal.sources.tables import LoadId

MARKER_FILE = "_export.json"
_PART_FILE_GLOB = f"rows-{'[0-9]' * 6}.csv"


class CsvExport:
    """A directory of CSV files with headers, plus a completion marker that stores the schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._marker = f"{self.path}/{MARKER_FILE}"

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the export with `rows`. If staging fails, the existing export is unchanged."""
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        try:
            build_csv_writer(rows).save(staging_dir)
            self._files.replace_json(self._marker, {})
            staged_files = sorted(self._files.names(f"{staging_dir}/part-*"))
            part_files = [f"rows-{i:06d}.csv" for i in range(len(staged_files))]
            for staged_file, part_file in zip(staged_files, part_files):
                self._files.move_over(
                    f"{staging_dir}/{staged_file}", f"{self.path}/{part_file}"
                )
            for part_file in set(self._parts()) - set(part_files):
                self._files.write_text(f"{self.path}/{part_file}", _format_header(rows))
        finally:
            self._files.discard(staging_dir)
        metadata = {"schema": rows.schema.jsonValue(), "load": load and load.name}
        self._files.replace_json(self._marker, metadata)

    def read(self) -> DataFrame:
        """Read the export with its saved schema. Raise if it is missing or incomplete."""
        if not (metadata := self._finished()):
            raise FileNotFoundError(f"No finished export at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        return read_csv_with_schema(
            self.spark,
            [f"{self.path}/{part_file}" for part_file in self._parts()],
            schema,
        )

    def last_load(self) -> str | None:
        """Return the name of the load that produced the completed export."""
        return self._finished().get("load")

    def _parts(self) -> list[str]:
        return self._files.names(f"{self.path}/{_PART_FILE_GLOB}")

    def _finished(self) -> dict:
        return (
            self._files.read_json(self._marker)
            if self._files.exists(self._marker)
            else {}
        )


def export_csv(rows: DataFrame, path: str, load: LoadId | None = None) -> CsvExport:
    """Create or overwrite the CSV export at `path` and return it."""
    export = CsvExport(rows.sparkSession, path)
    export.replace(rows, load)
    return export


def _format_header(rows: DataFrame) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(rows.columns)
    return buffer.getvalue()

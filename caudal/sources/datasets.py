"""Read CSV, Parquet or stored tables and apply a declared schema, matching columns by name."""

import os
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from caudal import schemas
from caudal.functions.columns import quoted
from caudal.session import run_concurrently, create_empty_df
from caudal.sources.csv_files import read_csv_as_strings
from caudal.sources.exports import MARKER_FILE, CsvExport
from caudal.sources.files import HadoopFileSystem
from caudal.sources.keyed_tables import read_table

# The master table needs only these source columns. Other tables require every declared column.
REQUIRED_COLUMNS = {
    "demografico": ["alcaldia", "poblacion"],
    "consumo": ["alcaldia", "consumo_total"],
    "reportes": ["alcaldia"],
}


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Sequence[str] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Read a source and cast its columns to `schema`, keeping extra columns unchanged at the end.

    Columns are matched by name, ignoring case. A missing path or required column (by default, all
    declared columns are required) raises an error identifying it. Failed casts also raise unless
    `lenient` is set, in which case they become null and `mistyped` holds the raw values as JSON.
    """
    df = read_any_format(spark, path)
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_cols = [
        name for name in required_cols or schema.names if name not in source_fields
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the column {', '.join(missing_cols)}")
    field_pairs = [
        (source_fields.pop(field.name), field)
        for field in schema
        if field.name in source_fields
    ]
    extra_cols = [quoted(field.name) for field in source_fields.values()]
    cast_func = "try_cast" if lenient else "cast"
    cast_exprs = [
        f"{_build_cast_sql(source, target, cast_func)} AS {quoted(target.name)}"
        for source, target in field_pairs
    ]
    return df.selectExpr(
        *cast_exprs, *extra_cols, *[_build_cast_errors_sql(field_pairs)] * lenient
    )


def read_any_format(spark: SparkSession, path: str) -> DataFrame:
    """Detect the format at `path` (CSV export, stored table, CSV or Parquet) and read it."""
    fs = HadoopFileSystem(spark)
    if not fs.matches(path):
        raise FileNotFoundError(f"No source at {path}")
    if fs.matches(f"{path}/{MARKER_FILE}"):
        return CsvExport(spark, path).read()
    if fs.matches(f"{path}/write=*"):
        return read_table(spark, path)
    if ".csv" in path.rstrip("/").rpartition("/")[2].lower() or fs.matches(
        f"{path}/*.csv*"
    ):
        return read_csv_as_strings(spark, path)
    return spark.read.parquet(path)


def _build_cast_sql(source: StructField, target: StructField, cast_func: str) -> str:
    expr = quoted(source.name)
    if source.dataType == schemas.TEXT and target.dataType in (
        schemas.INT,
        schemas.LONG,
    ):
        # Many tools write integers as '12.0' when the column contains nulls.
        expr = f"if(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {expr})"
    return f"{cast_func}({expr} AS {target.dataType.simpleString()})"


def _build_cast_errors_sql(
    field_pairs: Sequence[tuple[StructField, StructField]],
) -> str:
    failures = ", ".join(
        f"'{target.name}', if({_build_cast_sql(source, target, 'try_cast')} IS NULL, {quoted(source.name)}, NULL)"
        for source, target in field_pairs
    )
    return f"nullif(to_json(named_struct({failures})), '{{}}') AS mistyped"


class Dataset:
    """A directory of the tables in `schemas.TABLES`, stored as NAME.parquet, NAME.csv or NAME.

    `path_overrides` maps table names to custom locations. The `aliases` table is optional.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self._paths = dict(path_overrides or {})
        self._files = HadoopFileSystem(spark)
        if unknown_tables := sorted(self._paths.keys() - schemas.TABLES.keys()):
            raise ValueError(f"There is no table named {', '.join(unknown_tables)}")

    def locate(self, name: str) -> str | None:
        """Return the table's path, or None if it is not in the dataset."""
        candidates = (
            f"{self.folder}/{name}{suffix}" for suffix in (".parquet", ".csv", "")
        )
        return self._paths.get(name) or next(
            filter(self._files.exists, candidates), None
        )

    def read(
        self,
        name: str,
        required_cols: Sequence[str] | None = None,
        lenient: bool = False,
    ) -> DataFrame:
        """Read a table with its declared schema. See `read_source`."""
        path = self.locate(name)
        schema = schemas.TABLES[name]
        if path is not None:
            required_cols = required_cols or REQUIRED_COLUMNS.get(name)
            return read_source(self.spark, path, schema, required_cols, lenient)
        if name == "aliases":
            return create_empty_df(self.spark, schema)
        raise FileNotFoundError(f"No {name}.parquet or {name}.csv in {self.folder}")

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables, listing and inspecting their files concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.read, name) for name in names]
        )

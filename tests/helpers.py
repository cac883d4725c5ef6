"""Helpers for building small test datasets and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caudal import schemas
from caudal.queries.statements import load_statement
from caudal.session import with_settings

settings = with_settings


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write `rows` to one Parquet file with the schema of `table`. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table])), path
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows and return its path. Other tables are written empty."""
    for table in schemas.TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(folder: str, sql: str, filters: dict[str, str] | None = None) -> pa.Table:
    """Run `sql` on a dataset in DuckDB. `filters` maps table names to row predicates."""
    with duckdb.connect() as conn:
        for table in schemas.TABLES:
            view_sql = f"FROM '{folder}/{table}.parquet' WHERE {(filters or {}).get(table, 'true')}"
            conn.sql(f"CREATE VIEW {table} AS {view_sql}")
        return conn.sql(sql).to_arrow_table()


def run_reference_query(folder: str, name: str) -> pa.Table:
    return run_sql(folder, load_statement(name))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order that is largely insensitive to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    column_order = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )

    def to_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(
        rows, key=lambda row: [to_sort_key(row[index]) for index in column_order]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


# Force small inputs onto the execution paths of large ones, in a time zone with daylight saving.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

"""Helpers for building small synthetic corpora and comparing reports with their reference SQL."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.bm25 import Bm25Index, build_weighted_postings
from caudal.llm.queries import get_report_sql
from caudal.session import create_small_df

_SYLLABLES = "ba co de fi gu la me ni po ru sa te vi ño zé".split()

# Column names the operators use internally, one differing only by case, and some hard to quote.
CLASHING_COLUMNS = [
    "row",
    "key",
    "hash",
    "found",
    "count",
    "_salt",
    "_other_0",
    "TEXT",
    "a.b",
    "a.b",
    "`",
]


def prose(words: int, seed: object) -> str:
    """Generate a text of random words that rarely overlap with those from another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def build_bm25_index(
    spark: SparkSession, entries: list[list[bytes]], **index_options
) -> Bm25Index:
    """Build a BM25 index over word lists, using each list's position as its entry ID."""
    entries_df = create_small_df(
        spark, list(enumerate(entries)), "entry long, words array<binary>"
    )
    postings_df = entries_df.join(
        build_weighted_postings(entries_df.repartition(3)), "entry", "left"
    ).orderBy("entry")
    return Bm25Index(
        postings_df.toArrow()["postings"].combine_chunks(), **index_options
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CLASHING_COLUMNS, *extra_columns]),
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    start = df.columns.index(CLASHING_COLUMNS[0])
    assert df.columns[start : start + len(CLASHING_COLUMNS)] == CLASHING_COLUMNS
    assert {row[start : start + len(CLASHING_COLUMNS)] for row in df.collect()} == {
        ("mine",) * len(CLASHING_COLUMNS)
    }


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_report(folder: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(get_report_sql(name)).to_arrow_table()

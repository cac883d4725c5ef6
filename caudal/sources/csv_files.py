"""Read and write UTF-8 RFC 4180 CSV with headers. Quoted fields may contain any character.

In multiLine mode, Spark's CSV reader uses a single task per file, and an unclosed quote silently
consumes subsequent rows. External files are therefore read as text, which is splittable. A line
continues the previous record if an odd number of quotes precedes it in the file. Single-line
records are parsed into fields immediately; only the remaining lines need to be reassembled.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caudal.functions.columns import quoted
from caudal.operators.unions import union_all
from caudal.session import materialize, write_out
from caudal.sources.files import HadoopFileSystem

# Values treated as null in external files.
NULL_VALUES = ("", "NA", "NaN")

_DIALECT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads a quoted empty string as null unless nullValue is set to something else.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": "\ufffe"}

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_TRIMMED_LINE_SQL = r"trim(TRAILING '\r' FROM value)"
# A quoted field spanning more lines than this is assumed to result from two unclosed quotes.
MAX_RECORD_LINES = 100_000


def build_csv_writer(rows: DataFrame, missing: str = "") -> DataFrameWriter:
    """Return a CSV writer that outputs one file per partition and writes nulls as `missing`."""
    return rows.write.format("csv").options(**_WRITE_OPTIONS, nullValue=missing)


def read_csv_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read `build_csv_writer` output with the given schema, failing on malformed rows."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv(list(paths), multiLine=True, mode="FAILFAST")


def read_csv_as_strings(
    spark: SparkSession, path: str, missing: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read a CSV file or directory as string columns, using each file's header for column names.

    Files are parsed once, with one task per block, and staged as Parquet in the checkpoint
    directory. Unbalanced quotes or an incorrect field count raise an error identifying the
    file. Blank lines are skipped.
    """
    if not HadoopFileSystem(spark).matches(path):
        raise FileNotFoundError(f"No CSV file at {path}")
    raw_lines = _read_lines(spark, path)
    sample_header = raw_lines.filter("block = 0").first()
    if sample_header is None:
        raise ValueError(f"No CSV header in {path}")
    fields = [f"field_{i}" for i in range(len(_parse_header(sample_header.value)))]
    # Input splits can differ between reads, so materialize once to keep line IDs stable.
    lines = write_out(_split_fields(raw_lines, fields))
    block_stats = materialize(_summarize_blocks(lines))
    # Safe to broadcast: one row per block is no larger than Spark's own list of input splits.
    header_line_ids = F.broadcast(
        block_stats.filter("block = 0").selectExpr("first_line AS line")
    )
    headers = _restore_raw_lines(lines.join(header_line_ids, "line", "semi"), fields)
    files = _validate_files(
        union_all(block_stats, headers.selectExpr("file", "value AS header"))
    )
    files_by_header = defaultdict(list)
    for file in files:
        files_by_header[_parse_header(file.header)].append(file.file)
    _check_same_columns(files_by_header)

    data_lines = lines.join(header_line_ids, "line", "anti")
    parsed = data_lines.filter("value IS NULL")
    unparsed = data_lines.filter("value IS NOT NULL")
    if any(file.odd_lines for file in files):
        quoted_line_ids = write_out(_find_lines_inside_quotes(unparsed, block_stats))
        if not quoted_line_ids.isEmpty():
            unparsed = unparsed.unionByName(
                _restore_raw_lines(parsed.join(quoted_line_ids, "line", "semi"), fields)
            )
            parsed = parsed.join(quoted_line_ids, "line", "anti")
        unparsed = _joined_records(
            unparsed.join(F.broadcast(block_stats), ["file", "block"])
        )
    records = parsed.select("file", *fields).unionByName(
        write_out(_parse_records(unparsed, fields))
    )
    dfs = []
    for header, uris in files_by_header.items():
        df = (
            records.filter(F.col("file").isin(uris))
            if len(files_by_header) > 1
            else records
        )
        dfs.append(df.select(*map(_unquote_field, fields)).toDF(*header))
    string_df = union_all(*dfs)
    return string_df.select(
        *[_null_if_missing(name, missing).alias(name) for name in string_df.columns]
    )


def read_csv_infer_schema(
    spark: SparkSession, path: str, missing: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read CSV and infer each column's type as bigint, double or string.

    Inference scans every row and ignores missing values.
    """
    string_df = read_csv_as_strings(spark, path, missing)
    type_ranks = string_df.agg(
        *[F.max(_infer_type_rank(name)) for name in string_df.columns]
    ).first()
    type_by_rank = {0: "bigint", 1: "double"}
    return string_df.select(
        *[
            F.col(quoted(name)).cast(type_by_rank.get(rank, "string")).alias(name)
            for name, rank in zip(string_df.columns, type_ranks)
        ]
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `file`, `block`, `line` (increasing ID), `value` and `odd` (quote parity)."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )


def _parse_header(header: str) -> tuple[str, ...]:
    names = next(csv.reader(header.removeprefix("\ufeff").splitlines()), [])
    return tuple(name.strip() for name in names)


def _split_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split complete records into `fields` (still quoted) and `ending`, setting `value` to null."""
    is_record = (
        f"text != '' AND size(found) = {len(fields)} AND array_join(found, ',') = text"
    )
    return (
        rows.withColumn("text", F.expr(_TRIMMED_LINE_SQL))
        .withColumn(
            "found",
            F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_FIELD_PATTERN)),
        )
        .withColumn("is_record", F.expr(is_record))
        .selectExpr(
            *rows.drop("value").columns,
            "if(is_record, NULL, value) AS value",
            r"repeat('\r', octet_length(value) - octet_length(text)) AS ending",
            *[
                f"if(is_record, found[{i}], NULL) AS {field}"
                for i, field in enumerate(fields)
            ],
        )
    )


def _restore_raw_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Restore each line's original `value` from before `_split_fields`."""
    raw_line = F.concat(F.concat_ws(",", *fields), "ending")
    return lines.withColumn("value", F.coalesce("value", raw_line))


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's line ID range and its file's odd-quote line counts in and before it."""
    running_total = F.sum("odd_lines").over(Window.partitionBy("file").orderBy("block"))
    return (
        lines.groupBy("file", "block")
        .agg(
            F.min("line").alias("first_line"),
            F.max("line").alias("last_line"),
            F.sum("odd").alias("odd_lines"),
        )
        .withColumn("odd_before", running_total - F.col("odd_lines"))
    )


def _validate_files(block_stats: DataFrame) -> list[Row]:
    agg_exprs = F.max("header").alias("header"), F.sum("odd_lines").alias("odd_lines")
    files = sorted(block_stats.groupBy("file").agg(*agg_exprs).collect())
    for file in files:
        if file.odd_lines % 2:
            raise ValueError(f"{unquote(file.file)} has a quote that is never closed")
    return files


def _find_lines_inside_quotes(unparsed: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Return the IDs of lines that parsed as complete records but are inside a quoted field.

    Only `unparsed` lines can have an odd quote count, so look for gaps in their IDs while a quote
    is open.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    boundaries = union_all(
        block_stats.selectExpr(
            "file", "block", "first_line - 1 AS line", "odd_before AS odd"
        ),
        unparsed.select("file", "block", "line", "odd"),
        block_stats.selectExpr("file", "block", "last_line + 1 AS line", "0 AS odd"),
    )
    exceeds_limit = F.col("next_line") - F.col("line") > MAX_RECORD_LINES
    gap_line_ids = F.when(exceeds_limit, _unclosed_quote_error()).otherwise(
        F.expr("sequence(line + 1, next_line - 1)")
    )
    return (
        boundaries.withColumn("odd_so_far", F.sum("odd").over(block_window))
        .withColumn("next_line", F.lead("line").over(block_window))
        .filter("odd_so_far % 2 = 1 AND next_line > line + 1")
        .select(F.explode(gap_line_ids).alias("line"))
    )


def _joined_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records delimited by pairs of odd-quote lines, even across blocks."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines_with_counts = lines.withColumn(
        "odd_so_far", F.col("odd_before") + F.sum("odd").over(block_window)
    )
    is_single_line = F.expr("odd = 0 AND odd_so_far % 2 = 0")
    record_window = Window.partitionBy("file", "record").orderBy("block", "line")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    quote_error = _unclosed_quote_error()
    multiline_records = (
        lines_with_counts.filter(~is_single_line)
        .withColumn("record", F.expr("(odd_so_far - 1) div 2"))
        .withColumn("place", F.row_number().over(record_window))
        .filter(F.col("place") <= MAX_RECORD_LINES + 1)
        .groupBy("file", "record")
        .agg(
            F.when(F.count("*") > MAX_RECORD_LINES, quote_error)
            .otherwise(record_text)
            .alias("value")
        )
    )
    return (
        lines_with_counts.filter(is_single_line)
        .select("file", "value")
        .unionByName(multiline_records.drop("record"))
    )


def _unclosed_quote_error() -> Column:
    return F.raise_error(F.concat("file", F.lit(" has a quote that is never closed")))


def _parse_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse records into `file` and `fields`, failing on malformed rows or a wrong field count."""
    validation_sql = f"""
        if(value IS NULL, file, raise_error(
            file || ' has a row that is not {len(fields)} fields: ' || left(value, 200)))
    """
    non_empty = records.selectExpr("file", f"{_TRIMMED_LINE_SQL} AS value").filter(
        "value != ''"
    )
    return _split_fields(non_empty, fields).selectExpr(
        f"{validation_sql} AS file", *fields
    )


def _unquote_field(field: str) -> Column:
    unquoted = F.expr(
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return F.when(F.col(field).startswith('"'), unquoted).otherwise(F.col(field))


def _check_same_columns(files_by_header: dict[tuple[str, ...], list[str]]) -> None:
    all_columns = {name.lower() for header in files_by_header for name in header}
    for header, uris in files_by_header.items():
        columns = {name.lower() for name in header}
        if not columns or len(columns) < len(header):
            raise ValueError(
                f"{uris[0]} must start with a header of distinct column names"
            )
        if columns != all_columns:
            raise ValueError(
                f"{uris[0]} lacks the column {', '.join(sorted(all_columns - columns))}"
            )


def _null_if_missing(name: str, missing: Sequence[str]) -> Column:
    column = F.col(quoted(name))
    return F.when(~column.isin(*missing), column)


def _infer_type_rank(name: str) -> Column:
    """Return 0 for integers that fit in a bigint, 1 for other numbers and 2 for strings."""
    column = F.col(quoted(name))
    return (
        F.when(
            column.rlike(_INTEGER_PATTERN) & column.try_cast("bigint").isNotNull(), 0
        )
        .when(column.rlike(_NUMBER_PATTERN), 1)
        .when(column.isNotNull(), 2)
    )

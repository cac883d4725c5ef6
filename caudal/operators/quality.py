"""Column profiling and data quality checks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import quoted
from caudal.functions.numbers import sum_or_zero
from caudal.functions.times import epoch_micros
from caudal.operators.unions import union_all

_TYPE_LABELS = {"bigint": "integer", "double": "decimal"}
_PROFILE_VALUE_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_INTEGER_ENCODERS = {"date": F.unix_date, "timestamp_ntz": epoch_micros}


class Rule(NamedTuple):
    """A rule on one column, with the SQL aggregate that counts its violations."""

    column: str
    name: str
    violations: str


def not_null(column: str) -> Rule:
    """Require non-null values. Empty strings are allowed."""
    return Rule(column, "not_null", f"count_if({quoted(column)} IS NULL)")


def unique(column: str) -> Rule:
    """Require unique values, ignoring nulls."""
    return Rule(
        column, "unique", f"count({quoted(column)}) - count(DISTINCT {quoted(column)})"
    )


def max_length(column: str, limit: int) -> Rule:
    """Require strings to be at most `limit` code points long."""
    return Rule(column, "max_length", f"count_if(length({quoted(column)}) > {limit})")


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass over `df`."""
    result_structs = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.expr(rule.violations).alias("violations"),
        )
        for rule in rules
    ]
    result_df = df.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
    return result_df.withColumn("passed", F.col("violations") == 0)


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Validate `df` against `rules` and raise a ValueError listing any that fail."""
    counts = df.selectExpr(*[rule.violations for rule in rules]).first()
    failures = [
        f"{rule.name} on {rule.column}: {n}" for rule, n in zip(rules, counts) if n
    ]
    if failures:
        raise ValueError(f"Rows break the table's rules ({'; '.join(failures)})")


def profile_values(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and total string length.

    All columns are profiled with a single scan and a single shuffle of their distinct values.
    """
    unpivoted_df = df.select(
        F.posexplode(F.array(*[_encode_profile_value(*column) for column in df.dtypes]))
    )
    value_counts = unpivoted_df.groupBy(
        "pos", "col.whole", "col.real", "col.text"
    ).count()
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    position, frequency = F.col("pos"), F.col("count")
    is_missing = F.expr("whole IS NULL AND real IS NULL AND text IS NULL")
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[position]
    return (
        union_all(value_counts, column_positions.selectExpr("int(id) AS pos"))
        .groupBy("pos")
        .agg(
            F.lit(df.columns)[position].alias("column_name"),
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(F.when(is_missing, frequency)).alias("missing"),
            F.count_if(~is_missing).alias("distinct_values"),
            F.when(is_string, sum_or_zero(F.length("text") * frequency)).alias(
                "total_chars"
            ),
        )
        .drop("pos")
    )


def _encode_profile_value(name: str, dtype: str) -> Column:
    """Encode any column in a common struct, using the cheapest of bigint, double or string."""
    value = F.col(quoted(name))
    if dtype in _INTEGER_ENCODERS:
        value = _INTEGER_ENCODERS[dtype](value)
        dtype = "bigint"
    target_field = {"int": "whole", "bigint": "whole", "double": "real"}.get(
        dtype, "text"
    )
    field_values = dict.fromkeys(_PROFILE_VALUE_TYPES, F.lit(None)) | {
        target_field: value
    }
    return F.struct(
        *[
            field_values[field].cast(field_type).alias(field)
            for field, field_type in _PROFILE_VALUE_TYPES.items()
        ]
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type, row count, null count and sum (if numeric)."""
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(_TYPE_LABELS.get(dtype, "text")).alias("kind"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS missing"),
            F.expr(
                f"sum(double({quoted(name) if dtype in _TYPE_LABELS else 'NULL'})) AS total"
            ),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )

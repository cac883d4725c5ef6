"""Helpers for referencing, quoting and casting columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def cast_to_field_sql(expression: str, field: StructField) -> str:
    """Return SQL that casts `expression` to the field's type and aliases it to the field's name."""
    return (
        f"CAST({expression} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
    )


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value

"""Column expressions for text normalization and tokenization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column

# ASCII whitespace: the characters that `\s` matches in Spark and that `bytes.split` splits on.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column(text), F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(column(text), ascii_uppercase, ascii_lowercase)


def split_words(text: ColumnOrName) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(or_empty(text), r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

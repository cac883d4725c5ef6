"""Normalization of names and labels."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName


def _build_accent_map() -> dict[str, str]:
    """Map each precomposed uppercase Latin letter to the base letter of its NFD decomposition."""
    latin_blocks = chain(
        range(0x00C0, 0x0250), range(0x1E00, 0x1F00), range(0x212A, 0x212C)
    )
    uppercase = (letter for letter in map(chr, latin_blocks) if letter.isupper())
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in uppercase
    }
    return {letter: base for letter, base in base_letters.items() if letter != base}


_ACCENT_MAP = _build_accent_map()


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase, strip accents, and collapse and trim whitespace. Empty results become null."""
    uppercase = F.upper(name)
    translated = F.translate(
        uppercase, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    is_ascii = F.octet_length(name) == F.length(name)
    unaccented = F.when(is_ascii, uppercase).otherwise(
        F.regexp_replace(translated, r"\p{M}+", "")
    )
    return F.nullif(F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " ")), F.lit(""))


def slug(label: ColumnOrName) -> Column:
    """Remove spaces from a label for use as a tag."""
    return F.replace(label, F.lit(" "), F.lit(""))


def or_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with 'unknown'."""
    return F.coalesce(label, F.lit("unknown"))

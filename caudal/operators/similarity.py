"""Fuzzy name matching using an equi-join on blocking keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.joins import salted_join

# Tags for name variants. A positive tag is the position of a wildcard character.
_SHORTENED, _WHOLE = -1, 0
# Variants of a name with one character deleted, or with leading or trailing words removed.
_DELETE_CHARACTER_SQL = "overlay(name PLACING '' FROM place FOR 1)"
_DELETE_WORDS_SQL = "array(substring(name, 1, place - 1), substring(name, place + 1))"


def find_fuzzy_matches(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    """Return matching pairs of `name` and `match` with their Levenshtein `distance`.

    Both inputs have one column of distinct names. Two names match if they differ by one inserted,
    deleted or replaced character, or if one is the other with whole words added at one end.

    Blocking keys are generated for each name and its shortened variants. A key matches either one
    full name or the names that differ at one position, which the alphabet size bounds. Any number
    of names can share a shortened variant, such as a common first word, so that side of each join
    is salted to handle skew.
    """
    left = _generate_blocking_keys(names.toDF("name"))
    right = _generate_blocking_keys(reference_names.toDF("name"))
    right = right.withColumnRenamed("name", "match")
    longer_or_equal_matches = salted_join(
        right.filter(f"tag != {_WHOLE}"),
        left.filter(f"tag != {_SHORTENED}"),
        ["signature"],
        "inner",
    )
    shorter_matches = salted_join(
        left.filter(f"tag = {_SHORTENED}"),
        right.filter(f"tag = {_WHOLE}"),
        ["signature"],
        "inner",
    )
    return (
        longer_or_equal_matches.select("name", "match")
        .union(shorter_matches.select("name", "match"))
        .distinct()
        .withColumn("distance", F.levenshtein("name", "match"))
        .filter(
            f"distance = 1 OR {_has_prefix_or_suffix_sql('name', 'match')} OR {_has_prefix_or_suffix_sql('match', 'name')}"
        )
    )


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Explode each `name` into one row per variant, with its `tag` and blocking key (`signature`).

    Shortened variants are hashed the same way as full names so that the two can be joined.
    """
    variants_sql = f"""
        CASE WHEN place = 0 THEN array(struct({_WHOLE} AS tag, name AS form))
        ELSE concat(
            transform(array(place, {_SHORTENED}),
                      it -> struct(it AS tag, {_DELETE_CHARACTER_SQL} AS form)),
            if(substring(name, place, 1) = ' ',
               transform({_DELETE_WORDS_SQL}, words -> struct({_SHORTENED} AS tag, words AS form)),
               array()))
        END
    """
    return (
        names.selectExpr("name", "explode(sequence(0, length(name))) AS place")
        .selectExpr("name", f"inline({variants_sql})")
        .selectExpr(
            "name", "tag", f"xxhash64(greatest(tag, {_WHOLE}), form) AS signature"
        )
    )


def _has_prefix_or_suffix_sql(longer_col: str, shorter_col: str) -> str:
    return f"startswith({longer_col}, {shorter_col} || ' ') OR endswith({longer_col}, ' ' || {shorter_col})"

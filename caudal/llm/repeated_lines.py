"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices.

Two Bloom filters over the line hashes identify candidate duplicates. Only the candidates are
shuffled, to compare their text and find the first document containing each line. False positives
therefore add processing time but never cause a line to be dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.bloom import TwiceSeen
from caudal.llm.frames import (
    join_to_docs,
    preserve_other_columns,
    row_key,
    checkpoint_to_storage,
)
from caudal.llm.texts import WHITE_SPACE, ascii_lower, let, or_empty
from caudal.operators.joins import salted_join

MIN_CHARS = 10
BROADCAST_BYTES = 64 * 2**20


@preserve_other_columns("doc_id", "text")
def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Drop lines from `text` whose dedup key also appears in a document with a smaller `doc_id`.

    Text is split on line feeds. The dedup key is the line with surrounding whitespace trimmed and
    A-Z lowercased. Lines with keys shorter than `min_chars` are always kept. Adds `n_lines` (before
    deduplication) and `n_dropped`. If the Bloom filter (two bytes per line) exceeds
    `broadcast_bytes`, it stays distributed and is probed by joining on hashes, with the same result.

    All rows are returned. Null or empty text counts as one empty line and is left unchanged.
    Duplicates within a document, or across rows with the same `doc_id`, are ignored. Rows with a
    null `doc_id` keep all their lines and don't affect other rows.
    """
    docs_with_id = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    candidates_df = checkpoint_to_storage(
        find_duplicate_line_candidates(docs_with_id, min_chars, broadcast_bytes)
    )
    duplicate_keys_df = (
        candidates_df.groupBy("key")
        .agg(
            F.min("row.doc_id").alias("first_id"), F.max("row.doc_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    dropped_lines_df = (
        salted_join(candidates_df, duplicate_keys_df, ["key"], "inner")
        .filter("first_id < row.doc_id")
        .groupBy("row")
        .agg(F.collect_set("line").alias("dropped"))
    )
    has_duplicates = F.col("dropped").isNotNull()
    return (
        join_to_docs(docs, checkpoint_to_storage(dropped_lines_df))
        .withColumns(
            {
                "text": F.when(
                    has_duplicates, let(_split_lines(), _join_remaining_lines)
                ).otherwise(F.col("text")),
                "n_lines": F.size(_split_lines()).cast("long"),
                "n_dropped": F.when(has_duplicates, F.size("dropped"))
                .otherwise(0)
                .cast("long"),
            }
        )
        .drop("dropped")
    )


def find_duplicate_line_candidates(
    docs: DataFrame, min_chars: int, broadcast_bytes: int
) -> DataFrame:
    """Return `row`, `line` index and `key` for all duplicate lines, plus a few false positives."""
    lines_df = _explode_keyed_lines(
        docs.select(row_key(), "text"), min_chars
    ).withColumn("hash", F.xxhash64("key"))
    hashes_df = checkpoint_to_storage(lines_df.drop("key"))
    bloom_filter = TwiceSeen.of(hashes_df)
    if bloom_filter.size_in_bytes <= broadcast_bytes:
        return bloom_filter.suspects(lines_df, broadcast=True).drop("hash")

    candidates_by_row = bloom_filter.suspects(hashes_df, broadcast=False).groupBy("row")
    candidate_docs = join_to_docs(
        docs, candidates_by_row.agg(F.collect_set("line").alias("places")), "inner"
    )
    candidate_lines = let(
        _split_lines(),
        lambda all_lines: F.transform(
            "places",
            lambda pos: F.struct(
                pos.alias("line"), _dedup_key(all_lines[pos]).alias("key")
            ),
        ),
    )
    return candidate_docs.select(row_key(), "text", "places").select(
        "row", F.inline(candidate_lines)
    )


def _explode_keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.select("row", F.posexplode(_split_lines()).alias("line", "text"))
        .filter(F.length(F.btrim("text", F.lit(WHITE_SPACE))) >= min_chars)
        .select("row", "line", _dedup_key(F.col("text")).alias("key"))
    )


def _dedup_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _split_lines() -> Column:
    return F.split(or_empty("text"), "\n")


def _join_remaining_lines(lines: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return F.array_join(F.transform(remaining_positions, lambda pos: lines[pos]), "\n")

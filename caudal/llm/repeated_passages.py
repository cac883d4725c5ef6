"""Passage-level deduplication across documents, using sharded Aho-Corasick automata.

A *window* is a sequence of `window` consecutive words; words are split on ASCII whitespace and
compared without normalization. The algorithm has three stages:

1. **Partition.** Scan every document once. A window's *anchor* is the minimum hash of its shorter
   word n-grams, so identical windows have the same anchor (Schleimer, Wilkerson and Aiken,
   "Winnowing", 2003). An anchor found in at least two documents is assigned to one bucket (the
   `home` column), which handles all its windows. Text with any other anchor cannot match and is
   filtered out.
2. **Verify.** Compare the distinct chunks in each bucket word by word. Keep the maximal repeated
   passages whose windows always occur together, each with the first document that contains it.
3. **Locate.** In each shard, compile the passages into a word-level automaton and scan the shard's
   chunks with it to find every occurrence.

Hashes are used only for partitioning, so the result is exact. No automaton is broadcast, and the
amount of distinct text per bucket is bounded: hot anchors are repartitioned by full-window hash,
and the copies of a frequent passage are salted across several shards with identical automata.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caudal.llm.batches import batched_udf, map_rows
from caudal.llm.frames import (
    join_to_docs,
    preserve_other_columns,
    only,
    row_key,
    checkpoint_to_storage,
)
from caudal.llm.texts import WHITE_SPACE, utf8
from caudal.operators.joins import salted_join
from caudal.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

WINDOW_WORDS = 50
# Anchors with more occurrences than this are hot. Also the target copies of a text per shard.
HOT_ANCHOR_THRESHOLD = 64
# Maximum adjacent windows of a document per bucket, in the first pass and in the hot-anchor pass.
_BUCKET_SIZE = 512
_HOT_BUCKET_SIZE = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE_MASK = bytes(chr(code) not in WHITE_SPACE for code in range(256))


@preserve_other_columns("doc_id", "text")
def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove from `text` every word in a window that also occurs under a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed`, and `removed`: the zero-based, end-exclusive
    (start, end) ranges of removed words. Windows are matched against the original input, and
    whitespace between the remaining words is preserved.

    Every row is returned. Null, empty and short texts are unchanged. Repeats within a document, or
    across rows with the same `doc_id`, are ignored. Rows with a null `doc_id` are unchanged and do
    not cause removals from other rows.
    """
    duplicates = find_passage_occurrences(docs, window, crowd).filter(
        "first_id < row.doc_id"
    )
    duplicate_ranges = duplicates.groupBy("row").agg(
        F.collect_set(F.array("start", "end")).alias("found")
    )
    remove_ranges_udf = batched_udf(
        _remove_word_ranges,
        "kept binary, n_words long, n_removed long, removed array<struct<start: int, end: int>>",
    )
    return (
        join_to_docs(docs, duplicate_ranges)
        .withColumn("found", remove_ranges_udf(utf8("text"), "found"))
        .withColumn("text", F.coalesce(F.col("found.kept").cast("string"), "text"))
        .select(*docs.columns, "found.n_words", "found.n_removed", "found.removed")
    )


def find_passage_occurrences(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Find all occurrences of passages of at least `window` words shared by multiple documents.

    Returns `row` (which includes `doc_id`), the word range from `start` to `end` (exclusive), and
    `first_id`, the smallest `doc_id` containing the passage. Occurrences may overlap.
    """
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd must be at least 1")
    chunks = _partition_candidate_chunks(only(docs, "doc_id", "text"), window, crowd)
    passages = _verify_passages(chunks, window).select(
        "home",
        F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard"),
        "text",
        "first_id",
    )
    passages_then_chunks = (
        passages.unionByName(chunks, allowMissingColumns=True)
        .repartition("home", "shard")
        .sortWithinPartitions("home", "shard", F.col("first_id").isNull())
    )
    dtypes = dict(passages_then_chunks.dtypes)
    return map_rows(
        passages_then_chunks,
        _locate,
        f"row {dtypes['row']}, start int, end int, first_id {dtypes['first_id']}",
    )


def _partition_candidate_chunks(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """Assign a bucket and shard to each chunk (row, start, text) that may have a repeated window."""
    full_texts = docs.filter(F.col("doc_id").isNotNull()).select(
        row_key(), F.lit(0).alias("start"), utf8("text").alias("text")
    )
    chunks = _find_candidate_chunks(
        full_texts, window, max(window // 3, 1), crowd, _BUCKET_SIZE
    )
    hot_chunks = chunks.filter(F.col("home").isNull()).select(full_texts.columns)
    if hot_chunks.isEmpty():
        return chunks
    rebucketed_chunks = _find_candidate_chunks(
        hot_chunks, window, window, crowd, _HOT_BUCKET_SIZE
    )
    return chunks.filter(F.col("home").isNotNull()).unionByName(rebucketed_chunks)


def _find_candidate_chunks(
    texts: DataFrame, window: int, anchor: int, crowd: int, bucket_size: int
) -> DataFrame:
    """Extract the chunks of `texts` whose anchors (`anchor` words long) occur in multiple documents.

    A hot anchor shorter than a window can appear in an unbounded number of distinct texts, so its
    chunks are not assigned a bucket (`home` is null).
    """
    anchor_runs_udf = batched_udf(
        partial(_find_anchor_runs, window=window, anchor=anchor),
        "offset array<int>, windows array<int>, anchor array<long>",
    )
    runs_by_text = texts.select("row", "start", anchor_runs_udf("text").alias("found"))
    anchor_runs = checkpoint_to_storage(
        runs_by_text.select("row", "start", "found.*")
    ).select("row", "start", F.inline(F.arrays_zip("offset", "windows", "anchor")))
    # Derive the bucket ID from one occurrence of the anchor to co-locate a long passage's anchors.
    position_hash = F.xxhash64("row", "start", F.floor(F.col("offset") / bucket_size))
    n_shards = F.least(
        F.ceil(F.col("copies") / crowd),
        F.lit(get_shuffle_partitions(texts.sparkSession)),
    )
    shared_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(
            (F.min("row.doc_id") < F.max("row.doc_id")).alias("recurs"),
            F.count("*").alias("copies"),
            F.min(position_hash).alias("home"),
        )
        .filter("recurs")
        .select(
            "anchor",
            F.when(
                (F.col("copies") <= crowd) | (anchor == window), F.col("home")
            ).alias("home"),
            n_shards.alias("shards"),
        )
    )
    assignment = F.array(
        "offset", "windows", "home", F.pmod(F.xxhash64("row", "start"), "shards")
    )
    assignments = (
        salted_join(anchor_runs, shared_anchors, ["anchor"], "inner")
        .groupBy("row", "start")
        .agg(F.collect_set(assignment).alias("marks"))
    )
    split_chunks_udf = batched_udf(
        partial(_split_into_chunks, window=window),
        "array<struct<offset: int, text: binary, home: long, shard: int>>",
    )
    return checkpoint_to_storage(
        texts.join(assignments.hint("shuffle_hash"), ["row", "start"])
        .select("row", "start", F.inline(split_chunks_udf("text", "marks")))
        .selectExpr("row", "start + offset AS start", "text", "home", "shard")
    )


def _find_anchor_runs(text: bytes, window: int, anchor: int) -> tuple:
    """Run-length encode the window anchors as (start offsets, window counts, anchors)."""
    words = text.split()
    if len(words) < window:
        return [], [], []
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = _rolling_reduce(
        word_hashes,
        anchor,
        lambda left, right: (left ^ (left >> 29)) * _HASH_MULTIPLIER + right,
    )
    anchors = _rolling_reduce(
        ngram_hashes.view(np.int64), window - anchor + 1, np.minimum
    )
    boundaries = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True]).astype(
        np.int32
    )
    return boundaries[:-1], boundaries[1:] - boundaries[:-1], anchors[boundaries[:-1]]


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining spans of doubling length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _split_into_chunks(text: bytes, marks: list[list], window: int) -> list[tuple]:
    """Return one chunk per run of consecutive windows in `marks` assigned to the same bucket."""
    runs = []
    for offset, n_windows, bucket, shard in sorted(marks, key=itemgetter(0)):
        if runs and runs[-1]["end"] == offset and runs[-1]["home"] == bucket:
            runs[-1]["end"] += n_windows
        else:
            runs.append(
                {
                    "start": offset,
                    "end": offset + n_windows,
                    "home": bucket,
                    "shard": shard,
                }
            )
    words = text.split()
    return [
        (start, b" ".join(words[start : end + window - 1]), bucket, shard)
        for start, end, bucket, shard in map(dict.values, runs)
    ]


def _verify_passages(chunks: DataFrame, window: int) -> DataFrame:
    """Return each bucket's repeated passages, with their smallest `doc_id` and highest shard."""
    distinct_chunks = chunks.groupBy("home", "text").agg(
        F.min("row.doc_id").alias("first_id"),
        F.max("row.doc_id").alias("last_id"),
        F.max("shard").alias("last_shard"),
    )

    def verify_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for bucket, bucket_rows in groupby(rows, itemgetter("home")):
            for text, source_chunks in _find_maximal_passages(
                list(bucket_rows), window
            ).items():
                first_id = min(chunk["first_id"] for chunk in source_chunks)
                if any(chunk["last_id"] > first_id for chunk in source_chunks):
                    yield bucket, text, first_id, max(
                        chunk["last_shard"] for chunk in source_chunks
                    )

    return map_rows(
        distinct_chunks.repartition("home").sortWithinPartitions("home"),
        verify_partition,
        f"home long, text binary, first_id {dict(distinct_chunks.dtypes)['first_id']}, last_shard int",
    )


def _find_maximal_passages(chunks: list[dict], window: int) -> dict[bytes, list[dict]]:
    """Map each maximal passage whose windows always occur together to the chunks containing it.

    Two adjacent windows are merged if the pair occurs as often as each window does individually.
    """
    tokenized_chunks = [chunk["text"].split() for chunk in chunks]
    word_ids = defaultdict(count().__next__)
    window_ids = defaultdict(count(1).__next__)
    windows = [0]
    for words in tokenized_chunks:
        packed = np.fromiter(map(word_ids.__getitem__, words), np.int32).tobytes()
        window_bytes = 4 * window
        ends = range(window_bytes, len(packed) + 1, 4)
        windows += [window_ids[packed[end - window_bytes : end]] for end in ends]
        windows.append(0)

    left_ids = np.array(windows[:-1])
    right_ids = np.array(windows[1:])
    _, pair_ids, pair_counts = np.unique(
        left_ids << 32 | right_ids, return_inverse=True, return_counts=True
    )
    window_counts = np.bincount(windows)
    is_boundary = (pair_counts[pair_ids] != window_counts[left_ids]) | (
        pair_counts[pair_ids] != window_counts[right_ids]
    )

    chunks_by_passage, offset = defaultdict(list), 0
    for chunk, words in zip(chunks, tokenized_chunks):
        n_pairs = max(len(words) - window + 1, 0) + 1
        boundaries = np.flatnonzero(is_boundary[offset : offset + n_pairs]).tolist()
        offset += n_pairs
        for start, end in zip(boundaries, boundaries[1:]):
            chunks_by_passage[b" ".join(words[start : end + window - 1])].append(chunk)
    return chunks_by_passage


def _locate(rows: Iterator[dict]) -> Iterator[tuple]:
    """Scan each shard's chunks with an automaton of its passages, which must be sorted first."""
    for _, shard_rows in groupby(rows, itemgetter("home", "shard")):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        vocabulary = defaultdict(count(1).__next__)
        for row in shard_rows:
            words = row["text"].split()
            if row["first_id"] is not None:
                word_ids = tuple(map(vocabulary.__getitem__, words))
                automaton.add_word(word_ids, (len(words), row["first_id"]))
            elif len(automaton):
                automaton.make_automaton()
                word_ids = tuple(map(vocabulary.get, words, repeat(0)))
                for last_index, (length, first_id) in automaton.iter(word_ids):
                    end = row["start"] + last_index + 1
                    yield row["row"], end - length, end, first_id


def _remove_word_ranges(text: bytes, ranges: list[list[int]] | None) -> tuple:
    """Remove word ranges and return (text or None if unchanged, n_words, n_removed, ranges)."""
    in_word = np.frombuffer(b"\0%b\0" % text.translate(_WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    removed = _merge_ranges(ranges or [])
    segments, offset = [], 0
    for start, end in removed:
        if end < len(starts):
            segments.append(text[offset : starts[start]])
            offset = starts[end]
        else:
            segments.append(text[offset : ends[start - 1] if start else 0])
            offset = len(text)
    n_removed = sum(end - start for start, end in removed)
    return (
        b"".join([*segments, text[offset:]]) if removed else None,
        len(starts),
        n_removed,
        removed,
    )


def _merge_ranges(ranges: Iterable[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged

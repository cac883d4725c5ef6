"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to an index of template n-grams. A match at
document position p and template position t votes for the diagonal p - t. An exact copy of the
template fills one diagonal, while each insertion or deletion shifts later matches to an adjacent
one, so nearby diagonals are merged into bands. Bands with enough votes are verified by aligning
the document words stored in the votes against the template.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
The template index is broadcast, and only votes are shuffled, never the full text.
"""

import re
from collections import Counter
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.batches import batched_udf
from caudal.llm.frames import only, row_key
from caudal.llm.license_templates import TEMPLATES, LicenseTemplate
from caudal.llm.texts import ascii_lower, let, or_empty
from caudal.session import pickle_module_by_value, create_small_df

pickle_module_by_value(__name__)

NGRAM_SIZE = 3
MIN_SCORE = 0.8
# Caps the broadcast size while allowing the full text of several hundred licenses.
MAX_TEMPLATE_WORDS = 2_000_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MAX_SHIFT = 32


class _CompiledTemplate:
    """A tokenized license template and its match thresholds."""

    def __init__(self, template: LicenseTemplate, ngram_size: int, min_score: float):
        self.label = template.label
        self.base = template.base
        self.words = re.findall(_WORD.encode(), template.text.encode().lower())
        n_words = len(self.words)
        self.gram_words = min(ngram_size, n_words)
        self.grams = n_words - self.gram_words + 1
        self.min_words = n_words if self.base else ceil(round(min_score * n_words, 9))
        self.min_grams = self.grams if self.base else ceil(self.min_words / ngram_size)
        self.max_shift = 0 if self.base else min(n_words // 4, _MAX_SHIFT)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Aggregate `license_spans` into one summary per input row, with `doc_id` and `n_words`.

    `n_base` counts base phrase matches, `first_word` and `last_word` are their minimum and maximum
    start positions, and `base_labels` holds their labels. `labels` covers all spans, `score` is the
    highest span score, and `spans` lists the spans. Labels are deduplicated, sorted and
    comma-separated.

    Text with no matches, including null or empty text, gets empty labels, null positions and a
    score of 0. Each row is scanned independently, even if its `doc_id` is null or duplicated.
    """
    docs = only(docs, "doc_id", "text")
    is_base = F.col("base")
    summary_df = (
        license_spans(docs, templates, ngram_size, min_score)
        .groupBy("row")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            _concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
            _concat_distinct(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
            F.sort_array(
                F.collect_list(F.struct("start", "end", "label", "score"))
            ).alias("spans"),
        )
    )
    n_words = F.regexp_count(or_empty("text"), F.lit(_WORD)).cast("long")
    return (
        docs.select(row_key(), "doc_id", n_words.alias("n_words"))
        .join(summary_df, "row", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .withColumn("spans", F.coalesce("spans", F.array()))
        .drop("row")
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per template match: `row`, `label`, `base`, `start`, `end` and `score`.

    Word positions are zero-based and `end` is exclusive. The score is the fraction of template
    words matched in order, in sequences of at least `ngram_size` words. It must reach `min_score`,
    or 1 for a base phrase. Duplicate rows produce a single set of spans.
    """
    if ngram_size < 1 or not 0 < min_score <= 1:
        raise ValueError(
            "gram_words must be at least 1, and min_score above 0 and at most 1"
        )
    patterns = [
        _CompiledTemplate(template, ngram_size, min_score) for template in templates
    ]
    word_counts = [len(pattern.words) for pattern in patterns]
    if not min(word_counts, default=0) or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
        )

    verify_udf = batched_udf(
        partial(_verify_spans, patterns),
        "array<struct<label: string, base: boolean, start: long, end: long, score: double>>",
    )
    bands_df = _find_candidate_bands(
        _match_ngrams(only(docs, "doc_id", "text"), patterns)
    )
    return bands_df.select("row", F.inline(verify_udf("template", "votes")))


def _match_ngrams(docs: DataFrame, patterns: Sequence[_CompiledTemplate]) -> DataFrame:
    """Join document n-grams to their template positions, using the n-gram hash as the join key."""
    template_ngrams_df = create_small_df(
        docs.sparkSession,
        [
            (
                template_id,
                pos,
                pattern.words[pos : pos + pattern.gram_words],
                pattern.min_grams,
                pattern.max_shift,
            )
            for template_id, pattern in enumerate(patterns)
            for pos in range(pattern.grams)
        ],
        "template int, place int, gram array<binary>, min_grams int, max_shift int",
    ).selectExpr(
        "* EXCEPT (gram)", "size(gram) AS size", "xxhash64(size(gram), gram) AS hash"
    )

    # Templates shorter than one n-gram are matched whole, so several n-gram sizes may be needed.
    ngram_sizes = sorted({pattern.gram_words for pattern in patterns})
    word_cols = [F.col("run")[str(offset)] for offset in range(max(ngram_sizes))]
    ngrams = let(
        F.regexp_extract_all(ascii_lower(or_empty("text")), F.lit(_WORD), 0),
        lambda words: F.arrays_zip(
            *(
                F.slice(words, offset + 1, F.size(words))
                for offset in range(max(ngram_sizes))
            )
        ),
    )
    hashes = F.array(
        *(F.xxhash64(F.lit(size), *word_cols[:size]) for size in ngram_sizes)
    )
    ngram_words = F.slice(F.array(*word_cols), 1, F.col("size")).cast("array<binary>")
    return (
        docs.select(row_key(), "text")
        .select("row", F.posexplode(ngrams).alias("position", "run"))
        .select("*", F.explode(hashes).alias("hash"))
        .join(F.broadcast(template_ngrams_df), "hash")
        .withColumn("diagonal", F.col("position") - F.col("place"))
        .withColumn("vote", F.struct("position", "place", ngram_words.alias("words")))
    )


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Merge votes on nearby diagonals into bands and keep those with enough distinct n-grams."""
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "max_shift"
    )
    return (
        votes.groupBy("row", "template", "min_grams", "max_shift", "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
        .withColumn("band", F.count_if(starts_band).over(diagonal_window))
        .groupBy("row", "template", "min_grams", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
        .filter(F.size(F.array_distinct("votes.place")) >= F.col("min_grams"))
    )


def _verify_spans(
    patterns: Sequence[_CompiledTemplate], template: int, votes: list[dict]
) -> list[tuple]:
    """Align the words around each diagonal of a band with the template, by descending vote count."""
    pattern = patterns[template]
    n_words = len(pattern.words)
    margin = 2 * pattern.max_shift
    unmatched_words = {
        position: word
        for vote in votes
        for position, word in enumerate(vote["words"], vote["position"])
    }
    vote_counts = Counter(vote["position"] - vote["place"] for vote in votes)
    spans = []
    for diagonal in sorted(
        vote_counts, key=lambda diagonal: (-vote_counts[diagonal], diagonal)
    ):
        positions = [
            pos
            for pos in range(diagonal - margin, diagonal + n_words + margin)
            if pos in unmatched_words
        ]
        if len(positions) < pattern.min_words:
            continue
        matcher = SequenceMatcher(
            None, [unmatched_words[pos] for pos in positions], pattern.words, False
        )
        matched = [
            pos
            for a, _, n in matcher.get_matching_blocks()
            for pos in positions[a : a + n]
        ]
        if len(matched) >= pattern.min_words:
            score = len(matched) / n_words
            spans.append(
                (pattern.label, pattern.base, matched[0], matched[-1] + 1, score)
            )
            # Base phrase matches may overlap. For other templates, consume the matched words so
            # that adjacent diagonals don't report the same span.
            for pos in [] if pattern.base else matched:
                del unmatched_words[pos]
    return spans


def _concat_distinct(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")

"""Detect benchmark items in training documents using BM25 retrieval and n-gram overlap checks.

The index terms are the same word n-grams used for verification, and each document queries the index
with all of its n-grams. Each item's threshold is a lower bound on the score of any leak, so
retrieval has no false negatives. Scores ignore n-gram positions, so each retrieved item is verified
by measuring how much of its question and answer the matching n-grams cover.

Tokens are case-folded sequences of letters and digits, so matching ignores case, punctuation and
whitespace. Index weights are computed globally, and the index is sent to tasks in size-limited
shards. Documents are scanned once per shard, and only the matches are persisted.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.batches import batched_udf, list_udf
from caudal.llm.bm25 import Bm25Index, build_weighted_postings
from caudal.llm.frames import preserve_other_columns, only, checkpoint_to_storage
from caudal.llm.texts import utf8, split_words
from caudal.operators.joins import broadcast_limit, salted_join, size_in_bytes
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHARD_BYTES = 8 * 2**20
_ROUNDING_TOLERANCE = 1e-6
_ASCII_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# UTF-8 byte patterns for Latin-1 symbols and spaces, general punctuation, and CJK punctuation.
_OTHER_SEPARATORS = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for classifying a match as a leak.

    A question or answer is leaked if at least `min_overlap` of its words are covered by n-grams of
    length `run_words` shared with the document. Leaked parts must match `min_words` words in total,
    or the whole item, so a short answer alone is not flagged. A match of `fragment_words`
    consecutive words is always a leak, since upstream cleaning may have removed the rest.
    """

    min_overlap: float = 0.6
    run_words: int = 4
    min_words: int = 8
    fragment_words: int = 13


@preserve_other_columns("text")
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a `leaks` array of the benchmark items found in each text, and a `contaminated` flag.

    `items` has columns `item_id`, `question` and `answer`. Each leak has an `item_id`, a `score`
    (the fraction of the item's BM25 weight found in the text), a `question_overlap` and an
    `answer_overlap` (null if that part has no words). If the items exceed `shard_bytes` in total,
    they are searched one shard at a time, with the same result.

    All rows are returned, and each is evaluated on its text alone; null or empty texts are clean.
    Items without words never match, and duplicate items count once.
    """
    shards = _split_into_shards(
        _index_items(only(items, "item_id", "question", "answer"), matching),
        shard_bytes,
    )
    search_exprs = (_search_shard(shard, matching) for shard in shards)
    if len(shards) == 1:
        docs = docs.withColumn("leaks", next(search_exprs))
    else:
        docs = _search_all_shards(docs, search_exprs)
    leaks = F.sort_array(F.array_distinct("leaks"))
    return docs.withColumns({"leaks": leaks, "contaminated": F.size("leaks") > 0})


@preserve_other_columns("text")
def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return (
        find_contamination(docs, items, matching)
        .filter("NOT contaminated")
        .select(docs.columns)
    )


def completion_items(benchmark: DataFrame, answer_fraction: float = 1 / 3) -> DataFrame:
    """Split each passage (`item_id`, `text`) into a question prefix and an answer suffix."""
    words = split_words("text")
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")

    def join_words(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    return only(benchmark, "item_id", "text").select(
        "item_id",
        join_words(1, question_length).alias("question"),
        join_words(question_length + 1, F.size(words)).alias("answer"),
    )


def _index_items(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate items and add weighted `postings` and `least_score`, the minimum leak score."""
    terms_udf = batched_udf(partial(_item_terms, matching=matching), "array<binary>")
    min_score_udf = batched_udf(partial(_min_leak_score, matching=matching), "double")
    items = checkpoint_to_storage(
        items.select(
            "item_id",
            utf8("question").alias("question"),
            utf8("answer").alias("answer"),
        )
        .distinct()
        .withColumn("entry", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)))
        .withColumn("words", terms_udf("question", "answer"))
    )
    return checkpoint_to_storage(
        items.join(build_weighted_postings(items).hint("merge"), "entry")
        .drop("entry", "words")
        .withColumn("least_score", min_score_udf("question", "answer", "postings"))
    )


def _split_into_shards(indexed_items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into one or more shards of up to roughly `shard_bytes` of text."""
    items = indexed_items.drop("postings", "least_score")
    num_shards = max(ceil(size_in_bytes(items) / shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64(*items.columns), num_shards)
    return [indexed_items.filter(shard_id == i) for i in range(num_shards)]


def _search_shard(shard: DataFrame, matching: MatchConfig) -> Column:
    """Return a column of the shard's leaks in `text`. The index is serialized with the UDF."""
    item_shard = _ItemShard(shard.toArrow())
    return_type = (
        f"array<struct<item_id: {dict(shard.dtypes)['item_id']}, score: double,"
        " question_overlap: double, answer_overlap: double>>"
    )
    return list_udf(partial(item_shard.leaks, matching=matching), return_type)(
        utf8("text")
    )


def _search_all_shards(docs: DataFrame, search_exprs: Iterable[Column]) -> DataFrame:
    """Search shards sequentially, so each task holds one index, and join the `leaks` to `docs`."""
    docs = docs.withColumn("digest", F.unhex(F.sha2(utf8("text"), 256)))
    shard_leaks = [
        checkpoint_to_storage(docs.select("digest", F.inline(expr)).distinct())
        for expr in search_exprs
    ]
    all_leaks = reduce(DataFrame.unionByName, shard_leaks)
    leaks_by_digest = all_leaks.groupBy("digest").agg(
        F.collect_list(F.struct(*all_leaks.drop("digest").columns)).alias("leaks")
    )
    if size_in_bytes(all_leaks) <= broadcast_limit(docs.sparkSession):
        joined = docs.join(F.broadcast(leaks_by_digest), "digest", "left")
    else:
        joined = salted_join(docs, leaks_by_digest, ["digest"], "left")
    return joined.withColumn("leaks", F.coalesce("leaks", F.array())).drop("digest")


def _tokenize(text: bytes) -> list[bytes]:
    normalized = text.decode(errors="replace").casefold().encode()
    if not normalized.isascii():
        normalized = _OTHER_SEPARATORS.sub(b" ", normalized)
    return normalized.translate(_ASCII_WORD_BYTES).split()


def _ngrams(words: Sequence[bytes], n: int) -> Iterator[tuple]:
    return zip(*(words[start:] for start in range(n)))


def _ngram_terms(words: Sequence[bytes], n: int) -> list[bytes]:
    return list(map(b" ".join, _ngrams(words, n)))


def _item_terms(question: bytes, answer: bytes, matching: MatchConfig) -> list[bytes]:
    """Return an item's n-grams in order. An item shorter than `run_words` is a single n-gram."""
    words = _tokenize(question) + _tokenize(answer)
    return _ngram_terms(words, min(matching.run_words, len(words)))


def _min_leak_score(
    question: bytes, answer: bytes, postings: list[dict], matching: MatchConfig
) -> float:
    """Return a lower bound on the score of any text in which `_verify_leak` finds the item.

    A fragment match contributes all of its n-grams. A leaked part needs a minimum number of covered
    words, each contributing at least the lowest weight per coverable word of any n-gram.
    """
    terms = _item_terms(question, answer, matching)
    weights = {posting["word"]: posting["weight"] for posting in postings}
    lengths = [len(part) for part in map(_tokenize, (question, answer)) if part]
    n = min(matching.run_words, sum(lengths))

    min_covered_words = max(
        min(matching.min_words, sum(lengths)), matching.min_overlap * min(lengths), n
    )
    min_word_weight = min(
        weights[term] / (n * count) for term, count in Counter(terms).items()
    )
    fragments = _ngrams(terms, max(matching.fragment_words - n + 1, 1))
    fragment_scores = (fsum(map(weights.get, set(fragment))) for fragment in fragments)
    return min([min_covered_words * min_word_weight, *fragment_scores]) * (
        1 - _ROUNDING_TOLERANCE
    )


class _ItemShard:
    """A shard of benchmark items (id, question, answer) and its BM25 index."""

    def __init__(self, indexed_items: pa.Table):
        indexed_items = indexed_items.sort_by(
            [("question", "ascending"), ("answer", "ascending")]
        )
        columns = indexed_items.select(["item_id", "question", "answer"]).to_pydict()
        self.items = list(zip(*columns.values()))
        self.lengths = {len(_tokenize(b" ".join(item[1:]))) for item in self.items}
        postings = indexed_items["postings"]
        min_scores = indexed_items["least_score"]
        self.index = Bm25Index(postings.combine_chunks(), scales=min_scores.to_numpy())

    def leaks(self, texts: list[bytes], matching: MatchConfig) -> list[list[tuple]]:
        """Retrieve candidate items using each text's n-grams, and return the verified leaks."""
        ngram_sizes = {min(matching.run_words, length) for length in self.lengths}
        query_terms = [
            self._known_terms(_tokenize(text), ngram_sizes) for text in texts
        ]
        term_ids = self.index.term_numbers(
            [term for terms in query_terms for term in terms]
        )
        query_ids = np.arange(len(texts)).repeat(list(map(len, query_terms)))

        hits_by_text = [[] for _ in texts]
        for query_id, entry_id, score in self.index.search(query_ids, term_ids, 1.0):
            hits_by_text[query_id].append((entry_id, score))
        return [
            self._confirmed(text, ngram_sizes, hits, matching) if hits else []
            for text, hits in zip(texts, hits_by_text)
        ]

    def _known_terms(self, words: list[bytes], ngram_sizes: set[int]) -> set[bytes]:
        return set().union(
            *(self.index.terms.keys() & _ngram_terms(words, n) for n in ngram_sizes)
        )

    def _confirmed(
        self,
        text: bytes,
        ngram_sizes: set[int],
        hits: list[tuple],
        matching: MatchConfig,
    ) -> list[tuple]:
        """Verify each hit against the spans that the text shares with its item.

        Equivalent to verifying against the full text, but avoids rescanning it for every hit.
        """
        words = _tokenize(text)
        positions = defaultdict(list)
        leaks = []
        for n in ngram_sizes:
            for start, term in enumerate(_ngram_terms(words, n)):
                if term in self.index.terms:
                    positions[term].append(start)
        for entry_id, score in hits:
            item_id, *parts = self.items[entry_id]
            question, answer = map(_tokenize, parts)
            n = min(matching.run_words, len(question) + len(answer))
            shared_terms = positions.keys() & _ngram_terms(question + answer, n)
            matched_words = _extract_matched_words(
                words,
                sorted(pos for term in shared_terms for pos in positions[term]),
                n,
            )
            if overlaps := _verify_leak(question, answer, matched_words, matching):
                leaks.append((item_id, score, *overlaps))
        return leaks


def _extract_matched_words(
    words: list[bytes], starts: list[int], n: int
) -> list[bytes]:
    """Return the words of the n-grams at sorted `starts`, marking each gap with an empty token."""
    matched_words, end = [], 0
    for start in starts:
        if start > end:
            matched_words.append(b"")
        matched_words += words[max(start, end) : start + n]
        end = start + n
    return matched_words


def _verify_leak(
    question: list[bytes],
    answer: list[bytes],
    doc_words: list[bytes],
    matching: MatchConfig,
) -> list[float | None]:
    """Return the question and answer overlap ratios, or an empty list if there is no leak."""
    item_words = question + answer
    covered = _coverage_mask(
        item_words, doc_words, min(matching.run_words, len(item_words))
    )
    part_masks = covered[: len(question)], covered[len(question) :]
    num_leaked_words = sum(
        sum(mask)
        for mask in part_masks
        if sum(mask) >= matching.min_overlap * len(mask)
    )
    is_leak = num_leaked_words >= min(matching.min_words, len(item_words)) or (
        sum(covered) >= matching.fragment_words
        and any(_coverage_mask(item_words, doc_words, matching.fragment_words))
    )
    return (
        [sum(mask) / len(mask) if mask else None for mask in part_masks]
        if is_leak
        else []
    )


def _coverage_mask(
    item_words: list[bytes], doc_words: list[bytes], n: int
) -> list[bool]:
    """Return a mask of the item words covered by an n-gram that also occurs in `doc_words`."""
    doc_ngrams = set(_ngrams(doc_words, n))
    covered = [False] * len(item_words)
    for start, ngram in enumerate(_ngrams(item_words, n)):
        if ngram in doc_ngrams:
            covered[start : start + n] = [True] * n
    return covered

"""Classify text quality with gradient-boosted trees over document-level features.

Executors extract features from a bounded sample of labelled documents, and the trees are trained on
the resulting small matrix. Scoring is a single pass with no shuffle: each batch of texts is
converted to a feature matrix and evaluated by the flattened trees. Scores depend only on the text.
"""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName
from caudal.llm.batches import batched_udf
from caudal.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from caudal.llm.frames import preserve_other_columns, sample_labelled_docs, only
from caudal.llm.texts import WHITE_SPACE, utf8
from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
# Fallback score when there is no training data. It exceeds THRESHOLD, so documents pass by default.
PRESUMED_SCORE = 0.75

# Each character class yields one feature: the fraction of the text's bytes in that class.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": WHITE_SPACE,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CHAR_CLASS_MATRIX = np.array(
    [[chr(code) in chars for chars in _CHAR_CLASSES.values()] for code in range(256)],
    float,
)
FEATURE_NAMES = (
    *_CHAR_CLASSES,
    "not_prose",
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "distinct_triples",
    "words_per_line",
    "distinct_lines",
)
_NON_PROSE_INDICES = [FEATURE_NAMES.index(name) for name in ("exclamations", "symbols")]
_SHORT_WORD_LENGTH = 3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a quality classifier on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` (0 or 1). Sampling is hash-based, so training is
    deterministic. Labels that are null, non-binary or have no matching document are ignored.
    Duplicate rows count once, and conflicting labels are both kept. With no training examples,
    every text scores `PRESUMED_SCORE`.
    """
    valid_labels_df = only(labels, "doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    features_udf = batched_udf(statistics, "array<double>")
    examples = (
        sample_labelled_docs(
            only(docs, "doc_id", "text"), valid_labels_df, max_examples
        )
        .select("doc_id", "quality", features_udf(utf8("text")).alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    targets = examples["quality"].to_numpy()
    return fit_trees(
        features.reshape(-1, len(FEATURE_NAMES)),
        targets,
        boosting_params,
        PRESUMED_SCORE,
    )


@preserve_other_columns("text")
def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` in [0, 1] and a `predicted` label: 1 if `score >= threshold`, otherwise 0.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    scored_df = docs.withColumn("score", quality_score("text", model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


@preserve_other_columns("text")
def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose quality score is at least `threshold`, leaving them unchanged."""
    return docs.filter(quality_score("text", model) >= threshold)


def quality_score(text: ColumnOrName, model: BoostedTrees) -> Column:
    """Return the predicted probability that the text is high quality (label 1)."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([statistics(text.as_py()) for text in texts])
        return pa.array(model.probability(features.reshape(-1, len(FEATURE_NAMES))))

    return F.arrow_udf(score_batch, "double")(utf8(text))


def statistics(text: bytes) -> list[float]:
    """Compute the feature vector of UTF-8 text, in `FEATURE_NAMES` order.

    No vocabulary is required. All features are 0 for empty text.
    """
    char_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHAR_CLASS_MATRIX
        / max(len(text), 1)
    )
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:]))) + min(
        len(words), 2
    )
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *char_ratios,
        char_ratios[_NON_PROSE_INDICES].sum(),
        np.log1p(len(words)),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        n_distinct_trigrams / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
    ]

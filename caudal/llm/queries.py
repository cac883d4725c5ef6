"""Predefined reports on a corpus folder, using the same settings as the corpus pipeline.

The folder contains the `documents`, `labels`, `pages` and `benchmark` tables as `NAME.parquet`.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.boosting import BoostedTrees
from caudal.llm.decontamination import completion_items, find_contamination
from caudal.llm.frames import sample_labelled_docs, only
from caudal.llm.licenses import scan_licenses
from caudal.llm.mixing import DomainModel, fit_domain_model, compute_mixing_rates
from caudal.llm.quality import MAX_EXAMPLES, fit_quality, score_quality
from caudal.llm.repeated_lines import drop_repeated_lines
from caudal.llm.repeated_passages import remove_repeated_passages
from caudal.llm.simhash import find_near_duplicate_groups
from caudal.llm.texts import or_empty, split_words
from caudal.llm.url_rules import judge_urls
from caudal.session import create_small_df

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Target fraction of tokens for each language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def get_report_sql(name: str) -> str:
    """Return the DuckDB SQL for the named report."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set excluded from quality model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(spark: SparkSession, folder: str) -> BoostedTrees:
    """Train the quality model on the folder's labels, excluding the `held_out` set."""
    labels = only(read(spark, folder, "labels"), "doc_id", "quality")
    return fit_quality(read(spark, folder, "documents"), labels.filter(~held_out()))


def train_language_model(
    spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train the language classifier for mixing on at most `max_examples` labelled documents."""
    docs = only(read(spark, folder, "documents"), "doc_id", "text", "lang")
    examples = sample_labelled_docs(
        docs, only(read(spark, folder, "labels"), "doc_id"), max_examples
    )
    return fit_domain_model(
        examples.withColumnRenamed("lang", "domain"), list(LANGUAGE_WEIGHTS)
    )


def load_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's benchmark items as question-answer pairs."""
    return completion_items(read(spark, folder, "benchmark"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses mentioned or quoted in each document, with their positions."""
    return scan_licenses(read(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in duplicate passages and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(
        only(read(spark, folder, "documents"), "doc_id", "text")
    )
    text_hash = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether it is in the holdout set."""
    docs = only(read(spark, folder, "documents"), "doc_id", "text")
    scored_df = score_quality(docs, train_quality_model(spark, folder))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's verdict under `URL_RULES`. Pages with no matching rule are allowed."""
    rules_df = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = judge_urls(
        only(read(spark, folder, "pages"), "page_id", "url"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    return find_near_duplicate_groups(read(spark, folder, "documents"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's language posteriors and its sampling rate for `LANGUAGE_WEIGHTS`."""
    docs = read(spark, folder, "documents")
    rates_df = compute_mixing_rates(
        docs, train_language_model(spark, folder), LANGUAGE_WEIGHTS
    )
    posterior_cols = [
        F.col("posteriors")[lang].alias(f"p_{lang}") for lang in LANGUAGE_WEIGHTS
    ]
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = only(read(spark, folder, "documents"), "doc_id", "text")
    leaks_df = find_contamination(docs, load_benchmark_items(spark, folder))
    return leaks_df.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a hash of the remaining lines."""
    deduped_df = drop_repeated_lines(
        only(read(spark, folder, "documents"), "doc_id", "text")
    )
    text_hash = F.sha2(or_empty("text"), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", text_hash.alias("kept_sha256")
    )

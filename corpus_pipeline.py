"""From raw documents to a training mix: filter, deduplicate, decontaminate and reweight.

Each stage takes a Spark session, the previous stage's output, and the corpus folder containing the
`documents`, `labels` and `benchmark` tables used to build its models. Every stage accepts empty
input and nulls in any column, and passes extra columns through unchanged.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import queries
from caudal.llm.decontamination import drop_contaminated
from caudal.llm.frames import preserve_other_columns, checkpoint_to_storage
from caudal.llm.mixing import mix
from caudal.llm.quality import drop_low_quality
from caudal.llm.repeated_lines import drop_repeated_lines
from caudal.llm.simhash import drop_near_duplicates
from caudal.session import build_session, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that also occur under a smaller `doc_id`; recompute `n_chars` for changed texts.

    All rows are kept, even if no lines remain. Rows with a null `doc_id` or text are unchanged.
    """
    return _remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each SimHash group.

    Duplicate rows share a group, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target language weights; `copy` indexes the copies.

    Texts with no words contribute nothing to the mix and are dropped.
    """
    return mix(
        docs, queries.train_language_model(spark, sf_dir), queries.LANGUAGE_WEIGHTS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the corpus, checkpointing each output as Parquet in the shared folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus folder's training mix as Parquet and clean up the intermediate tables."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="a new folder for the mixed corpus")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch(spark):
        run(spark, args.folder).write.parquet(args.out)


@preserve_other_columns("doc_id", "text", "n_chars")
def _remove_repeated_lines(docs: DataFrame) -> DataFrame:
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars).select(docs.columns)


if __name__ == "__main__":
    main()

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caudal.llm import queries
from caudal.llm.frames import checkpoint_to_storage
from caudal.session import create_small_df
from tests.helpers import get_sample_folder, to_sorted_tuples
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    read_rows,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PARAMETRIZE_STAGES = pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values()
)


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def good(folder):
    """Return unrelated texts labelled as high quality, each collapsed to a single line."""
    high_quality_ids = {
        row["doc_id"] for row in read_rows(folder, "labels") if row["quality"]
    }
    benchmark_texts = [row["text"] for row in read_rows(folder, "benchmark")]
    texts = [
        row["text"]
        for row in read_rows(folder, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    clean_texts = [
        text
        for text in texts
        if len(text) > 5000 and not any(map(text.__contains__, benchmark_texts))
    ]
    return [" ".join(text.split()) for text in clean_texts[:4]]


def table(spark, rows):
    full_rows = [
        (doc_id, text, None, "web", text and len(text)) for doc_id, text in rows
    ]
    return create_small_df(
        spark, [(*row[:4], row[4] or None) for row in full_rows], DOCUMENTS_SCHEMA
    )


def test_each_stage_transforms_previous_stage_output(spark, folder, good):
    # Synthetic test data: low-quality text, a shared footer, a near-duplicate and a benchmark leak.
    footer = "\nSubscribe to our letter."
    benchmark_text = read_rows(folder, "benchmark")[0]["text"]
    texts = [good[0] + footer, good[1] + footer, good[2].replace(" ", "### ")]
    texts += [f"{good[0]} more", f"{good[3]} {benchmark_text}"]
    docs_df, doc_ids_by_stage = table(spark, enumerate(texts)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, folder))
        doc_ids_by_stage[name] = [row[0] for row in to_sorted_tuples(docs_df)]
        assert docs_df.dtypes == queries.read(spark, folder, "documents").dtypes
    assert list(doc_ids_by_stage.values()) == [
        [0, 1, 3, 4],
        [0, 1, 3, 4],
        [0, 1, 4],
        [0, 1],
    ]
    assert to_sorted_tuples(docs_df) == to_sorted_tuples(
        table(spark, [(0, texts[0]), (1, good[1])])
    )


def test_pipeline_output_approximates_target_weights(spark, folder, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "mix")])
    rows = spark.read.parquet(str(tmp_path / "mix")).collect()
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    total_tokens = sum(len(row.text.split()) for row in rows)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        language_tokens = sum(
            len(row.text.split()) for row in rows if row.lang == language
        )
        assert language_tokens / total_tokens == pytest.approx(weight, abs=0.04)


@PARAMETRIZE_STAGES
def test_stage_handles_edge_case_rows_and_clashing_columns(spark, folder, good, stage):
    rows = [
        (None, good[0]),
        (1, None),
        (2, ""),
        (3, good[1]),
        (3, good[1]),
        (4, good[2] * 100),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "score", "n_dropped", "leaks", "rate"
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_clashing_columns_preserved(result_df)


def test_empty_tables_produce_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{folder}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("report", [queries.substring_dedup, queries.simhash_groups])
def test_report_recovers_from_shuffle_file_loss(cluster, report):
    result_df = report(cluster, get_sample_folder("sf0.001"))
    expected = to_sorted_tuples(result_df)
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(result_df) == expected

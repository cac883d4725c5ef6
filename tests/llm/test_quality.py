import json
import zlib

import numpy as np
import pytest

from caudal.llm import queries
from caudal.llm.boosting import BoostedTrees, fit_trees
from caudal.llm.frames import sample_labelled_docs
from caudal.llm.quality import (
    PRESUMED_SCORE,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from caudal.session import create_small_df
from tests.helpers import get_query_plan, get_sample_folder, to_sorted_tuples
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    prose,
    read_rows,
    with_clashing_columns,
)


def junk(words, seed):
    # Synthetic low-quality text: prose with symbols between words.
    return prose(words, seed).replace(" ", "$$$ ")


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def make_labelled_documents(spark, partitions=3):
    rows = [(n, (prose if n % 4 else junk)(20 + n, n)) for n in range(120)]
    return make_documents_df(spark, rows, partitions), [
        (n, int(n % 4 > 0)) for n in range(120)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df, label_rows = make_labelled_documents(spark)
    return fit_quality(docs_df, labels(spark, label_rows))


@pytest.fixture(scope="module")
def ring():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 3))
    in_circle = (np.hypot(features[:, 0], features[:, 1]) < 0.7).astype(int)
    return (
        fit_trees(features[:5000], in_circle[:5000]),
        features[5000:],
        in_circle[5000:],
    )


def test_trees_learn_nonlinear_decision_boundary(ring):
    trees, features, in_circle = ring
    assert np.mean((trees.probability(features) > 0.5) == in_circle) > 0.97


def test_vectorized_predictions_match_tree_traversal(ring):
    trees, features, _ = ring

    def predict_by_traversal(row):
        log_odds = trees.bias
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            log_odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-log_odds))

    restored_trees = BoostedTrees.from_json(json.loads(json.dumps(trees.to_json())))
    assert restored_trees.probability(features[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in features[:50]]
    )


def test_classifies_held_out_documents_accurately(spark):
    folder = get_sample_folder("sf0.1")
    true_labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(read_rows(folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([label == predicted for label, predicted in eval_pairs]) > 0.94


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = get_sample_folder("sf0.001")
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_df = queries.read(spark, folder, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    before_df, after_df = (
        queries.quality_scores(spark, str(path)) for path in (folder, tmp_path)
    )
    assert to_sorted_tuples(before_df) == to_sorted_tuples(after_df)


def test_invalid_labels_duplicates_and_partitioning_do_not_affect_model(spark, model):
    docs_df, label_rows = make_labelled_documents(spark, partitions=7)
    dirty_labels_df = labels(
        spark, [*label_rows, *label_rows, (None, 0), (3, None), (5, 7), (999, 0)]
    )
    duplicated_df = with_clashing_columns(docs_df.union(docs_df), "quality")
    retrained_model = fit_quality(duplicated_df, with_clashing_columns(dirty_labels_df))
    assert retrained_model.to_json() == model.to_json()


def test_training_sample_respects_size_limit(spark):
    docs_df, label_rows = make_labelled_documents(spark)
    assert sample_labelled_docs(docs_df, labels(spark, label_rows), 10).count() == 10


def test_scores_full_texts_without_shuffle(spark, model):
    rows = [(1, None), (2, ""), (None, prose(60, 1)), (None, prose(60, 1))]
    rows += [(3, prose(200_000, 3)), (4, f"{prose(5000, 4)} {junk(50_000, 4)}")]
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    scored_df = score_quality(with_clashing_columns(docs_df, "score"), model)
    scores = [row.score for row in scored_df.collect()]
    assert 0 <= scores[0] == scores[1] <= 1
    assert [score >= 0.7 for score in scores[2:]] == [True, True, True, False]
    assert "Exchange" not in get_query_plan(scored_df)
    assert_clashing_columns_preserved(scored_df)
    assert drop_low_quality(docs_df, model).count() == sum(
        score >= 0.7 for score in scores
    )


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    empty_df = make_documents_df(spark, [])
    assert score_quality(empty_df, model).collect() == []
    untrained_model = fit_quality(empty_df, labels(spark, []))
    assert score_quality(docs_df, untrained_model).first().score == pytest.approx(
        PRESUMED_SCORE
    )
    assert drop_low_quality(
        docs_df, fit_quality(docs_df, labels(spark, [(1, 0), (2, 0)]))
    ).isEmpty()

"""Tests for the BM25 index with more entries than fit in one search chunk, on synthetic terms."""

import random

import numpy as np
import pytest

from tests.llm.corpora import build_bm25_index


def search_scores(index, queries, threshold):
    pairs = [
        (query_id, index.terms[word])
        for query_id, query in enumerate(queries)
        for word in query
    ]
    return {
        (query_id, entry_id): score
        for query_id, entry_id, score in index.search(*np.array(pairs).T, threshold)
    }


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_common_term_pruning_matches_brute_force_search(spark, threshold):
    rng, ranks = random.Random(3), range(1, 400)
    vocabulary = [b"%d" % rank for rank in ranks]
    frequencies = [1 / rank for rank in ranks]
    entries = [
        rng.choices(vocabulary, frequencies, k=rng.randint(0, 12)) for _ in range(3000)
    ]
    queries = [set().union(*rng.sample(entries, 5)) for _ in range(120)]
    index = build_bm25_index(spark, entries)

    weights = np.zeros((len(index.terms), len(entries)))
    term_ids = (index.runs // index.blocks).repeat(np.diff(index.run_start))
    weights[term_ids, index.entry] = index.weight
    expected_scores = np.array(
        [weights[index.term_numbers(list(query))].sum(axis=0) for query in queries]
    )
    actual_scores = search_scores(index, queries, threshold)
    assert actual_scores and set(actual_scores) == set(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert np.allclose(
        list(actual_scores.values()), [expected_scores[pair] for pair in actual_scores]
    )


def test_finds_entry_with_only_common_terms(cluster):
    entries = [[b"which", b"of", b"%d" % i] for i in range(500)] + [[b"which", b"of"]]
    actual_scores = search_scores(
        build_bm25_index(cluster, entries), [{b"which", b"of"}], 0.4
    )
    assert actual_scores == pytest.approx({(0, 500): 1})

import random
from collections import Counter

import pytest

from caudal.llm import queries
from caudal.llm.repeated_passages import (
    find_passage_occurrences,
    remove_repeated_passages,
)
from tests.helpers import assert_results_equal, get_sample_folder, to_sorted_tuples
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    prose,
    run_reference_report,
    with_clashing_columns,
)


def compute_expected_results(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_sliding_windows(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for _, passage in get_sliding_windows(words):
            first_doc_ids.setdefault(passage, doc_id)
    results = Counter()
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start, ngram in get_sliding_windows(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, retained_words, len(words), len(removed_positions)] += 1
    return results


def run_passage_dedup(spark, rows, **kwargs):
    return Counter(
        (
            row.doc_id,
            tuple((row.text or "").encode().split()),
            row.n_words,
            row.n_removed,
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), **kwargs
        ).collect()
    )


@pytest.mark.parametrize(("window", "crowd"), [(1, 64), (6, 64), (9, 2), (12, 1)])
def test_matches_brute_force_with_small_vocabulary(cluster, window, crowd):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 50), 62), [*texts, "a " * 200, "a b " * 100]))
    assert run_passage_dedup(
        cluster, rows, window=window, crowd=crowd
    ) == compute_expected_results(rows, window)


def test_deduplicates_boilerplate_and_near_duplicate_documents(cluster):
    rng = random.Random(1)
    notice = prose(60, "notice")
    article = prose(700, "article").split()
    rows = [(n, f"{prose(n % 70, n)} {notice} {prose(30, n % 90)}") for n in range(200)]
    for n in range(200, 300):
        edit_index = rng.randrange(len(article))
        rows.append(
            (
                n,
                " ".join(
                    [*article[:edit_index], f"edit{n % 40}", *article[edit_index + 1 :]]
                ),
            )
        )
    assert run_passage_dedup(cluster, rows) == compute_expected_results(rows, 50)


def test_removal_requires_fifty_words_and_preserves_surrounding_layout(spark):
    passage = prose(50, "fifty")
    short_passage = prose(49, "fewer")
    rows = [
        (1, f"{passage} one {short_passage}"),
        (2, f"Top\n\tline\n{passage.replace(' ', '\r\n')}\nend {short_passage}"),
        (3, f"last\n{passage}\n"),
        (4, passage.upper()),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    }
    assert [results_by_id[n].text for n in (1, 4)] == [rows[0][1], rows[3][1]]
    assert (results_by_id[2].text, results_by_id[2].removed) == (
        f"Top\n\tline\nend {short_passage}",
        [(2, 52)],
    )
    assert results_by_id[3].text == "last"
    occurrences_df = find_passage_occurrences(make_documents_df(spark, rows)).select(
        "row.doc_id", "start", "first_id"
    )
    assert to_sorted_tuples(occurrences_df) == [(1, 0, 1), (2, 2, 1), (3, 1, 1)]


def test_handles_nulls_duplicate_ids_and_long_text(spark):
    long_text = prose(150_000, "long")
    same_id_passage = prose(70, "own")
    tail = " ".join(long_text.split()[-80:])
    rows = [
        (5, long_text),
        (6, long_text),
        (7, tail),
        (7, tail),
        (7, same_id_passage),
        (7, f"x {same_id_passage}"),
        (None, tail),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"{prose(60, 4)} {prose(60, 4)}"),
        (None, same_id_passage),
    ]
    assert run_passage_dedup(spark, rows) == compute_expected_results(rows, 50)
    assert (
        remove_repeated_passages(make_documents_df(spark, [(1, None)])).first().text
        is None
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert run_passage_dedup(spark, []) == Counter()
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a b c")]), "N_Words"
    )
    result_df = remove_repeated_passages(docs_df, window=2)
    assert_clashing_columns_preserved(result_df)
    assert to_sorted_tuples(result_df.select("n_words", "n_removed")) == [
        (2, 0),
        (3, 2),
    ]


def test_report_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_results_equal(
        queries.substring_dedup(spark, folder),
        run_reference_report(folder, "substring_dedup"),
    )

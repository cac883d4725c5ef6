import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from caudal.llm import queries
from caudal.llm.decontamination import (
    MatchConfig,
    _verify_leak,
    _tokenize,
    completion_items,
    drop_contaminated,
    find_contamination,
)
from caudal.session import get_checkpoint_dir, create_small_df
from tests.helpers import get_query_plan, get_sample_folder, settings, to_sorted_tuples
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    build_bm25_index,
    prose,
    read_rows,
    with_clashing_columns,
)

# Synthetic test data: questions and answers built from generated words.
BENCHMARK_ITEMS = [
    (n, prose(12 + 9 * n, f"question {n}"), prose(1 + n, f"answer {n}"))
    for n in range(20)
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_small_df(spark, rows, "item_id long, question string, answer string")


def get_item_text(item_id):
    return " ".join(BENCHMARK_ITEMS[item_id][1:])


def leaks(spark, texts, item_rows=BENCHMARK_ITEMS, **kwargs):
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), items(spark, item_rows), **kwargs
    )
    return [row.leaks for row in result_df.orderBy("doc_id").collect()]


def ids(leaks_per_doc):
    return [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks_per_doc]


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.55, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(spark, block_entries, threshold):
    rng = random.Random(6)
    vocabulary = [b"%d" % n for n in range(150)]

    def sample_words(count):
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 151)], k=count)

    entries = [sample_words(rng.randint(1, 20)) for _ in range(90)]
    search_queries = [set(sample_words(40)) for _ in range(50)] + [set(entries[7])]
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    avg_length = np.mean([len(entry) for entry in entries])

    def bm25(query, entry):
        return sum(
            math.log(1 + (90 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            * (count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(entry) / avg_length)))
            for word, count in Counter(entry).items()
            if word in query
        )

    expected = {
        (q, e): score
        for q, query in enumerate(search_queries)
        for e, entry in enumerate(entries)
        if (score := bm25(query, entry) / bm25(entry, entry)) >= threshold
    }
    index = build_bm25_index(spark, entries, block_entries=block_entries)
    pairs = [
        (q, index.terms[term])
        for q, query in enumerate(search_queries)
        for term in query & set(doc_freqs)
    ]
    actual = {
        (q, e): score for q, e, score in index.search(*np.array(pairs).T, threshold)
    }
    assert expected and actual == pytest.approx(expected)


def test_detects_items_of_any_length_at_any_offset(spark):
    texts = [
        f"{prose(offset, offset)} {get_item_text(offset % 20)} {prose(offset % 3 * 50, 'end')}"
        for offset in range(140)
    ]
    assert ids(leaks(spark, texts)) == [[offset % 20] for offset in range(140)]


def test_detection_tolerates_case_punctuation_and_small_edits(spark):
    edited = get_item_text(5).split()
    edited[10], edited[30] = "changed", "two words"
    texts = [
        get_item_text(5).upper(),
        get_item_text(5).replace(" ", ",\n"),
        get_item_text(5).replace(" ", "\xa0— “"),
    ]
    actual = leaks(spark, [*texts, " ".join(edited)])
    assert ids(actual) == [[5]] * 4
    assert actual[0][0][1:] == pytest.approx((1, 1, 1))
    assert actual[3][0].question_overlap == 55 / 57


def test_verification_distinguishes_questions_answers_and_incidental_overlap(spark):
    shuffled = random.Random(7).sample(get_item_text(4).split(), 53)
    essay_item = (99, "Explain", prose(40, "essay"))
    texts = [
        BENCHMARK_ITEMS[4][1],
        essay_item[2],
        BENCHMARK_ITEMS[4][2],
        " ".join(shuffled),
        prose(3000, "clean"),
    ]
    question_leaks, answer_leaks, *clean_results = leaks(
        spark, texts, [*BENCHMARK_ITEMS, essay_item]
    )
    assert [leak[2:] for leak in question_leaks + answer_leaks] == [(1, 0), (0, 1)]
    assert clean_results == [[], [], []]


def test_flags_13_gram_overlap_but_not_12_gram(spark):
    words = get_item_text(2).split()
    assert ids(leaks(spark, [" ".join(words[:13]), " ".join(words[:12])])) == [[2], []]


def test_detects_13_gram_overlap_at_every_offset(spark):
    texts, expected = [], []
    for item_id in (2, 5, 19):
        words = get_item_text(item_id).split()
        for offset in range(len(words) - 12):
            texts.append(
                " ".join(
                    [
                        prose(offset, offset),
                        *words[offset : offset + 13],
                        prose(40, "end"),
                    ]
                )
            )
            expected.append([item_id])
    assert ids(leaks(spark, texts)) == expected


def test_detects_standalone_answers_of_at_least_eight_words(spark):
    texts = [
        f"{prose(50, n)} {answer} {prose(50, 'end')}"
        for n, _, answer in BENCHMARK_ITEMS
    ]
    assert ids(leaks(spark, texts)) == [[n] if n >= 7 else [] for n in range(20)]


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(min_overlap=0.9, run_words=3, fragment_words=6),
        MatchConfig(run_words=14),
    ],
)
def test_retrieval_matches_all_pairs_verification(spark, matching):
    # Synthetic test data: items (some very short or repetitive) and texts containing item fragments.
    rng, rows, texts = random.Random(9), [], []
    for n in range(40):
        vocabulary = [f"w{word}" for word in range(rng.choice([1, 3, 30, 3000]))]
        sizes = rng.choice([1, 2, 5, 20, 70]), rng.choice([0, 1, 4, 8, 13, 30])
        rows.append((n, *(" ".join(rng.choices(vocabulary, k=size)) for size in sizes)))
    for n in range(200):
        words = " ".join(rows[n % 40][1:]).split()
        fragments = []
        for offset in rng.choices(range(len(words)), k=rng.randint(1, 9)):
            fragments += [
                *words[offset : offset + rng.randint(3, 15)],
                prose(rng.choice([0, 1, 150]), offset),
            ]
        texts.append(" ".join(fragments))

    def verify_pair(*parts):
        return _verify_leak(*(_tokenize(part.encode()) for part in parts), matching)

    expected = [
        [(n, *overlaps) for n, *item in rows if (overlaps := verify_pair(*item, text))]
        for text in texts
    ]
    actual = leaks(spark, texts, rows, matching=matching)
    assert any(expected)
    assert [
        [(leak.item_id, *leak[2:]) for leak in doc_leaks] for doc_leaks in actual
    ] == expected


def test_detects_full_and_partial_leaks_of_very_long_item(spark):
    long_item = (1, prose(40_000, "book"), prose(20_000, "ending"))
    actual = leaks(
        spark,
        [f"{long_item[1]} {long_item[2]}", f"{prose(70, 1)} {long_item[2]}"],
        [long_item],
    )
    assert ids(actual) == [[1], [1]]
    assert [doc_leaks[0][2:] for doc_leaks in actual] == [
        (1, 1),
        pytest.approx((0, 1), abs=0.01),
    ]


def test_sharding_preserves_matches(spark):
    texts = [
        f"{get_item_text(1)} {get_item_text(19)} {get_item_text(8)}",
        prose(200, 1),
        get_item_text(0),
    ]
    assert ids(leaks(spark, texts, shard_bytes=5000)) == [[1, 8, 19], [], [0]]


def test_sharding_preserves_scores(spark):
    preamble = prose(10, "preamble")
    rows = [
        (n, f"{preamble} {prose(14, n)}", prose(6, f"answer {n}")) for n in range(12)
    ]
    texts = [
        " ".join(f"{question} {answer}".split()[8:26]) for _, question, answer in rows
    ]
    unsharded = leaks(spark, texts, rows)
    sharded = leaks(spark, texts, rows, shard_bytes=800)
    assert ids(unsharded) == ids(sharded) == [[n] for n in range(12)]
    scores = [leak.score for (leak,) in unsharded]
    assert max(scores) < 1 and [leak.score for (leak,) in sharded] == pytest.approx(
        scores
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_sharding_preserves_rows_without_checkpointing_text(spark, broadcast_limit):
    texts = [
        None,
        "",
        prose(100_000, "long"),
        f"{get_item_text(7)} {get_item_text(2)}",
        *[get_item_text(3)] * 300,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "digest"
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = find_contamination(docs_df, items(spark), shard_bytes=8000)
        leak_counts = Counter(map(tuple, ids(row.leaks for row in result_df.collect())))
        assert_clashing_columns_preserved(result_df)
    assert leak_counts == {(): 3, (2, 7): 1, (3,): 300}
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert new_files and not any(
        "text" in pq.read_schema(file).names for file in new_files
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = [
        BENCHMARK_ITEMS[2],
        BENCHMARK_ITEMS[2],
        (None, get_item_text(3), None),
        (30, None, None),
        (31, "", "?!"),
    ]
    texts = [
        None,
        "",
        f"{prose(300_000, 'long')} {get_item_text(2)}",
        get_item_text(3),
        get_item_text(3),
    ]
    actual = leaks(spark, texts, rows)
    assert ids(actual) == [[], [], [2], [None], [None]]
    assert actual[3][0].answer_overlap is None
    assert leaks(spark, ["text"], rows[3:]) == leaks(spark, ["text"], []) == [[]]
    assert leaks(spark, []) == []


def test_preserves_clean_rows_without_shuffle(spark):
    input_df = create_small_df(
        spark, [(None, "clean"), (1, get_item_text(1))], "doc_id long, text string"
    )
    docs_df = with_clashing_columns(input_df, "leaks", "contaminated")
    clean_df = drop_contaminated(docs_df, with_clashing_columns(items(spark)))
    assert clean_df.collect() == docs_df.take(1) and clean_df.columns == docs_df.columns
    assert "Exchange" not in get_query_plan(clean_df)
    assert_clashing_columns_preserved(find_contamination(docs_df, items(spark)))


def test_completion_items_use_last_third_as_answer(spark):
    benchmark_df = create_small_df(
        spark, [(1, "a b\nc d e f"), (2, None)], "item_id long, text string"
    )
    assert to_sorted_tuples(completion_items(benchmark_df)) == [
        (1, "a b c d", "e f"),
        (2, "", ""),
    ]


def test_report_finds_exactly_the_quoted_items(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    folder = get_sample_folder("sf0.01")
    passages = sorted(
        (row["item_id"], normalize(row["text"]))
        for row in read_rows(folder, "benchmark")
    )
    texts = sorted(
        (row["doc_id"], normalize(row["text"]))
        for row in read_rows(folder, "documents")
    )
    expected = [
        [item_id for item_id, passage in passages if passage in text]
        for _, text in texts
    ]
    actual = queries.benchmark_leaks(spark, folder).orderBy("doc_id").collect()
    assert any(expected) and ids(row.leaks for row in actual) == expected

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.llm import queries
from caudal.llm.bloom import TwiceSeen
from caudal.llm.repeated_lines import BROADCAST_BYTES, drop_repeated_lines
from tests.helpers import (
    assert_results_equal,
    get_sample_folder,
    settings,
    to_sorted_tuples,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    prose,
    run_reference_report,
    with_clashing_columns,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)


def compute_expected_results(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def run_line_dedup(spark, rows, broadcast_bytes=BROADCAST_BYTES):
    return Counter(
        to_sorted_tuples(
            drop_repeated_lines(
                make_documents_df(spark, rows), broadcast_bytes=broadcast_bytes
            )
        )
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_matches_brute_force_with_shared_lines_and_hot_key(cluster, limit):
    rng = random.Random(2)

    def make_line():
        return rng.choice([str, str.upper, " {}\t\r".format])(
            prose(3, rng.randrange(900))
        )

    rows = [
        (n * 7 % 300, "\n".join([make_line(), "Home | About us", make_line(), ""]))
        for n in range(300)
    ]
    assert run_line_dedup(cluster, rows, limit) == compute_expected_results(rows)


def test_dedup_keys_use_character_length_and_ascii_case_folding(spark):
    first_lines = [
        "123456789",
        "1234567890",
        "ñ" * 9,
        "😀" * 10,
        "école publique",
        "no-break space",
    ]
    second_lines = [
        " 123456789 ",
        "\x0b1234567890\x0c",
        "ñ" * 9,
        "😀" * 10,
        "École publique",
    ]
    rows = [
        (1, "\n".join(first_lines * 2)),
        (2, "\n".join([*second_lines, "no-break space\xa0"])),
    ]
    actual = run_line_dedup(spark, rows)
    assert actual == compute_expected_results(rows)
    assert sorted(row[3] for row in actual) == [0, 2]


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_nulls_duplicate_ids_and_long_texts(spark, limit):
    many_lines = "\n".join(f"line number {n}" for n in range(60_000))
    long_line = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, many_lines),
        (5, f"{many_lines}\n{long_line}"),
        (6, long_line),
        (6, long_line),
    ]
    rows += [
        (6, "only in row six"),
        (6, "only in row six\n"),
        (None, long_line),
        (None, None),
    ]
    assert run_line_dedup(spark, rows, limit) == compute_expected_results(rows)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_empty_input_and_clashing_columns(spark, limit):
    assert run_line_dedup(spark, [], limit) == Counter()
    docs_df = make_documents_df(spark, [(1, "the same line"), (2, "the same line")])
    result_df = drop_repeated_lines(
        with_clashing_columns(docs_df, "n_lines"), broadcast_bytes=limit
    )
    assert_clashing_columns_preserved(result_df)
    assert to_sorted_tuples(result_df.select("n_lines", "n_dropped")) == [
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    cluster, broadcast
):
    ids_df = cluster.range(50_000).union(cluster.range(0, 50_000, 25))
    hashes_df = ids_df.repartition(5).withColumn("hash", F.xxhash64("id"))
    with settings(cluster, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}):
        candidates_df = TwiceSeen.of(hashes_df).suspects(hashes_df, broadcast)
    assert candidates_df.filter("id % 25 = 0").count() == 4000
    assert candidates_df.filter("id % 25 > 0").count() < 480


def test_report_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_results_equal(
        queries.line_dedup(spark, folder), run_reference_report(folder, "line_dedup")
    )

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from caudal.llm import queries
from caudal.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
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


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(rows):
    fingerprints = {doc_id: compute_expected_fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 32), (3, 1), (1, 2), (4, 20), (0, 32)]
)
def test_finds_all_near_duplicate_pairs_despite_bucket_skew(
    cluster, distance, bucket_size
):
    rng = random.Random(3)
    fingerprints = {rng.getrandbits(32) for _ in range(100)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), 10)]
        for _ in range(70):
            fingerprints.add(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4))}
                )
            )
    signed_fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63 for value in fingerprints
    )
    pairs = combinations(signed_fingerprints, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    fingerprints_df = create_small_df(
        cluster, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    assert (
        set(
            to_sorted_tuples(
                find_near_duplicate_pairs(
                    fingerprints_df, distance, bucket_size
                ).distinct()
            )
        )
        == expected
    )


def test_groups_near_duplicates_transitively(cluster):
    words, rows = prose(900, "chain").split(), []
    for step in range(120):
        words[step * 7] = f"edit{step}"
        rows.append((step * 37 % 120, " ".join(words)))
    rows += [(n, prose(40, "copied")) for n in range(200, 300)]
    rows += [
        (300, "One"),
        (301, " one\n"),
        (302, "É two"),
        (303, "é TWO"),
        (304, "a b c d"),
    ]
    expected = compute_expected_groups(rows)
    assert len({component for _, _, component in expected}) < 20
    assert (
        to_sorted_tuples(find_near_duplicate_groups(make_documents_df(cluster, rows)))
        == expected
    )
    deduplicated_df = drop_near_duplicates(make_documents_df(cluster, rows))
    assert to_sorted_tuples(deduplicated_df) == sorted(
        row for row in rows if row[0] in {group_row[2] for group_row in expected}
    )


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    row = (
        make_documents_df(spark, [(1, "ñu two")])
        .select(simhash("text"), F.xxhash64("text"))
        .first()
    )
    assert row[0] == row[1]


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    long_text = prose(70_000, "long")
    zero_hash = "0" * 16
    rows = [
        (4, None),
        (3, " "),
        (None, ""),
        (5, long_text),
        (5, long_text),
        (5, "other"),
        (None, "alone"),
    ]
    long_hash, other_hash, singleton_hash = (
        f"{compute_expected_fingerprint(text):016x}"
        for text in (long_text, "other", "alone")
    )
    expected = [
        (4, zero_hash, 3),
        (3, zero_hash, 3),
        (None, zero_hash, 3),
        (5, other_hash, 5),
        (None, singleton_hash, None),
    ]
    actual = to_sorted_tuples(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert sorted(actual, key=str) == sorted(
        [*expected, *[(5, long_hash, 5)] * 2], key=str
    )
    deduplicated_rows = to_sorted_tuples(
        drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert deduplicated_rows == [
        (None, "alone"),
        (3, " "),
        *sorted([(5, long_text), (5, "other")]),
    ]


def test_handles_empty_input_and_clashing_columns(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(2, "a b c"), (1, "A B C")]), "fingerprint"
    )
    assert [
        row.component_id for row in find_near_duplicate_groups(docs_df).collect()
    ] == [1, 1]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert get_query_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    assert_clashing_columns_preserved(deduplicated_df)


def test_report_matches_all_pairs_comparison(spark):
    folder = get_sample_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, folder)
    ) == compute_expected_groups(rows)

import pytest
from pyspark.sql import functions as F

from caudal.llm import sketches
from caudal.session import create_small_df
from tests.helpers import get_query_plan, to_sorted_tuples
from tests.llm.corpora import make_documents_df, prose, with_clashing_columns


def make_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_exact_metrics(a, b):
    a, b = make_shingles(a), make_shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def estimate_sketch_metrics(spark, pairs, k=sketches.SKETCH_SIZE):
    pairs_df = with_clashing_columns(
        create_small_df(spark, pairs, "a string, b string")
    )
    return pairs_df.withColumns(
        {name: sketches.sketch(name, k) for name in "ab"}
    ).select(
        sketches.resemblance("a", "b", k),
        sketches.containment("a", "b", k),
        sketches.estimate_distinct_shingles("a", k),
    )


def test_metrics_are_exact_for_short_null_and_empty_texts(spark):
    pairs = [
        (prose(40, 1), f"{prose(25, 1)} {prose(20, 2)}"),
        ("A b", "a\n\tB "),
        ("a b", "a b c"),
    ]
    pairs += [
        (None, ""),
        (" ", "a"),
        ("a", None),
        ("la " * 5000, "la " * 7),
        ("ab c", "a bc"),
    ]
    metrics_df = estimate_sketch_metrics(spark, pairs + pairs)
    assert list(map(tuple, metrics_df.collect())) == [
        compute_exact_metrics(*pair) for pair in pairs + pairs
    ]
    assert "Python" not in get_query_plan(metrics_df)


def test_long_text_estimates_are_within_error_bounds(spark):
    pairs = [
        (
            prose(n_words, n_words),
            f"{prose(n_shared, n_words)} {prose(n_words - n_shared, 'rest')}",
        )
        for n_words, n_shared in [
            (2000, 1800),
            (5000, 2500),
            (9000, 0),
            (200_000, 150_000),
        ]
    ]
    for pair, estimates in zip(
        pairs, estimate_sketch_metrics(spark, pairs, k=400).collect()
    ):
        resemblance, containment, distinct_count = compute_exact_metrics(*pair)
        assert estimates[:2] == pytest.approx((resemblance, containment), abs=0.075)
        assert estimates[2] == pytest.approx(distinct_count, rel=0.15)


def test_containment_is_null_when_text_is_too_small_to_estimate(spark):
    assert (
        estimate_sketch_metrics(
            spark, [("just five words in all", prose(50_000, 1))], k=4
        ).first()[1]
        is None
    )


def test_merged_chunk_sketches_match_full_text_sketch(cluster):
    words = prose(10_000, "book").split()
    chunks = [
        (7, " ".join(words[start : start + 504])) for start in range(0, 10_000, 500)
    ]
    docs_df = make_documents_df(
        cluster, [*chunks, *chunks, (7, None), (8, ""), (None, "a"), (None, "b")]
    )
    sketches_df = docs_df.withColumn("sketch", sketches.sketch("text"))
    full_text_sketch, null_key_sketch = (
        make_documents_df(cluster, [(7, " ".join(words))])
        .select(
            sketches.sketch("text"),
            sketches.merge(*map(sketches.sketch, map(F.lit, "ab"))),
        )
        .first()
    )
    merged_df = sketches.merge_sketches_by(
        with_clashing_columns(sketches_df), ["doc_id"]
    )
    assert to_sorted_tuples(merged_df) == [
        (None, null_key_sketch),
        (7, full_text_sketch),
        (8, []),
    ]
    assert len(full_text_sketch) == sketches.SKETCH_SIZE and len(null_key_sketch) == 2
    assert "WindowGroupLimit" in get_query_plan(merged_df)
    assert sketches.merge_sketches_by(sketches_df.limit(0), ["doc_id"]).collect() == []


def test_sketch_round_trips_through_hex(spark):
    docs_df = make_documents_df(spark, [(1, prose(500, 1)), (2, None)])
    sketches_df = docs_df.select(sketches.sketch("text").alias("s"))
    for original, decoded in sketches_df.select(
        "s", sketches.from_hex(sketches.to_hex("s"))
    ).collect():
        assert original == decoded

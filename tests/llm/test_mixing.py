import random
from collections import Counter

import numpy as np
import pytest

from caudal.llm import queries
from caudal.llm.mixing import (
    MixingConfig,
    fit_domain_model,
    fit_rates,
    mix,
    compute_mixing_rates,
)
from caudal.session import create_small_df
from tests.helpers import get_query_plan, get_sample_folder, to_sorted_tuples
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    read_rows,
    with_clashing_columns,
)

EQUAL_SHARES = {"law": 1, "code": 1}


def text(seed, **words):
    rng = random.Random(seed)
    return " ".join(
        f"{domain}{rng.randrange(30)}" for domain in Counter(words).elements()
    )


def make_examples_df(spark, rows):
    return create_small_df(spark, rows, "text string, domain string")


@pytest.fixture(scope="module")
def model(spark):
    domains = ["law", "code", "ads"] * 5
    rows = [
        (text(n, **{domain: 200}, any=50), domain) for n, domain in enumerate(domains)
    ]
    edge_case_rows = [(None, "law"), ("", "code"), (text(0, law=99), None)]
    labelled_df = with_clashing_columns(make_examples_df(spark, rows + edge_case_rows))
    return fit_domain_model(labelled_df, ["law", "code", "poetry"])


def compute_expected_tokens(rows, domain):
    return sum(row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows)


def fit_sampling_rates(spark, token_counts, posteriors, target_shares, config):
    rows = [
        (n, 1, int(n_tokens), list(posterior))
        for n, (n_tokens, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    posteriors_df = create_small_df(
        spark, rows, "n int, repeats int, n_tokens int, posterior array<double>"
    )
    rates_df = fit_rates(posteriors_df.repartition(3), target_shares, config)
    return np.array(
        [rate for _, rate in to_sorted_tuples(rates_df.select("n", "rate"))]
    )


def test_rates_meet_target_shares_with_skewed_posteriors(spark):
    rng = np.random.default_rng(8)
    token_counts = rng.integers(1, 900, 400)
    posteriors = rng.dirichlet([1.2, 0.4, 0.4], 400)
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, [0.25, 0.5, 0.25], MixingConfig()
    )
    assert 0 <= rates.min() < 1e-3 and rates.max() <= 10
    shares = (rates * token_counts) @ posteriors / token_counts.sum()
    assert shares == pytest.approx([0.25, 0.5, 0.25], abs=1e-3)


@pytest.mark.parametrize("rare_tokens", [1000, 100, 5])
def test_rare_domain_reaches_target_with_uncapped_rate(spark, rare_tokens):
    token_counts = np.array([60_000, 40_000 - rare_tokens, rare_tokens])
    posteriors = np.array([[1, 0], [0.999, 0.001], [0.05, 0.95]])
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, [0.8, 0.2], MixingConfig()
    )
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.8, 0.2], abs=1e-3
    )


def test_upsamples_rare_domain_to_target_weight(spark, model):
    rows = [(n, text(n, law=50)) for n in range(99)] + [(99, text(99, code=50))]
    mixed_df = mix(make_documents_df(spark, rows), model, {"law": 4, "code": 1})
    assert mixed_df.filter("doc_id = 99").count() == pytest.approx(20, abs=1)


def test_infeasible_targets_converge_to_least_squares_optimum(spark):
    token_counts = np.array([300, 100])
    posteriors = np.array([[0.9, 0.1], [0.4, 0.6]])
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, [0.2, 0.8], MixingConfig(max_rate=2)
    )

    def loss(rates):
        residuals = (rates * token_counts) @ posteriors - [80, 320]
        return (residuals**2 / (token_counts @ posteriors)).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 201)] * 2), axis=-1)
    assert rates[1] == 2 and loss(rates) <= loss(grid).min() + 1e-6


def test_mixed_domain_text_has_soft_posteriors(spark, model):
    rows = [
        (1, text(1, law=80)),
        (2, text(2, code=80)),
        (3, text(3, law=500, code=500)),
    ]
    rates_df = compute_mixing_rates(make_documents_df(spark, rows), model, EQUAL_SHARES)
    law_row, code_row, mixed_row = rates_df.orderBy("doc_id").collect()
    assert law_row.posteriors["law"] > 0.999 and code_row.posteriors["code"] > 0.999
    assert mixed_row.posteriors == pytest.approx({"law": 0.5, "code": 0.5}, abs=0.1)


def test_mix_meets_target_weights_and_token_budget(cluster, model):
    domains = ["law"] * 8 + ["code", "ads"]
    docs_df = make_documents_df(
        cluster, [(n, text(n, **{domains[n % 10]: 20 + n % 9})) for n in range(2000)]
    )
    mix_args = model, {"law": 1, "code": 3, "poetry": 5}, MixingConfig(tokens=30_000)
    mixed_df = mix(docs_df, *mix_args)
    rows = mixed_df.collect()
    tokens_by_domain = Counter(
        word.rstrip("0123456789") for row in rows for word in row.text.split()
    )
    assert tokens_by_domain == pytest.approx({"law": 7500, "code": 22_500}, rel=0.1)
    copies = dict(
        to_sorted_tuples(
            compute_mixing_rates(docs_df.repartition(5), *mix_args).select(
                "doc_id", "copies"
            )
        )
    )
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (doc_id, copy + 1) for doc_id, count in copies.items() for copy in range(count)
    ]
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )


def test_handles_nulls_duplicate_rows_and_long_text(spark, model):
    law_text = text(1, law=300_000)
    code_text = text(2, code=50_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, " "),
            (3, law_text),
            (3, code_text),
            (3, code_text),
            (None, code_text),
        ],
    )
    rows = compute_mixing_rates(docs_df, model, EQUAL_SHARES).collect()
    assert sorted(row.n_tokens for row in rows) == [
        0,
        0,
        50_000,
        50_000,
        50_000,
        300_000,
    ]
    assert sorted(row.rate for row in rows) == pytest.approx(
        [0, 0, 0.75, 1.5, 1.5, 1.5]
    )


def test_handles_empty_input_empty_training_set_and_clashing_columns(spark, model):
    assert (
        compute_mixing_rates(
            make_documents_df(spark, []), model, EQUAL_SHARES
        ).collect()
        == []
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, "a"), (2, "b c")]), "copy", "copies"
    )
    result_df = mix(
        docs_df, fit_domain_model(make_examples_df(spark, []), ["law"]), EQUAL_SHARES
    )
    assert to_sorted_tuples(result_df.select("doc_id", "copy", "copies")) == [
        (1, 1, "mine"),
        (2, 1, "mine"),
    ]
    assert_clashing_columns_preserved(result_df)
    with pytest.raises(ValueError, match="Weights"):
        mix(docs_df, model, {"law": -1})


def test_report_infers_languages_of_unlabelled_docs_and_meets_target_weights(spark):
    folder = get_sample_folder("sf0.01")
    languages = {row["doc_id"]: row["lang"] for row in read_rows(folder, "documents")}
    labelled_ids = {row["doc_id"] for row in read_rows(folder, "labels")}
    rows = queries.mixture_rates(spark, folder).collect()
    unlabelled_posteriors = [
        row[f"p_{languages[row.doc_id]}"]
        for row in rows
        if row.doc_id not in labelled_ids
    ]
    assert np.mean(np.array(unlabelled_posteriors) > 0.5) > 0.95
    total_tokens = sum(row.n_tokens for row in rows)
    shares = {
        language: compute_expected_tokens(rows, language) / total_tokens
        for language in queries.LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=1e-4)

"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over domains
such as sources, languages or topics. A document with t tokens sampled at rate r contributes
r * t * posterior to each domain's expected token count. Projected gradient descent then fits one
non-negative rate per document to minimize the squared error between these counts and their targets.

Only built-in Spark functions are used. Rates are kept in a narrow table, each descent step runs one
aggregation over it, and only a few values per domain are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import (
    join_to_docs,
    preserve_other_columns,
    only,
    row_key,
    checkpoint_to_storage,
)
from caudal.llm.texts import split_words

HASH_BUCKETS = 2**16
MAX_DOMAINS = 64
_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model with log-priors and up to `HASH_BUCKETS` rows of word log-likelihoods.

    The domain None is the catch-all class for labels outside the requested domains.
    """

    domains: tuple[str | None, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: DataFrame


@dataclass(frozen=True)
class MixingConfig:
    """Settings for fitting sampling rates.

    `tokens` is the target token count and defaults to the corpus size. Rates have no upper bound
    unless `max_rate` is set, which may leave a rare domain below its target. Each document counts
    as at most `evidence` independent words, which prevents overconfident posteriors for long,
    mixed-domain text. Gradient descent stops after `max_steps`, or once a step changes no domain's
    token count by more than `tolerance` times the total target.
    """

    tokens: float | None = None
    max_rate: float = math.inf
    evidence: float = 10.0
    max_steps: int = 100
    tolerance: float = 1e-5


def fit_domain_model(examples: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Train a naive Bayes classifier for `domains` on a labelled table of `text` and `domain`.

    Examples with a null domain are ignored, and unlisted domains are grouped into one class.
    Domains with no training words are omitted from the model. Examples are not deduplicated.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"There must be from 1 to {MAX_DOMAINS} domains")
    domain = F.col("domain")
    class_filters = {name: domain == name for name in domains} | {
        None: ~domain.isin(*domains)
    }
    counts_df = checkpoint_to_storage(
        only(examples, "text", "domain")
        .filter(domain.isNotNull())
        .select("domain", F.explode(split_words("text")).alias("word"))
        .groupBy(_bucket().alias("bucket"))
        .agg(F.array(*map(F.count_if, class_filters.values())).alias("counts"))
    )
    count_cols = {name: F.col("counts")[i] for i, name in enumerate(class_filters)}
    vocab_size, *totals = counts_df.agg(
        F.count("*"), *map(F.sum, count_cols.values())
    ).first()
    token_counts = {
        name: total for name, total in zip(class_filters, totals) if total
    } or {None: 1}
    log_likelihoods = [
        F.log((count_cols[name] + _SMOOTHING) / (total + _SMOOTHING * vocab_size))
        for name, total in token_counts.items()
    ]
    return DomainModel(
        tuple(token_counts),
        tuple(
            math.log(total / sum(token_counts.values()))
            for total in token_counts.values()
        ),
        counts_df.select("bucket", F.array(*log_likelihoods).alias("likelihoods")),
    )


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    mixing: MixingConfig = MixingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, per-domain `posteriors`, `rate` and `copies` for each row.

    Tokens are whitespace-delimited words. `copies` is the rate after hash-based stochastic
    rounding, so its expected value equals the rate. `weights` are normalized to sum to 1 over the
    model's domains, and all other domains get a target of 0. If the model has none of the weighted
    domains, the mix is unchanged. Infeasible targets are approximated as closely as the rate
    bounds allow.

    All rows are returned regardless of `doc_id`. Duplicate rows each count toward the totals and
    get the same result. Null or empty text gets zero tokens, the priors as posteriors, and rate 0.
    """
    rates_df = _compute_rates_and_copies(
        only(docs, "doc_id", "text"), model, weights, mixing
    )
    posterior_map_args = [
        expr
        for i, name in enumerate(model.domains)
        if name is not None
        for expr in (F.lit(name), F.col("posterior")[i])
    ]
    return rates_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "row.doc_id",
        "n_tokens",
        F.create_map(*posterior_map_args)
        .cast("map<string, double>")
        .alias("posteriors"),
        "rate",
        "copies",
    )


@preserve_other_columns("doc_id", "text")
def mix(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    mixing: MixingConfig = MixingConfig(),
) -> DataFrame:
    """Emit each row `copies` times (see `compute_mixing_rates`), with a 1-based `copy` index."""
    sampled_df = (
        _compute_rates_and_copies(docs, model, weights, mixing)
        .filter("copies > 0")
        .select("row", "copies")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_to_docs(docs, sampled_df, "inner")
        .withColumn("copy", copy_index)
        .drop("copies")
    )


def _compute_rates_and_copies(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    mixing: MixingConfig,
) -> DataFrame:
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("Weights must be finite, not negative and not all 0")
    domain_weights = [weights.get(name, 0) for name in model.domains]
    rates_df = fit_rates(
        checkpoint_to_storage(_compute_posteriors(docs, model, mixing.evidence)),
        domain_weights,
        mixing,
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64("row"), 11) / 2**53
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def _bucket() -> Column:
    return F.when(F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), HASH_BUCKETS))


def _compute_posteriors(
    docs: DataFrame, model: DomainModel, evidence: float
) -> DataFrame:
    """Compute `n_tokens`, `posterior` and the occurrence count `repeats` per distinct `row`."""
    domain_indices = range(len(model.domains))
    likelihood_sums_df = (
        docs.select(row_key(), "text")
        .select("row.*", "text")
        .select(
            "doc_id",
            "text_hash",
            F.posexplode_outer(split_words("text")).alias("at", "word"),
        )
        .withColumn("bucket", _bucket())
        .join(F.broadcast(model.log_likelihoods), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("repeats"),
            F.count("word").alias("words"),
            F.array(*(F.sum(F.col("likelihoods")[i]) for i in domain_indices)).alias(
                "sums"
            ),
        )
    )
    damping = F.least(1 / F.col("repeats"), F.try_divide(F.lit(evidence), "words"))
    scores = [
        log_prior + F.coalesce(F.col("sums")[i] * damping, F.lit(0.0))
        for i, log_prior in zip(domain_indices, model.log_priors)
    ]
    return (
        likelihood_sums_df.withColumn("scores", F.array(*scores))
        .withColumn(
            "odds", F.expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .selectExpr(
            "struct(doc_id, text_hash) AS row",
            "repeats",
            "words div repeats AS n_tokens",
            "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b)) AS posterior",
        )
    )


def fit_rates(
    posteriors: DataFrame,
    domain_weights: Sequence[float],
    mixing: MixingConfig = MixingConfig(),
) -> DataFrame:
    """Add a sampling `rate` to each row so that token proportions match `domain_weights`.

    `posteriors` must have `repeats`, `n_tokens` and `posterior` columns.

    The loss is the sum over domains of (expected - target)^2 / available tokens. Dividing each
    rate's gradient by its document's token count bounds the curvature by 1, so a unit step is safe:
    it updates each rate by the posterior-weighted mean of the domains' relative shortfalls. Updates
    use Nesterov momentum, which restarts whenever the loss fails to decrease.
    """
    domain_indices = range(len(domain_weights))

    def compute_expected_tokens(df: DataFrame) -> list[float]:
        sampled_tokens = F.col("rate") * F.col("n_tokens") * F.col("repeats")
        sums = df.agg(
            *(F.sum(sampled_tokens * F.col("posterior")[i]) for i in domain_indices)
        ).first()
        return [total or 0.0 for total in sums]

    def clip_rate(rate: Column) -> Column:
        clipped = F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(mixing.max_rate)))
        return F.when(F.col("n_tokens") > 0, clipped).otherwise(0.0)

    available_tokens = compute_expected_tokens(
        posteriors.withColumn("rate", F.lit(1.0))
    )
    token_budget = sum(available_tokens) if mixing.tokens is None else mixing.tokens
    initial_rate = min(token_budget / max(sum(available_tokens), 1), mixing.max_rate)
    rates_df = posteriors.withColumns(
        {name: clip_rate(F.lit(initial_rate)) for name in ("rate", "before")}
    )
    if not any(domain_weights) or not any(available_tokens):
        return rates_df.drop("before")

    targets = [token_budget * weight / sum(domain_weights) for weight in domain_weights]
    scales = [1 / max(tokens, 1) for tokens in available_tokens]

    def compute_loss(totals: list[float]) -> float:
        return sum((a - b) ** 2 * scale for a, b, scale in zip(totals, targets, scales))

    totals = prev_totals = [initial_rate * tokens for tokens in available_tokens]
    steps_since_restart = 0
    for step in range(1, mixing.max_steps + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        next_rate = F.col("rate") + momentum * (F.col("rate") - F.col("before"))
        for i in domain_indices:
            lookahead = totals[i] + momentum * (totals[i] - prev_totals[i])
            next_rate += F.col("posterior")[i] * ((targets[i] - lookahead) * scales[i])
        rates_df = rates_df.withColumns(
            {"rate": clip_rate(next_rate), "before": F.col("rate")}
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates_df = checkpoint_to_storage(rates_df)
        prev_totals, totals = totals, compute_expected_tokens(rates_df)
        if (
            max(abs(a - b) for a, b in zip(totals, prev_totals))
            <= mixing.tolerance * token_budget
        ):
            break
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) < compute_loss(prev_totals)
            else 0
        )
    return rates_df.drop("before")

"""Classify document quality from text features and empirical Bayes site priors.

A logistic classifier maps each text to a log likelihood ratio, its evidence. The prior comes from
a hierarchical model of the other documents: the corpus has a global rate of good documents, host
rates vary around it, and path rates vary around their host's. The dispersion is estimated from the
corpus, so sites with few documents shrink towards the global rate, and the site has no effect when
sites do not differ. Priors are leave-one-out: no document counts towards its own.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.llm.corpus import DOC_ID
from riskloom.llm.sampling import binary_labels, sample_features
from riskloom.llm.text_statistics import FEATURES, compute_text_statistics
from riskloom.session import staged

_SITE_COLUMNS = ["host", "path"]
_NEWTON_STEPS = 25
_RIDGE = 1.0

# Bounds on a prior's weight, in documents, and on its probability.
_WEAKEST, _STRONGEST = 2.0, 1e9
_MAX_PROBABILITY = 0.999


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label_column: str = "quality",
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return one row per document with ``score``, the probability of good quality, and ``kept``.

    ``host`` and ``path`` identify the site, for example ``url_host`` and ``url_section`` of a URL.
    The classifier is fitted on at most ``max_training_rows`` labelled documents, sampled by hashed
    id; without labels every score is 0.5. The site statistics cover all documents. A document is
    kept if it scores at least 0.5. A null text or one without words always scores 0.
    """
    text_stats = staged(
        compute_text_statistics(docs, host.alias("host"), path.alias("path"))
    )
    features, targets = sample_features(
        text_stats,
        binary_labels(labels, label_column),
        list(FEATURES),
        max_training_rows,
    )
    base_log_odds = float(
        np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )
    scored_docs = text_stats.withColumn(
        "evidence", _fit_evidence(features, targets, base_log_odds)
    )
    combined = apply_site_priors(scored_docs, base_log_odds)
    score = F.when(F.col("n_words") > 0, F.col("score")).otherwise(0.0)
    return combined.select(
        DOC_ID,
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        *_SITE_COLUMNS,
        "text_score",
        "host_rate",
        "path_rate",
    )


def apply_site_priors(scored_docs: DataFrame, base_log_odds: float) -> DataFrame:
    """Combine the ``evidence`` of any classifier with ``host`` and ``path`` priors.

    ``base_log_odds`` is the prior that the classifier was trained under. Adds ``text_score``
    (the classifier alone), the posterior ``host_rate`` and ``path_rate``, and the combined
    ``score``. Null hosts and paths are treated as empty strings. ``scored_docs`` is read twice.
    """
    scored_docs = scored_docs.fillna("", _SITE_COLUMNS).withColumn(
        "text_score", sigmoid(F.col("evidence") + base_log_odds)
    )
    total = F.sum(F.col("text_score").cast("decimal(13, 12)")).cast("double")
    paths = scored_docs.groupBy(_SITE_COLUMNS).agg(
        F.count("*").alias("size"), total.alias("good")
    )
    posteriors = staged(_posteriors(staged(paths)))

    loo_rate = (F.col("path_rate") * F.col("weight") - F.col("text_score")) / (
        F.col("weight") - 1
    )
    prior = F.round(
        F.least(
            F.greatest(loo_rate, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
        ),
        9,
    )
    score = sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return (
        scored_docs.join(posteriors, _SITE_COLUMNS)
        .withColumn("score", score)
        .drop("weight")
    )


def _posteriors(paths: DataFrame) -> DataFrame:
    """Return each path's beta posterior as its mean ``path_rate`` and its ``weight`` in documents.

    A path's prior is the host's posterior from its other paths, widened by between-path variance.
    Large paths are downweighted in that posterior because their documents are correlated.
    """
    size, good = F.col("size"), F.col("good")
    total_size, total_good = (
        total or 1 for total in paths.agg(F.sum(size), F.sum(good)).first()
    )
    hosts = staged(_host_totals(paths, size, good))
    host_size = F.col("host_size")
    host_good = F.col("host_good")
    host_prior = _prior_weight(
        hosts, host_size, host_good, F.lit(total_size), F.lit(total_good)
    )
    path_prior = _prior_weight(
        paths.join(hosts, "host"), size, good, host_size, host_good
    )

    discount = (path_prior + 1) / (path_prior + size)
    hosts = staged(_host_totals(paths, discount * size, discount * good))
    host_weight = host_prior + host_size
    host_alpha = host_prior * total_good / total_size + host_good
    sibling_weight = host_weight - discount * size
    sibling_alpha = host_alpha - discount * good
    prior_weight = path_prior * sibling_weight / (path_prior + sibling_weight + 1)
    weight = prior_weight + size
    return paths.join(hosts, "host").select(
        *_SITE_COLUMNS,
        (host_alpha / host_weight).alias("host_rate"),
        ((prior_weight * sibling_alpha / sibling_weight + good) / weight).alias(
            "path_rate"
        ),
        weight.alias("weight"),
    )


def _host_totals(paths: DataFrame, size: Column, good: Column) -> DataFrame:
    return paths.groupBy("host").agg(
        F.sum(size).alias("host_size"), F.sum(good).alias("host_good")
    )


def _prior_weight(
    groups: DataFrame,
    size: Column,
    good: Column,
    parent_size: Column,
    parent_good: Column,
) -> float:
    """Estimate the beta prior's weight from the variance of group rates around their parents'.

    Uses the method-of-moments estimate of overdispersion (Kleinman 1973).
    """
    rate = parent_good / parent_size
    sampling_var = rate * (1 - rate) * (1 - size / parent_size)
    excess, max_excess = groups.agg(
        F.sum(size * (good / size - rate) ** 2 - sampling_var),
        F.sum((size - 1) * sampling_var),
    ).first()
    if not max_excess or excess <= 0:
        return _STRONGEST
    return min(max(max_excess / excess - 1, _WEAKEST), _STRONGEST)


def _fit_evidence(
    features: np.ndarray, targets: np.ndarray, base_log_odds: float
) -> Column:
    """Fit a ridge logistic regression and return the term it adds to the base log-odds."""
    if not 0 < targets.sum() < len(targets):
        return F.lit(0.0)
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(features)), (features - means) / scales])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 0.5 + 0.5 * np.tanh((base_log_odds + design @ weights) / 2)
        gradient = design.T @ (targets - probability) - _RIDGE * weights
        hessian = (design.T * probability * (1 - probability)) @ design
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights += step / max(1.0, np.abs(step).max())
    coefs = weights[1:] / scales
    terms = (
        F.col(name) * float(coef) for name, coef in zip(FEATURES, coefs, strict=True)
    )
    return sum(terms, F.lit(float(weights[0] - coefs @ means)))

"""Score document quality from text features and site priors using hierarchical empirical Bayes.

A classifier gives each document a probability of being good. Summed by path and by host, these
update Beta priors: a host's is centred on the corpus, and a path's on its host. The shrinkage of
each level towards its parent is estimated from the corpus, so a small site stays near its parent
while a large one is dominated by its own data. The path's leave-one-out posterior then replaces
the classifier's prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_extract,
    when,
    xxhash64,
)

from tripmill.frames import aggregate
from tripmill.llm.documents import in_small_batches, text_hash
from tripmill.llm.joins import salted_join
from tripmill.llm.signals import compute_text_signals
from tripmill.llm.training import (
    fit_logistic,
    sample_labelled_documents,
    log_odds,
    sigmoid,
)
from tripmill.llm.url_filter import url_host, url_path
from tripmill.runtime import Scratch, materialize

# SQL expressions over the text signals. The constants smooth the ratios for very short texts.
_FEATURES = (
    "log1p(n_words) / 10",
    "log1p(word_chars / (n_words + 1))",
    "sqrt(n_symbols / (word_chars + 20))",
    "sqrt(n_exclamations / (word_chars + 20))",
    "(word_chars - n_letters) / (word_chars + 20)",
    "n_capitals / (word_chars + 20)",
    "n_digits / (word_chars + 20)",
    "n_stops / (word_chars + 20)",
    "n_repeat_words / (n_words + 5)",
    "n_dup_lines / (n_lines + 1)",
    "(n_words - n_letter_words) / (n_words + 5)",
    "n_short_words / (n_words + 5)",
    "(n_words - n_distinct) / (n_words + 5)",
    "n_top_word / (n_words + 5)",
)

# Bounds on prior strength, as a pseudo-count of documents, whatever the variance between sites.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights for the text features, and the training set's positive rate."""

    weights: tuple[float, ...]
    good_share: float


@in_small_batches
def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> QualityClassifier:
    """Fit on at most `max_rows` documents that `labels` marks 1 (good) or 0.

    Unless both classes are present, nothing can be learnt and every text scores 0.5.
    """
    features = [expr(feature) for feature in _FEATURES]
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.hold(
            compute_text_signals(
                sample_labelled_documents(docs, labels, label_col, max_rows), "label"
            )
        )
        weights = fit_logistic(
            sample_df, features, [0.0] * (len(features) + 1), stiffness=0.01
        )
        positive_rate = sample_df.agg(avg("label")).first()[0]
    return QualityClassifier(
        weights, 0.5 if positive_rate in (None, 0, 1) else positive_rate
    )


def extract_site_levels(url: Column | str) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL, as levels for `classify_quality`."""
    return url_host(url), regexp_extract(url_path(url), "^/([^/]*)/", 1)


@in_small_batches
def classify_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `text_quality`, site priors, `quality` and `kept`.

    `text_quality` is the classifier's probability, `host_prior` and `path_prior` are estimated from
    the site's other documents, and `quality` is the posterior. `kept` is `quality >= threshold`.

    A text that is null or has no words gets quality 0, is not kept and is excluded from the site
    statistics. A null host or path is treated as a regular site. Duplicate rows each count and get
    identical results, null ids pass through, other columns are ignored, and empty input gives
    empty output.
    """
    host_key = xxhash64(host, host.isNull())
    site_keys = (host_key.alias("host"), xxhash64(host_key, path).alias("path"))
    logit = log_odds(classifier.weights, [expr(feature) for feature in _FEATURES])
    logit = when(col("n_words") > 0, logit).alias("odds")
    signals_df = compute_text_signals(docs, "doc_id", text_hash(), *site_keys)
    scored_df = materialize(
        signals_df.select("doc_id", "text_hash", "host", "path", logit)
    )
    scored_df = scored_df.withColumn("own", sigmoid(col("odds")))

    valid_df = scored_df.filter("own IS NOT NULL")
    paths_df = aggregate(
        valid_df, ["host", "path"], path_docs="count(*)", path_good="sum(own)"
    )
    paths_df = materialize(paths_df)
    hosts_df = aggregate(
        paths_df, ["host"], host_docs="sum(path_docs)", host_good="sum(path_good)"
    )
    sites_df = salted_join(paths_df, hosts_df, ["host"], ["path"])
    total_docs, total_good = (
        paths_df.agg(F.sum("path_docs"), F.sum("path_good")).fillna(0).first()
    )
    corpus_cols = {"corpus_docs": lit(total_docs), "corpus_good": lit(total_good)}

    corpus_prior = lit((total_good + 1) / (total_docs + 2))
    host_strength = _estimate_prior_strength(
        hosts_df.withColumns(corpus_cols), "host", "corpus"
    )
    host_prior = _leave_one_out_posterior("host", corpus_prior, host_strength)
    path_prior = _leave_one_out_posterior(
        "path", host_prior, _estimate_prior_strength(sites_df, "path", "host")
    )
    log_likelihood_ratio = col("odds") - math.log(
        classifier.good_share / (1 - classifier.good_share)
    )
    quality = sigmoid(log_likelihood_ratio + log(path_prior) - log1p(-path_prior))
    return salted_join(
        scored_df, sites_df, ["host", "path"], ["doc_id", "text_hash"], "left"
    ).select(
        "doc_id",
        "text_hash",
        coalesce("own", lit(0.0)).alias("text_quality"),
        coalesce(host_prior, corpus_prior).alias("host_prior"),
        coalesce(path_prior, corpus_prior).alias("path_prior"),
        coalesce(quality, lit(0.0)).alias("quality"),
        coalesce(quality >= threshold, lit(False)).alias("kept"),
    )


def _leave_one_out_posterior(level: str, prior: Column, strength: float) -> Column:
    n_good = col(f"{level}_good") - col("own")
    n_docs = col(f"{level}_docs") - 1
    mean = (strength * prior + n_good) / (strength + n_docs)
    return least(greatest(mean, lit(1e-6)), lit(1 - 1e-6))


def _estimate_prior_strength(groups_df: DataFrame, level: str, parent: str) -> float:
    """Estimate the prior's pseudo-count of documents by the beta-binomial method of moments.

    A group's squared deviation from its parent, scaled by the sampling variance, exceeds its
    expected value under independence in proportion to the intraclass correlation. Each group's
    influence saturates, so one very large group cannot dominate the estimate.
    """
    n_docs = col(f"{level}_docs")
    parent_docs = col(f"{parent}_docs")
    parent_good = col(f"{parent}_good")
    smoothed_rate = (parent_good + 1) / (parent_docs + 2)
    deviation = col(f"{level}_good") / n_docs - parent_good / parent_docs
    z_squared = n_docs * deviation * deviation / (smoothed_rate * (1 - smoothed_rate))
    expected = 1 - n_docs / parent_docs
    weight = 1 / (n_docs + 10)
    agg_exprs = (
        F.sum(weight * (z_squared - expected)),
        F.sum(weight * expected * (n_docs - 1)),
    )
    excess, scale = groups_df.agg(*agg_exprs).fillna(0).first()
    if excess <= 0 or scale <= 0:
        return _MOST_STRENGTH
    return min(max(scale / excess - 1, _LEAST_STRENGTH), _MOST_STRENGTH)

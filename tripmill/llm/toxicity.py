"""Score documents for toxicity with a fuzzy lexicon and the context of each match.

The lexicon is a short list of insults plus discriminative stems learned from labelled data. Each
match is weighted by how specific its spelling is to toxic text and by its context: lower when
quoted or reported, higher when aimed at someone. Logistic regression maps the sum to a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from tripmill.frames import aggregate
from tripmill.llm.arrays import sizes_to_offsets
from tripmill.llm.documents import Columns, map_texts
from tripmill.llm.lexicon import WORD_PATTERN, FuzzyLexicon, Term
from tripmill.llm.training import (
    fit_logistic,
    sample_labelled_documents,
    log_odds,
    sigmoid,
)
from tripmill.runtime import Scratch

# Common English insults used to seed the lexicon.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

_CONTEXT_CHARS = 60
_REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(said|says|wrote|writes|called|calls|calling|quoted?|shouted|word|term|slur|insult)\b",
    re.I,
)
_SECOND_PERSON_PATTERN = re.compile(r"\b(you|your|yours|yourself|u|ur)\b", re.I)
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'](?=\w|$)|[“„«‘])(?:[^"'”“»’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSE_QUOTE_PATTERN = re.compile(r"""["”“»]|['’](?!\w)""")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")

_EDIT_DISCOUNT = 0.8
_MAX_EDITS = 2
_SHORTEST_STEM, _LONGEST_STEM = 4, 16

# A spelling must be this many times as frequent in toxic text as in clean text to get any weight.
_MIN_LIFT = 8
# Minimum log-likelihood ratio for a learned stem. About one in a million reaches it by chance.
_MIN_SIGNIFICANCE = 11.0

_FEATURES = ("log1p(evidence)", "log1p(n_words)")
# Defaults without labels: one plain insult flags up to about twenty words, and two flag a page.
_PRIOR_COEFFICIENTS = (-3.0, 6.0, -0.4)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their weights by edit distance, and the logistic coefficients (`curve`)."""

    terms: tuple[Term, ...]
    weights: tuple[tuple[float, ...], ...]
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def of_words(cls, words: Sequence[str] = INSULTS) -> ToxicityModel:
        """Build a model from a word list with default weights, for use without labels."""
        return _fit_term_weights([_make_term(word) for word in words], Counter(), 1.0)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    words: Sequence[str] = INSULTS,
    max_rows: int = 20_000,
    max_stems: int = 1000,
) -> ToxicityModel:
    """Train on at most `max_rows` documents that `labels` marks 1 (toxic) or 0 (clean).

    Up to `max_stems` learned stems are added to `words`. Spellings that are common in clean text,
    such as `crash` as a fuzzy match for `trash`, are down-weighted. If either class is missing,
    the model falls back to `words` with default weights.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.hold(sample_labelled_documents(docs, labels, label, max_rows))
        word_counts = scratch.hold(_count_words_by_label(sample))
        toxic, clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not toxic or not clean:
            return ToxicityModel.of_words(words)
        stems = _select_discriminative_stems(
            word_counts, toxic / (toxic + clean), max_stems
        )
        terms = [
            *map(_make_term, words),
            *(_make_term(stem, is_stem=True) for stem in stems),
        ]

        hits = _find_hits(sample, terms, "label").select("label", inline("hits"))
        hit_counts = hits.groupBy("term", "edits", "label").count().collect()
        model = _fit_term_weights(
            terms, Counter({row[:3]: row[3] for row in hit_counts}), toxic / clean
        )
        features = [expr(feature) for feature in _FEATURES]
        coefficients = fit_logistic(
            _compute_evidence(sample, model, "label"),
            features,
            model.curve,
            stiffness=1,
        )
    return replace(model, curve=coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `hits`, summed `evidence` and `score` from 0 to 1.

    A hit has its `start` and `end` in code points, the index of its `term` in the model, its
    `edits` and its `context` score. The score depends only on the text, which is never truncated.

    Null and empty texts have no hits and are scored with zero evidence. Duplicate rows get the same
    result, null ids pass through, other columns are ignored, and empty input produces empty output.
    """
    logit = log_odds(model.curve, [expr(feature) for feature in _FEATURES])
    return _compute_evidence(docs, model, "doc_id").withColumn("score", sigmoid(logit))


def context_score(before: str, after: str) -> float:
    """Return a match's context multiplier: above 1 for targeted abuse, below 1 for a mention."""
    sentence = f"{_SENTENCE_END_PATTERN.split(before)[-1]} {_SENTENCE_END_PATTERN.split(after)[0]}"
    in_quotes = _OPEN_QUOTE_PATTERN.search(before) and _CLOSE_QUOTE_PATTERN.search(
        after
    )
    is_quoted = in_quotes or before.rpartition("\n")[2].startswith("> ")
    mention_factor = (0.25 if is_quoted else 1.0) * (
        0.4 if _REPORTED_SPEECH_PATTERN.search(sentence) else 1.0
    )
    is_targeted = not is_quoted and _SECOND_PERSON_PATTERN.search(sentence)
    return mention_factor * (2.0 if is_targeted else 1.0)


def _make_term(text: str, is_stem: bool = False) -> Term:
    """Build a lexicon term. Short terms allow no edits, to limit false positives."""
    return Term(text.lower(), min((len(text) - 1) // 4, _MAX_EDITS), is_stem)


def _fit_term_weights(
    terms: Sequence[Term], hit_counts: Counter, toxic_clean_ratio: float
) -> ToxicityModel:
    """Weight spellings by hit counts per (term, edits, label), pruning from the first zero weight."""

    def compute_weight(term_idx: int, edits: int) -> float:
        expected = hit_counts[term_idx, edits, 0] * toxic_clean_ratio
        specificity = 1 - _MIN_LIFT * expected / (hit_counts[term_idx, edits, 1] + 1)
        return _EDIT_DISCOUNT**edits * max(specificity, 0.0)

    term_weights = {}
    for index, term in enumerate(terms):
        weights = [compute_weight(index, edits) for edits in range(term.max_edits + 1)]
        if cutoff := [*weights, 0.0].index(0.0):
            term_weights[replace(term, max_edits=cutoff - 1)] = tuple(weights[:cutoff])
    return ToxicityModel(tuple(term_weights), tuple(term_weights.values()))


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count each word's `clean` occurrences and distinct `toxic` contexts (its adjacent words).

    Counting distinct contexts stops a duplicated toxic document from making its rare words toxic.
    """
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    context_hash = "if(label = 1, xxhash64(get(words, at - 1), get(words, at + 1)), 0)"
    occurrences = sample.select("label", words.alias("words")).selectExpr(
        "label",
        f"inline(transform(words, (word, at) -> struct(word, {context_hash} AS setting)))",
    )
    return aggregate(
        occurrences.groupBy("word", "label", "setting").count(),
        ["word"],
        toxic="count_if(label = 1)",
        clean="sum(if(label = 0, count, 0))",
    )


def _select_discriminative_stems(
    word_counts: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """Select word prefixes that are much more frequent in toxic text.

    When one prefix extends another, only the more significant is kept.
    """
    lengths = f"sequence({_SHORTEST_STEM}, least(length(word), {_LONGEST_STEM}))"
    stems = word_counts.filter(length("word") >= _SHORTEST_STEM).withColumn(
        "n", explode(expr(lengths))
    )
    totals = aggregate(
        stems, ["left(word, n) AS stem"], toxic="sum(toxic)", clean="sum(clean)"
    )
    toxic, clean = col("toxic"), col("clean")

    def llr_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * log(count / (share * (toxic + clean)))
        ).otherwise(0)

    log_likelihood_ratio = llr_term(toxic, toxic_share) + llr_term(
        clean, 1 - toxic_share
    )
    has_high_lift = toxic / toxic_share >= 2 * _MIN_LIFT * clean / (1 - toxic_share)
    ranked = totals.filter(
        has_high_lift & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
    ).orderBy(log_likelihood_ratio.desc(), desc("stem"))
    selected: list[str] = []
    for (stem,) in ranked.select("stem").take(limit * _LONGEST_STEM):
        overlaps = any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        )
        if not overlaps and len(selected) < limit:
            selected.append(stem)
    return selected


def _find_hits(
    docs: DataFrame, terms: Sequence[Term], *passthrough_cols: str
) -> DataFrame:
    lexicon = FuzzyLexicon(terms)

    def search_batch(encoded: list[bytes]) -> Columns:
        texts = [text.decode(errors="replace") for text in encoded]
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        matches = lexicon.find("\n".join(texts))
        doc_indices = np.searchsorted(offsets, matches.starts, "right") - 1
        spans = (
            matches.starts - offsets[doc_indices],
            matches.ends - offsets[doc_indices],
        )
        hits: list[list[tuple]] = [[] for _ in texts]
        for row in np.column_stack(
            [doc_indices, *spans, matches.terms, matches.edits]
        ).tolist():
            doc_idx, start, end, term, edits = row
            before = texts[doc_idx][max(start - _CONTEXT_CHARS, 0) : start]
            context = context_score(before, texts[doc_idx][end : end + _CONTEXT_CHARS])
            hits[doc_idx].append((start, end, term, edits, context))
        return {
            "n_words": np.diff(np.searchsorted(matches.word_starts, offsets)),
            "hits": hits,
        }

    hit_schema = (
        "struct<start: long, end: long, term: int, edits: int, context: double>"
    )
    return map_texts(
        docs, search_batch, f"n_words long, hits array<{hit_schema}>", *passthrough_cols
    )


def _compute_evidence(
    docs: DataFrame, model: ToxicityModel, *passthrough_cols: str
) -> DataFrame:
    weight_arrays = ", ".join(
        f"array({', '.join(f'{w!r}D' for w in weights)})" for weights in model.weights
    )
    weight_sql = (
        f"CAST(array({weight_arrays}) AS array<array<double>>)[hit.term][hit.edits]"
    )
    evidence_sql = (
        f"aggregate(hits, 0D, (total, hit) -> total + hit.context * {weight_sql})"
    )
    return _find_hits(docs, model.terms, *passthrough_cols).withColumn(
        "evidence", expr(evidence_sql)
    )

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_literal_df
from tripmill.llm import queries
from tripmill.llm.quality_rules import fit_label_model, apply_quality_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    texts = ["a a a", "a a a a", "a b", "c a b c", "<a> | $b\x1c\x85c"]
    texts += ["x\n\n x\nx\nx\r\n\x0b\n\x0b"]
    rows = [*enumerate(texts), *edge_case_rows()]
    scored = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows, 1))
    ).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in scored
    )
    assert actual == Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert all(row.kept != row.base_failed and 0 <= row.quality <= 1 for row in scored)


def test_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.85])
    accuracy_on_bad = np.array([0.9, 0.8, 0.6, 0.9, 0.75])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    votes_df = create_literal_df(
        spark, [[doc_votes] for doc_votes in votes.tolist()], {"votes": "array<int>"}
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_tolerates_one_failed_rule_but_rejects_multiple_failures(spark):
    texts = [generate_text(seed, 150) for seed in range(80)]
    texts[:10] = [text.replace(" ", "$$$ ") for text in texts[:10]]
    texts[10] = texts[10].replace(".", "")
    docs_df = make_documents_df(spark, enumerate(texts))
    scored = {row.doc_id: row for row in apply_quality_rules(docs_df).collect()}
    assert -1 in scored[10].votes
    assert {doc_id for doc_id, row in scored.items() if not row.kept} == set(range(10))


def test_verdicts_match_unseen_labels(spark, medium_data, labelled):
    docs_df, labels_df = labelled
    verdicts_df = queries.rule_verdicts(spark, medium_data).drop("quality")
    rows = (
        verdicts_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    )
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        for row in rows
    )
    eval_rows = [row for row in rows if row.quality is not None and not row.base_failed]
    assert np.mean([row.kept == row.quality for row in eval_rows]) >= 0.99

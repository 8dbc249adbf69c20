"""All insults and remarks in this module are synthetic test data."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_literal_df
from tripmill.llm import queries
from tripmill.llm.lexicon import FuzzyLexicon, Term
from tripmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

LABEL_TYPES = {"doc_id": "bigint", "toxic": "int"}


def prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[i] + (term_char != word_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abé", min_size=1, max_size=6),
            st.integers(0, 2),
            st.booleans(),
        )
    ),
    st.lists(st.text("abéÉz", min_size=1, max_size=8), max_size=20),
)
def test_automaton_agrees_with_edit_distance(terms, words):
    expected = []
    for word in words:
        rows = [prefix_edit_distances(term.text, word.lower()) for term in terms]
        costs = [
            min(row) if term.is_stem else row[-1] for term, row in zip(terms, rows)
        ]
        if candidates := [
            (cost, i) for i, cost in enumerate(costs) if cost <= terms[i].max_edits
        ]:
            expected.append((word, *min(candidates)))
    text = ", ".join(words)
    matches = FuzzyLexicon(terms).find(text)
    matched_words = [
        text[start:end] for start, end in zip(matches.starts, matches.ends)
    ]
    assert list(zip(matched_words, matches.edits, matches.terms)) == expected


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You are an id1ot.",
        "what a ST*PID, worthles thing",
        "go away you pathetik moronn",
    ]
    harmless = [
        'She said "you idiot" and was asked to leave.',
        "The word moron was once a medical term.",
        "> you stupid loser\nPlease keep it civil.",
        "Don't write ‘idiot’ here.",
        "A calm day by the river.",
    ]
    docs_df = make_documents_df(spark, enumerate(abusive + harmless))
    scored = sorted(score_toxicity(docs_df, ToxicityModel.of_words()).collect())
    assert [row.score >= 0.5 for row in scored] == [True] * len(abusive) + [
        False
    ] * len(harmless)
    assert [(hit.start, hit.end, hit.edits) for hit in scored[0].hits] == [(11, 16, 1)]


def test_learns_stems_but_ignores_duplicated_text_and_benign_near_matches(spark):
    suffixes = "a en ung ito ers".split()
    toxic = [
        f"{generate_text(n, 20)} grolw{suffixes[n % 5]} {generate_text(-n, 20)} grolw"
        for n in range(1, 31)
    ]
    duplicates = [
        f"{generate_text(77, 30)} quixotry {generate_text(78, 5)} grolwa idiot {n % 2}"
        for n in range(20)
    ]
    clean = [f"{generate_text(n, 40)} crash" for n in range(100, 300)]
    texts = toxic + duplicates + clean
    labels_df = create_literal_df(
        spark, [(n, int(n < 50)) for n in range(len(texts))], LABEL_TYPES
    )
    model = train_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert [term.text for term in model.terms if term.is_stem] == ["grolw"]
    eval_texts = ["grolwish and gr0lwy", "crash crash quixotry", "trash, trash"]
    scored = sorted(
        score_toxicity(make_documents_df(spark, enumerate(eval_texts)), model).collect()
    )
    assert [row.score >= 0.5 for row in scored] == [True, False, True]


def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, labelled, tmp_path
):
    docs_df, labels_df = labelled
    scores_df = queries.toxicity_scores(spark, medium_data)
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.95
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.7

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert sorted(rescored_df.collect()) == sorted(scores_df.collect())


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_edge_case_rows_and_empty_input(spark, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = create_literal_df(
        spark, [(9000, 1), (9003, 0), (9001, None)], LABEL_TYPES
    )
    model = train_toxicity(docs_df, labels_df)
    scored = score_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert all(0 <= row.score < 0.5 for row in scored if row.doc_id != 9004)

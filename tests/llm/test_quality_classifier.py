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
from tripmill.llm.quality_classifier import (
    QualityClassifier,
    classify_quality,
    extract_site_levels,
)

LABEL_TYPES = {"doc_id": "bigint", "quality": "int"}

# Uses only the uppercase ratio: 0 is high quality, 1 is low quality, and 0.5 is borderline.
UPPERCASE_CLASSIFIER = QualityClassifier(
    (4.0, 0, 0, 0, 0, 0, -9.0, 0, 0, 0, 0, 0, 0, 0, 0), 0.5
)


def test_classifies_held_out_documents_accurately(labelled):
    docs_df, labels_df = labelled
    predictions_df = queries.classify_documents(
        docs_df, labels_df.filter("doc_id % 3 != 0")
    ).select("doc_id", "kept")
    held_out = predictions_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in held_out if row.quality == 1]) >= 0.98
    assert np.mean([row.kept for row in held_out if row.quality == 0]) <= 0.05


def test_site_priors_resolve_borderline_texts_and_shrink_for_sparse_sites(spark):
    good = generate_text(1, 100)
    bad = generate_text(2, 100).upper()
    sites = {
        "fine.example/news": [good] * 60,
        "fine.example/forum": [bad] * 25,
        "fine.example/new": [],
        "spam.example/a": [bad] * 30,
        "spam.example/b": [bad] * 30,
        "spam.example/new": [],
        "calm.example/a": [good] * 30,
        "calm.example/b": [good] * 30,
        "tiny.example/a": [bad],
        "unseen.example/a": [],
    }
    rows = [
        (0, text, "en", f"https://{site}/page")
        for site, texts in sites.items()
        for text in texts
    ]
    rows += [
        (n, f"{good} {bad}", "en", f"https://{site}/page")
        for n, site in enumerate(sites, 1)
    ]
    scored = classify_quality(
        make_documents_df(spark, rows),
        UPPERCASE_CLASSIFIER,
        *extract_site_levels("source"),
    ).collect()
    borderline = {list(sites)[row.doc_id - 1]: row for row in scored if row.doc_id}
    global_mean = np.mean([row.text_quality for row in scored])

    assert 0.3 < borderline["fine.example/news"].text_quality < 0.7
    assert borderline["fine.example/news"].kept and borderline["calm.example/a"].kept
    assert (
        not borderline["fine.example/forum"].kept
        and not borderline["spam.example/a"].kept
    )
    for site in ("fine.example/new", "spam.example/new"):
        assert borderline[site].path_prior == pytest.approx(borderline[site].host_prior)
    assert (
        borderline["fine.example/new"].kept and not borderline["spam.example/new"].kept
    )
    assert borderline["unseen.example/a"].path_prior == pytest.approx(
        global_mean, abs=0.01
    )
    assert (
        borderline["spam.example/a"].host_prior
        < 0.1
        < borderline["tiny.example/a"].host_prior
        < global_mean
    )


@pytest.mark.parametrize(
    "marks", [[], [(9004, 1), (None, 0), (9001, None)], [(9004, 1), (9005, 0)]]
)
def test_edge_case_rows_and_labels(spark, marks):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    scored = queries.classify_documents(
        docs_df, create_literal_df(spark, marks, LABEL_TYPES)
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(0 <= row.quality <= 1 and 0 < row.path_prior < 1 for row in scored)
    assert {row.doc_id for row in scored if row.quality == 0 and not row.kept} == {
        9000,
        9001,
        9002,
    }
    assert all(row.kept for row in scored if row.doc_id == 9004)
    assert len({row for row in scored if row.doc_id == 9006}) == 1


def test_empty_input(spark):
    empty_labels_df = create_literal_df(spark, [], LABEL_TYPES)
    assert (
        queries.classify_documents(
            make_documents_df(spark, []), empty_labels_df
        ).count()
        == 0
    )

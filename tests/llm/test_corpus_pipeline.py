import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_TYPES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmill.frames import create_literal_df
from tripmill.runtime import materialize

JUNK = range(40, 50)
EXACT_COPY = 50
NEAR_COPY = 51
QUOTING = 52
CONTAMINATED = 53


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write input tables with 40 clean documents plus documents that exercise each stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(n, random.Random(n).choice([60, 100, 400, 3000]))
        for n in range(50)
    ]
    texts[40:] = [text.upper().replace(" ", "!! ") for text in texts[40:]]
    texts += [
        texts[0],
        f"{texts[1]} indeed",
        f"{generate_text(52, 90)}\n{texts[2]}",
        generate_text(53, 100),
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n < 40)) for n in range(10, 46)],
            {"doc_id": "bigint", "quality": "int"},
        ),
        "benchmark": create_literal_df(
            spark, [(1, generate_text(53, 20))], {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, stage_outputs = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), folder))
        assert dict(docs.dtypes) == DOCUMENT_TYPES
        stage_outputs.append(
            {row.doc_id: row for row in docs.filter("doc_id < 9000").collect()}
        )
    ids_by_stage = [set(range(54)), *map(set, stage_outputs)]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(JUNK), {EXACT_COPY}, {NEAR_COPY}, {CONTAMINATED}]
    assert stage_outputs[1][QUOTING][1::3] == (
        generate_text(52, 90),
        len(generate_text(52, 90)),
    )
    assert docs.filter("doc_id = 9006").count() == 1

    first_segments_df = corpus_pipeline.run(spark, folder).filter("start = 0")
    assert first_segments_df.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert first_segments_df.count() == docs.count()


@pytest.mark.parametrize(
    ("rows", "left"), [([], [0] * 5), (edge_case_rows()[:2], [0, 2, 1, 2, 2])]
)
def test_stages_handle_empty_input_and_empty_documents(spark, folder, rows, left):
    docs = make_documents_df(spark, rows)
    assert [
        stage(spark, docs, folder).count()
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ] == left

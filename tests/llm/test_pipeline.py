import random

import corpus_pipeline
from evenbook.session.scratch import materialize
from tests.llm.corpus import (
    doc,
    make_docs_df,
    edge_case_rows,
    preserves_columns,
    generate_text,
    with_clashing_columns,
    write_documents,
)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        doc(doc_id, generate_text(rng, 300, lang), lang, f"source {doc_id % 4}")
        for doc_id, lang in enumerate(["en", "de", "es"] * 40)
    ]
    bad_rows = [
        doc(200, "1 2 3"),
        doc(201, clean_rows[0][1].upper()),
        doc(202, f"{clean_rows[3][1]} then"),
    ]
    input_df = docs_df = with_clashing_columns(
        make_docs_df(spark, clean_rows + bad_rows + edge_case_rows()[:11])
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert preserves_columns(docs_df, input_df)
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    *filter_outputs, mixed_rows, packed_chunks = stage_outputs

    for rows, remaining_bad_ids in zip(filter_outputs, ({201, 202}, {202}, set())):
        assert {row.doc_id for row in rows} == {
            *range(120),
            1_001,
            None,
            *remaining_bad_ids,
        }
    assert len(filter_outputs[-1]) == 124
    tokens_before, tokens_after = (
        sum(len(row.text.split()) for row in rows)
        for rows in (filter_outputs[-1], mixed_rows)
    )
    assert abs(tokens_after - 1.5 * tokens_before) <= 3
    assert sum(chunk.length for chunk in packed_chunks) == tokens_after + len(
        mixed_rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0

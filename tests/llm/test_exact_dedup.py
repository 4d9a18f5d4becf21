from collections import Counter

import pytest
from pyspark.sql import functions as F

from evenbook.llm import queries, sql
from evenbook.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from evenbook.llm.text import ascii_lower
from tests.llm.corpus import (
    doc,
    make_docs_df,
    make_docs_from_texts,
    edge_case_rows,
    preserves_columns,
    run_sql,
    with_clashing_columns,
)
from tests.support import collect_row_counts, get_executed_plan

DEDUP_RESULT_COLUMNS = ("row.doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    groups = queries.exact_copy_groups(spark, corpus_dir)
    assert collect_row_counts(groups) == Counter(
        run_sql(corpus_dir, sql.EXACT_COPY_GROUPS)
    )
    assert "Python" not in get_executed_plan(groups)


def test_normalization_ignores_only_ascii_case(spark):
    docs = make_docs_from_texts(
        spark, ["École Z", "École z", "école z", "École  z", None, ""]
    )
    assert set(
        collect_row_counts(
            mark_exact_duplicates(docs, normalize=ascii_lower), *DEDUP_RESULT_COLUMNS
        )
    ) == {
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_docs_from_texts(spark, ["ab", "cd", "ab", "ef", "cd", "cd"])
    colliding = mark_exact_duplicates(docs, content_hash=F.length)
    assert collect_row_counts(colliding, *DEDUP_RESULT_COLUMNS) == collect_row_counts(
        mark_exact_duplicates(docs), *DEDUP_RESULT_COLUMNS
    )
    assert set(
        collect_row_counts(colliding.filter("kept"), "keep_id", "group_size")
    ) == {(0, 2), (1, 3), (3, 1)}


@pytest.mark.parametrize(("keep", "keeper"), [("smallest", 3), ("largest", 7)])
def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark, keep, keeper):
    rows = [doc(doc_id, "a") for doc_id in (None, 3, 3, 7, 7)] + [doc(None, "b")] * 2
    deduplicated = drop_exact_duplicates(make_docs_df(spark, rows), keep=keep)
    assert collect_row_counts(deduplicated) == Counter(
        [doc(keeper, "a"), doc(None, "b")]
    )


def test_other_columns_pass_through(spark):
    docs = with_clashing_columns(make_docs_df(spark, edge_case_rows()))
    assert preserves_columns(drop_exact_duplicates(docs), docs)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_docs_df(spark, [])).count() == 0

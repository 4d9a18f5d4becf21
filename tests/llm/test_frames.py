from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenbook.llm import arrays, frames
from tests.support import collect_row_counts, get_max_partition_share, settings


def test_candidate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch
):
    df = spark.range(2_000)
    target_keys = spark.range(0, 2_000, 10)
    candidates, non_candidates = frames.split_by_candidate_keys(df, "id", target_keys)
    assert (
        collect_row_counts(candidates) == collect_row_counts(target_keys)
        and non_candidates.count() == 1_800
    )

    monkeypatch.setattr(frames, "_SIEVE_WORDS", 2)
    candidates, non_candidates = frames.split_by_candidate_keys(df, "id", target_keys)
    assert collect_row_counts(candidates) > collect_row_counts(
        target_keys
    ) and collect_row_counts(candidates) + collect_row_counts(
        non_candidates
    ) == collect_row_counts(
        df
    )


def test_start_offsets_accumulate_across_partitions(spark):
    df = spark.range(3_000).withColumn("size", F.col("id") % 7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with_offsets = frames.with_start_offset(df, [F.desc("id")], F.col("size"))
        assert get_max_partition_share(with_offsets) < 0.8
        actual = dict(with_offsets.select("id", "start").collect())
    ids = range(2_999, -1, -1)
    assert actual == dict(
        zip(ids, accumulate((row_id % 7 for row_id in ids), initial=0))
    )


@given(
    st.lists(st.text("ab é \x1c\t\n\x0b\x0c\r", max_size=8), min_size=1),
    st.integers(1, 9),
)
def test_chunking_preserves_rows_and_words_split_only_on_ascii_whitespace(
    texts, chunk_size
):
    chunks = arrays.chunk_batches(
        [pa.record_batch({"text": texts})], "text", chunk_size
    )
    actual = [
        words
        for chunk in chunks
        for words in arrays.split_words(chunk["text"]).to_pylist()
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_hash_and_min_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hash(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert arrays.rolling_min(np.array(values), width).tolist() == list(
        map(min, windows)
    )

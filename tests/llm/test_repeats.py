import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenbook.llm import queries, repeats
from evenbook.llm.arrays import lengths_to_offsets
from evenbook.llm.repeats import remove_repeated_substrings
from evenbook.llm.suffix_order import longest_previous_factors
from tests.llm.corpus import (
    doc,
    make_docs_df,
    make_docs_from_texts,
    generate_text,
    read_documents,
    with_clashing_columns,
)
from tests.support import collect_row_counts


def brute_force_deduplicate(
    texts: list[str | None], window_size: int, keep_first: bool
) -> list[tuple]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_text = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    seen = set()
    results = []
    for data, windows in zip(encoded, windows_by_text):
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def generate_overlapping_texts() -> list[str | None]:
    """Generate duplicates, shared passages near the window size, periodic text and random repeats."""
    rng = random.Random(3)
    passage = generate_text(rng, 20, "de")
    texts = [passage * 2] * 5 + [
        "a" * 300,
        "ab" * 100,
        "abc" * 5,
        "é" * 7,
        "x" * 12,
        None,
        "",
    ]
    for _ in range(80):
        start = rng.randrange(30)
        shared_text = passage[start : start + rng.randint(8, 40)]
        texts.append(
            shared_text.join(generate_text(rng, rng.randint(0, 4)) for _ in range(2))
        )
    texts += ["".join(rng.choices("01", k=rng.randint(5, 90))) for _ in range(40)]
    return rng.sample(texts, len(texts))


@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=6), st.integers(1, 4)
)
def test_longest_previous_factors_match_brute_force(texts, min_length):
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    factors = longest_previous_factors(
        data, lengths_to_offsets([len(text) for text in texts]), min_length
    )
    valid_positions = [
        pos for pos, suffix in enumerate(suffixes) if len(suffix) >= min_length
    ]
    assert sorted(factors.position) == valid_positions
    assert [suffixes[pos] for pos in factors.position] == sorted(
        suffixes[pos] for pos in valid_positions
    )
    for pos, length, source in zip(*factors):
        lcp_lengths = {
            prev: len(commonprefix([suffixes[prev], suffixes[pos]]))
            for prev in valid_positions
            if prev < pos
        }
        assert (
            length == max(lcp_lengths.values(), default=0) == lcp_lengths.get(source, 0)
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [1_000, 3])
def test_substring_removal_matches_brute_force_on_both_code_paths(
    spark, monkeypatch, keep_first, crowd
):
    monkeypatch.setattr(repeats, "_PASSAGE_BYTES", 64)
    monkeypatch.setattr(repeats, "_BATCH_BYTES", 300)
    texts = generate_overlapping_texts()
    deduplicated_df = remove_repeated_substrings(
        make_docs_from_texts(spark, texts), 12, keep_first=keep_first, crowd=crowd
    )
    actual = [
        (list(map(tuple, row.spans)), row.kept)
        for row in sorted(deduplicated_df.collect())
    ]
    assert actual == brute_force_deduplicate(texts, 12, keep_first)


def test_query_matches_brute_force(spark, corpus_dir):
    doc_ids, texts, *_ = zip(*read_documents(corpus_dir))
    expected = Counter()
    for doc_id, text, (spans, remaining_bytes) in zip(
        doc_ids, texts, brute_force_deduplicate(texts, 200, keep_first=False)
    ):
        size = len((text or "").encode())
        expected[
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        ] += 1
    assert collect_row_counts(queries.repeated_passages(spark, corpus_dir)) == expected


def test_null_ids_sort_first_and_duplicate_rows_get_same_result(spark):
    rows = [
        doc(1, "<0123456789>"),
        doc(None, "0123456789"),
        *[doc(2, "abcdefghij")] * 2,
    ]
    deduplicated_df = remove_repeated_substrings(
        with_clashing_columns(make_docs_df(spark, rows)), 10
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "kept") == {
        (None, b"0123456789"): 1,
        (1, b"<>"): 1,
        (2, b"abcdefghij"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_docs_df(spark, [])).count() == 0

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenbook.llm import near_dedup, queries
from evenbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from evenbook.llm.shingles import Shingles, order_minhash, is_within_edit_distance
from tests.llm.corpus import (
    doc,
    make_docs_df,
    make_docs_from_texts,
    edge_case_rows,
    preserves_columns,
    generate_text,
    read_documents,
    with_clashing_columns,
)
from tests.support import collect_row_counts


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_item != right_item),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    """Map each text's index to its near-duplicate cluster ID by comparing all pairs."""
    words = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(1, len(w) - 4))] for w in words
    ]
    shingle_counts, cluster_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            cluster_ids[a] == cluster_ids[b]
            or 5 * (shingle_counts[a] & shingle_counts[b]).total() < 4 * max_length
        ):
            continue
        if (
            shingles[a] == shingles[b]
            or 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2), "es"
        ).split()
    return " ".join(words)


def near_duplicate_texts() -> list[str]:
    """Generate near-threshold groups, a long edit chain, swapped halves and shared boilerplate."""
    rng, texts = random.Random(2), []
    for _ in range(8):
        base_text = generate_text(rng, rng.randint(60, 120))
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(6)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    first, second, boilerplate = (generate_text(rng, 50) for _ in range(3))
    texts += [
        f"{first} {second}",
        f"{second} {first}",
        f"{first}\n{second}".upper(),
        "a b",
        "a c",
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(30)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-10:]]
    return rng.sample(texts, len(texts))


@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 16))
def test_banded_edit_distance_check_matches_reference(left, right, max_distance):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("evenbook.llm.shingles._FIRST_SLACK", 1)
        actual = is_within_edit_distance(
            np.array(left, np.uint64), np.array(right, np.uint64), max_distance
        )
    assert actual == (edit_distance(left, right) <= max_distance)


def test_sketches_are_sensitive_to_order_and_repetition_but_not_adjacent_rows():
    parts = [generate_text(random.Random(seed), 200) for seed in range(20)]
    text = " ".join(parts)
    texts = [text, "", text, f"{text} end", " ".join(parts[::-1]), " ".join([text] * 4)]
    base_signature, _, *other_signatures = order_minhash(
        Shingles.of(pa.array(texts), 5), 200, 3
    )
    identical, extended, reordered, repeated = (
        np.mean(base_signature == other) for other in other_signatures
    )
    assert identical == 1 and extended > 0.97 and reordered < 0.05 and repeated < 0.05


def test_clusters_match_brute_force(spark):
    texts = near_duplicate_texts()
    actual = cluster_near_duplicates(make_docs_from_texts(spark, texts)).collect()
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in actual} == expected
    cluster_sizes = Counter(expected.values())
    assert all(
        row[2:4] == (cluster_sizes[row.class_id], row.doc_id == row.class_id)
        for row in actual
    )


def test_clusters_match_brute_force_when_all_texts_share_one_bucket(spark, monkeypatch):
    def constant_minhash(shingles, *_):
        return np.zeros((len(shingles.offsets) - 1, 1), np.int64)

    monkeypatch.setattr(near_dedup, "order_minhash", constant_minhash)
    texts = ["the earliest member resembles no other", *near_duplicate_texts()]
    clusters_df = cluster_near_duplicates(
        make_docs_from_texts(spark, texts), SimilarityConfig(sketches=1)
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == brute_force_clusters(texts)


def test_query_matches_brute_force(spark, small_dir):
    texts = [text for _, text, *_ in sorted(read_documents(small_dir))]
    clusters_df = queries.near_copy_classes(spark, small_dir).select(
        "doc_id", "class_id"
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = edge_case_rows()
    long_near_duplicate = doc(7, f"{rows[-1][1]} and a new ending")
    docs_df = with_clashing_columns(
        make_docs_df(spark, [*rows, long_near_duplicate, doc(8, rows[4][1].upper())])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert preserves_columns(deduplicated_df, docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([1_001, 1_001, 8, None, 1_002, 1_005, -(2**63), 7])
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_rejects_out_of_range_similarity():
    with pytest.raises(ValueError):
        SimilarityConfig(similarity=0)

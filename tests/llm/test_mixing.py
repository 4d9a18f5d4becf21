import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenbook.llm import mixing, queries
from evenbook.llm.mixing import (
    allocate_capped_targets,
    assign_cyclic_weights,
    mix_sources,
    permute,
)
from tests.llm.corpus import (
    doc,
    make_docs_df,
    edge_case_rows,
    preserves_columns,
    read_documents,
    with_clashing_columns,
)
from tests.support import collect_row_counts

WEIGHTS = {"a": 6, "b": 1, None: 2, "absent": 9}
SETTINGS = {"scale": 1.0, "block_tokens": 16, "blocks_per_shard": 20}


def unique_word_docs() -> list[tuple]:
    """Generate documents in which each word encodes its source, document ID and position."""
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        source = rng.choice(["a", "b", "b", None, "unweighted"])
        words = [
            f"{source}/{doc_id}/{position}" for position in range(rng.randint(0, 50))
        ]
        rows.append(doc(doc_id, " \n".join(words), source=source))
    return rows


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(make_docs_df(spark, unique_word_docs()), WEIGHTS, **SETTINGS)


def redistribute_with_caps(weights, caps, total) -> list[float]:
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        remaining = total - sum(caps[i] for i in capped)
        targets = [
            caps[i] if i in capped else remaining * weight / (uncapped_weight or 1)
            for i, weight in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > caps[i]}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 99)), min_size=1),
    st.integers(0, 500),
)
def test_targets_match_iterative_redistribution(sources, total):
    weights, caps = zip(*sources)
    assert allocate_capped_targets(weights, caps, total) == pytest.approx(
        redistribute_with_caps(weights, caps, total)
    )


@given(st.integers(0, 300), st.integers(0, 2**64 - 1))
def test_every_key_produces_valid_permutation(size, key):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key, np.uint64)
    )
    assert sorted(permuted[:-1]) == list(range(size)) and permuted[-1] == size
    assert size < 50 or np.mean(permuted == np.arange(size + 1)) < 0.5


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(
    spark, corpus_dir
):
    rows = read_documents(corpus_dir)
    token_counts = [len((text or "").encode().split()) for _, text, *_ in rows]
    source_tokens = Counter()
    sampled_tokens = Counter()
    for row, token_count in zip(rows, token_counts):
        source_tokens[row[3]] += token_count
    sources = [*sorted(source for source in source_tokens if source is not None), None]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    targets = dict(
        zip(
            sources,
            redistribute_with_caps(
                weights,
                [2 * source_tokens[s] for s in sources],
                1.5 * sum(token_counts),
            ),
        )
    )

    usage = queries.source_mix(spark, corpus_dir).collect()
    assert Counter(row[:2] for row in usage) == Counter(
        zip((row[0] for row in rows), token_counts)
    )
    for row in usage:
        assert (
            row.source_size == source_tokens[row.source] and row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.501)


def test_shards_are_full_and_blocks_have_expected_length(mixture):
    blocks = mixture.blocks.collect()
    assert sorted(row[:2] for row in blocks) == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert all(sum(span.length for span in row.spans) == row.n_tokens for row in blocks)
    partial_blocks = [row for row in blocks if row.n_tokens != 16]
    assert max(Counter((row.source, row.epoch) for row in partial_blocks).values()) == 1
    assert (
        max(Counter((row.source, row.epoch, row.block) for row in blocks).values()) == 1
    )
    counts_by_shard = Counter(row.shard for row in blocks if row.source == "a")
    assert (
        len(set(counts_by_shard.values())) > 2
        and len(counts_by_shard) >= len(blocks) // 20
    )


def test_mixed_rows_contain_exactly_the_words_in_block_spans(spark, mixture):
    rows = unique_word_docs()
    spans = [span for block in mixture.blocks.collect() for span in block.spans]
    expected = Counter(
        word
        for s in spans
        for word in rows[s.doc_id][1].split()[s.first : s.first + s.length]
    )
    mixed_rows = mixture.rows(make_docs_df(spark, rows)).collect()
    assert Counter(word for row in mixed_rows for word in row.text.split()) == expected
    assert all(row.n_chars == len(row.text) for row in mixed_rows)

    frequencies_by_source = defaultdict(set)
    for _, text, _, source, _ in rows:
        frequencies_by_source[source].update(expected[word] for word in text.split())
    assert frequencies_by_source == {
        "a": {2},
        None: {1, 2},
        "b": {0, 1},
        "unweighted": {0},
    }


def test_mixture_depends_on_seed_but_not_on_partitioning(spark, mixture):
    shuffled_df = make_docs_df(spark, unique_word_docs()[::-1]).repartition(7)
    assert collect_row_counts(
        mix_sources(shuffled_df, WEIGHTS, **SETTINGS).usage()
    ) == collect_row_counts(mixture.usage())
    assert collect_row_counts(
        mix_sources(shuffled_df, WEIGHTS, **SETTINGS, seed=1).usage()
    ) != collect_row_counts(mixture.usage())


def test_mixing_preserves_edge_case_texts_and_columns(spark):
    docs_df = with_clashing_columns(make_docs_df(spark, edge_case_rows()))
    assert (weights := assign_cyclic_weights(docs_df, (5, 2))) == {
        "": 5,
        "web": 2,
        None: 5,
    }
    mixed_df = mix_sources(docs_df, weights, scale=2).rows(docs_df)
    assert preserves_columns(mixed_df, docs_df)
    assert collect_row_counts(mixed_df, "doc_id", "text") == Counter(
        row[:2] for row in edge_case_rows() * 2 if (row[1] or "").strip()
    )


def test_exceeding_max_sources_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    docs_df = make_docs_df(
        spark, [doc(doc_id, "word", source=str(doc_id)) for doc_id in range(4)]
    )
    assert len(assign_cyclic_weights(docs_df.filter("doc_id > 0"), [1])) == 3
    with pytest.raises(ValueError, match="at most 3 sources"):
        assign_cyclic_weights(docs_df, [1])
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(docs_df, WEIGHTS)


def test_empty_input_returns_no_blocks(spark):
    mixture = queries.build_training_mix(make_docs_df(spark, []))
    assert mixture.blocks.count() == mixture.usage().count() == 0

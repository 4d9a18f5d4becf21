import math
import random
from collections import Counter, defaultdict

import pytest

from evenbook.llm import queries, sql
from evenbook.llm.ppm import train_ppm
from evenbook.llm.unigram import train_unigram_model
from tests.llm.corpus import (
    doc,
    make_docs_df,
    make_docs_from_texts,
    edge_case_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
    write_documents,
)

END = 256


class ReferencePpm:
    """Reference PPMC implementation that scores one symbol at a time with explicit exclusion sets."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.seen[context[start:]][symbol] += 1
                if self.seen[context[start:]][symbol] > 1:
                    break

    def steps(self, text: str | None) -> list[tuple[tuple, int]]:
        symbols = (
            *[None] * self.order,
            *b" ".join((text or "").encode().lower().split()),
            END,
        )
        return [
            (symbols[i : i + self.order], s)
            for i, s in enumerate(symbols[self.order :])
        ]

    def chance(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.seen.get(context[start:]):
                total = len(symbol_counts) + sum(
                    n for s, n in symbol_counts.items() if s not in excluded
                )
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    symbol_counts
                ) / total, excluded | set(symbol_counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a bar"], 2)
    for context in [(None, None), tuple(b"ab"), tuple(b"xa"), tuple(b"xy")]:
        assert sum(
            model.chance(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "common_units"), [(0, 0), (2, 2**18), (6, 40)])
def test_scores_match_reference_regardless_of_broadcast_ngrams(
    spark, order, common_units
):
    rng = random.Random(order)
    training_rows = [
        doc(doc_id, generate_text(rng, 80)) for doc_id in range(20)
    ] + edge_case_rows()[:9]
    rows = (
        training_rows
        + edge_case_rows()[9:-1]
        + [doc(50, generate_text(rng, 40, "de")), doc(51, "A")]
    )
    model = train_ppm(make_docs_df(spark, training_rows), order)
    scores_df = model.score(
        with_clashing_columns(make_docs_df(spark, rows)), common_units
    )
    reference_model = ReferencePpm([row[1] for row in training_rows], order)
    actual = sorted((str(row.doc.doc_id), row.score) for row in scores_df.collect())
    expected = sorted((str(row[0]), reference_model.score(row[1])) for row in rows)
    assert actual == [(doc_key, pytest.approx(score)) for doc_key, score in expected]


def test_baseline_matches_sql_and_held_out_texts_compress(spark, corpus_dir):
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), round(row[5], 6)

    actual = sorted(queries.text_likelihoods(spark, corpus_dir).collect(), key=sort_key)
    expected = sorted(run_sql(corpus_dir, sql.WORD_FREQUENCY_SCORES), key=sort_key)
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    bits_per_symbol = [
        row.bits_per_symbol for row in actual if row.held_out and row.n_tokens > 100
    ]
    assert 1 < sum(bits_per_symbol) / len(bits_per_symbol) < 3.5


def test_unigram_score_is_independent_of_common_word_cutoff(spark):
    model = train_unigram_model(make_docs_from_texts(spark, ["a A a b", "b c"]))
    expected = (5, 4, pytest.approx(math.log10(4 * 3 * 2 * 1 * 3 / 13**5)))
    for common_units in (0, 1, 100):
        assert (
            model.score(make_docs_from_texts(spark, ["a B c d"]), common_units).first()[
                1:
            ]
            == expected
        )


def test_empty_training_set_gives_uniform_distribution(spark):
    scores_df = train_ppm(make_docs_df(spark, []), 1).score(
        make_docs_from_texts(spark, ["ab"])
    )
    assert scores_df.first().score == pytest.approx(-3 * math.log10(257))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.text_likelihoods(spark, write_documents(tmp_path, [])).count() == 0

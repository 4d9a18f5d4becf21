import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenbook.llm import language, queries
from evenbook.llm.char_ngrams import count_ngrams
from evenbook.llm.language import (
    Ftrl,
    predict_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    doc,
    make_docs_df,
    make_docs_from_texts,
    edge_case_rows,
    preserves_columns,
    generate_text,
    read_documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import collect_row_counts


def generate_short_docs(
    seed: int, num_docs: int, mislabelled: float = 0.0
) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES)
    return [
        doc(
            doc_id,
            generate_text(rng, rng.randint(3, 30), lang),
            rng.choice(languages) if rng.random() < mislabelled else lang,
        )
        for doc_id, lang in enumerate(rng.choices(languages, k=num_docs))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_docs_df(spark, generate_short_docs(1, 300) + edge_case_rows())
    )


def test_predicts_held_out_languages_without_label_leakage(spark, small_dir, tmp_path):
    rows = read_documents(small_dir)
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, small_dir).collect()
    }
    held_out = [
        (predictions[row[0]], row[2]) for row in rows if predictions[row[0]].held_out
    ]
    assert (
        np.mean([prediction.lang_pred == lang for prediction, lang in held_out]) >= 0.95
    )

    masked_rows = [
        doc(doc_id, text, "xx" if predictions[doc_id].held_out else lang)
        for doc_id, text, lang, *_ in rows
    ]
    rerun_df = queries.predicted_languages(
        spark, write_documents(tmp_path, reversed(masked_rows))
    )
    assert collect_row_counts(rerun_df) == Counter(map(tuple, predictions.values()))


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    model = train_language_model(
        make_docs_df(spark, generate_short_docs(2, 3_000, mislabelled=0.3))
    )
    held_out_df = make_docs_df(spark, generate_short_docs(3, 1_500, mislabelled=0.3))
    predictions_df = predict_languages(held_out_df, model).join(held_out_df, "doc_id")
    confidence, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert accuracy > 0.7 and confidence == pytest.approx(accuracy, abs=0.06)


def test_l1_penalty_makes_weights_sparse(spark, model):
    docs_df = make_docs_df(spark, generate_short_docs(1, 300))
    sparse_model = train_language_model(
        docs_df, epochs=1, examples_per_language=50, ftrl=Ftrl(l1=0.3)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["Abab", "", "ß\U0001f600 x", "ab!7ab"]
    row_indices, _, counts = count_ngrams(pa.array(texts))
    for row_index, text in enumerate([" abab ", "  ", " ß\U0001f600 x ", " ab  ab "]):
        ngram_counts = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(ngram_counts.values())


def test_returns_prediction_for_each_edge_case_row(spark, model):
    predictions = predict_languages(
        with_clashing_columns(make_docs_df(spark, edge_case_rows())), model
    ).collect()
    languages = [prediction.lang_pred for prediction in predictions]
    assert languages[:11] == ["en", "en", "en", "de", "en", "es", *["und"] * 5]
    assert languages[-1] == "en"
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for _, lang, score in predictions
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 3_000, 'en')} {generate_text(rng, 3_000, 'de')}"
    docs_df = make_docs_from_texts(spark, [text, text[:15_000]])
    full_prediction, prefix_prediction = predict_languages(docs_df, model).collect()
    assert (
        prefix_prediction.lang_pred == "en"
        and full_prediction.score < prefix_prediction.score
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = with_clashing_columns(make_docs_df(spark, edge_case_rows()[:11]))
    assert preserves_columns(filter_by_language(docs_df, model), docs_df)
    assert filter_by_language(docs_df, model).count() == 6
    assert collect_row_counts(
        filter_by_language(docs_df, model, wanted=["de"]), "lang"
    ) == {("de",): 1}
    assert filter_by_language(docs_df, model, min_score=1.1).isEmpty()
    assert filter_by_language(docs_df.limit(0), model).isEmpty()


def test_exceeding_max_languages_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_language_model(make_docs_df(spark, generate_short_docs(1, 30)))


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs_df = make_docs_df(spark, [doc(1, "some words", None), doc(2, "123", "en")])
    model = train_language_model(docs_df)
    assert set(collect_row_counts(predict_languages(docs_df, model))) == {
        (1, "und", 0.0),
        (2, "und", 0.0),
    }
    assert collect_row_counts(filter_by_language(docs_df, model), "doc_id") == {(1,): 1}

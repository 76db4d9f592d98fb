"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import random
import zlib

import numpy as np
import pytest

from marketgrain import InputError
from marketgrain.llm import language_id, queries
from marketgrain.llm.language_id import (
    fit_language_model,
    identify_languages,
    ngram_counts,
)
from tests.compare import sample_dir
from tests.llm import corpora
from tests.llm.corpora import corpus, generate_text


def make_labelled_rows(count=150, languages=("ka", "br", "lo")):
    rng = random.Random(1)
    return [
        (n, generate_text(rng, rng.randint(3, 200), lang), lang)
        for n, lang in enumerate(rng.choices(languages, k=count))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        corpus(
            spark,
            [
                *make_labelled_rows(),
                (900, None, "xx"),
                (901, "123", "yy"),
                (None, "kaki", None),
            ],
        )
    )


def predict_languages(spark, model, texts):
    rows = (
        identify_languages(corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in rows]


def test_held_out_samples_are_identified_and_not_rejected(spark):
    folder = sample_dir("sf0.01")
    rows = (
        queries.document_languages(spark, folder)
        .join(queries.read_documents(spark, folder), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert not [
        row.doc_id for row in rows if row.rejected and len(set(row.text.split())) >= 30
    ]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def get_predictions(rows):
        return sorted(
            queries.document_languages(
                spark, corpora.write_corpus(tmp_path, rows)
            ).collect()
        )

    relabelled = [
        (n, text, lang if zlib.crc32(str(n).encode()) % 5 else "zz")
        for n, text, lang in make_labelled_rows()
    ]
    assert get_predictions(make_labelled_rows()) == get_predictions(relabelled)


def test_trains_only_on_labelled_rows_containing_letters(model):
    assert set(model.languages) == {"ka", "br", "lo"}
    assert len(model.languages) > 3
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    rng = random.Random(2)
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(rng, 80, "cy"),
            "xylophyx wyzzy hjdw " * 20,
            generate_text(rng, 4, "br").upper(),
        ],
    )
    assert [rejected for _, rejected in predictions] == [True, True, False]
    assert {language for language, _ in predictions} <= set(model.languages)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3!", "😀", "\u0301"])
        == [("und", True)] * 6
    )


def test_short_text_with_typo_and_invalid_utf8_is_not_rejected(spark, model):
    malformed_df = spark.sql("SELECT 'kaki tona xqwj miri' || string(x'ff') AS text")
    assert identify_languages(malformed_df, model).select(
        "lang_pred", "rejected"
    ).collect() == [("ka", False)]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    assert predict_languages(
        spark,
        model,
        [generate_text(rng, 2000, "ka") + f" {generate_text(rng, 3000, 'lo')}" * 100],
    ) == [("lo", False)]


def test_multi_script_language_gets_a_centroid_per_script(spark):
    rows = [
        (n, text, "two") for n, text, _ in make_labelled_rows(languages=("cy", "el"))
    ]
    multi_centroid, single_centroid = (
        fit_language_model(corpus(spark, rows), centroids_per_language=count)
        for count in (4, 1)
    )
    for script in ("cy", "el"):
        text = generate_text(random.Random(4), 300, script)
        assert (
            multi_centroid.identify(text, 0.4)[1]
            > 0.9
            > single_centroid.identify(text, 0.4)[1]
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        corpus(
            spark,
            [(1, "same words", "b"), (2, "same words", "a"), (2, "same words", "a")],
        )
    )
    assert (
        predict_languages(spark, tied_model, ["same words"] * 2) == [("a", False)] * 2
    )


def test_sampled_model_is_independent_of_partitioning(spark):
    first, second = (
        fit_language_model(
            corpus(spark, make_labelled_rows(), num_partitions), texts_per_language=20
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.centroids, second.centroids) and np.array_equal(
        first.idf, second.idf
    )


def test_ngrams_ignore_case_and_word_separators():
    assert np.array_equal(ngram_counts("Éte, 12 ab!"), ngram_counts("éte AB"))


@pytest.mark.parametrize("characters", [1, 2, 3, 50])
def test_ngram_counts_are_independent_of_slice_size(monkeypatch, characters):
    rng = random.Random(5)
    texts = [
        "a",
        generate_text(rng, 200),
        *["".join(rng.choices("abÉж  ,1😀", k=rng.randrange(80))) for _ in range(20)],
    ]
    expected = [ngram_counts(text) for text in texts]
    monkeypatch.setattr(language_id, "_SLICE_CHARACTERS", characters)
    assert all(
        np.array_equal(ngram_counts(text), counts)
        for text, counts in zip(texts, expected)
    )


def test_handles_empty_input_and_clashing_columns(spark, model):
    assert predict_languages(spark, fit_language_model(corpus(spark)), ["kaki"]) == [
        ("und", True)
    ]
    assert identify_languages(corpus(spark), model).collect() == []
    documents = corpora.with_clashing_columns(
        corpus(spark, make_labelled_rows(9))
    ).selectExpr("*", "'old' AS Score")
    predictions = identify_languages(documents, fit_language_model(documents))
    corpora.assert_keeps_clashing_columns(predictions)
    assert (
        predictions.columns[-3:] == ["lang_pred", "score", "rejected"]
        and "Score" not in predictions.columns
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="over 256 values"):
        fit_language_model(corpus(spark, [(n, "kaki", f"l{n}") for n in range(300)]))

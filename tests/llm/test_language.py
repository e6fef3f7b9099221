import random

import pytest

from cataloom.llm import language
from cataloom.llm.language import detect_language, train_language_model
from tests.llm.corpora import SYLLABLES, make_documents, random_words


def make_samples(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(8, 2, 1), k=count)
    return [
        (doc_id, " ".join(random_words(rng, rng.randint(2, 80), lang)), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ka ta", "aa"),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "ka", None),
        (4, "ka", "und"),
    ]
    return train_language_model(
        make_documents(spark, make_samples(1, 200) + edge_cases + edge_cases)
    )


def predict_languages(spark, model, texts):
    rows = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", detect_language("text", model))
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.doc_id)]


def test_detects_language_of_held_out_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    _, texts, languages = zip(*make_samples(2, 300))
    results = predict_languages(spark, model, [*texts, *map(str.upper, texts)])
    assert [result.lang for result in results] == [*languages] * 2
    assert all(
        0.9 < result.score <= 1 and result.proportions == {result.lang: 1}
        for result in results
    )


def test_reports_mixed_language_proportions_and_ignores_single_foreign_word(
    spark, model
):
    rng = random.Random(3)
    mixes = [
        {"aa": 70, "bb": 30},
        {"aa": 20, "bb": 30, "cc": 50},
        {"bb": 150_000, "cc": 350_000},
    ]
    texts = [
        " ".join(
            word
            for lang, count in mix.items()
            for word in random_words(rng, count, lang)
        )
        for mix in mixes
    ]
    *results, foreign_word_result = predict_languages(
        spark, model, [*texts, " ".join(random_words(rng, 5000)) + " ö"]
    )
    for mix, result in zip(mixes, results):
        assert result.lang == max(mix, key=mix.get)
        assert result.proportions == pytest.approx(
            {lang: count / sum(mix.values()) for lang, count in mix.items()}, abs=0.02
        )
        assert result.score == pytest.approx(result.proportions[result.lang])
    assert foreign_word_result.proportions == {"aa": 1}


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_zero(
    spark, model
):
    *letterless, unseen = predict_languages(
        spark, model, [None, "", " \n", "12 + 3", "€ ½ 🙂", "漢字"]
    )
    assert letterless == [("und", 0, {})] * 5
    assert unseen.lang in model.languages and unseen.score == 0


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_documents(spark, [(1, "ka ta", "zz"), (2, "ka ta", "yy")])
    )
    assert predict_languages(spark, tied_model, ["ka"]) == [("yy", 0.5, {"yy": 1})]


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, train_language_model(make_documents(spark, [])), ["ka ta"]
    ) == [("und", 0, {})]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(make_documents(spark, make_samples(1, 100)))

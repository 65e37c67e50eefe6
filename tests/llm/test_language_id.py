import random
from dataclasses import replace

import pytest

from cardwarden.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_df,
    create_docs_df,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 8, language), language)
        for language in SYLLABLES
        for _ in range(15)
    ]
    rows += [
        (None, "north"),
        ("", "south"),
        ("123", "digits"),
        ("unlabelled", None),
        rows[0],
    ]
    return train_language_model(create_df(spark, rows, LABELLED_SCHEMA))


def predict_languages(spark, model, texts):
    return [
        row[1:]
        for row in collect_sorted_by_id(
            identify_languages(create_docs_df(spark, texts), model)
        )
    ]


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(8)
    languages = [*SYLLABLES] * 40
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, 2, language).upper() for language in languages],
    )
    assert model.languages == sorted(SYLLABLES)
    assert [language for language, _ in predictions] == languages
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_backs_off_from_known_words_to_longer_then_shorter_ngrams(spark):
    rows = [("abab " + "xyxyxy " * 50, "one"), ("ababab " * 50 + "yx " * 900, "two")]
    small_model = train_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    predictions = predict_languages(
        spark, small_model, ["abab", "abababab", "qxyxq", "qyxq", "qbq"]
    )
    assert [language for language, _ in predictions] == [
        "one",
        "two",
        "one",
        "two",
        "two",
    ]


def test_uses_words_and_ngrams_seen_once_in_large_corpus(spark):
    rows = [("xyxy " * 10_000, "one"), ("ababab " * 10_000, "two")] * 60
    large_model = train_language_model(
        create_df(spark, [*rows, ("abab", "one"), ("ж", "two")], LABELLED_SCHEMA)
    )
    predictions = predict_languages(spark, large_model, ["abab", "жжж", "ababab", None])
    assert [language for language, _ in predictions] == [
        "one",
        "two",
        "two",
        UNDETERMINED,
    ]


def test_predictions_are_independent_of_common_rare_feature_split(spark):
    rng = random.Random(10)
    rows = [(generate_text(rng, 40, language), language) for language in SYLLABLES]
    split_model = train_language_model(
        create_df(spark, [*rows, ("th", "south")], LABELLED_SCHEMA), least_share=0.01
    )
    merged_model = replace(
        split_model.with_entries(split_model.rare.toArrow()), rare=None
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "th",
        *(generate_text(rng, 1, language) for language in [*SYLLABLES] * 20),
    ] * 2
    expected = [
        (language, pytest.approx(score))
        for language, score in predict_languages(spark, merged_model, texts)
    ]
    assert predict_languages(spark, split_model, texts) == expected


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(9)
    text = generate_text(rng, 3000, "north") + " " + generate_text(rng, 9000, "south")
    assert predict_languages(spark, model, [text])[0][0] == "south"


def test_texts_without_letters_or_in_unseen_script_score_zero(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 — 🙂", "́", "日本語"]
    )
    assert predictions == [*[(UNDETERMINED, 0.0)] * 4, ("east", 0.0)]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [(None, "ciónue", "x"), (1, "кова", None), (1, "кова", None)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, SCORE string")
    result_df = identify_languages(docs_df, model, keep=["doc_id", "SCORE"])
    assert result_df.columns == ["doc_id", "lang_pred", "score"]
    assert [row[:2] for row in collect_sorted_by_id(result_df)] == [
        (None, "south"),
        (1, "east"),
        (1, "east"),
    ]


def test_handles_empty_input(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["words"]) == [(UNDETERMINED, 0.0)]


def test_raises_when_model_exceeds_max_entries(spark):
    with pytest.raises(ValueError, match="least_share"):
        train_language_model(
            create_df(spark, [("some words", "one")], LABELLED_SCHEMA), max_entries=5
        )

"""Tests for language identification, using small synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import pytest

from centavo.llm.language_id import identify, train
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions = identify(
        table(spark, "place long, text string", enumerate(texts)), model
    )
    return [row[1:] for row in sorted(collect_rows(predictions.drop("text")))]


def brute_force_predictions(labelled: list[tuple], texts: list[str]) -> list[tuple]:
    """Compute reference predictions in plain Python. Texts must contain only lowercase words."""

    def extract_features(word: str, order: int) -> list[str]:
        padded = f" {word} "
        return (
            [padded[start : start + order] for start in range(len(word) + 3 - order)]
            if order
            else [word]
        )

    counts = defaultdict(Counter)
    for lang, text in labelled:
        for word in text.split():
            for order in range(6):
                counts[lang, order].update(extract_features(word, order))
    languages = sorted({lang for lang, _ in labelled})

    def compute_log_prob(lang: str, order: int, feature: str) -> float:
        counters = [counts[other_lang, order] for other_lang in languages]
        unseen_prob = (
            min(min(counter.values()) / counter.total() for counter in counters) / 10
        )
        return math.log(
            counts[lang, order][feature] / counts[lang, order].total() or unseen_prob
        )

    def score_word(lang: str, word: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            vocabulary = set().union(
                *(counts[other_lang, order] for other_lang in languages)
            )
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if feature in vocabulary
            ]:
                return sum(
                    compute_log_prob(lang, order, feature) for feature in known_features
                ) / len(known_features)
        return 0

    def predict(text: str) -> tuple:
        scores = [
            sum(score_word(lang, word) for word in text.split()) for lang in languages
        ]
        best_score = max(scores)
        return languages[scores.index(best_score)], 1 / sum(
            math.exp(score - best_score) for score in scores
        )

    return [predict(text) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", "Kalamana talamana, both both both; zuruzuruk"),
        ("bb", "zuruzuru wuruzuru muruzuru both ωω"),
        ("cc", None),
        ("dd", "123"),
        (None, "unlabelled"),
    ]
    return train(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, rows * 2), "uses", "order"
        )
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    expected = {
        "both": "aa",  # occurs in both languages, but is more frequent in aa
        "ZURUZURUK!": "aa",  # a known word in aa, although its n-grams favour bb
        "puruzuru": "bb",
        "balamana": "aa",
        "qωq": "bb",  # only a single letter is known
        "kalamana " * 1000 + "zuruzuru " * 50_000: "bb",
        "uruz" * 50_000: "bb",
    }
    result = predict_languages(spark, model, list(expected))
    assert [lang for lang, _ in result] == list(expected.values())
    assert all(0.5 < score <= 1 for _, score in result)


def test_scores_known_word_by_relative_frequency(spark, model):
    [(_, score)] = predict_languages(spark, model, ["both"])
    assert score == pytest.approx((3 / 6) / (3 / 6 + 1 / 5))


def test_text_without_letters_is_undetermined(spark, model):
    assert list(model.languages) == ["aa", "bb"]
    assert set(
        predict_languages(spark, model, [None, "", " \n", "12 + 3 😀", "́"])
    ) == {("und", 0)}


def test_breaks_ties_by_language_order(spark):
    tied_model = train(table(spark, LABELLED_SCHEMA, [("y", "same"), ("x", "same")]))
    assert predict_languages(spark, tied_model, ["same", "same"]) == [("x", 0.5)] * 2


def test_limits_broadcast_size_without_dropping_languages(spark):
    words = [
        first + second + third
        for first in "abcdef"
        for second in "ghij"
        for third in "klmn"
    ]
    rows = [("big", " ".join(words[:n])) for n in range(len(words))] + [("rare", "ωψ")]
    capped_model = train(table(spark, LABELLED_SCHEMA, rows), broadcast_gains=20)
    assert 0 < len(capped_model.common.gains.flatten()) <= 20
    assert [
        lang for lang, _ in predict_languages(spark, capped_model, ["ωψ", "agk"])
    ] == ["rare", "big"]


@pytest.mark.usefixtures("as_at_scale")
def test_predictions_match_brute_force_for_any_broadcast_size(spark):
    rng = random.Random(0)
    alphabets = {"aa": "aabcde", "bb": "bcddef", "cc": "aefggh"}

    def make_text(lang: str, n_words: int) -> str:
        words = (
            rng.choices(alphabets[lang], k=rng.randint(1, 6)) for _ in range(n_words)
        )
        return " ".join(map("".join, words))

    labelled = [(lang, make_text(lang, 100)) for lang in alphabets for _ in range(3)]
    texts = [
        make_text(lang, n) for lang in alphabets for n in (1, 1, 2, 3, 5, 40, 200)
    ] + ["zz", "zaz"]
    texts.append("g " * 500 + make_text("aa", 3))
    without_broadcast, partial_broadcast, full_broadcast = (
        predict_languages(
            spark,
            train(table(spark, LABELLED_SCHEMA, labelled), broadcast_gains=size),
            texts,
        )
        for size in (0, 60, 10**6)
    )
    assert without_broadcast == partial_broadcast == full_broadcast
    assert partial_broadcast == [
        (lang, pytest.approx(score))
        for lang, score in brute_force_predictions(labelled, texts)
    ]


def test_handles_empty_training_data_and_empty_input(spark, model):
    assert predict_languages(
        spark, train(table(spark, LABELLED_SCHEMA, [])), ["text"]
    ) == [("und", 0)]
    assert predict_languages(spark, model, []) == []


def test_extra_columns_are_preserved_and_do_not_affect_predictions(spark, model):
    rows = [("bb", "kalamana"), ("bb", "balamana"), ("bb", "balamana")]
    result = identify(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows), "score", "rare"),
        model,
    )
    assert_conflicting_columns_preserved(result)
    assert collect_rows(result.select("lang", "lang_pred")) == [("bb", "aa")] * 3

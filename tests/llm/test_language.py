import os

import numpy as np
import pytest

from fairvalue.llm.language import CharacterModel, document_languages, identify, letter_classes, train


def test_held_out_documents_get_their_language(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_languages(spark, root)
    rows = found.join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").filter("held_out and lang is not null")
    assert rows.filter("lang = lang_pred").count() >= 0.98 * rows.count() > 1000
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts_and_rejection(spark):
    english = ["The quick brown fox jumps over the lazy dog and then the other dogs run after it"] * 30
    german = ["Der schnelle braune Fuchs springt über den faulen Hund und dann laufen die anderen Hunde"] * 30
    rows = [(t, "en", 1) for t in english] + [(t, "de", 2) for t in german] + [(None, "fr", 3), ("what", None, 4)]
    models = train(spark.createDataFrame(rows, "text string, lang string, score int"))
    texts = [(1, "the other fox", "de"), (2, "die anderen Füchse", None), (3, None, "en"), (4, "", "en"), (5, " 12 !", "en"),
             (6, "xqzkv wqxj zzqpx vvkqj", "en")]
    docs = spark.createDataFrame(texts, "doc_id int, text string, lang_pred string")
    got = {r.doc_id: r.language for r in identify(docs, models).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert [got[i].accepted for i in range(1, 7)] == [True, True, False, False, False, False]
    nothing = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), models).count() == 0


def test_rare_languages_have_limits_too(spark):
    english = [f"The quick brown fox number {'x' * (k % 7)} jumps over the lazy dog and runs" for k in range(7)] * 1000
    rows = [(t, "en") for t in english] + [("Szybki brązowy lis przeskakuje nad leniwym psem", "pl")]
    models = train(spark.createDataFrame(rows, "text string, lang string"))
    assert models.names == ["en", "pl"] and (models.limits < 6 * np.log(2)).all()


@pytest.mark.parametrize("context", [0, (1 << 12) + 5, 3 << 12])
def test_probabilities_sum_to_one(context):
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 64, (500, 4)) @ (64 ** np.arange(4)))
    model = CharacterModel(codes, rng.integers(1, 9, len(codes)))
    assert np.exp(model.log_probabilities((context << 6) + np.arange(64))).sum() == pytest.approx(1)


def test_letters_of_all_planes_count():
    classes = letter_classes()
    assert all(classes[code] for code in range(len(classes)) if chr(code).isalpha()) and not classes[ord("1")]

import re

import numpy as np
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.corpus import read_table
from tests.llm.support import collect_by_id, documents, make_text
from tests.support import data_dir, rows_of

LANGUAGES = ("de", "en", "fr")
# This word appears in every training text, so on its own it is a weak language signal.
SHARED = "radio"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{make_text(80, n, lang)} {SHARED}", lang)
        for n, lang in enumerate(LANGUAGES * 20)
    ]
    return language.fit_text_model(documents(spark, rows))


def predict_languages(spark, model, records: list[tuple]) -> list:
    rows = [(i, *record) for i, record in enumerate(records)]
    features_df = spark.createDataFrame(
        rows, "id long, text string, declared string, host string"
    )
    return sorted(language.identify_languages(features_df.coalesce(2), model).collect())


def test_identifies_held_out_documents_and_pages(spark):
    docs, pages = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "pages")
    )
    fitted_model = language.fit_text_model(
        docs.filter("doc_id % 2 = 0"), per_language=40
    )
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = language.identify_languages(
        language.extract_document_features(held_out), fitted_model
    )
    correct = (
        collect_by_id(predictions.filter("accepted"), "language").items()
        & collect_by_id(held_out, "lang").items()
    )
    assert len(correct) >= 0.98 * held_out.count()

    predictions = language.identify_languages(
        language.extract_page_features(pages), fitted_model
    )
    rows = predictions.join(pages, "page_id").collect()
    label_pairs = [(re.search(r"\w/(\w\w)/", row.url)[1], row.language) for row in rows]
    assert np.mean([expected == actual for expected, actual in label_pairs]) >= 0.97


def test_markup_tld_and_host_resolve_ambiguous_text(spark, model):
    background = [
        (make_text(30, n, lang), lang, f"{n}.test")
        for n, lang in enumerate(LANGUAGES * 40)
    ]
    background += [
        (make_text(30, n, "fr"), None, "news.journal.test") for n in range(60)
    ]
    cases = {
        (SHARED, "de", "unseen.test"): "de",
        (SHARED, "en", "unseen.test"): "en",
        (SHARED, None, "unseen.at"): "de",
        (SHARED, None, "news.journal.test"): "fr",
        (SHARED, None, "unseen.journal.test"): "fr",
        (make_text(30, 1, "en"), "de", "news.journal.test"): "en",
    }
    predictions = predict_languages(spark, model, [*cases, *background])[: len(cases)]
    assert [(row.language, row.accepted) for row in predictions] == [
        (lang, True) for lang in cases.values()
    ]


def test_ignores_language_declared_by_every_page(spark, model):
    background = [
        (make_text(30, n, lang), "en", None) for n, lang in enumerate(LANGUAGES * 300)
    ]
    cases = [(SHARED, "en", ""), (SHARED, "", "")]
    declared, undeclared, *_ = predict_languages(spark, model, cases + background)
    assert (
        abs(declared.confidence - undeclared.confidence) < 0.02
        and not declared.accepted
    )


def test_drops_documents_with_unidentified_language(spark, model):
    texts = {
        1: make_text(9, 1),
        2: None,
        3: "12 + 34 = ?",
        4: "ゾルの本です",
        5: make_text(40_000, 2, "de"),
    }
    assert set(
        collect_by_id(language.drop_unidentified(documents(spark, texts), model))
    ) == {1, 5}


def test_untrained_model_predicts_undetermined_and_drops_nothing(spark):
    docs = documents(spark, {1: make_text(9, 1), 2: None})
    untrained = language.fit_text_model(docs)
    (prediction,) = predict_languages(
        spark, untrained, [(make_text(9, 1), "en", "shop.uk")]
    )
    assert (
        prediction.language == "und"
        and language.drop_unidentified(docs, untrained).count() == 2
    )


def test_extracts_page_features_from_html_and_url(spark):
    html = """<HTML xml:lang='DE-at'><script>a = "</p>"</script><!-- x --><p>Hallo&amp;</p>"""
    rows = [
        (1, " HTTP://me@WWW.Shop.AT.:80/x.fr", html),
        (2, None, None),
        (3, "junk", "<nav>open"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    features_df = language.extract_page_features(pages)
    assert [
        (text and text.strip(), *rest) for _, text, *rest in rows_of(features_df)
    ] == [
        ("Hallo", "de", "www.shop.at"),
        (None, None, None),
        ("", "", ""),
    ]

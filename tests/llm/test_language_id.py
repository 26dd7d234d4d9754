"""Test language identification: accuracy on unseen texts and the effect of each signal. The URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from driftline.llm import markup, queries
from driftline.llm.language_id import UNDETERMINED, LanguageIdentifier
from tests.llm import corpus
from tests.support.build import texts
from tests.support.compare import assert_same_rows, collect_rows

# This model scores German and French equally for every text, so only the other signals affect the prediction.
UNIFORM_MODEL = LanguageIdentifier(("de", "fr"), np.full((2, 1 << 17), 90, np.float32))


def predict_languages(spark, model: LanguageIdentifier, pages: list[tuple]) -> dict:
    pages_df = spark.createDataFrame(pages, "url string, declared string, text string")
    predictions_df = model.identify(
        pages_df, address_col="url", declared_col="declared"
    )
    return {row.url: (row.language, row.confidence) for row in predictions_df.collect()}


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    rng = random.Random(1)
    rows = [
        (0, corpus.generate_text(rng, 50, language), language)
        for language in corpus.SYLLABLES
        for _ in range(30)
    ]
    # Make the word "ok" equally frequent in every language.
    rows += [(0, "ok " * 100, language) for language in corpus.SYLLABLES]
    return LanguageIdentifier.fit(
        corpus.create_documents_df(
            spark, [*rows, (1, None, "aa"), (2, "unlabelled", None)]
        )
    )


def test_identifies_known_languages_from_text_and_marks_others_undetermined(
    spark, model
):
    rng = random.Random(2)
    known = [
        (corpus.generate_text(rng, length, language), language)
        for language in corpus.SYLLABLES
        for length in (4, 200_000)
    ]
    unknown = [
        (text, UNDETERMINED)
        for text in (
            None,
            "",
            " 12 ### ",
            "это совсем другой язык",
            "これは別の言語です",
        )
    ]
    rows = [(None, *case) for case in known + unknown + known[:1]]
    result = model.identify(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "language"
        ),
        address_col="source",
    )
    assert_same_rows(
        result.select("lang", "language", "text_language"),
        ((row[2],) * 3 for row in rows),
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_ambiguous_text_uses_declared_language_or_tld_and_defaults_to_first_language(
    spark,
):
    pages = [
        ("a.com", "FR-ca", "x"),
        ("b.fr", None, "x"),
        ("c.org", "zz", "x"),
        ("d.fr", "de", "x"),
        (None, None, "x"),
    ]
    predictions = predict_languages(spark, UNIFORM_MODEL, pages)
    # Two declarations, each counted as half correct, plus a prior of 9 correct in 10, give odds of 10 to 2.
    expected_odds = {
        "a.com": ("fr", 5),
        "b.fr": ("fr", 8),
        "c.org": ("de", 1),
        "d.fr": ("fr", 8 / 5),
        None: ("de", 1),
    }
    assert predictions == {
        url: (language, pytest.approx(odds / (odds + 1)))
        for url, (language, odds) in expected_odds.items()
    }


@pytest.mark.usefixtures("either_join")
def test_priors_fall_back_from_host_to_domain_to_tld_and_clear_text_overrides_them(
    spark, model
):
    rng = random.Random(3)
    hosts = {
        "www.one.test": ("aa", 40),
        "shop.one.test": ("cc", 20),
        "www.two.test": ("bb", 200),
    }
    pages = [
        (host, None, corpus.generate_text(rng, 20, language))
        for host, (language, count) in hosts.items()
        for _ in range(count)
    ]
    expected = {
        "http://u@SHOP.one.test:80/?": "cc",
        "http://new.one.test/": "aa",
        "http://three.test/": "bb",
    }
    pages += [(url, None, "ok") for url in expected] + [
        ("http://www.two.test/", "bb", corpus.generate_text(rng, 20, "aa"))
    ]
    predictions = predict_languages(spark, model, pages)
    assert {
        url: language for url, (language, _) in predictions.items() if "//" in url
    } == expected | {"http://www.two.test/": "aa"}


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = {
        '<HTML id=x LANG="de-AT"><script>a</p>b</script><nav>c</nav><!-- d -->ja&amp;<b>nein': (
            "de",
            ["ja", "nein"],
        ),
        "<html><meta content='fr' http-equiv='Content-Language'>1 < 2<style>cut": (
            "fr",
            ["1", "<", "2"],
        ),
        '<html lang=""><p lang="es">': (None, []),
        None: (None, []),
    }
    html = col("text")
    rows = collect_rows(
        texts(spark, *pages).select(
            html, markup.declared_language(html), markup.extract_visible_text(html)
        )
    )
    assert {
        page: (declared, corpus.split_words(text)) for page, declared, text in rows
    } == pages


def test_extracts_domain_from_host_of_any_length(spark):
    domains = {
        "a.b.example.co.uk": "example.co.uk",
        "www.example.org": "example.org",
        "intranet": "intranet",
    }
    domains |= {
        "co.uk": "co.uk",
        "a" * 1_000_000 + ".b.example.org": "example.org",
        None: None,
    }
    assert (
        dict(
            collect_rows(
                texts(spark, *domains).select(
                    "text", markup.extract_domain(col("text"))
                )
            )
        )
        == domains
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(corpus.create_documents_df(spark, []))
    assert empty_model.identify(corpus.create_documents_df(spark, [])).collect() == []
    assert (
        empty_model.identify(corpus.create_documents_df(spark, [(1, "text")]))
        .first()
        .language
        == UNDETERMINED
    )


def test_identifies_language_of_held_out_documents(spark, recorded_dir):
    docs = spark.read.parquet(str(recorded_dir / "documents.parquet"))
    predictions_df = LanguageIdentifier.fit(docs.filter("doc_id % 2 = 0")).identify(
        docs.filter("doc_id % 2 = 1")
    )
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.99


def test_query_keeps_documents_and_matches_declared_page_languages(spark, recorded_dir):
    predictions = queries.detected_languages(spark, recorded_dir).collect()
    documents, pages = (
        [row for row in predictions if row[key] is not None]
        for key in ("doc_id", "page_id")
    )
    assert (len(documents), len(pages)) == (
        len(corpus.table(recorded_dir)),
        len(corpus.table(recorded_dir, "pages")),
    )
    assert np.mean([row.kept for row in documents]) > 0.99
    assert np.mean([row.language == row.declared for row in pages]) > 0.98

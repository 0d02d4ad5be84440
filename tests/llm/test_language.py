"""Tests for language identification. All pages and URLs are synthetic."""

import random

import pytest

from carbonloom.llm.language import fit_text_model, identify_language
from carbonloom.llm.markup import parse_html_pages
from carbonloom.llm.queries import language_fusion
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, declared string, host string"

# A word that all three languages use equally often.
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    codes = [code for code in SYLLABLES for _ in range(60)]
    rows = [(code, f"{SHARED_WORD} {generate_text(rng, 60, code)}") for code in codes]
    rows += [(None, "no label"), ("en", None), ("", "empty label")]
    return fit_text_model(
        make_df(spark, "lang string, text string", rows), rows_per_language=50
    )


def predict_languages(spark, model, rows, *columns):
    docs = make_df(spark, SCHEMA, [(id, *row) for id, row in enumerate(rows)])
    return [
        row[1:]
        for row in collect_sorted_rows(
            identify_language(docs, model), "doc_id", *columns
        )
    ]


def test_identifies_held_out_texts_despite_wrong_declared_language(spark, model):
    rng = random.Random(2)
    codes = [*SYLLABLES] * 50
    rows = [
        (generate_text(rng, rng.randint(5, 40), code).upper(), "en", None)
        for code in codes
    ]
    assert predict_languages(spark, model, rows, "language", "kept") == [
        (code, True) for code in codes
    ]


def test_resolves_ambiguous_text_using_declared_language_or_host(spark, model):
    rng = random.Random(3)
    sites = [(f"site{n}.de", "de") for n in range(30)] + [
        (f"site{n}.com", "en") for n in range(40)
    ]
    sites += [("www.paris.com", "fr")] * 20 + [("berlin.blog.paris.com", "de")] * 8
    unambiguous_rows = [
        (generate_text(rng, 40, code), code, host) for host, code in sites
    ]
    expected = {
        ("fr-CA", None): "fr",
        (None, "unseen.de"): "de",
        (None, "unseen.com"): "en",
        (None, "UNSEEN.paris.com"): "fr",
        (None, "berlin.blog.paris.com"): "de",
    }
    rows = [(SHARED_WORD, *metadata) for metadata in expected] + unambiguous_rows
    actual = predict_languages(spark, model, rows, "language", "text_language")[
        : len(expected)
    ]
    assert [language for language, _ in actual] == list(expected.values())
    assert len({text_language for _, text_language in actual}) == 1


def test_rejects_unknown_languages_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(4)
    texts = [None, "", "12 + 34 = 46", "Совсем другой язык, которого модель не видела"]
    texts.append(
        f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 100_000, 'de')}"
    )
    assert predict_languages(
        spark, model, [(text, "en", "") for text in texts], "language", "kept"
    ) == [
        *[(None, False)] * 3,
        ("und", False),
        ("de", True),
    ]


def test_extracts_text_declared_language_and_host_from_pages(spark):
    page = """<HTML xml:lang='DE-at'><script>var t="</p>";</script><nav>menu</nav><!-- <b> -->
        <p>Gr&uuml;ß <b>dich</b><style>unclosed"""
    rows = [
        (1, "https://me@www.example.at:8080/x?u=//other.org", page),
        (
            2,
            "no address",
            '<meta content="fr" http-equiv="Content-Language"><p lang="en">oui',
        ),
        (3, None, None),
    ]
    pages = parse_html_pages(
        make_df(spark, "page_id int, url string, html string", rows)
    )
    normalized_text = r"trim(regexp_replace(text, r'\s+', ' '))"
    assert collect_sorted_rows(
        pages, "page_id", normalized_text, "declared", "host"
    ) == [
        (1, "Gr ß dich", "DE", "www.example.at"),
        (2, "oui", "fr", None),
        (3, None, None, None),
    ]


def test_query_matches_document_and_page_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions_df = language_fusion(spark, data_dir).join(labels, "doc_id", "left")
    is_correct = collect_sorted_rows(
        predictions_df, "kept AND language = coalesce(lang, declared)"
    )
    assert (
        len(is_correct)
        == labels.count() + spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )
    assert is_correct.count((True,)) > 0.99 * len(is_correct)


def test_handles_missing_labels_duplicate_rows_clashing_columns_and_empty_input(
    spark, model
):
    docs = make_df(
        spark,
        SCHEMA,
        [(None, None, None, None), *[(1, "some words", "en", "a.org")] * 2],
    )
    empty_model = fit_text_model(docs.selectExpr("text", "string(NULL) AS lang"))
    result_df = identify_language(with_clashing_columns(docs), empty_model)
    assert collect_sorted_rows(result_df, "language", "kept") == [
        ("und", True),
        ("und", True),
        (None, False),
    ]
    assert_columns_preserved(result_df, "language", "kept")
    assert identify_language(docs.limit(0), model).isEmpty()

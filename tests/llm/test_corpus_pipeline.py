"""Stages of the corpus pipeline. All texts are made up for these tests."""

import pytest
from corpus_pipeline import keep_known_languages, keep_one_of_each, mix_sources
from mergeyard.llm.mixing import mixed_counts


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_a_language_stay(spark, lang):
    rows = [(1, "A clean text.", lang), (2, "été", lang), (3, "12 !?", lang), (4, "", lang), (5, None, lang)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_stages_keep_columns_whatever_their_names(spark):
    text = "the cat sat on the mat and looked at all the people in the street"
    rows = [(1, text, "en", "a"), (2, text, "en", "a"), (3, "le chat est dans la maison avec tous les gens de la rue", "fr", "b"), (4, "½ ² 12 Ⅷ ①", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").selectExpr("*", "7 as _found", "8 as _sure", "9 as _key")
    known = keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in known.collect()) == [1, 2, 3]
    one = keep_one_of_each(spark, docs, "")
    assert sorted(r.doc_id for r in one.collect()) == [1, 3, 4]
    for found in (known, one):
        assert found.columns == docs.columns and {(r._found, r._sure, r._key) for r in found.collect()} == {(7, 8, 9)}


def test_equal_documents_of_two_sources_are_mixed_apart(spark):
    rows = [(1, "same words here", source) for source in ("a", "b")] + [(n, "x y z " * n, "a") for n in range(2, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    counts = {(r.id, r.source_id): r.copies for r in mixed_counts(docs).collect()}
    found = [(r.doc_id, f"={r.source}") for r in mix_sources(spark, docs, "").collect()]
    assert {key: found.count(key) for key in counts} == counts

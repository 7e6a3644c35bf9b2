"""Language and quality predictions on held-out texts. All texts are made up for these tests."""

import random

from mergeyard.llm.language import learn_languages, with_language
from mergeyard.llm.quality import learn_quality, quality_features, with_quality

PARTS = {"aa": ["the", "ing", "wh", "st", "ou"], "bb": ["sch", "ung", "ein", "keit", "ü"], "cc": ["ción", "que", "ll", "ado", "ñ"]}


def text(rng, lang, words=40):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 4))) for _ in range(words)) + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(n, text(rng, lang), lang) for n, lang in enumerate(list(PARTS) * 60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS score")
    model = learn_languages(df.where("doc_id < 90"))
    found = with_language(df.where("doc_id >= 90"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * 90 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "12 !?", None), (3, "", "x")], "doc_id bigint, text string, lang string")
    assert {(r.lang_pred, r.score) for r in with_language(odd, model).collect()} == {("und", 0.0)}
    assert with_language(df.limit(1), learn_languages(odd.where("doc_id < 3"))).first().lang_pred == "und"


def test_quality_of_unlabelled_texts(spark):
    rng = random.Random(2)
    junk = lambda: " ".join(w + " " + w for w in text(rng, "aa", 20).split())
    rows = [(n, junk() if n % 4 == 0 else text(rng, "aa"), f"s{n % 3}", "aa") for n in range(400)]
    df = spark.createDataFrame(rows + [(None, None, None, None)], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(200)], "doc_id bigint, quality int")
    scores = with_quality(df, learn_quality(quality_features(df, labels))).where("doc_id >= 200").collect()
    assert sum((r.quality_score > 0.5) == (r.doc_id % 4 > 0) for r in scores) >= 0.97 * 200
    unknown = with_quality(df, learn_quality(quality_features(df.limit(0), labels)))
    assert {r.quality_score for r in unknown.collect()} == {0.5}

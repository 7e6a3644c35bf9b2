"""From raw documents to token ids for training: filter by language and quality, drop near-duplicates, mix
the sources, and encode.

Every stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns token ids in place of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeyard.llm.byte_pairs import encode_texts
from mergeyard.llm.jobs import vocabulary_path
from mergeyard.llm.language import learn_languages, with_language
from mergeyard.llm.mixing import mix_documents
from mergeyard.llm.quality import learn_quality, quality_features, with_quality
from mergeyard.llm.simhash import drop_near_duplicates
from mergeyard.llm.small_tables import unused_name
from mergeyard.session import materialize

# Below this, no language stands out.
LEAST_LANGUAGE_SCORE = 0.4
LEAST_QUALITY_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and those whose language is unclear.

    Languages are learned from the documents whose ``lang`` is given and not ``und``. Where there are none, no
    language can be told, and every document with a letter stays.
    """
    model = learn_languages(docs.where("lang != 'und'"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name, score = unused_name(docs, "_found"), unused_name(docs, "_sure")
    found = with_language(docs, model, name=name, score=score)
    return found.where((F.col(name) != "und") & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by ``labels``, takes for junk. Null and empty texts are scored
    like all others."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_quality(quality_features(docs, labels))
    score = unused_name(docs, "_quality")
    return with_quality(docs, model, name=score).where(F.col(score) >= LEAST_QUALITY_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Texts without words, null ones included, are one group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights. Null sources are one source; documents
    without words add nothing to it and may be left out."""
    return mix_documents(docs, weights=(5, 2, 1), most_copies=3)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return encode_texts(docs.select("doc_id", "text"), vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. What a stage returns is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

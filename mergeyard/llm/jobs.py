"""Jobs over the corpus tables of a folder: each reads whole tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, materialize
from .byte_pairs import digest_round_trip
from .close_vectors import near_duplicate_vectors
from .html_text import with_page_text
from .language import learn_languages, with_language
from .license_scan import scan_licenses
from .mixing import mixed_counts
from .multi_index import nearest
from .quality import learn_quality, quality_features, scored
from .simhash import near_duplicate_groups
from .web_archive import read_archives, write_archives


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    return digest_round_trip(_table(spark, path, "documents").select("doc_id", "text"), vocabulary_path())


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    groups = near_duplicate_groups(_table(spark, path, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """The words that a mix of all documents takes from each, so that sources meet their target weights."""
    counts = mixed_counts(_table(spark, path, "documents"), weights=(5, 2, 1), most_copies=3)
    return counts.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document by its text. A quarter of the documents is held out of learning."""
    docs = _table(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    found = with_language(docs.select("doc_id", "text", "held_out"), learn_languages(docs.where("NOT held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document is of good quality, by its text and by its metadata, and both together."""
    features = quality_features(_table(spark, path, "documents"), _table(spark, path, "labels").select("doc_id", "quality"))
    return scored(features, learn_quality(features))


def license_labels(spark: SparkSession, path: str) -> DataFrame:
    """The licenses that every document names or quotes, and where it names them."""
    found = scan_licenses(_table(spark, path, "documents"))
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def page_layout_text(spark: SparkSession, path: str) -> DataFrame:
    """The visible text of every web page, laid out in blocks, lists and columns."""
    return with_page_text(_table(spark, path, "pages"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, searched among all."""
    vectors = _table(spark, path, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, path, "embeddings"), threshold=0.98)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write all pages to web archives, read the archives back, and describe every record's payload."""
    folder = fresh_dir(spark, "archives")
    write_archives(_table(spark, path, "pages"), folder)
    records = read_archives(spark, folder).select(
        "type", "refers_to", "id", F.split("id", ":")[2].cast("bigint").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.sha1("payload")).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"))
    records = materialize(records, "archive-records")
    # A revisit's payload is that of the response it refers to.
    sizes = records.where("type = 'response'").groupBy(F.col("id").alias("refers_to")).agg(F.max("payload_bytes").alias("full_bytes"))
    return records.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"),
        F.split("refers_to", ":")[2].cast("bigint").alias("refers_to"))

"""Byte-pair tokens against the tokenizers library, on texts made up for this test."""

import hashlib
import random

import numpy as np
from mergeyard.llm import byte_pairs
from mergeyard.llm.jobs import vocabulary_path
from tokenizers import Tokenizer

ODD = [None, "", " ", "  \n\n x  ", "a" * 3000, "<|endoftext|> a<|endoftext|>", "don't  we'll\t1234 é漢字🙂", "x " * 20_000]


def test_same_ids_and_texts_as_the_library(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_CHUNKS", 50)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("abcthe  \n'.,19éß漢🙂", k=rng.randrange(80))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS ids", "2 AS n_tokens")
    library = Tokenizer.from_file(vocabulary_path())
    expected = {n: library.encode(t or "", add_special_tokens=False).ids for n, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in byte_pairs.encode_texts(df, vocabulary_path()).collect()} == expected
    for r in byte_pairs.digest_round_trip(df, vocabulary_path()).collect():
        ids = expected[r.doc_id]
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert byte_pairs.encode_texts(df.where("doc_id < 0"), vocabulary_path()).collect() == []

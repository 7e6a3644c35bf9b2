"""License scans against a plain search of every word and block, on texts made up for these tests."""

import random
import re
import string

from mergeyard.llm.license_scan import NOTICES, PHRASES, STEP, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c in string.ascii_uppercase else c for c in text or ""))


def plain_scan(text, containment=0.8):
    words = words_of(text)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        found = [n for n in range(len(words)) if words[n:n + len(wanted)] == wanted]
        places += found
        labels |= {label} if found else set()
    longest = max(len(words_of(t)) for t in [*PHRASES, *NOTICES])
    score, more = float(bool(places)), set()
    for start in range(0, len(words), STEP):
        block = set(words[start:start + STEP + longest - 1])
        for text, label in NOTICES.items():
            share = len(block & set(words_of(text))) / len(set(words_of(text)))
            if share >= containment - 1e-9:
                score, more = max(score, share), more | {label}
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels), sorted(labels | more), score


def test_matches_a_plain_search(spark):
    rng = random.Random(4)
    filler = ["the", "of", "and", "in", "licensed", "license", "under", "by", "cc", "mit", "apache", "gnu", "x9", "é", "İ", "ſ", "\U0001F600"]
    texts = [None, "", " \n.,", "license", "MIT", "MIT License", "mit licenses", "CC-BY 4.0 cc by cc_by", "ccby", "gnu general\npublic -- LICENSE", "a" * 200_000]
    notices = [*PHRASES, *NOTICES]
    for _ in range(300):
        parts = rng.choices(filler, k=rng.choice([3, 60, 64, 130, 700]))
        for _ in range(rng.randrange(4)):
            kept = [w for w in words_of(rng.choice(notices)) if rng.random() > 0.12]
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = kept
        texts.append(rng.choice(["", " ", "!"]) + rng.choice([" ", ", ", "\n"]).join(parts))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(df).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        assert found[n] == plain_scan(text), text


def test_repeated_rows_null_keys_clashing_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "MIT License", 1), (None, "MIT License", 1), (3, None, 1)], "doc_id bigint, text string, row int")
    assert sorted((r.n_words, r.n_places, r.labels) for r in scan_licenses(df).collect()) == [(0, 0, []), (2, 1, ["mit"]), (2, 1, ["mit"])]
    assert scan_licenses(df.limit(0)).collect() == []

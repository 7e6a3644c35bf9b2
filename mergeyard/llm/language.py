"""Which language a text is in, by its words, and by parts of words it does not know.

A known word scores by how often each language uses it. An unknown one backs off to its character
n-grams, longest first: the first length of which some n-gram is known decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .small_tables import sent_if_small
from .text_batches import pieces

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
# Scores are as sure as those of a text of at most this many words, so that they tell texts apart.
SURE_AFTER = 12
BYTES_AT_ONCE = 2 << 20
REMEMBERED_WORDS = 250_000


def _grams(word: str, length: int) -> list[str]:
    marked = f" {word} "
    return [marked[n:n + length] for n in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams: rows of ``values``, with a row of zeros at the end."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    values: np.ndarray
    # What the words met so far scored: their rows in the table.
    seen: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros((0, len(self.languages)), np.float32)

    @classmethod
    def from_counts(cls, counts: dict[str, dict[str, int]]) -> LanguageModel:
        """``counts``: how often each language uses each word."""
        languages = sorted(counts)
        used: list[list[Counter]] = []
        for language in languages:
            by_length = [Counter(counts[language]), *(Counter() for _ in range(LONGEST_GRAM))]
            for word, count in counts[language].items():
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, length):
                        by_length[length][gram] += count
            used.append(by_length)
        places, values = [], []
        for length in range(LONGEST_GRAM + 1):
            names = dict.fromkeys(name for by_length in used for name in by_length[length])
            found = np.array([[by_length[length][name] for by_length in used] for name in names], np.float64).reshape(len(names), len(languages))
            start = sum(map(len, places))
            places.append({name: start + n for n, name in enumerate(names)})
            values.append(np.log((found + 0.5) / (found.sum(axis=0) + 1.0)).astype(np.float32))
        grams = {name: n for by_name in places[1:] for name, n in by_name.items()}
        values.append(np.zeros((1, len(languages)), np.float32))
        return cls(languages, places[0], grams, np.concatenate(values))

    def _evidence(self, word: str) -> list[int]:
        """The rows of ``values`` whose mean is the word's score; the last one if nothing is known."""
        if (known := self.words.get(word)) is not None:
            return [known]
        for length in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [self.grams[g] for g in _grams(word, length) if g in self.grams]
            if found:
                return found
        return [len(self.values) - 1]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word per language."""
        evidence = [self._evidence(w) for w in words]
        counts = np.fromiter(map(len, evidence), np.int64, len(evidence))
        rows = self.values[np.fromiter(chain.from_iterable(evidence), np.int64, int(counts.sum()))]
        return np.add.reduceat(rows, np.cumsum(counts) - counts, axis=0) / counts[:, None].astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; ``und`` and 0 where there is no letter."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen, self.table = {}, self.table[:0]
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            before = len(words)
            words += WORD.findall(text.lower()) if text else []
            counts[n] = len(words) - before
        fresh = set(words).difference(self.seen)
        # Numerals such as ½, Ⅷ and ① pass for words, but have no letter. They are rare and never remembered.
        numerals = {word for word in fresh if not word.isalpha() and not any(map(str.isalpha, word))}
        if numerals:
            spelt = np.fromiter((word not in numerals for word in words), bool, len(words))
            counts = np.bincount(np.repeat(np.arange(len(texts)), counts)[spelt], minlength=len(texts))
            words = [word for word in words if word not in numerals]
        fresh = list(fresh - numerals)
        if fresh and self.languages:
            self.seen.update(zip(fresh, range(len(self.table), len(self.table) + len(fresh)), strict=True))
            self.table = np.concatenate([self.table, self.score_words(fresh)])
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        some = np.flatnonzero(counts)
        if len(some) and self.languages:
            which = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
            sums = np.add.reduceat(self.table[which], (np.cumsum(counts) - counts)[some], axis=0, dtype=np.float64)
            sums *= (np.minimum(counts[some], SURE_AFTER) / counts[some])[:, None]
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            for n, k, score in zip(some.tolist(), odds.argmax(axis=1).tolist(), odds.max(axis=1).tolist(), strict=True):
                languages[n], scores[n] = self.languages[k], score
        return languages, scores


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts_each: int = 1000) -> LanguageModel:
    """Learn from the rows with a language.

    One bound keeps the model small at any input size: about ``texts_each`` whole texts of each language are used,
    picked by a hash of ``key``, with all their words.
    Rows with a null text or language teach nothing; without any row left, every prediction is ``und``.
    """
    rows = df.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text"),
                     F.pmod(F.xxhash64(f"`{key}`"), F.lit(1 << 30)).alias("pick")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = rows.groupBy("lang").agg((F.lit(texts_each * float(1 << 30)) / F.count("*")).alias("upto"))
    picked = rows.join(sent_if_small(materialize(shares, "languages")), "lang").where("pick < upto")  # one row per language
    # The pattern finds the words that predictions look up.
    words = picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in words.groupBy("lang", "word").count().collect():
        counts[row["lang"]][row["word"]] = row["count"]
    return LanguageModel.from_counts(counts)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and its score (0 to 1). Null texts and texts without
    a letter get ``und`` and 0. Only the text counts; existing columns of these names are replaced."""
    kept = [c for c in df.columns if c.lower() not in (name.lower(), score.lower())]
    rows = df.select(F.col(f"`{text}`").cast("string").alias("_text"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))
    shared = df.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams, model.values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = LanguageModel(*shared.value)
        for whole in batches:
            for batch in pieces(whole, "_text", BYTES_AT_ONCE):
                languages, scores = local.predict(batch.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["_row", "_lang", "_score"])

    out = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _lang string, _score double")
    return out.select("_row.*", F.col("_lang").alias(name), F.col("_score").alias(score))

"""Byte-pair encoding and decoding with a published vocabulary, a whole batch of words at a time.

Texts are cut into chunks at single spaces, and chunks into words by the vocabulary's split pattern.
The distinct chunks of a batch are encoded together: an index maps every mergeable pair to all its positions in the batch, and the
merge with the lowest rank is applied at all its positions before the next one, each application
updating the position lists of the neighbouring pairs. Chunks seen before come from a bounded
memory. Ids of texts are then gathered from the chunks' ids with array operations.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import pieces

# The split pattern of byte-level vocabularies, as published with them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_CHUNKS = 200_000
BYTES_AT_ONCE = 3 << 20


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    hidden = (b for b in range(256) if b not in set(shown))
    return letters | {chr(256 + n): b for n, b in enumerate(hidden)}


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def _every_other(spots: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of ascending positions that each hold a symbol equal to their right neighbour, those where a
    pair starts when pairs are taken from the left: every other one of each unbroken run."""
    number = np.arange(len(spots))
    starts = np.r_[True, right[spots[:-1]] != spots[1:]]
    return spots[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]


class BytePairs:
    """A byte-level vocabulary: ``encode`` and ``decode`` for lists of texts.

    ``definition`` is the JSON text of a tokenizer file with a byte-level BPE model. Added tokens
    found in a text become their own id. Its merges must be listed in the order they were learned
    (no merge before the merges that make its parts), which is what makes applying them rank by
    rank over many words equal to merging each word alone.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, vocab, letters = spec["model"], spec["model"]["vocab"], _byte_letters()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.words = regex.compile(WORD_PATTERN)
        self.wide = regex.compile(r" (?=\s|\Z)")
        self.first = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self.merges: list[tuple[int, int, int]] = []
        made_at: dict[str, int] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            if max(made_at.get(a, -1), made_at.get(b, -1)) >= r:
                raise ValueError("merges are not in the order they were learned")
            made_at.setdefault(a + b, r)
            self.merges.append((vocab[a], vocab[b], vocab[a + b]))
        keys = np.array([a << 32 | b for a, b, _ in self.merges], np.int64)
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        pieces = {i: bytes(letters[c] for c in piece) for piece, i in vocab.items() if piece not in self.added}
        pieces |= {i: token.encode() for token, i in self.added.items()}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.piece_length = np.array([len(p) for p in table], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self._forget()

    def _forget(self) -> None:
        self.seen = {" " + token: n for n, token in enumerate(self.added)}
        self.ids = np.array(list(self.added.values()), np.uint32)
        self.lengths = np.ones(len(self.added), np.int64)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after another, and how many ids each chunk has."""
        words = [[w.encode() for w in self.words.findall(c[1:] if c[:1] == " " else " " + c)] for c in chunks]
        data = list(chain.from_iterable(words))
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ends = np.cumsum(sizes)
        count = int(sizes.sum())
        # One more slot at the end stands for "no neighbour".
        symbols = np.r_[self.first[np.frombuffer(b"".join(data), np.uint8)], -1]
        right, left = np.arange(1, count + 2), np.arange(-1, count)
        right[ends - 1] = right[count] = count
        left[ends - sizes] = left[count] = count
        places: dict[int, list[np.ndarray]] = {}  # the index: rank of a pair -> positions of its left symbol
        active: list[int] = []

        def note(spots: np.ndarray) -> None:
            after = symbols[right[spots]]
            spots, after = spots[after >= 0], after[after >= 0]
            keys = symbols[spots] << 32 | after
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[found] == keys
            ranks, spots = self.ranks[found[known]], spots[known]
            order = np.argsort(ranks, kind="stable")
            ranks, spots = ranks[order], spots[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for r, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else [], cuts, cuts[1:], strict=False):
                if r in places:
                    places[r].append(spots[a:b])
                else:
                    places[r] = [spots[a:b]]
                    heapq.heappush(active, r)

        note(np.arange(count))
        while active:
            r = heapq.heappop(active)
            first, second, new = self.merges[r]
            i = np.concatenate(places.pop(r))
            j = right[i]
            still = (symbols[i] == first) & (symbols[j] == second)  # no earlier merge took either
            i, j = i[still], j[still]
            if first == second and len(i):
                i = _every_other(np.unique(i), right)
                j = right[i]
            after, before = right[j], left[i]
            symbols[i], symbols[j] = new, -1
            right[i], left[after] = after, i
            note(np.unique(np.concatenate([i, before[before < count]])) if first == second
                 else np.concatenate([i, before[(before < count) & (symbols[before] != new)]]))
        alive = symbols[:-1] >= 0
        upto = np.r_[0, np.cumsum(alive)][np.r_[0, ends]]  # ids before each word
        bounds = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        return symbols[:-1][alive].astype(np.uint32), np.diff(upto[bounds])

    def _chunks(self, text: str) -> list[str]:
        """Cut a text before spaces where a word surely starts. A chunk is written without the space
        before it, and one that has none is written with a space instead."""
        if self.wide.search(text):
            return [w[1:] if w[0] == " " and not w.isspace() else " " + w for w in self.words.findall(text)]
        first, *rest = text.split(" ")
        return [" " + first, *rest]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many ids each text has."""
        if len(self.seen) > REMEMBERED_CHUNKS:
            self._forget()
        chunks: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            before, last = len(chunks), 0
            for m in self.split.finditer(text) if self.split else ():
                chunks += [*self._chunks(text[last:m.start()]), " " + m[0]]
                last = m.end()
            chunks += self._chunks(text[last:] if last else text)
            counts[n] = len(chunks) - before
        which = np.fromiter(map(self.seen.get, chunks, repeat(-1)), np.int64, len(chunks))
        unseen = np.flatnonzero(which < 0).tolist()
        if unseen:
            fresh = list(dict.fromkeys([chunks[n] for n in unseen]))
            ids, lengths = self.encode_chunks(fresh)
            self.seen.update(zip(fresh, range(len(self.seen), len(self.seen) + len(fresh)), strict=True))
            self.ids, self.lengths = np.r_[self.ids, ids], np.r_[self.lengths, lengths]
            which[unseen] = [self.seen[chunks[n]] for n in unseen]
        used = self.lengths[which]
        upto = np.r_[0, np.cumsum(used)]
        ends = np.cumsum(counts)
        return _gather(self.ids, (np.cumsum(self.lengths) - self.lengths)[which], used), upto[ends] - upto[ends - counts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.piece_length[ids]
        data = _gather(self.piece_bytes, self.piece_start[ids], lengths).tobytes()
        upto = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum(counts)
        spans = zip(upto[ends - counts].tolist(), upto[ends].tolist(), strict=True)
        return [data[a:b].decode("utf-8", "replace") for a, b in spans]


def read_definition(df: DataFrame, path: str) -> str:
    """The vocabulary file, a few megabytes of configuration, as text."""
    if "://" in path:
        return df.sparkSession.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids`` (array of int), the token ids of each whole text. Null texts count
    as empty and get an empty array; every row stays, repeated rows included, with its other
    columns. An existing column named ``ids`` is replaced."""
    return _per_batch(df, vocabulary, text, [(ids, "array<int>")], _ids_only)


def digest_round_trip(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode each whole ``text``, decode the ids again, and replace the text by digests of both:
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). Null texts count as empty; every row and its
    other columns stay, but existing columns of those names are replaced."""
    added = [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return _per_batch(df, vocabulary, text, added, _digests)


def _ids_only(codec: BytePairs, texts: list[str]) -> list[pa.Array]:
    ids, counts = codec.encode(texts)
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))]


def _digests(codec: BytePairs, texts: list[str]) -> list[pa.Array]:
    ids, counts = codec.encode(texts)
    ends = np.cumsum(counts)
    packed = ids.astype("<u4").tobytes()
    spans = zip((ends - counts).tolist(), ends.tolist(), strict=True)
    of_ids = [hashlib.sha256(packed[4 * a:4 * b]).hexdigest() for a, b in spans]
    of_text = [hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids, counts)]
    return [pa.array(counts), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]


def _per_batch(df, vocabulary, text, added, work) -> DataFrame:
    names = {n.lower() for n, _ in added} | {text.lower()}
    kept = [c for c in df.columns if c.lower() not in names]
    shared = df.sparkSession.sparkContext.broadcast(read_definition(df, vocabulary))
    rows = df.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"),
                     F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairs(shared.value)
        for whole in batches:
            for batch in pieces(whole, "_text", BYTES_AT_ONCE):
                made = work(codec, batch.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *made], ["_row", *[n for n, _ in added]])

    row_type = rows.schema["_row"].dataType.simpleString()
    out = rows.mapInArrow(run, f"_row {row_type}, " + ", ".join(f"{n} {t}" for n, t in added))
    return out.select("_row.*", *[n for n, _ in added])

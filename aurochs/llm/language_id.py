"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  For each bit a binary
classifier over byte trigrams tells the languages with a plus from the others.
A text's bits are decoded to the codeword with the smallest loss, each bit
weighted by how well its classifier separates the languages, so a few wrong
bits do no harm; a close second codeword marks the text as ambiguous."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.rolling import slabs, utf8

BUCKETS = 1 << 15
UNKNOWN = "und"
AMBIGUOUS = 0.55
SLAB = 1 << 19

# Letters keep their lower-case byte, bytes above 127 are parts of letters, and
# everything else counts as a space.
FOLD = np.full(256, 32, dtype=np.uint32)
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of the trigram that starts at each byte, and whether it lies
    in one text and holds a letter."""
    folded = np.concatenate((FOLD[data], np.full(2, 32, np.uint32)))
    packed = folded[:-2] << np.uint32(16) | folded[1:-1] << np.uint32(8) | folded[2:]
    good = (packed != 0x202020)
    for back in (1, 2):
        good[np.maximum(offsets[1:] - back, 0)[offsets[1:] >= back]] = False
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - 15), good


def codewords(n: int) -> np.ndarray:
    """A row of plus and minus ones per language: every two-way split of up to
    six languages, else the best separated of some fixed random codes."""
    if n <= 6:
        splits = [[1 if i == 0 or not k >> (i - 1) & 1 else -1 for i in range(n)] for k in range(1, 1 << max(0, n - 1))]
        return np.array(splits, dtype=np.float64).reshape(-1, n).T
    rng = np.random.RandomState(7)
    bits = int(np.ceil(10 * np.log2(n)))
    tries = [np.where(rng.random_sample((n, bits)) < 0.5, -1.0, 1.0) for _ in range(50)]
    tries = [t[:, np.abs(t.sum(axis=0)) < n] for t in tries]
    return max(tries, key=lambda t: -np.max(t @ t.T - np.diag(np.full(n, np.inf))))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray      # per trigram bucket and bit
    reliability: np.ndarray  # per bit

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword of each row of bit margins and its score: 1 if it
        fits and no other does, 0.5 if the second fits as well."""
        if len(self.languages) == 1:
            return np.zeros(len(margins), np.int64), np.ones(len(margins))
        loss = np.stack([(np.maximum(0, 1 - margins * code) * self.reliability).sum(axis=1) for code in self.codes], axis=1)
        first, second = np.partition(loss, 1, axis=1)[:, :2].T
        return loss.argmin(axis=1), second / np.maximum(first + second, 1e-12)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from every labelled row; None if there is none.

    Each task counts trigrams per language; what reaches the driver is a count
    per language and bucket, however many rows there are."""

    def count(batches: Iterator[pa.RecordBatch]):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch["text"])
            labels = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, end in slabs(offsets, SLAB):
                bounds = offsets[first:end + 1] - offsets[first]
                buckets, good = trigram_buckets(data[offsets[first]:offsets[end]], bounds)
                owner = np.repeat(labels[first:end], np.diff(bounds)) if end > first + 1 else None
                for name in set(labels[first:end]):
                    mine = buckets[good] if owner is None else buckets[good & (owner == name)]
                    totals[name] = totals.get(name, 0) + np.bincount(mine, minlength=BUCKETS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()),
                                   "n": pa.array(counts[used], pa.int64())})

    rows = (docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
            .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toArrow())
    if not rows.num_rows:
        return None
    names = rows["lang"].to_numpy(zero_copy_only=False).astype(str)
    languages, at = np.unique(names, return_inverse=True)
    counts = np.zeros((len(languages), BUCKETS))
    counts[at, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return _from_counts(tuple(map(str, languages)), counts)


def _from_counts(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights, reliability = [], []
    for bit in codes.T:
        odds = np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0))
        means = share @ odds
        low, high = means[bit < 0].max(), means[bit > 0].min()
        gap = max(high - low, 1e-6) / 2
        weights.append((odds - (high + low) / 2) / gap)
        reliability.append(gap)
    if not weights:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    reliability = np.array(reliability)
    return LanguageModel(languages, codes, np.array(weights, dtype=np.float32).T.copy(), reliability / reliability.sum())


def identify_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` per document, from its whole text.

    ``score`` runs from 0 to 1 and a text is ambiguous below 0.55.  A text that
    is null or has no letter, or any text without a model, is ``und`` with score
    0.  Repeated rows each get their result, other columns are ignored, an
    empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = regex.compile(r"\p{L}")

    def predict(batches: Iterator[pa.RecordBatch]):
        model = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model:
                data, offsets = utf8(batch["text"])
                sums, counts = np.zeros((batch.num_rows, model.weights.shape[1])), np.zeros(batch.num_rows)
                for first, end in slabs(offsets, SLAB):
                    for a in range(offsets[first], max(offsets[end], offsets[first] + 1), SLAB):
                        # A text longer than a slab is read in pieces that overlap by two bytes.
                        b = min(a + SLAB + 2, offsets[end]) if end == first + 1 else offsets[end]
                        bounds = np.clip(offsets[first:end + 1], a, b) - a
                        buckets, good = trigram_buckets(data[a:b], bounds)
                        seen = np.concatenate(([0], np.cumsum(good)))[bounds]
                        some = np.flatnonzero(np.diff(seen))
                        if len(some):
                            sums[first + some] += np.add.reduceat(model.weights[buckets[good]], seen[some], axis=0)
                            counts[first + some] += np.diff(seen)[some]
                        if end > first + 1:
                            break
                best, score = model.decode(sums / np.maximum(counts, 1)[:, None])
                for i, value in enumerate(batch["text"].to_pylist()):
                    if value and letter.search(value):
                        names[i], scores[i] = model.languages[best[i]], score[i]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(scores), "ambiguous": pa.array(scores < AMBIGUOUS)})

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean"))

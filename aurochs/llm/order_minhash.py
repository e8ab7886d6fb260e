"""Order MinHash fingerprints: likeness that follows the edit distance.

A text's k-mers, windows of ``K`` bytes in any script, with or without spaces,
are numbered by occurrence, so repeats count, and each component of a
fingerprint takes the ``PICKED`` smallest of them under its own hash.  The chosen
k-mers stay in text order when they are hashed together, so moving a passage
changes a fingerprint although the words are the same."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.rolling import BYTE_VALUES, mix, powers, prefix_sums, rolling_hashes, slabs, utf8, window_hashes

SIZE = 64
K = 12
PICKED = 2
CHUNK = 1000
BLOCK = 1 << 12
TOP = np.uint32(0xFFFFFFFF)


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes of one text's k-mers with the number of each one's occurrence."""
    n = len(hashes)
    low = np.uint64(n.bit_length())
    # Equal hashes meet, in text order: their last bits make room for the place.
    keys = np.sort(hashes >> low << low | np.arange(n, dtype=np.uint64))
    again = (keys[1:] ^ keys[:-1]) >> low == 0
    if not again.any():
        return mix(hashes)
    index = np.arange(n)
    first = np.maximum.accumulate(np.where(np.concatenate(([False], again)), 0, index))
    occurrence = np.empty(n, dtype=np.uint64)
    occurrence[(keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)] = index - first
    return mix(hashes + mix(occurrence))


def _smallest(kmers: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Places, in text order, of the ``PICKED`` smallest k-mers under each factor;
    a single k-mer is taken again."""
    short = np.maximum(kmers >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    rows, values, places = np.arange(len(factors)), [], []
    for at in range(0, len(short), BLOCK):
        value = short[at:at + BLOCK] * factors[:, None]
        for _ in range(PICKED):
            place = value.argmin(axis=1)
            values.append(value[rows, place])
            places.append(place + at)
            value[rows, place] = TOP
    found = np.stack(places, axis=1)
    if len(places) > PICKED:
        order = np.argsort(np.stack(values, axis=1), axis=1, kind="stable")[:, :PICKED]
        found = np.take_along_axis(found, order, axis=1)
    return np.sort(found, axis=1)


def signatures(texts, size: int = SIZE, k: int = K) -> np.ndarray:
    """One row of ``size`` 32-bit components per text; zeros for an empty one.  A
    text of fewer than ``k`` bytes is one k-mer."""
    data, offsets = utf8(texts)
    out = np.zeros((len(offsets) - 1, size), dtype=np.uint32)
    factors = (powers(0xD1342543DE82EF95, size + 1)[1:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for first, end in slabs(offsets, 1 << 17):
        sums = prefix_sums(BYTE_VALUES[data[offsets[first]:offsets[end]]])
        windows = rolling_hashes(sums, k)
        for row in range(first, end):
            at, stop = offsets[row] - offsets[first], offsets[row + 1] - offsets[first]
            if at == stop:
                continue
            hashes = windows[at:stop - k + 1] if stop - at >= k else window_hashes(sums, np.array([at]), stop - at)
            kmers = _numbered(hashes)
            joined = np.zeros(size, dtype=np.uint64)
            for place in _smallest(kmers, factors).T:
                joined = mix(joined + kmers[place])
            out[row] = joined >> np.uint64(32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal components, row by row."""
    return (a == b).mean(axis=1)


def as_hex(rows: np.ndarray) -> list[str]:
    return [row.astype(">u4").tobytes().hex() for row in rows]


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE,
                 k: int = K) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint of its whole text
    as hexadecimal digits, eight per component.

    Equal texts have equal fingerprints.  Null and empty texts have all zeros; repeated rows each get their result; other columns are ignored; an
    empty table gives an empty result."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "fingerprint": pa.array(as_hex(signatures(batch["text"], size, k)), pa.string())})

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint string"))


def _places(docs: DataFrame) -> tuple[int, Callable]:
    """Cut the ids into about as many ranges as there are shuffle partitions.
    The function gives the ranges that need each document: its own and, after
    it, those that it follows as the next smaller id."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    bounds = np.unique(np.array(cuts, dtype=np.float64)).astype(np.int64)
    own = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right")), "int")
    tops = docs.groupBy(own("doc_id").alias("part")).agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    follows: dict[int, list[int]] = {}
    for row, below in zip(tops, [*tops[-1:], *tops[:-1]]):
        follows.setdefault(below["top"], []).append(row["part"])

    def places(ids: pd.Series) -> pd.Series:
        ranges = np.searchsorted(bounds, ids.to_numpy(), side="right").tolist()
        return pd.Series([[r, *follows.get(i, ())] for i, r in zip(ids.tolist(), ranges)])

    return len(bounds) + 1, F.pandas_udf(places, "array<int>")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE,
                       k: int = K) -> DataFrame:
    """Measure fingerprints on a known edit: ``(doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next)`` per document.

    The edit replaces the last half of a text's characters by as many from the
    start of the next document's (by falling id, the first following the last).
    Documents are dealt by id range and read in order, each range with the one
    document that follows it, so texts are moved once.  Nulls count as empty;
    rows that repeat an id follow each other by text; rows without an id are
    left out; an empty table gives an empty result."""
    docs = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ranges, places = _places(docs.select("doc_id"))
    dealt = (docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "part"))
             .repartitionById(ranges, "part").sortWithinPartitions(F.col("guest") > 0, F.desc("doc_id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]):
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = pa.table(batch.slice(at, CHUNK))
                rows = pa.concat_tables([held, rows]) if held else rows
                held = rows.slice(rows.num_rows - 1)
                texts = rows["text"].to_pylist()
                edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
                own, changed = signatures(rows["text"], size, k), signatures(pa.array(edited, pa.string()), size, k)
                out = pa.table({"doc_id": rows["doc_id"].slice(0, len(edited)),
                                "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                                "edited_text": pa.array(edited, pa.string()),
                                "fingerprint": pa.array(as_hex(own[:-1]), pa.string()),
                                "edited_fingerprint": pa.array(as_hex(changed), pa.string()),
                                "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:])})
                mine = np.array(rows["guest"].slice(0, len(edited)).to_pylist(), dtype=np.int64) == 0
                yield from out.filter(pa.array(mine)).to_batches()

    return dealt.select("doc_id", "text", "guest").mapInArrow(
        compare, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")

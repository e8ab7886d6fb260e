"""Find which hashed keys (shingles, blocks, windows) occur in more than one
document, without shuffling a row per key.

Documents are dealt into groups of a few MB.  Each group sends its distinct
keys once, packed by key range, and is told only about the keys that another
group sent as well.  So a passage that a third of all documents share costs
one entry per group, and a key that nobody else has costs a few bytes.

Keys are *short* (key range and 32 further bits; a rare false match is fine
when a later step decides) or *wide* (the whole 64-bit hash)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

GROUP_BYTES = 4 << 20
PART_BYTES = 8 << 20
PACKED = "part int, grp int, keys binary, vals binary"
FIELDS = pa.schema([("part", pa.int32()), ("grp", pa.int32()), ("keys", pa.binary()), ("vals", pa.binary())])
HALF = np.uint64(32)


def in_groups(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """``(grp, doc_id, text)`` and the number of key ranges that suits the size.
    Texts travel compressed; :func:`opened` restores them."""
    size = docs.agg(F.sum(F.octet_length(text)).alias("n"), F.count(F.lit(1)).alias("rows")).first()
    total = (size["n"] or 0) + 16 * size["rows"]
    groups = max(1, math.ceil(total / GROUP_BYTES))
    picked = docs.where(F.col(doc_id).isNotNull()).select(
        F.pmod(F.xxhash64(doc_id), F.lit(groups)).cast("int").alias("grp"),
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [packer.compress((t or "").encode()) for t in rows["text"].to_pylist()]
                yield pa.record_batch([rows["grp"], rows["doc_id"], pa.array(texts, pa.binary())], names=rows.schema.names)

    return picked.mapInArrow(pack, "grp int, doc_id long, text binary"), max(64, math.ceil(total / PART_BYTES))


def opened(table: pa.Table) -> pa.Array:
    """The texts of a group's table."""
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(t) for t in table["text"].to_pylist()], pa.binary()).cast(pa.string())


def to_planes(numbers: np.ndarray) -> bytes:
    """Integers with equal bytes side by side, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The key range of each hash, rising with the hash."""
    return (hashes >> HALF) * np.uint64(parts) >> HALF


def short_keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ranges(hashes, parts) << HALF | hashes & np.uint64(0xFFFFFFFF)


def packed(grp: int, keys: np.ndarray, vals: np.ndarray, parts: int | None = None) -> pa.Table:
    """Rows of sorted, distinct keys cut by key range: wide ones if ``parts``
    is given, else short ones."""
    part = (ranges(keys, parts) if parts else keys >> HALF).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(keys))
    body = keys if parts else keys.astype(np.uint32)
    vals = np.ascontiguousarray(vals, dtype=np.int64)
    return pa.table([part[cuts].astype(np.int32), np.full(len(cuts), grp, np.int32),
                     pa.array([to_planes(np.diff(body[a:b], prepend=body.dtype.type(0))) for a, b in zip(cuts, ends)],
                              pa.binary()),
                     pa.array([to_planes(vals[a:b]) for a, b in zip(cuts, ends)], pa.binary())], schema=FIELDS)


def unpacked(table: pa.Table, wide: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys, values and row numbers of packed rows."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = np.uint64 if wide else np.uint32
    keys = [np.cumsum(from_planes(k, kind), dtype=kind) for k in table["keys"].to_pylist()]
    rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    vals = np.concatenate([from_planes(v, np.int64) for v in table["vals"].to_pylist()])
    keys = np.concatenate(keys)
    if not wide:
        keys = table["part"].to_numpy().astype(np.uint64)[rows] << HALF | keys
    return keys, vals, rows


def ask(groups: DataFrame, keys_of: Callable[..., tuple[np.ndarray, np.ndarray]], merge: np.ufunc,
        wide_parts: int | None = None, given: DataFrame | None = None) -> DataFrame:
    """Tell every group which of its keys other groups hold too.

    ``keys_of`` takes a group's ``(grp, doc_id, text)`` table (and its rows of
    ``given``, an earlier answer) and returns sorted distinct keys with an
    integer each; the answer carries the ``merge`` (``np.add``,
    ``np.minimum``) of the integers of all groups with that key."""

    def send(table: pa.Table) -> pa.Table:
        return packed(table["grp"][0].as_py(), *keys_of(table), wide_parts)

    def send_given(table: pa.Table, answers: pa.Table) -> pa.Table:
        return packed(table["grp"][0].as_py(), *keys_of(table, answers), wide_parts)

    def meet(table: pa.Table) -> pa.Table:
        keys, vals, rows = unpacked(table, bool(wide_parts))
        order = np.argsort(keys, kind="stable")
        keys, vals, rows = keys[order], vals[order], rows[order]
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(cuts, len(keys)))
        merged, many = np.repeat(merge.reduceat(vals, cuts), counts), np.repeat(counts > 1, counts)
        keys, merged, rows = keys[many], merged[many], rows[many]
        order = np.argsort(rows, kind="stable")
        keys, merged, rows = keys[order], merged[order], rows[order]
        groups_of = table["grp"].to_numpy()
        cuts = np.flatnonzero(np.diff(rows, prepend=-1))
        out = [packed(int(groups_of[rows[a]]), keys[a:b], merged[a:b], wide_parts)
               for a, b in zip(cuts, np.append(cuts[1:], len(rows)))]
        return pa.concat_tables(out or [FIELDS.empty_table()])

    by_group = groups.groupBy("grp")
    sent = (by_group.applyInArrow(send, PACKED) if given is None
            else by_group.cogroup(given.groupBy("grp")).applyInArrow(send_given, PACKED))
    return sent.groupBy("part").applyInArrow(meet, PACKED)


def answered(answers: pa.Table, wide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A group's answered keys, sorted, and their merged integers."""
    keys, vals, _ = unpacked(answers, wide)
    order = np.argsort(keys)
    return keys[order], vals[order]


def look_up(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: int) -> np.ndarray:
    """The integer of each key among the ``known`` ones, or ``default``."""
    if not len(known[0]):
        return np.full(len(keys), default, dtype=np.int64)
    at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
    return np.where(known[0][at] == keys, known[1][at], default)


def firsts(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the smallest integer of each."""
    order = np.argsort(keys, kind="stable")
    keys, vals = keys[order], vals[order]
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[cuts], np.minimum.reduceat(vals, cuts) if len(cuts) else vals

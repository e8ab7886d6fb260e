"""Group documents whose SimHash fingerprints differ in few bits, by covering
locality-sensitive hashing.

A table of the scheme keeps the fingerprint bits under one mask and joins equal
values.  The masks follow from a small linear code: every bit has a vector of
``radius + 1`` binary digits, not all zero, and a mask keeps the bits whose
vector has an odd product with the mask's own.  Any ``radius`` vectors leave
some mask orthogonal to all of them, so two fingerprints that differ in at most
``radius`` bits agree under at least one mask: no link is missed."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.components import components
from aurochs.llm.storage import stored

BITS = 64
SEED = 42
CHUNK = 1 << 16
BUCKET = 1024


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the text's ``width``-word shingles: a bit is set if it is set in
    over half of their hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, CHUNK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), SEED) for i in range(at, min(n, at + CHUNK))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8))
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a long.

    Words are runs without ASCII white space, in lower case (A-Z); fewer than
    ``width`` words make one shingle.  Null and blank texts get zero."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return (docs.where(F.col(doc_id).isNotNull())
            .select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks of which any two values within ``radius`` bits agree under one.
    Each ``level`` deals the vectors to the bits in another order."""
    vectors = [bit % (2 ** (radius + 1) - 1) + 1 for bit in range(BITS)]
    random.Random(level).shuffle(vectors)
    masks = (sum(1 << bit for bit, vector in enumerate(vectors) if (vector & own).bit_count() % 2)
             for own in range(1, 2 ** (radius + 1)))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _tree(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between close ones of a bucket's values, as few as keep all that are
    connected together."""
    links, waiting, bits = [], np.ones(len(members), dtype=bool), members.view(np.uint64)
    for first in range(len(members)):
        front = [first] if waiting[first] else []
        waiting[first] = False
        while front:
            at = front.pop()
            close = np.flatnonzero(waiting & (np.bitwise_count(bits ^ bits[at]) <= radius))
            waiting[close] = False
            links += [(int(members[at]), int(members[i])) for i in close]
            front += close.tolist()
    return links


def close_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs of ``values(value)`` that differ
    in at most ``radius`` bits; as many as connect all that are connected.

    Buckets of up to ``BUCKET`` values are compared within one task.  Larger ones
    are split by the masks of the next level, which again lose no pair; as each
    level leaves about half of the free bits, few levels are needed."""

    def compare(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            links = [link for members in batch["members"]
                     for link in _tree(np.array(members.as_py(), dtype=np.int64), radius)]
            yield pa.record_batch([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                                  names=["a", "b"])

    links, level, rest = None, 0, values.select(F.lit(0).cast("long").alias("bucket"), "value")
    while True:
        masks = F.array(*[F.lit(mask).cast("long") for mask in covering_masks(radius, level)])
        dealt = rest.select("bucket", "value", F.posexplode(masks).alias("table", "mask")).select(
            F.xxhash64("bucket", "table", F.col("value").bitwiseAND(F.col("mask"))).alias("bucket"), "value")
        sizes = stored(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("a"),
                                                   F.max("value").alias("b")).where("n > 1"))
        pairs = sizes.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")
        several = (dealt.join(sizes.where((F.col("n") > 2) & (F.col("n") <= BUCKET)).select("bucket"), "bucket")
                   .groupBy("bucket").agg(F.collect_list("value").alias("members")).select("members")
                   .mapInArrow(compare, "a long, b long"))
        found = pairs.union(several)
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("n") > BUCKET).select("bucket")
        if large.isEmpty():
            return links.distinct()
        rest, level = stored(dealt.join(large, "bucket")), level + 1


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                       radius: int = 3) -> DataFrame:
    """Group documents by links between fingerprints that differ in at most
    ``radius`` bits: one row ``(doc_id, fingerprint, component_id)`` per document,
    where ``component_id`` is the smallest ``doc_id`` reachable over links.

    Only distinct fingerprints are compared, so copies cost nothing.  Null and
    blank texts have the fingerprint zero and link like any other.  Rows without
    an id are left out; rows that repeat an id each get their result; other
    columns are ignored; an empty table gives an empty result."""
    prints = stored(fingerprints(docs, doc_id, text, width))
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first")))
    found = components(close_links(distinct.select("value"), radius))
    classes = stored(distinct.join(found, distinct["value"] == found["node"], "left")
                     .select("value", "first", F.coalesce("component", "value").alias("component")))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(named, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")

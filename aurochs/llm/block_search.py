"""Exact top-k search by inner product, pruning whole blocks of documents.

Vectors are kept in blocks of neighbouring ids, each with its forward index (the
vectors themselves) and the largest and smallest value of every dimension.
Summed over a query's terms these bound what any vector in the block can score.
A query visits blocks by falling bound and stops when no bound reaches its k-th
best score, so the result is exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK = 256
SEGMENT = 1 << 14
QUERIES = 512
PACK = "part long, ids binary, vectors binary, width int"


def _pack(rows: DataFrame, size: int, id_name: str) -> DataFrame:
    """Sorted rows as matrices of up to ``size`` vectors, numbered from 0 in each
    task; rows that repeat an id count once."""

    def pack(batches: Iterator[pa.RecordBatch]):
        ids, vectors, last = [], [], None
        for batch in batches:
            for i, v in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
                if i == last:
                    continue
                last = i
                ids.append(i)
                vectors.append(v)
                if len(ids) == size:
                    yield one(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield one(ids, vectors)

    def one(ids: list[int], vectors: list[list[int]]) -> pa.RecordBatch:
        width = max(map(len, vectors))
        matrix = np.zeros((len(ids), width), dtype=np.int64)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        return pa.record_batch({"ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                                "vectors": pa.array([matrix.tobytes()], pa.binary()),
                                "width": pa.array([width], pa.int32())})

    return (rows.select(F.col(id_name).cast("long").alias("id"), "vector").repartitionByRange("id")
            .sortWithinPartitions("id", "vector").mapInArrow(pack, "ids binary, vectors binary, width int"))


def _matrix(ids: bytes, vectors: bytes, width: int, to: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.pad(np.frombuffer(vectors, np.int64).reshape(len(ids), width), ((0, 0), (0, to - width)))


def search_segment(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a segment for each query, as query number,
    position and score.  Ties go to the smaller id; a query's own id is skipped."""
    # Products of doubles are exact below 2**53; beyond, integers are used.
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
    lowest = np.iinfo(np.int64).min
    q, v = queries.astype(kind), vectors.astype(kind)
    cuts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(v, cuts), np.minimum.reduceat(v, cuts)
    bounds = (np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T).astype(np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(q), len(ids)), lowest)
    best = np.full((len(q), k), lowest)
    active = np.arange(len(q))
    for step in range(len(cuts)):
        block = order[active, step]
        more = bounds[active, block] >= best[active, 0]
        active, block = active[more], block[more]
        if not len(active):
            break
        for b in np.unique(block):
            who, span = active[block == b], slice(cuts[b], cuts[b] + BLOCK)
            found = (q[who] @ v[span].T).astype(np.int64)
            found[query_ids[who][:, None] == ids[span]] = lowest
            scores[who, span] = found
            best[who] = np.partition(np.concatenate((best[who], found), axis=1), -k, axis=1)[:, -k:]
            best[who] = np.sort(best[who], axis=1)
    out = []
    for i, row in enumerate(scores):
        at = np.flatnonzero((row >= best[i, 0]) & (row > lowest))
        at = at[np.argsort(-row[at], kind="stable")][:k]
        out.append((np.full(len(at), i), at, row[at]))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that fits the condition
    ``queries``, the ``k`` other rows with the highest integer inner product.

    A component ``x`` counts as ``floor(scale * x)``.  Ties go to the smaller id.
    With fewer than ``k`` other rows all are returned.  Vectors that are null or
    hold a null or non-finite component take no part, shorter ones count as
    padded with zeros, rows that repeat an id count once, rows without an id are
    left out, other columns are ignored and an empty table gives no rows.

    Queries and vectors meet in matrices of 512 queries and 16,384 vectors, so
    memory stays bounded whatever their number."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
            .withColumn("vector", F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))))
    number = F.monotonically_increasing_id()
    asked = _pack(rows.where(queries), QUERIES, vec_id).withColumn("part", number).checkpoint()
    segments = _pack(rows, SEGMENT, vec_id)
    # Every segment goes to every block of queries, whose keys are a short list.
    keys = asked.agg(F.collect_list("part").alias("parts"))

    def search(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                to = max(row["width"], row["q_width"])
                query_ids, q = _matrix(row["q_ids"], row["q_vectors"], row["q_width"], to)
                ids, v = _matrix(row["ids"], row["vectors"], row["width"], to)
                who, at, score = search_segment(query_ids, q, ids, v, k)
                yield pa.record_batch({"query_id": query_ids[who], "vec_id": ids[at], "score": score})

    pairs = (segments.join(keys).withColumn("part", F.explode("parts")).drop("parts")
             .join(asked.select("part", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                                F.col("width").alias("q_width")), "part").drop("part"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

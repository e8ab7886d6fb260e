"""Prefix trie of conversations, with totals over every subtree.

A node stands for the first turns that some conversations share; it is named by
the smallest conversation that passes through it and its depth.  Totals go up in
bands of depth: each node adds its own values to its ancestors within the band
only.  The bands' top nodes form a trie of their own, a band's height less deep,
which is totalled in the same way; its complete totals are then handed to the
ancestors in the band above.  So a node writes at most one row per level of its
band, and the number of steps grows with the logarithm of the depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from aurochs.llm.storage import stored

BAND = 16
HOT = 10_000
BLOCK = 1 << 16
NODE = ["conv_id", "depth"]


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's way through the trie: ``(conv, depth, key1, key2,
    n_words, last)``.  A key combines the hashes of all turns so far, each taken
    with its place, so no text is moved."""
    starts = ids.distinct().select("conv", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                                   *[F.lit(0).cast("long").alias(c) for c in ("hash1", "hash2", "n_words")])
    rows = turns.select("conv", F.lit(1).alias("kind"), "turn",
                        *[F.xxhash64(F.lit(salt), "role", "text").alias(f"hash{salt}") for salt in (1, 2)],
                        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
    order = Window.partitionBy("conv").orderBy("kind", F.asc_nulls_first("turn"), "hash1", "hash2")
    placed = starts.union(rows).select("*", (F.row_number().over(order) - 1).cast("long").alias("depth"),
                                       F.lead("kind").over(order).isNull().alias("last"))
    by_depth = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv", "depth", *[F.bit_xor(F.xxhash64("depth", f"hash{i}")).over(by_depth).alias(f"key{i}")
                                            for i in (1, 2)], "n_words", "last")


def _with_owners(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each step of a path with the node's smallest conversation.  Nodes through
    which more than 1 in ``HOT`` steps go are fewer than ``HOT``, so they can be
    sent to every task; no other node is large."""
    limit = (nodes.agg(F.sum("n_convs")).first()[0] or 0) / HOT
    key = ["depth", "key1", "key2"]
    named = nodes.select(*key, "owner", (F.col("n_convs") > limit).alias("hot"))
    hot = F.broadcast(named.where("hot").drop("hot"))
    return paths.join(hot, key).unionByName(
        paths.join(hot, key, "left_anti").join(named.where(~F.col("hot")).drop("hot"), key))


def _up(chain: Column, depth: Column, values: list[str]) -> Column:
    """Rows to add: the given values for each owner of ``chain``, whose last one
    stands at ``depth``."""
    return F.inline(F.transform(chain, lambda owner, i: F.struct(
        owner.alias("conv_id"), (depth - F.size(chain) + 1 + i).alias("depth"), *[F.col(v) for v in values])))


def subtree_totals(paths: DataFrame, values: DataFrame, band: int = BAND) -> DataFrame:
    """Sums of ``values`` (``conv_id, depth`` and any numbers) over each node's
    subtree.  ``paths(conv, depth, owner)`` names the nodes that each
    conversation passes, from depth 0."""
    names = [c for c in values.columns if c not in NODE]
    sums = [F.sum(c).alias(c) for c in names]
    order = Window.partitionBy("conv").orderBy("depth").rowsBetween(-band, 0)
    nodes = stored(paths.select("conv", "depth", "owner", F.collect_list("owner").over(order).alias("chain"))
                   .where(F.col("conv") == F.col("owner")).select(F.col("conv").alias("conv_id"), "depth", "chain"))
    depth, chain, level = F.col("depth"), F.col("chain"), (F.col("depth") % band).cast("int")
    within = stored(nodes.join(values, NODE)
                    .select(_up(F.slice(chain, F.size(chain) - level, level + 1), depth, names)).groupBy(NODE).agg(*sums))
    if (nodes.agg(F.max("depth")).first()[0] or 0) < band:
        return within
    tops = subtree_totals(paths.where(depth % band == 0).withColumn("depth", (depth / band).cast("long")),
                          within.where(depth % band == 0).withColumn("depth", (depth / band).cast("long")), band)
    tops = stored(tops.withColumn("depth", depth * band))
    # A top node's chain starts with the top of the band above, which is complete.
    above = nodes.where((depth > 0) & (depth % band == 0)).join(tops, NODE).select(
        _up(F.slice(chain, 2, band - 1), depth - 1, names))
    return within.where(depth % band > 0).union(above).groupBy(NODE).agg(*sums).union(tops)


def joined_digests(members: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``sha256``: the hash of each group's distinct whole numbers in
    rising order, joined by commas.  They are joined in blocks of a bounded range
    of numbers, which then pass through the hash one by one."""
    blocks = members.groupBy(*keys, F.floor(F.col(value) / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_set(value)), ",").alias("piece"))

    def digest(batches: Iterator[pa.RecordBatch]):
        own, state = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*[batch[c].to_pylist() for c in (*keys, "piece")]):
                if key == own:
                    state.update(b"," + piece.encode())
                else:
                    done += [(*own, state.hexdigest())] if own else []
                    own, state = key, hashlib.sha256(piece.encode())
            yield rows(done)
        yield rows([(*own, state.hexdigest())] if own else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(keys) + 1)
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
                               names=[*keys, "sha256"])

    return (blocks.repartition(*keys).sortWithinPartitions(*keys, "block").select(*keys, "piece")
            .mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", band: int = BAND) -> DataFrame:
    """One row per node of the trie of conversations: ``conv_id`` (the smallest
    conversation through it), ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations through it), ``n_children``, ``n_leaves`` (childless nodes in
    its subtree), ``saved_tokens`` (words that need not be stored or computed
    again in its subtree, as conversations share them) and ``ends_sha256``, a
    digest of the conversations that end at the node.

    A conversation's turns are ordered by ``turn``, nulls first and equal ones in
    an order that depends on their content alone; each row is a turn, also a
    repeated one.  A null role or text counts as empty.  ``ids`` may name
    conversations without turns, which belong to the root.  Rows without a
    conversation id are left out; other columns are ignored; without
    conversations there is no node."""
    turns = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    known = turns.select("conv")
    if ids is not None:
        known = known.union(ids.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long")))
    paths = stored(_paths(turns, known))
    nodes = stored(paths.groupBy("depth", "key1", "key2").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("owner"), F.max("n_words").alias("n_words"),
        F.count_if("last").alias("n_ends")))
    paths = stored(_with_owners(paths.select("conv", "depth", "key1", "key2", "last"), nodes)
                   .select("conv", "depth", "owner", "last"))

    own = nodes.select(F.col("owner").alias("conv_id"), "depth", "n_convs",
                       (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    totals = subtree_totals(paths.drop("last"), own.drop("n_convs"), band)
    parents = paths.select("*", F.lag("owner").over(Window.partitionBy("conv").orderBy("depth")).alias("parent_conv_id")).where(
        F.col("conv") == F.col("owner")).select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id")
    children = parents.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = joined_digests(paths.where("last").select(F.col("owner").alias("conv_id"), "depth", "conv"), NODE, "conv")
    # Every part has one row per node at most, so one aggregate joins them all.
    parts = [own.select(*NODE, "n_convs"), parents, children, totals, ends.withColumnRenamed("sha256", "ends_sha256")]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return table.groupBy(NODE).agg(*[F.max(c).alias(c) for c in table.columns if c not in NODE]).select(
        *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))

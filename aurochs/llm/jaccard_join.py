"""Exact similarity join of documents on their word shingles.

Two sets whose Jaccard similarity reaches a threshold must share a token among
the first few of each set under *any* global token order.  Several orders give
several such tests; a pair is compared in full only if it passes all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.components import components
from aurochs.llm.rolling import (LOWER, inside, mix, prefix_sums, rolling_hashes, slabs, utf8,
                                 window_hashes, word_hashes, words)
from aurochs.llm.shared_keys import answered, ask, in_groups, look_up, opened, short_keys
from aurochs.llm.storage import stored

ORDERS = 3
STARS = 2
FEATURES = ("doc_id long, n_shingles long, sig1 long, sig2 long, n_alone long, tokens binary, "
            "prefixes array<array<int>>")


def shingle_sets(texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text as (text number, hash), in order.
    Text is lower-cased (A-Z); fewer words than ``width`` make one shingle."""
    data, offsets = utf8(texts)
    owners, hashes = [], []
    for first, end in slabs(offsets):
        part, bounds = LOWER[data[offsets[first]:offsets[end]]], offsets[first:end + 1] - offsets[first]
        starts, ends, word_at = words(part, bounds)
        sums = prefix_sums(word_hashes(part, starts, ends))
        at = inside(word_at, width)
        owner = np.searchsorted(word_at, at, side="right") - 1
        counts = np.diff(word_at)
        short = np.flatnonzero((counts > 0) & (counts < width))
        keys = np.concatenate((rolling_hashes(sums, width)[at], window_hashes(sums, word_at[short], counts[short])))
        owner = np.concatenate((owner, short))
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        owners.append(owner[new] + first)
        hashes.append(keys[new])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(hashes)


def _features(groups: DataFrame, parts: int, width: int, percent: int) -> DataFrame:
    """Per document the size and identity of its set, the number of shingles that
    no other document has and, if enough others are left for any link, the set and
    its prefixes.  Rare shingles come first in every order, so the prefixes begin
    after the ``n_alone`` unshared ones, which match nothing."""

    def counted(table: pa.Table):
        _, hashes = shingle_sets(opened(table), width)
        return np.unique(short_keys(hashes, parts), return_counts=True)

    def described(texts: pa.Table, answers: pa.Table) -> pa.Table:
        owner, hashes = shingle_sets(opened(texts), width)
        short = short_keys(hashes, parts)
        own, inverse, counts = np.unique(short, return_inverse=True, return_counts=True)
        spread = np.maximum(look_up(answered(answers), own, 0), counts)[inverse]
        n = texts.num_rows
        at = np.searchsorted(owner, np.arange(n + 1))
        rows = {"doc_id": texts["doc_id"], "n_shingles": pa.array(np.diff(at), pa.int64())}
        for name, salt in (("sig1", 1), ("sig2", 2)):
            sums = np.concatenate(([0], np.cumsum(mix(hashes ^ np.uint64(salt))))).astype(np.uint64)
            rows[name] = pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64), pa.int64())
        tokens, prefixes = [None] * n, [None] * n
        shared = np.concatenate(([0], np.cumsum(spread > 1)))
        size, common = np.diff(at), shared[at[1:]] - shared[at[:-1]]
        rows["n_alone"] = pa.array(size - common, pa.int64())
        for i in np.flatnonzero((size > 0) & (100 * common >= percent * size)):
            mine, freq = hashes[at[i]:at[i + 1]], spread[at[i]:at[i + 1]]
            keep = len(mine) - (-(-percent * len(mine) // 100)) + 1
            tokens[i] = mine.tobytes()
            prefixes[i] = [mine[np.lexsort((mix(mine + np.uint64(k)), freq))[size[i] - common[i]:keep]]
                           .astype(np.uint32).view(np.int32) for k in range(ORDERS)]
        return pa.table(rows | {"tokens": pa.array(tokens, pa.binary()),
                                "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int32())))})

    answers = ask(groups, counted, np.add)
    return groups.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(described, FEATURES)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets pass every order's prefix test and then
    reach the similarity."""

    def compare(batches):
        for batch in batches:
            same = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                    for x, y in zip(batch["tokens_a"].to_pylist(), batch["tokens_b"].to_pylist())]
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            same = np.array(same, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * (sizes - same)))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("tokens").alias(f"tokens_{side}"),
                                       F.col("prefixes").alias(f"prefixes_{side}")), side)
    passed = F.col("n_a") * 100 >= F.col("n_b") * percent
    passed &= F.col("n_b") * 100 >= F.col("n_a") * percent
    for k in range(ORDERS):
        passed &= F.arrays_overlap(F.col("prefixes_a")[k], F.col("prefixes_b")[k])
    return (pairs.where(passed).select("a", "b", "n_a", "n_b", "tokens_a", "tokens_b")
            .mapInArrow(compare, "a long, b long"))


def _may_link(percent: int):
    """Whether two sets can still reach the similarity if the token at ``at`` is
    the first they share: at most the rest of the shorter one is common."""
    rest = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    return (100 + percent) * rest >= percent * (F.col("n") + F.col("other_n"))


def _stars(tokens: DataFrame, turn: int, percent: int) -> DataFrame:
    """One partner for each class: the one that most of its prefix tokens name.
    First a token names the class with the fewest rarer tokens, which in a group
    of copies is the text with the fewest changes; later any other."""
    first = F.struct("at", "rep") if turn == 0 else F.xxhash64("rep", F.lit(turn))
    named = tokens.groupBy("token").agg(F.min_by(F.struct("rep", "component", "n", "at"), first).alias("named")).select(
        "token", F.col("named.rep").alias("a"), F.col("named.component").alias("other"),
        F.col("named.n").alias("other_n"), F.col("named.at").alias("other_at"))
    return (tokens.join(named, "token").where((F.col("component") != F.col("other")) & _may_link(percent))
            .groupBy(F.col("rep").alias("b"), "a").count().groupBy("b").agg(F.max_by("a", "count").alias("a")))


def _all_pairs(tokens: DataFrame, percent: int) -> DataFrame:
    """Every two classes of different components that share a prefix token and
    may still link."""
    several = (tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("token"))
    tokens = stored(tokens.join(several, "token"))
    other = tokens.select("token", F.col("rep").alias("b"), F.col("component").alias("other"),
                          F.col("n").alias("other_n"), F.col("at").alias("other_at"))
    return (tokens.withColumnRenamed("rep", "a").join(other, "token")
            .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("other")) & _may_link(percent))
            .select("a", "b").distinct())


def jaccard_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                       percent: int = 80) -> DataFrame:
    """Group documents by links between similar texts: one row
    ``(doc_id, n_shingles, component_id)`` per document, where ``component_id``
    is the smallest ``doc_id`` reachable over links.

    Documents link if ``100 * intersection >= percent * union`` of their sets of
    distinct ``width``-word shingles.  Documents with equal sets form one class
    and only classes are compared.  Among those that share a prefix token, each
    class is first compared with one other, a few times over; afterwards every
    pair that is still in different components is compared.  So no component is
    split, and a large group of near copies needs few comparisons.

    A null or blank text has no shingles and links with nothing.  Rows without
    an id are left out; equal rows each get their result; other columns are
    ignored; an empty table gives an empty result."""
    groups, parts = in_groups(docs, doc_id, text)
    features = stored(_features(groups, parts, width, percent))
    sets = features.where(F.col("tokens").isNotNull())
    classes = stored(sets.groupBy("sig1", "sig2").agg(F.min("doc_id").alias("rep")))
    tokens = stored(sets.withColumnRenamed("doc_id", "rep").join(classes.select("rep"), "rep", "left_semi")
                    .select("rep", F.col("n_shingles").alias("n"), "n_alone",
                            F.posexplode(F.col("prefixes")[0]).alias("at", "token"))
                    .select("token", "rep", "n", (F.col("n_alone") + F.col("at")).alias("at")))
    links, found = None, classes.select(F.col("rep").alias("node"), F.col("rep").alias("component"))
    for turn in range(STARS + 1):
        known = tokens.join(found, tokens["rep"] == found["node"], "left").select(
            "token", "rep", "n", "at", F.coalesce("component", "rep").alias("component"))
        pairs = stored(_stars(known, turn, percent) if turn < STARS else _all_pairs(known, percent))
        if pairs.isEmpty():
            continue
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        new = _linked(pairs, sets.join(ids, "doc_id", "left_semi"), percent)
        links = stored(new if links is None else links.union(new))
        found = components(links)

    classes = classes.join(found, classes["rep"] == found["node"], "left").select(
        "sig1", "sig2", F.coalesce("component", "rep").alias("component"))
    return (features.select("doc_id", "n_shingles", "sig1", "sig2").join(classes, ["sig1", "sig2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))

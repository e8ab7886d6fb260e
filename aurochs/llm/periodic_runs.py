"""Find runs of periodic text (a phrase repeated back to back) in each document.

Two places with the same following words and different words before and after
form a maximal pair.  If the places are closer together than the shared stretch
is long, the text between them repeats: such pairs are exactly the runs, with
both ends known.  The pairs come from the tree of suffix intervals, bottom-up:
where two subtrees meet, their suffixes share a known number of words.  Each
subtree keeps its places in order, with the word to the left as their class.
Close places that share so many words follow a common period, so all but the
first have the same word to their left, and one look to each side of a place
finds its partners of another class."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.rolling import prefix_sums, slabs, utf8, window_hashes, word_hashes, words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sort_suffixes(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order of all word positions by the words from there to their text's end,
    by prefix doubling.  ``keys`` are integers that differ between texts, and
    ``ends`` gives the end of each position's text."""
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
    open_, span = order, 1
    while True:
        same = rank[open_][1:] == rank[open_][:-1]
        open_ = open_[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        if not len(open_):
            return np.argsort(rank)
        after = open_ + span
        next_rank = np.where(after < ends[open_], rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        by_next = np.lexsort((next_rank, rank[open_]))
        open_, next_rank = open_[by_next], next_rank[by_next]
        old, places = rank[open_], np.arange(len(open_))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        part = group | np.concatenate(([True], next_rank[1:] != next_rank[:-1]))
        rank[open_] = (old + np.maximum.accumulate(np.where(part, places, 0))
                       - np.maximum.accumulate(np.where(group, places, 0)))
        span *= 2


def shared_words(sums: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, at most ``room``."""
    low, high = np.zeros(len(a), dtype=np.int64), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = window_hashes(sums, a, middle) == window_hashes(sums, b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def close_pairs(order: list[int], shared: list[int], left: np.ndarray, least: int, times: int) -> dict:
    """Maximal pairs that are runs, as ``{(start, length): period}``.  ``order``
    holds places in suffix order, ``shared`` the words that each has in common
    with the one before (0 where a new tree begins)."""
    runs: dict[tuple[int, int], int] = {}

    def add(start: int, period: int, common: int) -> None:
        if common + period >= least:
            key = (start, common + period)
            runs[key] = min(period, runs.get(key, period))

    def joined(some: list[int], others: list[int], common: int) -> list[int]:
        if len(some) > len(others):
            some, others = others, some
        reach = common // (times - 1)
        for at in some:
            here = bisect_left(others, at)
            first = bisect_left(others, at - reach, 0, here)
            if first < here and left[others[first]] != left[at]:
                add(others[first], at - others[first], common)
            if here < len(others) and left[others[here]] != left[at]:
                while here < len(others) and others[here] - at <= reach:
                    add(at, others[here] - at, common)
                    here += 1
        if 16 * len(some) < len(others):
            for at in some:
                insort(others, at)
        else:
            others.extend(some)
            others.sort()
        return others

    places, depths = [], []
    for at, common in zip([*order, -1], [*shared, 0]):
        while depths and depths[-1] >= common:
            last = places.pop()
            places[-1] = joined(places[-1], last, depths.pop())
        if common:
            depths.append(common)
        else:
            places.clear()
        places.append([at])
    return runs


def runs_of_texts(sums: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, least: int, times: int) -> dict:
    """Runs of several texts at once, as ``{(start, length): period}`` with word
    numbers over all texts; ``bounds`` holds the texts' offsets."""
    if not len(hashes):
        return {}
    sizes = np.diff(bounds)
    owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.repeat(bounds[1:], sizes)
    _, names = np.unique(hashes, return_inverse=True)
    order = sort_suffixes(owner * (names.max() + 1) + names, ends)
    a, b = order[:-1], order[1:]
    # The fewest words that a run's two places can share.
    floor = min(max((times - 1) * period, least - period) for period in range(1, least + 1))
    room = np.minimum(ends[a] - a, ends[b] - b)
    near = np.flatnonzero((owner[a] == owner[b]) & (room >= floor))
    near = near[window_hashes(sums, a[near], floor) == window_hashes(sums, b[near], floor)]
    if not len(near):
        return {}
    common = np.zeros(len(order), dtype=np.int64)
    common[near + 1] = shared_words(sums, a[near], b[near], room[near])
    held = np.flatnonzero((common > 0) | np.append(common[1:] > 0, False))
    left = np.concatenate(([-1], names[:-1]))
    left[bounds[:-1][sizes > 0]] = -1
    return close_pairs(order[held].tolist(), common[held].tolist(), left, least, times)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 6,
                  times: int = 4) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` per document.

    A run is a stretch of at least ``least`` words in which words ``period``
    apart are equal, ``period`` being the smallest such distance, and which holds
    the period at least ``times`` times (2 or more) and can't be extended.
    ``runs`` lists them by start and period; ``collapsed`` joins the words by one
    space, without those that a run repeats after its first period.  Words are
    runs of characters without ASCII white space, unchanged.

    Null and blank texts have no words, no runs and an empty ``collapsed``.  Every
    row gets its own result, also if its id is null or repeated; other columns
    are ignored; an empty table gives an empty result."""
    if times < 2:
        raise ValueError("a run holds its period at least twice")

    def find(texts: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(texts)
        n_words, listed, collapsed = [], [], []
        for first, end in slabs(offsets):
            part, bounds = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
            starts, ends, word_at = words(part, bounds)
            hashes = word_hashes(part, starts, ends)
            found = sorted((s, p, n) for (s, n), p in
                           runs_of_texts(prefix_sums(hashes), hashes, word_at, least, times).items())
            owners = np.searchsorted(word_at, [s for s, _, _ in found], side="right") - 1
            runs: list[list[dict]] = [[] for _ in range(end - first)]
            again = np.zeros(len(starts) + 1, dtype=np.int64)
            for (start, period, length), owner in zip(found, owners.tolist()):
                runs[owner].append({"start": start - int(word_at[owner]), "length": length, "period": period})
                again[start + period] += 1
                again[start + length] -= 1
            keep = np.cumsum(again[:-1]) == 0
            for i in range(end - first):
                own = part[bounds[i]:bounds[i + 1]].tobytes().split()
                if runs[i]:
                    own = [own[k] for k in np.flatnonzero(keep[word_at[i]:word_at[i + 1]])]
                collapsed.append(b" ".join(own).decode())
            n_words += np.diff(word_at).tolist()
            listed += runs
        return [pa.array(n_words, pa.int64()), pa.array(listed, pa.list_(RUN)), pa.array(collapsed, pa.string())]

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                yield pa.record_batch([rows["doc_id"], *find(rows["text"])],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")

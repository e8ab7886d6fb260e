"""Remove word passages that an earlier document already holds, by fixed-block
anchors.

Every document is cut into non-overlapping blocks of words, which are indexed;
every rolling window of a block's length probes that index.  A repeat as long
as two blocks less a word must contain a whole indexed block, so the hits miss
none.  Hits are then extended: the full windows around them are compared, and
overlapping repeated windows join to maximal repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aurochs.llm.rolling import inside, prefix_sums, rolling_hashes, slabs, utf8, word_hashes, words
from aurochs.llm.shared_keys import answered, ask, firsts, in_groups, look_up, opened, short_keys

NONE = np.iinfo(np.int64).max


def _parts(table: pa.Table):
    """Runs of a group's documents: ids, word bounds and prefix sums."""
    data, offsets = utf8(opened(table))
    ids = table["doc_id"].to_numpy()
    for first, end in slabs(offsets):
        part, bounds = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, ends, word_at = words(part, bounds)
        yield first, ids[first:end], word_at, prefix_sums(word_hashes(part, starts, ends))


def _windows(ids: np.ndarray, word_at: np.ndarray, sums: np.ndarray, length: int):
    """Start, document and hash of every window inside one document."""
    at = inside(word_at, length)
    return at, np.repeat(ids, np.diff(word_at))[at], rolling_hashes(sums, length)[at]


def remove_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          window: int = 13) -> DataFrame:
    """``(doc_id, n_words, removed, kept_text)`` per document.

    A word is removed if it lies in a run of ``window`` words that also occurs
    in a document with a smaller id; ``removed`` lists the maximal removed runs
    as ``start`` and ``end`` word (exclusive) and ``kept_text`` joins the other
    words by one space.  Words are runs without ASCII white space, unchanged.
    All runs are judged on the input, so the order of work is of no matter.

    Null and blank texts give no words and an empty text, and texts shorter than
    the window stay whole.  Of equal texts the one with the smallest id stays.
    Rows that repeat an id are judged alike.  Rows without an id are left out;
    other columns are ignored; an empty table gives an empty result."""
    block = (window + 1) // 2
    groups, parts = in_groups(docs, doc_id, text)

    def probes(table: pa.Table):
        """Every rolling window, with the first document that has it as a block."""
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, ids, word_at, sums in _parts(table):
            at, owner, hashes = _windows(ids, word_at, sums, block)
            indexed = (at - np.repeat(word_at[:-1], np.diff(word_at))[at]) % block == 0
            keys.append(short_keys(hashes, parts))
            owners.append(np.where(indexed, owner, NONE))
        return firsts(np.concatenate(keys), np.concatenate(owners))

    def around_hits(table: pa.Table, hits: pa.Table):
        """Every full window that holds a block which another group holds too."""
        known = answered(hits)
        known = known[0][known[1] < NONE], known[1][known[1] < NONE]
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, ids, word_at, sums in _parts(table):
            at, _, hashes = _windows(ids, word_at, sums, block)
            hit = np.zeros(len(sums), dtype=np.int64)
            hit[at + 1] = look_up(known, short_keys(hashes, parts), NONE) < NONE
            before = np.cumsum(hit)
            at, owner, hashes = _windows(ids, word_at, sums, window)
            near = before[at + window - block + 1] > before[at]
            keys.append(hashes[near])
            owners.append(owner[near])
        return firsts(np.concatenate(keys), np.concatenate(owners))

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        known = answered(repeats, wide=True)
        found = [(first, ids, word_at, *_windows(ids, word_at, sums, window))
                 for first, ids, word_at, sums in _parts(table)]
        own = firsts(np.concatenate([np.zeros(0, np.uint64), *(x[5] for x in found)]),
                     np.concatenate([np.zeros(0, np.int64), *(x[4] for x in found)]))
        texts = opened(table).to_pylist()
        n_words, removed, kept = [], [], []
        for first, ids, word_at, at, owner, hashes in found:
            earlier = np.minimum(look_up(own, hashes, NONE), look_up(known, hashes, NONE)) < owner
            edges = np.zeros(word_at[-1] + 1, dtype=np.int32)
            edges[at[earlier]] += 1
            edges[at[earlier] + window] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            for i, (a, b) in enumerate(zip(word_at[:-1], word_at[1:])):
                mine = gone[a:b]
                own_words = (texts[first + i] or "").encode().split()
                spans = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2)
                n_words.append(b - a)
                removed.append([{"start": int(s), "end": int(e)} for s, e in spans])
                if len(spans):
                    own_words = [own_words[k] for k in np.flatnonzero(~mine)]
                kept.append(b" ".join(own_words).decode())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "removed": pa.array(removed, pa.list_(span)), "kept_text": pa.array(kept, pa.string())})

    hits = ask(groups, probes, np.minimum)
    repeats = ask(groups, around_hits, np.minimum, parts, hits)
    return groups.groupBy("grp").cogroup(repeats.groupBy("grp")).applyInArrow(
        cut, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept_text string")

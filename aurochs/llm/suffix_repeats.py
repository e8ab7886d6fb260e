"""Remove byte passages that an earlier document already holds, by sorting
suffixes.

Suffixes are sorted by their bytes, a machine word at a time.  Most part from
their neighbours early and are not looked at again.  Neighbours in suffix order
that share the minimum length are repeats.

Suffixes meet by seed.  Each stretch of the minimum length is known by the
smallest hash of a shorter piece in it, which equal stretches share wherever they
stand.  Stretches next to each other mostly have the same seed and travel as one
run of text.  A run goes to the task of its seed, where those of all documents are
sorted together, but only if some other document has the seed as well."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.rolling import BASE, BYTE_VALUES, INVERSE, mix, powers, prefix_sums, utf8, window_hashes
from aurochs.llm.shared_keys import PACKED, answered, ask, in_groups, look_up, opened, ranges, short_keys

SEED_SHARE = 0.4
TURNS = 64  # a task takes its runs in turns, to hold less at once
SLAB = 1 << 16
WORD = 8  # bytes compared at once
LOW = np.uint64(20)  # bits for a place within a slab
RUNS = "part int, grp int, runs binary, owners binary, bytes binary"


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, one after another."""
    places = np.repeat(starts - np.cumsum(counts) + counts, counts)
    places += np.arange(len(places))
    return places


class Stretches:
    """Texts of the given sizes, end to end."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.data, self.starts = data, np.cumsum(sizes) - sizes
        self._words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(WORD, np.uint8)), WORD)

    def words(self, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The next ``WORD`` bytes from each place as a number that sorts like them.
        Of the last word only the ``left`` bytes count."""
        words = self._words[at].view(">u8").ravel().astype(np.uint64)
        unused = (WORD - np.minimum(left, WORD)).astype(np.uint64) * np.uint64(8)
        return words >> unused


def rank_suffixes(texts: Stretches, starts: np.ndarray, classes: np.ndarray,
                  most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``starts`` by class (already grouped) and then by the bytes that
    follow, ``most`` of them, which is the same within a class; and whether each
    suffix in that order differs from the one before it.

    Suffixes are sorted by one word after the other.  Only those that share all words
    so far with a neighbour are looked at again."""
    order, new = np.arange(len(starts)), np.ones(len(starts), dtype=bool)
    new[1:] = classes[1:] != classes[:-1]
    slots, depth = order, 0
    while True:
        # Slots that are alone with their bytes are in place.
        head = new[slots]
        tied = ~head | np.append(~head[1:], False)
        slots = slots[tied & (most[order[slots]] > depth)]
        if not len(slots):
            return order, new
        group, mine = np.cumsum(new[slots]), order[slots]
        words = texts.words(starts[mine] + depth, most[mine] - depth)
        sort = np.lexsort((words, group))
        words, order[slots] = words[sort], mine[sort]
        new[slots[1:]] |= words[1:] != words[:-1]
        depth += WORD


def sort_suffixes(texts: Stretches, starts: np.ndarray, classes: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The order alone of :func:`rank_suffixes`."""
    return rank_suffixes(texts, starts, classes, most)[0]


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches at ``a`` and ``b`` hold the same bytes."""
    same, steps = np.ones(len(a), dtype=bool), np.arange(sizes.max() if len(sizes) else 0)
    for at in range(0, len(a), 1 << 14):
        some = slice(at, at + (1 << 14))
        offsets = np.minimum(steps, sizes[some, None] - 1)
        same[some] = (data[a[some, None] + offsets] == data[b[some, None] + offsets]).all(axis=1)
    return same


def equal_stretches(texts: Stretches, starts: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each stretch, equal for those with equal bytes.  Only stretches
    of one class are compared, which must have one size."""
    grouped = np.argsort(classes, kind="stable")
    order, new = rank_suffixes(texts, starts[grouped], classes[grouped], sizes[grouped])
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[grouped[order]] = np.cumsum(new) - 1
    return numbers


def _smallest(numbers: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner among those with the same number."""
    least = np.full(numbers.max() + 1 if len(numbers) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, numbers, owners)
    return least[numbers]


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """All stretches of ``length`` bytes within one text, in runs of neighbours with
    the same smallest seed: start, number of stretches, place of the seed, hash of
    the seed and of the run."""
    size = max(1, int(length * SEED_SHARE))
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
    for first in range(0, len(data), SLAB):
        part = data[first:first + SLAB + length - 1]
        sums, n = prefix_sums(BYTE_VALUES[part]), len(part) - length + 1
        if n <= 0:
            continue
        hashes = (sums[size:] - sums[:-size]) * powers(INVERSE, len(sums) - size)
        least, width, span = hashes >> LOW << LOW | np.arange(len(hashes), dtype=np.uint64), 1, length - size + 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        bounds = np.unique(np.clip(offsets - first, 0, len(part)))
        new = np.append(True, least[1:] != least[:-1])
        new[bounds[bounds < n]] = True
        at = np.flatnonzero(new)
        ends = bounds[np.searchsorted(bounds, at, side="right")] - length + 1
        counts = np.minimum(np.append(at[1:], n), ends) - at
        at, counts = at[counts > 0], counts[counts > 0]
        place = (least[at] & ((np.uint64(1) << LOW) - np.uint64(1))).astype(np.int64)
        # Small hashes are chosen; mixed again, they spread over all tasks.
        found.append((at + first, counts, place + first, mix(hashes[place]), window_hashes(sums, at, counts + length - 1)))
    return [np.concatenate(column) for column in zip(*found)]


def in_order(table: pa.Table) -> pa.Table:
    """A group's rows in one order, however they arrived: runs are numbered by it."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def first_owners(data: np.ndarray, sizes: np.ndarray, places: np.ndarray, owners: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of text, end to end in ``data``, the smallest owner of each of their stretches of
    ``length`` bytes: how many owners are listed for each run, and all of them.  One
    stands for the whole run if every run with its seed reads the same."""
    texts, seeds = Stretches(data, sizes), np.zeros(len(sizes), np.uint64)
    starts = texts.starts
    for at in range(max(1, int(length * SEED_SHARE))):
        seeds = seeds * np.uint64(BASE) + BYTE_VALUES[data[starts + places + at]]
    seeds = mix(seeds)
    runs = equal_stretches(texts, starts, mix(seeds + (places << 32 | sizes).astype(np.uint64)), sizes)
    owners = _smallest(runs, owners)
    order = np.argsort(seeds, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], seeds[order][1:] != seeds[order][:-1]))) if len(order) else order
    mixed = np.zeros(len(runs), dtype=bool)
    if len(cuts):
        differ = np.minimum.reduceat(runs[order], cuts) != np.maximum.reduceat(runs[order], cuts)
        mixed[order] = np.repeat(differ, np.diff(np.append(cuts, len(order))))
    # Of equal runs one is taken apart into its stretches.
    _, some, back = np.unique(runs[mixed], return_index=True, return_inverse=True)
    some = np.flatnonzero(mixed)[some]
    counts = sizes[some] - length + 1
    each = _spread(starts[some], counts)
    to_seed = np.repeat(starts[some] + places[some], counts) - each
    same = equal_stretches(texts, each, mix(np.repeat(seeds[some], counts) + to_seed.astype(np.uint64)),
                           np.full(len(each), length))
    least = _smallest(same, np.repeat(owners[some], counts))
    listed = np.ones(len(runs), dtype=np.int64)
    listed[mixed] = counts[back]
    out, at = np.empty(listed.sum(), dtype=np.int64), np.cumsum(listed) - listed
    out[at[~mixed]] = owners[~mixed]
    out[_spread(at[mixed], listed[mixed])] = least[_spread((np.cumsum(counts) - counts)[back], counts[back])]
    return listed, out


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` per document.

    A byte of the text's UTF-8 form is removed if it lies in a stretch of
    ``length`` bytes that also starts in a document with a smaller id;
    ``removed`` lists the maximal removed runs as ``start`` and ``end`` byte
    (exclusive) and ``kept`` is what remains, which may begin or end inside a
    character.  All stretches are judged on the input.

    Null texts are empty, and texts shorter than ``length`` stay whole.  Of equal
    texts the one with the smallest id stays.  Rows that repeat an id are judged
    alike.  Rows without an id are left out; other columns are ignored; an empty
    table gives an empty result."""
    groups, parts = in_groups(docs, doc_id, text)
    parts = max(64, parts // 4)  # every group sends a row to every part, so few large ones

    def send_seeds(table: pa.Table):
        keys = np.unique(short_keys(_runs(*utf8(opened(table)), length)[3], parts))
        return keys, np.ones(len(keys), dtype=np.int64)

    def shared(table: pa.Table, answers: pa.Table):
        """The group's text and its runs whose seed is in several documents: start,
        number of stretches, place of the seed, seed, owner, and the number of the
        run among the group's different ones, of which the last array gives one each."""
        data, offsets = utf8(opened(table))
        starts, counts, places, seeds, whole = _runs(data, offsets, length)
        owners = table["doc_id"].to_numpy()[np.searchsorted(offsets, starts, side="right") - 1]
        keys, inverse = np.unique(short_keys(seeds, parts), return_inverse=True)
        low, high = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, inverse, owners)
        np.maximum.at(high, inverse, owners)
        several = ((low < high) | (look_up(answered(answers), keys, 0) > 0))[inverse]
        starts, counts, places, seeds, whole, owners = (
            x[several] for x in (starts, counts, places, seeds, whole, owners))
        _, some, number = np.unique(whole, return_index=True, return_inverse=True)
        alone = np.flatnonzero((counts != counts[some][number]) | ~equal_bytes(
            data, starts, starts[some][number], np.minimum(counts, counts[some][number]) + length - 1))
        number[alone] = len(some) + np.arange(len(alone))  # equal hashes of different runs
        return data, offsets, starts, counts, places, seeds, owners, number, np.concatenate((some, alone))

    def send_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, _, starts, counts, places, seeds, owners, number, some = shared(in_order(table), answers)
        least = np.full(len(some), np.iinfo(np.int64).max)
        np.minimum.at(least, number, owners)
        part = ranges(seeds[some], parts * TURNS).astype(np.int64)
        order = np.argsort(part, kind="stable")
        some, least, (part, turn) = some[order], least[order], divmod(part[order], TURNS)
        sizes = counts[some] + length - 1
        runs = np.stack((order, sizes, places[some] - starts[some], turn), axis=1).astype(np.int32)
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        spans, packer = list(zip(cuts[:-1], cuts[1:])), zstandard.ZstdCompressor(level=1)
        return pa.table({"part": pa.array(part[cuts[:-1]], pa.int32()),
                         "grp": pa.array([table["grp"][0].as_py()] * len(spans), pa.int32()),
                         "runs": pa.array([runs[a:b].tobytes() for a, b in spans], pa.binary()),
                         "owners": pa.array([least[a:b].tobytes() for a, b in spans], pa.binary()),
                         "bytes": pa.array([packer.compress(data[_spread(starts[some[a:b]], sizes[a:b])].tobytes())
                                            for a, b in spans], pa.binary())})

    def decide(table: pa.Table) -> pa.Table:
        unpacker = zstandard.ZstdDecompressor()
        runs = [np.frombuffer(r, np.int32).reshape(-1, 4) for r in table["runs"].to_pylist()]
        number, sizes, places, turns = np.concatenate(runs).T.astype(np.int64)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        data = np.frombuffer(b"".join(map(unpacker.decompress, table["bytes"].to_pylist())), np.uint8)
        starts, listed, found = np.cumsum(sizes) - sizes, np.empty(len(sizes), np.int64), []
        for mine in filter(len, np.split(np.argsort(turns, kind="stable"), np.cumsum(np.bincount(turns))[:-1])):
            listed[mine], first = first_owners(data[_spread(starts[mine], sizes[mine])], sizes[mine], places[mine],
                                               owners[mine], length)
            found.append((mine, first))
        ends = np.append(0, np.cumsum(listed))
        least = np.empty(ends[-1], dtype=np.int64)
        for mine, first in found:
            least[_spread(ends[mine], listed[mine])] = first
        heads, at = np.stack((number, listed), axis=1).astype(np.int32), np.append(0, np.cumsum([len(r) for r in runs]))
        spans = list(zip(at[:-1], at[1:]))
        return pa.table({"part": pc.subtract(-1, table["part"]).cast(pa.int32()), "grp": table["grp"],
                         "keys": pa.array([heads[a:b].tobytes() for a, b in spans], pa.binary()),
                         "vals": pa.array([least[ends[a]:ends[b]].tobytes() for a, b in spans], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, second = in_order(table), pc.less(answers["part"], 0)
        data, offsets, starts, counts, _, _, owners, number, some = shared(table, answers.filter(pc.invert(second)))
        answers = answers.filter(second)
        heads = np.frombuffer(b"".join(answers["keys"].to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
        first = np.frombuffer(b"".join(answers["vals"].to_pylist()), np.int64)
        listed, at = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
        listed[heads[:, 0]], at[heads[:, 0]] = heads[:, 1], np.cumsum(heads[:, 1]) - heads[:, 1]
        edges = np.zeros(len(data) + 1, dtype=np.int32)
        for apart in (False, True):
            mine = np.flatnonzero((listed[number] > 1) == apart)
            each = np.repeat(mine, counts[mine]) if apart else mine
            own = _spread(at[number[mine]], counts[mine]) if apart else at[number[mine]]
            begin = _spread(starts[mine], counts[mine]) if apart else starts[mine]
            gone = first[own] < owners[each]
            np.add.at(edges, begin[gone], 1)
            np.add.at(edges, begin[gone] + length + (0 if apart else counts[mine][gone] - 1), -1)
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        removed, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            spans = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"start": int(s), "end": int(e)} for s, e in spans])
            kept.append((data[a:b][~gone[a:b]] if len(spans) else data[a:b]).tobytes())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                         "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    seeds = ask(groups, send_seeds, np.add)
    runs = groups.groupBy("grp").cogroup(seeds.groupBy("grp")).applyInArrow(send_runs, RUNS)
    both = seeds.union(runs.groupBy("part").applyInArrow(decide, PACKED))
    return groups.groupBy("grp").cogroup(both.groupBy("grp")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")

import re

import numpy as np
import pyarrow as pa
import pytest

from aurochs.llm import shared_keys
from aurochs.llm.block_repeats import remove_repeated_words
from aurochs.llm.jaccard_join import jaccard_components
from aurochs.llm.suffix_repeats import Stretches, _runs, in_order, remove_repeated_bytes, sort_suffixes
from tests.llm.rows import documents, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=[4 << 20, 700])
def groups(request, monkeypatch):
    """All documents in one group, and nearly every one in its own."""
    monkeypatch.setattr(shared_keys, "GROUP_BYTES", request.param)


def repeated(items: dict, length: int) -> dict:
    """Per document, which units lie in a window that an earlier one holds."""
    first, out = {}, {}
    for i, units in sorted(items.items()):
        for s in range(len(units) - length + 1):
            first.setdefault(units[s:s + length], i)
    for i, units in items.items():
        gone = [False] * len(units)
        for s in range(len(units) - length + 1):
            if first[units[s:s + length]] < i:
                gone[s:s + length] = [True] * length
        out[i] = gone
    return out


def test_repeated_words_match_brute_force(spark, groups):
    items = {i: tuple(WORD.findall(t or "")) for i, t, *_ in documents()}
    expected = {i: (len(items[i]), " ".join(w for w, g in zip(items[i], gone) if not g))
                for i, gone in repeated(items, 13).items()}
    rows = remove_repeated_words(table(spark)).collect()
    assert {r.doc_id: (r.n_words, r.kept_text) for r in rows} == expected
    assert all(r.n_words - len(r.kept_text.split()) == sum(s.end - s.start for s in r.removed) for r in rows)


def test_repeated_bytes_match_brute_force(spark, groups):
    items = {i: (t or "").encode() for i, t, *_ in documents()}
    expected = {i: (len(items[i]), bytes(b for b, g in zip(items[i], gone) if not g))
                for i, gone in repeated(items, 50).items()}
    rows = remove_repeated_bytes(table(spark)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in rows} == expected


def test_suffixes_sort_by_class_and_text():
    rng = np.random.RandomState(5)
    data = rng.randint(97, 99, 3000).astype(np.uint8)
    starts, classes = rng.randint(0, 2900, 500), np.sort(rng.randint(0, 7, 500))
    order = sort_suffixes(Stretches(data, np.array([3000])), starts, classes, np.full(500, 60))
    assert order.tolist() == sorted(range(500), key=lambda i: (classes[i], data[starts[i]:starts[i] + 60].tobytes()))


def test_runs_spread_over_all_parts():
    data = np.random.RandomState(6).randint(97, 123, 200_000).astype(np.uint8)
    _, counts, _, seeds, _ = _runs(data, np.array([0, 120_000, 200_000]), 50)
    assert counts.sum() == 200_000 - 2 * 49
    assert np.bincount(shared_keys.ranges(seeds, 64).astype(int), minlength=64).max() < 2 * len(seeds) / 64


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_components_match_brute_force(spark, groups, width, percent):
    sets = {i: shingles(t, width) for i, t, *_ in documents()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = jaccard_components(table(spark), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), component[i]) for i in sets}


def test_chain_of_links_is_one_component(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(k, " ".join(words[3 * k:3 * k + 40]), None, None) for k in range(7)]
    found = jaccard_components(table(spark, rows), width=1, percent=85).collect()
    assert {r.component_id for r in found} == {0}


def test_empty_tables(spark):
    for job in (remove_repeated_words, remove_repeated_bytes, jaccard_components):
        assert job(table(spark, [])).collect() == []


def test_rows_of_a_group_may_arrive_in_any_order():
    rows = pa.table({"doc_id": [3, 1, 3, 2], "text": [b"b", b"c", b"a", None]})
    assert in_order(rows) == in_order(rows.take([2, 3, 0, 1])) == rows.take([1, 3, 2, 0])

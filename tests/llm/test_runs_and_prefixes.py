import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aurochs.llm import covering_simhash
from aurochs.llm.covering_simhash import close_links, covering_masks, simhash_components
from aurochs.llm.periodic_runs import periodic_runs
from aurochs.llm.prefix_trie import joined_digests, prefix_trie
from tests.llm.rows import documents, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(words: list, least: int, times: int) -> list[tuple]:
    """Every run as (start, period, length), by trying all periods."""
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(least, times * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.mark.parametrize("least,times", [(6, 4), (4, 2), (1, 3)])
def test_runs_match_brute_force(spark, least, times):
    rng = random.Random(least)
    texts = [" ".join(rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 70))) for _ in range(300)]
    loop = [f"w{i}" for i in range(50)] * 5
    texts += [" ".join(["x", *loop, "y"]), "same " * 3000, "same " * 2999 + "other\n\tsame", None, "", " \n"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(0, texts[0], None, None), *documents()]
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        own = runs(words, least, times)
        again = {i for start, period, length in own for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), own, " ".join(w for i, w in enumerate(words) if i not in again)))
    found = [(r.doc_id, r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.collapsed)
             for r in periodic_runs(table(spark, rows), least=least, times=times).collect()]
    assert sorted(found) == sorted(expected)


def simhash(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(items: list[tuple], radius: int) -> dict:
    """Component of each fingerprint by comparing all."""
    group = {value: i for i, value in items[::-1]}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    return group


def test_fingerprints_and_components_match_brute_force(spark):
    items = [(i, simhash(text)) for i, text, *_ in documents()]
    group = smallest_reachable(items, 3)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_components(table(spark)).collect()}
    assert found == {i: (value, group[value]) for i, value in items}


@pytest.mark.parametrize("bucket", [1024, 4])
def test_no_close_pair_is_missed(spark, monkeypatch, bucket):
    """Chains of close values stay connected, also if buckets must be split."""
    monkeypatch.setattr(covering_simhash, "BUCKET", bucket)
    rng, values = random.Random(7), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(20):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    links = close_links(spark.createDataFrame([(v,) for v in signed], "value long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
    found = {v: v for v in signed}
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = {v: low if g == high else g for v, g in found.items()}
    expected = smallest_reachable([(v, v % (1 << 64)) for v in signed], 3)
    assert found == {v: expected[v % (1 << 64)] for v in signed}


def test_masks_cover_the_radius():
    rng = random.Random(1)
    for level in range(3):
        masks = [m % (1 << 64) for m in covering_masks(3, level)]
        for _ in range(2000):
            apart = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(not apart & mask for mask in masks)


TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie(conversations: dict) -> set:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, convs in members.items()}


@pytest.mark.parametrize("band", [2, 16])
def test_trie_matches_brute_force(spark, band):
    # Made-up turns with few different texts, so that conversations share starts.
    rng = random.Random(band)
    conversations = {c: [("user", rng.choice(["a b", "c"] if i % 9 == 0 else ["x y z"])) for i in range(n)]
                     for c, n in enumerate([0, 1, 1, 5, 9, 9, 20, 40, 40, 40, 0, 3])}
    conversations[20], conversations[21] = [("", ""), ("user", "")], [("", "")]
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns) if c < 20]
    rows += [(20, None, None, None, None), (20, 0, "user", None, None), (21, 4, None, "", None), (None, 1, "user", "lost", None)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, 0, None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, band=band).collect()
    assert len(found) == len(trie(conversations)) and {tuple(r) for r in found} == trie(conversations)


def test_digests_join_blocks_in_order(spark):
    numbers = spark.range(200_000).select((F.col("id") % 2).alias("k"), (F.col("id") * 3 - 50_000).alias("v"))
    found = {r.k: r.sha256 for r in joined_digests(numbers, ["k"], "v").collect()}
    assert found == {k: hashlib.sha256(",".join(str(i * 3 - 50_000) for i in range(k, 200_000, 2)).encode()).hexdigest()
                     for k in (0, 1)}


def test_empty_tables(spark):
    assert periodic_runs(table(spark, [])).collect() == []
    assert simhash_components(table(spark, [])).collect() == []
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []

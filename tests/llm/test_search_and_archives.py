import gzip
import hashlib
import io
import json
import math
import os
import zipfile

import corpus_pipeline
from pyspark.sql import functions as F

from aurochs.llm import block_search
from aurochs.llm.web_archive import StoredFile, content, members, ranges, read_archives, write_archives


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK", 4)
    monkeypatch.setattr(block_search, "SEGMENT", 16)
    monkeypatch.setattr(block_search, "QUERIES", 3)
    rows = [(i, [math.sin(i * k) for k in range(1, 6)]) for i in range(60)]
    rows += [(60, rows[4][1]), (61, rows[4][1]), (62, None), (63, [1.0, None]), (64, [float("nan")]), (65, [1.0]), (66, [])]
    found = block_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 5 == 0, k=7).collect()
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows if i not in (62, 63, 64)}
    expected = set()
    for q in (i for i in good if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])}
    assert {tuple(r) for r in found} == expected


def test_archives_return_every_page(spark):
    pages = [(i, f"http://x/{i}", "p" * 200 if i % 4 == 0 else "short" if i % 4 == 1 else f"page {i} é" * 30)
             for i in range(90)] + [(200, None, None), (201, "u", "")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(docs, archive_bytes=3000)).collect()}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        data, copy = (html or "").encode(), i < 90 and i % 4 == 0 and i > 0
        assert rows[i].payload_bytes == len(data) and rows[i].payload_digest == hashlib.sha256(data).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if copy else ("response", None))
        assert copy or bytes(rows[i].payload) == data
    assert read_archives(write_archives(docs.limit(0))).collect() == []


def test_64_bit_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", "x" * 50)
        package.writestr("b", "y" * 60)
    data = memoryview(file.getvalue())
    assert {m.name: bytes(content(data, m)) for m in members(data)} == {"a": b"x" * 50, "b": b"y" * 60}


def test_records_of_an_archive_over_4_gb_are_read_by_range(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"http://x/{i}", f"page {i} " * 30) for i in range(20)],
                                 "page_id long, url string, html string")
    [(small,)] = write_archives(docs.coalesce(1), archive_bytes=1 << 30).coalesce(1).collect()[:1]
    with StoredFile(small) as file:
        parts = {m.name: content(file, m) for m in members(file)}
    # A gap that takes no disk space puts the records beyond 4 GB.
    large, gap = tmp_path / "large.wacz", 5 << 30
    with large.open("wb") as out:
        out.seek(gap)
        with zipfile.ZipFile(out, "w") as package:
            for name, data in parts.items():
                package.writestr(name, data)
    with StoredFile(str(large)) as file:
        assert len(file) > gap and all(start > gap for start, _ in ranges(file))
    found = read_archives(spark.createDataFrame([(str(large),), (None,)], "path string")).collect()
    assert found and {bytes(r.payload).decode() for r in found} <= {f"page {i} " * 30 for i in range(20)}


def test_digests_are_those_of_the_payload_as_read(spark, tmp_path):
    docs = spark.createDataFrame([(i, "u", "p" * 200) for i in range(2)], "page_id long, url string, html string").coalesce(1)
    records = []
    for (path,) in write_archives(docs).collect():
        with StoredFile(path) as file:
            for start, lengths in ranges(file):
                for length in lengths:
                    records.append(gzip.decompress(file[start:start + length]))
                    start += length
    # Payloads damaged on purpose: the headers still name the old digest.
    packed = [gzip.compress(r.replace(b"p" * 200, b"p" * 199 + b"q")) for r in records]
    index = [{"filename": "data.warc.gz", "offset": sum(map(len, packed[:i])), "length": len(r)} for i, r in enumerate(packed)]
    with zipfile.ZipFile(tmp_path / "damaged.wacz", "w") as package:
        package.writestr("archive/data.warc.gz", b"".join(packed))
        package.writestr("indexes/index.cdxj", "\n".join(f"k 0 {json.dumps(entry)}" for entry in index))
    found = read_archives(spark.createDataFrame([(str(tmp_path / "damaged.wacz"),)], "path string")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {
        0: (200, hashlib.sha256(b"p" * 199 + b"q").hexdigest()), 1: (None, None)}

import io
import os
import tarfile
import zipfile

from aurochs.plans import prices, sketches
from aurochs.sources.archives import scan_archives
from aurochs.sources.sinks import read_key_value, sink_csv, sink_key_value, sink_text
from aurochs.sources.text import scan_corpus, scan_text_lines
from aurochs.streaming import jobs
from aurochs.streaming.io import stream_files


def test_key_value_skips_bad_values(spark, tmp_path):
    out = str(tmp_path / "kv")
    df = spark.createDataFrame([("a", "1"), ("b", "x"), ("a", "2")], "key string, value string")
    sink_key_value(df, out, "key", "value")
    from aurochs.operators.relational import sum_by_key
    got = sorted(tuple(r) for r in sum_by_key(read_key_value(spark, out)).collect())
    assert got == [("a", 3)]


def test_key_value_lines_are_exact(spark, tmp_path):
    out = str(tmp_path / "exact")
    keys = ["", "  lead", 'a"b', "back\\slash", "trail ", "#x"]
    sink_key_value(spark.createDataFrame([(k, "1") for k in keys], "key string, value string"), out, "key", "value")
    assert sorted(r.key for r in read_key_value(spark, out).collect()) == sorted(keys)


def test_csv_and_text_round_trip(spark, sf001, tmp_path):
    bars = prices.price_ingest(spark, sf001, out=str(tmp_path / "ingest"))
    back = spark.read.schema(bars.schema).option("header", "true").csv(str(tmp_path / "ingest" / "bars"))
    assert back.count() == bars.count()
    fp = spark.read.text(str(tmp_path / "ingest" / "fingerprint")).collect()
    assert len(fp) == 1 and len(fp[0].value) == 32
    slots = sketches.bloom_build(spark, sf001, out=str(tmp_path / "bloom"))
    lines = spark.read.text(str(tmp_path / "bloom")).collect()
    assert sorted(int(r.value) for r in lines) == sorted(r.slot for r in slots.collect())
    sink_text(spark.createDataFrame([("x",)], "v string"), str(tmp_path / "t"))
    assert spark.read.text(str(tmp_path / "t")).first().value == "x"
    sink_csv(spark.createDataFrame([(1,)], "n int"), str(tmp_path / "c"))


def test_text_sources(spark, tmp_path):
    d = tmp_path / "books"
    d.mkdir()
    (d / "a.txt").write_text("one two\nthree\n")
    (d / "b.txt").write_text("four")
    lines = scan_text_lines(spark, str(d)).collect()
    assert sorted(r.value for r in lines) == ["four", "one two", "three"]
    assert all(r.path.endswith((".txt",)) for r in lines)
    files = {os.path.basename(r.path): r.content for r in scan_corpus(spark, str(d)).collect()}
    assert files == {"a.txt": "one two\nthree\n", "b.txt": "four"}


def test_archive_files(spark, tmp_path):
    tgz = io.BytesIO()
    with tarfile.open(fileobj=tgz, mode="w:gz") as tf:
        raw = "hello tar".encode()
        info = tarfile.TarInfo("x/one.txt")
        info.size = len(raw)
        tf.addfile(info, io.BytesIO(raw))
    (tmp_path / "a.tar.gz").write_bytes(tgz.getvalue())
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as zf:
        zf.writestr("two.txt", "hello zip")
    (tmp_path / "b.zip").write_bytes(zbuf.getvalue())
    rows = scan_archives(spark, str(tmp_path / "*.*")).collect()
    assert sorted((os.path.basename(r.archive), r.member, r.text) for r in rows) == [
        ("a.tar.gz", "x/one.txt", "hello tar"), ("b.zip", "two.txt", "hello zip")]


def test_duplicates_stream_resumes_without_recount(spark, sf001, tmp_path):
    src = tmp_path / "clicks"
    clicks = spark.read.parquet(os.path.join(sf001, "click_lines.parquet"))
    first, second = clicks.where("seq % 2 = 0"), clicks.where("seq % 2 = 1")
    first.write.parquet(str(src / "part1"))
    stream = stream_files(spark, str(src / "*"), clicks.schema)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_duplicates_per_user(stream, 1, 2, out, ckpt)
    second.write.parquet(str(src / "part2"))
    got = jobs.run_duplicates_per_user(stream, 1, 2, out, ckpt).collect()
    expected = sketches.click_duplicates_sampled(spark, sf001).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]

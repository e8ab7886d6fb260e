import os

from aurochs.cli import main


def test_cli_writes_key_value(spark, sf0001, tmp_path):
    out = str(tmp_path / "errors")
    main(["weblog_client_errors_per_ip", sf0001, "--out", out])
    lines = spark.read.text(out).collect()
    assert lines and all("\t" in r.value for r in lines)
    out2 = str(tmp_path / "labels")
    main(["corpus_path_labels", sf0001, "--out", out2])
    assert os.path.isdir(out2) and spark.read.parquet(out2).count() > 0

import corpus_pipeline
from pyspark.sql import functions as F

from aurochs.llm.source_mix import mixing_probabilities
from tests.llm.rows import documents, sentence

# Columns that operators use for their own results, and no length column.
COLUMNS = "doc_id long, text string, source string, lang string, lang_pred string, component_id long, copies string, doc string, grp int"


def odd_documents(spark):
    rows = [(i, text, "web" if i % 3 else None, "en" if i % 2 else None) for i, text, *_ in documents()]
    rows += [(1000 + i, sentence(i, 60) + f" mail me at made.up{i}@example.org", "rare", "de") for i in range(6)]
    rows += [rows[-1], (None, "no id", "web", "en")]
    return spark.createDataFrame([(*row, "kept", 7, "x", "y", 1) for row in rows], COLUMNS)


def test_stages_pass_on_columns_of_any_name(spark, tmp_path):
    docs, seen = odd_documents(spark), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        seen[name] = docs
        if name == "mix":
            due = {r.doc_id: r.copies for r in mixing_probabilities(before).collect() if r.copies}
            rows = {r.doc_id: r["count"] for r in before.groupBy("doc_id").count().collect()}
            assert {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()} == {i: n * rows[i] for i, n in due.items()}
        if name != "tokens":
            assert docs.columns == columns
            assert docs.where("lang_pred != 'kept' OR component_id != 7 OR copies != 'x'").count() == 0
    assert seen["language"].where("text IS NULL OR lang IS NULL").count() == 0
    assert seen["near copies"].select("text").distinct().count() == seen["near copies"].select("doc_id").distinct().count()
    assert seen["personal data"].where(F.col("text").contains("@example.org")).count() == 0
    assert docs.columns == ["doc_id", "n_tokens", "ids"] and docs.where("n_tokens > 0").count() > 0


def test_stages_of_an_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert all(stage(spark, docs, "").count() == 0 for _, stage in corpus_pipeline.STAGES)

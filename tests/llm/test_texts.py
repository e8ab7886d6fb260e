import os
import random

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aurochs.llm.jobs import documents_mixed_to_targets
from aurochs.llm.language_id import codewords, fit, identify_languages
from aurochs.llm.order_minhash import compare_with_edits, fingerprints, likeness, signatures
from aurochs.llm.personal_data import find_personal_data, mask_personal_data
from aurochs.llm.prefix_bpe import encode_texts
from aurochs.llm.source_mix import mixing_probabilities, rake
from tests.llm.rows import documents, table


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("held", F.col("doc_id") % 3 == 1)
    found = identify_languages(docs, fit(docs.where("not held"))).join(docs.where("held"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 300 and right > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, None, "en"),
                                  (4, "", None), (5, "12 + 3 !", "fr"), (6, "the cat " * 200_000, None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["fr", "en", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_documents_without_a_language_get_the_recognised_one(spark):
    docs = spark.createDataFrame([(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, "12 + 3", "en"),
                                  (4, "the cat " * 50, None), (5, "la souris " * 50, None), (6, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "fr", 2: "en", 4: "en", 5: "fr"}


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 6, 30):
        codes = codewords(n)
        assert min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= 2


def test_fingerprints(spark):
    rows = documents()
    found = {r.doc_id: r for r in compare_with_edits(table(spark)).collect()}
    alone = {r.doc_id: r.fingerprint for r in fingerprints(table(spark)).collect()}
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    for k, (i, text) in enumerate(order):
        half = len(text) // 2
        assert found[i].edited_text == text[:len(text) - half] + order[(k + 1) % len(order)][1][:half]
        assert found[i].fingerprint == alone[i] and found[i].n_chars == len(text)
    assert alone[3] == alone[13] != alone[23]
    assert found[153].near_edited > 0.05 > found[153].near_next
    assert compare_with_edits(table(spark, [])).collect() == []


def test_fingerprints_of_texts_without_spaces():
    rng = random.Random(5)
    for letters in ([chr(c) for c in range(0x4E00, 0x5200)], "abcdefgh(){};=.,"):
        text, other = ("".join(rng.choices(letters, k=9000)) for _ in range(2))
        edited, swapped = text[:4000] + "#" + text[4001:], text[4500:] + text[:4500]
        own, near, moved, far = signatures(pa.array([text, edited, swapped, other]))
        assert likeness(own[None], near[None])[0] > 0.9 > likeness(own[None], moved[None])[0]
        assert likeness(own[None], far[None])[0] < 0.05
    short = signatures(pa.array(["", "a", "b", "a", "same " * 3000, "same " * 2900, None]))
    assert not short[0].any() and not short[6].any() and (short[1] == short[3]).all() and (short[1] != short[2]).any()
    assert 0.7 < likeness(short[4:5], short[5:6])[0] < 1


def test_encoding_matches_the_tokenizers_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import numpy as np
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["ΣΑΣ ΟΔΟΣ", "<|endoftext|>a<|startoftext|> b", "ét İ ẞ", "\x1c a\x85b　e", "it's we'll ½ Ⅷ", "\0 --**!!"]
    rows = documents() + [(1000 + i, t, None, None) for i, t in enumerate(odd)]
    for r in encode_texts(table(spark, rows)).collect():
        expected = reference.encode(dict((i, t) for i, t, *_ in rows)[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.n_tokens == len(expected)
        assert r.decoded == reference.decode(expected, skip_special_tokens=False)


# Addresses, numbers and accounts below are made up for the test.
PERSONAL = [
    ("mail a@b.c_d@e.f now", ["email:5:10", "email:10:16"]),
    ("1.2.3.4.5.6.7.8 and 999.1.1.1", ["ip:0:7", "ip:8:15"]),
    ("card 4111 1111 1111 1111, 4111 1111 1111 1112", ["card:5:24"]),
    ("é😀 call +49 (30) 1234567.", ["phone:8:24"]),
    ("IBAN DE89 3704 0044 0532 0130 00.", ["iban:5:32"]),
    ("1" * 30_000, []), ("a" * 30_000, []), ("", []), (None, []),
]
ACCOUNTS = [
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["iban:0:27"]),
    ("DE89370400440532013000 EUR 50", ["iban:0:22"]),
    ("to DE89 3704 0044 0532 0130 00 I will", ["iban:3:30"]),
    ("GB29 NWBK 6016 1331 9268 19 DE89370400440532013000 NO93 8601 1117 947 A", ["iban:0:27", "iban:28:50", "iban:51:69"]),
    ("DE88 3704 0044 0532 0130 00 BIC", []),
]


def test_personal_data_spans_and_masks(spark):
    docs = table(spark, [(i, t, None, None) for i, (t, _) in enumerate(PERSONAL)])
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {i: spans for i, (_, spans) in enumerate(PERSONAL)}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[2] == "card <CARD>, 4111 1111 1111 1112" and masked[3] == "é😀 call <PHONE>."
    assert masked[5] == PERSONAL[5][0] and masked[8] is None
    scores = find_personal_data(docs).where("doc_id = 3").first().spans
    assert scores[0].score == pytest.approx(0.8)


def test_account_numbers_before_capitals_and_digits(spark):
    docs = table(spark, [(i, t, None, None) for i, (t, _) in enumerate(ACCOUNTS)])
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {i: spans for i, (_, spans) in enumerate(ACCOUNTS)}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "<IBAN> BIC COBADEFFXXX" and masked[1] == "<IBAN> EUR 50"


def test_weights_reach_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 800), ("a", "y", 50), ("b", "x", 100), ("b", "y", 50)],
                                  "source string, lang string, tokens long")
    aims = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.7, "y": 0.3}}
    rows = rake(cells, ["source", "lang"], aims, sweeps=30).collect()
    for column, shares in aims.items():
        for value, share in shares.items():
            assert sum(r.weight for r in rows if r[column] == value) == pytest.approx(share, abs=1e-4)


def test_mixing_odd_rows(spark):
    rows = [(i, "word " * (i % 7), "big" if i % 10 else None, "en" if i % 3 else None) for i in range(400)] + [(900, None, "s", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mixing_probabilities(docs).collect()
    assert len(found) == 401 and max(r.probability for r in found) == pytest.approx(1)
    assert all(0 < r.probability <= 1 + 1e-9 for r in found)
    assert {(r.doc_id, r.selected) for r in mixing_probabilities(docs).collect()} == {(r.doc_id, r.selected) for r in found}
    assert mixing_probabilities(docs.limit(0)).collect() == []


def test_documents_are_mixed_to_flatter_shares(spark, tmp_path):
    rows = [(i, "word " * 50, "web", "de" if i % 10 == 0 else "en") for i in range(1000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_mixed_to_targets(spark, str(tmp_path)).collect()
    share = sum(r.tokens * r.rate for r in found if r.lang == "de") / sum(r.tokens for r in found)
    assert share == pytest.approx(0.25)  # 1 to 3, the roots of 1 to 9
    assert 200 < sum(r.copies for r in found if r.lang == "de") < 300


def test_a_rare_document_does_not_thin_the_others(spark):
    rows = [(i, "word " * 50, "big" if i % 4 else "small", "en") for i in range(2000)]
    schema = "doc_id long, text string, source string, lang string"

    def rates(rows):
        return {r.doc_id: r for r in mixing_probabilities(spark.createDataFrame(rows, schema)).collect()}

    plain, mixed = rates(rows), rates([*rows, (5000, "two words", "new", "xx")])
    longer = rates([(i, text * 20, *rest) for i, text, *rest in rows])
    for i in range(2000):
        assert mixed[i].rate == pytest.approx(plain[i].rate, rel=1e-3)
        assert longer[i].rate == pytest.approx(plain[i].rate, rel=1e-9)
    assert sum(r.tokens * r.rate for r in mixed.values()) == pytest.approx(sum(r.tokens for r in mixed.values()))
    assert mixed[5000].rate > 1 and mixed[5000].copies in (int(mixed[5000].rate), int(mixed[5000].rate) + 1)
    assert sum(r.tokens * r.copies for r in plain.values()) == pytest.approx(100_000, rel=0.03)

"""Named jobs over the stored tables: each applies one operator to a whole table
and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aurochs.llm.block_repeats import remove_repeated_words
from aurochs.llm.block_search import top_k
from aurochs.llm.covering_simhash import simhash_components
from aurochs.llm.jaccard_join import jaccard_components
from aurochs.llm.language_id import fit, identify_languages
from aurochs.llm.order_minhash import compare_with_edits
from aurochs.llm.personal_data import find_personal_data
from aurochs.llm.prefix_bpe import encode_texts
from aurochs.llm.source_mix import mixing_probabilities
from aurochs.llm.suffix_repeats import remove_repeated_bytes
from aurochs.llm.web_archive import read_archives, write_archives
from aurochs.session import checkpoint_root
from aurochs.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them, chosen by id, are held out
    from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def _total(runs: str):
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte passages of earlier ones."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", _total("removed").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier ones."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", _total("removed").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)


def documents_mixed_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of each document for flatter shares of
    sources, languages and topics: each aims at the square root of its tokens."""
    return mixing_probabilities(read_table(spark, data_dir, "documents"), flatten=0.5)


def documents_as_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document's token ids and of the text they decode to."""
    return encode_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and how it reacts to a known edit."""
    return compare_with_edits(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, positions and scores."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), F.col("spans")["score"].alias("scores"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back."""
    checkpoint_root(spark)
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in 3 bits
    at most."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

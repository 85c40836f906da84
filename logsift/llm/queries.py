"""Runnable jobs `f(spark, data_dir)` over a folder of tables: documents, pages, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import archives, code_length, language, licences, main_text, near_copies, nearest, packing, personal_data
from logsift.llm import phrases, source_divergence, toxicity
from logsift.llm import benchmark_leaks as leaks
from logsift.llm.work import new_folder
from logsift.sources.tables import read_table

# The word-level vocabulary in the folder that TOKENIZER_DIR names
TOKENIZER = "word_bpe_49k.json"
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: one id in four, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives without repeated payloads and read the archives back."""
    folder = new_folder(spark, "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), folder, CAPTURE_DATE)
    records = archives.read_archives(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece with its checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    found = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans as `kind:start:end`."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return language.predict_languages(docs, model, ["doc_id", held_out().alias("held_out")])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


# Texts with this score or more are taken for toxic
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scores = model.score(docs, ["doc_id", held_out().alias("held_out")])
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, exactly or lightly edited."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 over three-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def text_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte model of four fifths of them, and under word counts."""
    kept_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, data_dir, "documents")
    return code_length.score_texts(docs, ~kept_out, ["doc_id", kept_out.alias("held_out")])


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_differences(read_table(spark, data_dir, "documents"))

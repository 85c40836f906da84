"""From raw documents to training sequences, in five steps.

Toxic documents go, of each group of near copies one document stays, documents with benchmark
passages go, personal data is replaced by placeholders, and the rest is packed into sequences.
Each step reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import packing, queries
from logsift.llm.benchmark_leaks import find_leaks
from logsift.llm.near_copies import near_copy_groups
from logsift.llm.personal_data import redact
from logsift.llm.toxicity import ToxicityModel
from logsift.llm.work import settle
from logsift.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Near copies share four fifths of their five-word shingles
COPY_WORDS, COPY_SIMILAR = 5, 80


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """`docs` without the ids in `dropped`, which are few and written first, so that Spark can broadcast them."""
    return docs.join(settle(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is not toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    model = ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels)
    toxic = model.score(docs).where(F.col("score") >= queries.TOXIC_FROM)
    return _without(docs, toxic, "toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Of rows that repeat
    an id one stays."""
    groups = settle(near_copy_groups(docs, COPY_WORDS, COPY_SIMILAR), "copy-groups")
    kept = _without(docs, groups.where("doc_id <> component_id"), "copies")
    repeated = settle(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once.select(*COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return redact(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed documents with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs

"""From crawled documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and is written as a table of its own, so a
run can be inspected, and resumed, between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.llm.decontamination import without_leaks
from reelspark.llm.line_runs import without_copied_runs
from reelspark.llm.packing import digest_of_pieces, pack_documents
from reelspark.llm.perplexity import without_unlikely_texts
from reelspark.llm.simhash import one_of_each_group
from reelspark.session import TableStore
from reelspark.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely under a model of the text labelled good."""
    return without_unlikely_texts(docs, read_table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = without_copied_runs(docs)
    return cut.where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'").select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle_words=3, distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents into training sequences; one row per piece."""
    return digest_of_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    store = TableStore.for_run(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, data_dir))
    return docs

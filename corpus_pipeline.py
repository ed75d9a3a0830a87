"""From raw documents to model input: filter, remove near copies and benchmark items, protect
personal data, encode.

Each stage takes a session, the documents so far and the folder of the other tables. All stages but
the last return the documents they keep with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardaudit.llm import benchmark_leaks, corpus_jobs, parity_join, pieces, quality_rules
from cardaudit.llm.storage import stored


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and the learned quality rules."""
    return quality_rules.kept_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (five words, 0.8 or more)."""
    groups = parity_join.similar_documents(docs, shingle_words=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = stored(benchmark_leaks.leaked_items(docs, benchmark), "leaks").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data in their texts."""
    return corpus_jobs.with_surrogates(docs, spans_col=None)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their pieces and best segmentations."""
    model = corpus_jobs.piece_model()
    return pieces.encode_texts(docs, model, scores=pieces.piece_scores(docs, model))


STAGES = [
    ("quality rules", quality_filter),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("PII", with_surrogates),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each writes its result for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

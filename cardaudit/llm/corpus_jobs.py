"""Ready-to-run corpus jobs over a folder with the tables documents, pages, labels and benchmark."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardaudit.llm import (
    benchmark_leaks, main_text, nearest, parity_join, pieces, quality_rules, repeated_passages, shards,
    subword_classifier, surrogates, toxicity,
)
from cardaudit.llm.sampling import labelled_texts
from cardaudit.llm.storage import free_name
from cardaudit.session import fresh_dir

PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY = "spark.cardaudit.surrogateKey"
SHARED_NAMES = 50_000  # first names that every task gets; rarer ones are joined to the texts that have them


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_part(parts: int) -> Column:
    """A part of the documents, from 0, that follows from the id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.rules_from_labels(docs, _table(spark, folder, "labels"))
    rows = quality_rules.judged(docs, rules)
    return rows.select("doc_id", "statistics.*").select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "rule"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in random order, written as eight shards, with each document's shard and slot."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    written = shards.write_shuffled(docs, fresh_dir(spark, "corpus", "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or reworded."""
    return benchmark_leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def with_surrogates(docs: DataFrame, spans_col: str | None = "entities") -> DataFrame:
    """Replace personal data under the session's key, or under a new one that nobody keeps."""
    key = docs.sparkSession.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    names = surrogates.titled_first_names(docs, most=SHARED_NAMES)
    rarer = None
    if len(names) == SHARED_NAMES:
        rarer = free_name(docs.columns, "rarer_names")
        docs = surrogates.with_rarer_names(docs, names, rarer)
    return surrogates.pseudonymised(docs, key, spans_col=spans_col, first_names=names, names_col=rarer)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and where it stood."""
    return with_surrogates(_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    model = toxicity.train(labelled_texts(docs, labels, "toxic", 12_000, _id_part(3) != 1))
    rows = toxicity.with_toxicity(docs, model)
    held_out, predicted = (_id_part(3) == 1), (F.col("score") >= 0.7).cast("int")
    return rows.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    model = subword_classifier.train(labelled_texts(docs, labels, "quality", 8_000, _id_part(5) != 0))
    rows = subword_classifier.with_scores(docs, model)
    held_out, predicted = (_id_part(5) == 0), (F.col("score") >= 0.3).cast("int")
    return rows.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents have in common, and which documents could drop them."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, from an exact join on 4-word shingles."""
    return parity_join.similar_documents(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    rows = main_text.page_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's three best piece segmentations, and whether the best decodes to its text."""
    docs, model = _table(spark, folder, "documents"), piece_model()
    return pieces.encoded_documents(docs, model, scores=pieces.piece_scores(docs, model))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))

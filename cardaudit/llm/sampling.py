"""Bounded training samples of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, usable: Column | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> pd.DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``usable`` is a condition on the labels' rows that keeps others out of training.
    """
    marked = labels.where(F.col(label_col).isNotNull())
    if usable is not None:
        marked = marked.where(usable)
    marked = marked.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(marked), "id").orderBy("id", "text").select("text", "label").toPandas()

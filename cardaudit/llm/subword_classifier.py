"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed into buckets, each with a learned vector. A document is the
average of its vectors, and a softmax layer turns that into class probabilities. Training is plain
stochastic gradient descent in numpy. As the softmax layer is linear, every bucket's share in a
document's score is one number, and scoring is an average of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name
from cardaudit.llm.words import in_row, mix, rows_of, slices, text_bytes, words

_BITS = 18
_GRAM = 3  # bytes of a character n-gram


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text's features, and their buckets: one for each word, word pair and n-gram."""
    found = words(column)
    data, bounds = text_bytes(column)
    shift = np.uint64(64 - _BITS)
    whole = (in_row(found.hash, np.zeros(len(found.hash), np.int64)) >> shift).astype(np.int32)
    n = max(len(data) - _GRAM + 1, 0)
    value = np.zeros(n, np.uint32)
    for k in range(_GRAM):
        value = value * np.uint32(0x01000193) + data[k : k + n] + np.uint32(1)
    gram = (value * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)).astype(np.int32)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    inside = row[:n] == row[_GRAM - 1 :][:n] if n else np.zeros(0, bool)
    paired = found.row[1:] == found.row[:-1]
    pair = (mix(found.hash[:-1] * np.uint64(3) + found.hash[1:]) >> shift).astype(np.int32)
    owner = np.concatenate([found.row, found.row[1:][paired], row[:n][inside]])
    bucket = np.concatenate([whole, pair[paired], gram[inside]])
    order = np.argsort(owner, kind="stable")
    return rows_of(owner[order], len(column)), bucket[order]


@dataclass(frozen=True)
class SubwordClassifier:
    """What each bucket adds to the logit of class 1, and the logit of a text without features."""

    share: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        bounds, bucket = features(column)
        total = np.concatenate([[0.0], np.cumsum(self.share[bucket], dtype=np.float64)])
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def train(
    rows: pd.DataFrame, dimensions: int = 8, epochs: int = 12, rate: float = 12.0, seed: int = 3
) -> SubwordClassifier:
    """Learn from ``text`` and ``label`` (0 or 1). One class alone gives a constant score."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2**_BITS, dimensions)).astype(np.float32) / dimensions
    layer = np.zeros((dimensions, 2))
    bias = np.zeros(2)
    labels = rows["label"].to_numpy()
    counted = []
    column = pa.array(rows["text"], pa.large_string())
    for first, last in slices(column):
        bounds, bucket = features(column.slice(first, last - first))
        for low, high in zip(bounds[:-1], bounds[1:]):
            used, count = np.unique(bucket[low:high], return_counts=True)
            counted.append((used, (count / max(high - low, 1)).astype(np.float32)))
    for epoch in range(epochs if len(set(labels)) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(counted)):
            used, part = counted[i]
            own = vectors[used]
            hidden = part @ own
            logits = hidden @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = layer @ wrong
            layer -= step * 0.1 * np.outer(hidden, wrong)
            bias -= step * 0.01 * wrong
            vectors[used] = own - step * part[:, None] * back.astype(np.float32)
    if len(set(labels)) == 1:
        bias[labels[0]] = 3.0
    return SubwordClassifier((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def with_scores(docs: DataFrame, model: SubwordClassifier, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of class 1 of every text; null and empty texts get the model's prior.

    The column is named ``name``, followed by underscores where ``docs`` has that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    where = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(free_name(docs.columns, name), T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(where)):
                part = batch.slice(first, last - first)
                values = pa.array(shared.value.scores(part.column(where)), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, values], schema=arrow)

    return docs.mapInArrow(score, schema)

"""Uniform random order for a corpus larger than memory, written as equal shards.

A two-pass external shuffle. The first pass scatters rows into buckets by a seeded hash, so that each
bucket is a uniform sample small enough for one task. The second permutes every bucket with
Fisher-Yates and writes it to its place in the global order. Shards are equal stretches of that
order, so their row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name

_MOST_BUCKETS = 50_000


def _fisher_yates(seed: int, bucket: int, n: int) -> np.ndarray:
    return np.random.default_rng([seed, bucket]).permutation(n)


def _place(seed: int, counts: np.ndarray, shards: int, schema: pa.Schema):
    """Give the rows of each bucket, which arrive together, their shard and slot."""
    before = np.concatenate([[0], np.cumsum(counts)])
    total = int(before[-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order, used = -1, np.zeros(0, np.int64), 0
        for batch in batches:
            bucket = batch.column(len(batch.columns) - 1).to_numpy()
            position = np.empty(len(batch), np.int64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(batch)]])
            for first, last in zip(edges[:-1], edges[1:]):
                if last > first and bucket[first] != current:
                    current, used = int(bucket[first]), 0
                    order = _fisher_yates(seed, current, int(counts[current])) + before[current]
                position[first:last] = order[used : used + last - first]
                used += last - first
            shard = position * shards // max(total, 1)
            slot = position - -(-shard * total // shards)
            made = [pa.array(shard, pa.int32()), pa.array(slot, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema=schema)

    return place


def write_shuffled(
    docs: DataFrame, path: str, shards: int = 8, seed: int = 1, bucket_bytes: int = 64 << 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write all rows to ``path`` in uniform random order and return the written table.

    The table is partitioned by ``shard``; ``slot`` numbers a shard's rows from 0 in their order.
    Both names get underscores behind them where ``docs`` has them. The order follows from ``seed``
    and the rows' ids and texts alone, so a lost task writes the same rows again. Null ids and texts
    are rows like others. ``bucket_bytes`` is the text that one bucket, and so one task, holds on
    average; beyond 50,000 buckets they get larger instead of more.
    """
    shard, slot, bucket = (free_name(docs.columns, name) for name in ("shard", "slot", "bucket"))
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length(f"`{text_col}`"), F.lit(0)) + 64)).first()[0] or 0
    buckets = min(max(1, -(-size // bucket_bytes)), _MOST_BUCKETS)
    scattered = docs.withColumn(bucket, F.pmod(key, F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets, np.int64)
    for row in scattered.groupBy(bucket).count().collect():
        counts[row[0]] = row[1]

    schema = T.StructType([
        *docs.schema.fields, T.StructField(shard, T.IntegerType()), T.StructField(slot, T.LongType()),
    ])
    placed = (
        scattered.repartitionById(buckets, F.col(f"`{bucket}`")).sortWithinPartitions(key, F.col(f"`{id_col}`"))
        .mapInArrow(_place(seed, counts, shards, to_arrow_schema(schema)), schema)
        .sortWithinPartitions(shard, slot)
    )
    placed.write.option("compression", "zstd").partitionBy(shard).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)

"""Exact nearest neighbours of query vectors, by a block matrix join.

Queries and vectors are packed into small matrices and dealt over a grid of cells: a cell holds one
block of queries and streams one strip of the vectors past it. For each tile the product of int8 codes
gives every inner product to within a known error. Only pairs whose upper bound reaches the query's
current k-th score are computed again from the original vectors, in double precision, and offered to
the query's heap. The error bounds make the result exact; the cells' heaps are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

BLOCK_VALUES = 1 << 22
PACK_VALUES = 1 << 17
CELL_PAIRS = 1 << 24
_EXACT_DIMS = 1024

_PACK = "part int, dims int, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score double"


class _Codes(NamedTuple):
    """int8 codes of vectors, their scales, the norms of codes and vectors, and what the codes miss."""

    codes: np.ndarray
    scale: np.ndarray
    coded: np.ndarray
    norm: np.ndarray
    missed: np.ndarray


def _quantised(vectors: np.ndarray) -> _Codes:
    exact = vectors.astype(np.float64)
    scale = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(np.float64).tiny)
    codes = np.rint(exact / scale[:, None])
    near = codes * scale[:, None]
    norm = np.linalg.norm(exact, axis=1)
    # The share of the norm covers rounding in the bounds themselves.
    missed = np.linalg.norm(exact - near, axis=1) + 1e-9 * norm
    return _Codes(codes.astype(np.int8), scale, np.linalg.norm(near, axis=1), norm, missed)


def _code_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of int8 rows. Float32 sums of 1,024 such products are exact integers."""
    total = np.zeros((len(left), len(right)))
    for first in range(0, left.shape[1], _EXACT_DIMS):
        part = slice(first, first + _EXACT_DIMS)
        total += left[:, part].astype(np.float32) @ right[:, part].astype(np.float32).T
    return total


class _QueryBlock:
    """Queries of equal length with a heap of the best vectors seen so far for each."""

    def __init__(self, k: int):
        self.k = k
        self.ids, self.vectors = [], []
        self.heaps = None

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids.append(ids)
        self.vectors.append(vectors)

    def _close(self) -> None:
        self.ids, self.vectors = np.concatenate(self.ids), np.concatenate(self.vectors)
        self.codes = _quantised(self.vectors)
        self.heaps = [[] for _ in self.ids]
        self.floor = np.full(len(self.ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer a tile of vectors to all queries of the block."""
        if not len(self.ids):
            return
        if self.heaps is None:
            self._close()
        tile = _quantised(vectors)
        step = max(1, BLOCK_VALUES // len(ids))
        for first in range(0, len(self.ids), step):
            self._meet(slice(first, first + step), ids, vectors, tile)

    def _meet(self, rows: slice, ids: np.ndarray, vectors: np.ndarray, tile: _Codes) -> None:
        own = _Codes(*(part[rows] for part in self.codes))
        near = _code_products(own.codes, tile.codes) * own.scale[:, None] * tile.scale
        error = own.missed[:, None] * tile.coded + own.norm[:, None] * tile.missed
        floor = self.floor[rows]
        hits = ~(near + error < floor[:, None])
        if len(ids) > self.k + 1 and hits.sum() > 4 * self.k * len(floor):
            # One more than k, as a query may stand among the vectors itself.
            sure = np.partition(near - error, -self.k - 1, axis=1)[:, -self.k - 1]
            floor = np.fmax(floor, sure)
            hits = ~(near + error < floor[:, None])
        query, vector = np.nonzero(hits)
        query += rows.start
        other = self.ids[query] != ids[vector]
        query, vector = query[other], vector[other]
        step = max(1, BLOCK_VALUES // vectors.shape[1])
        for first in range(0, len(query), step):
            part = slice(first, first + step)
            self._offer(query[part], vector[part], ids, vectors, floor, rows.start)

    def _offer(self, query, vector, ids, vectors, floor, start) -> None:
        score = (self.vectors[query].astype(np.float64) * vectors[vector]).sum(axis=1)
        good = ~(score < np.fmax(floor[query - start], self.floor[query]))
        for q, v, s in zip(query[good].tolist(), ids[vector[good]].tolist(), score[good].tolist()):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (s, -v))
            elif (s, -v) > heap[0]:
                heapq.heapreplace(heap, (s, -v))
            if len(heap) == self.k:
                self.floor[q] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        heaps = self.heaps or []
        best = [(int(q), -v, s) for q, heap in zip(self.ids, heaps) for s, v in heap]
        columns = list(zip(*best)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])


def _packs(dtype: type, parts: int):
    """Pack rows of equal length into matrices, dealt to ``parts`` in turn."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            lengths = column.value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            values = column.flatten().to_numpy().astype(dtype, copy=False)
            rows = []
            for dims in np.unique(lengths):
                same = np.flatnonzero(lengths == dims)
                size = max(1, min(PACK_VALUES // int(dims), -(-len(same) // parts)))
                for first in range(0, len(same), size):
                    part = same[first : first + size]
                    matrix = values[(ends[part] - dims)[:, None] + np.arange(dims)]
                    rows.append((turn % parts, int(dims), ids[part].tobytes(), matrix.tobytes()))
                    turn += 1
            for row in rows:
                arrays = [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "dims", "ids", "vectors"])

    return pack


def _search(dtype: type, k: int):
    """Stream one cell's packs, which come by length and queries first, past its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current = _QueryBlock(k), None
        for batch in batches:
            for at, (dims, wanted) in enumerate(zip(batch["dims"].to_pylist(), batch["wanted"].to_pylist())):
                if dims != current:
                    yield block.found()
                    block, current = _QueryBlock(k), dims
                ids = np.frombuffer(batch["ids"][at].as_buffer(), np.int64)
                vectors = np.frombuffer(batch["vectors"][at].as_buffer(), dtype).reshape(-1, dims)
                (block.add if wanted else block.meet)(ids, vectors)
        yield block.found()

    return search


def _usable(df: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """One row for each id with a vector that has a direction; the greatest vector of repeated ids."""
    vector = F.col(f"`{vector_col}`").cast(f"array<{kind}>")

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector")).where("id is not null")
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.max("vector").alias("vector"))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product.

    Both tables have integer ids and arrays of numbers. A query never finds its own id. Ranks count
    from 1, equal scores go by the smaller id, and a query with fewer candidates gets all of them.
    Null ids and vectors that are null, empty, all zero or hold null or non-finite values take no part.
    Of rows that repeat an id the one with the greatest vector counts. Only vectors of equal length meet.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType)
    kind, dtype = ("float", np.float32) if single else ("double", np.float64)
    sizes = queries.agg(F.count("*").alias("n"), F.sum(F.greatest(F.size(vector_col), F.lit(1))).alias("values")).first()
    pairs = sizes.n * vectors.count()
    blocks = max(1, -(-(sizes["values"] or 0) // BLOCK_VALUES))
    cells = min(-(-pairs // CELL_PAIRS), 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    strips = max(1, -(-cells // blocks))

    def packed(df: DataFrame, parts: int) -> DataFrame:
        return _usable(df, id_col, vector_col, kind).mapInArrow(_packs(dtype, parts), _PACK)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = packed(queries, blocks).withColumn("strip", every(strips)).selectExpr(
        f"part * {strips} + strip as cell", "true as wanted", "dims", "ids", "vectors"
    )
    offered = packed(vectors, strips).withColumn("block", every(blocks)).selectExpr(
        f"block * {strips} + part as cell", "false as wanted", "dims", "ids", "vectors"
    )
    found = (
        asked.union(offered).repartitionById(blocks * strips, "cell")
        .sortWithinPartitions("dims", F.desc("wanted")).mapInArrow(_search(dtype, k), _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

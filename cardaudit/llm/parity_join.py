"""Exact similarity join of documents on word shingles, through parity sketches.

A set's parity sketch holds, for every bit position, whether an odd number of its shingle hashes
fall on it. Each shingle that two sets do not share flips at most one bit, so the Hamming distance
of two sketches never exceeds the size of the sets' symmetric difference.

Candidates come from the pigeonhole principle. Two sets of a size band that are similar enough
differ in at most ``d`` shingles. Shingles are dealt into more than ``d + 1`` chunks, and sets
join where the parity of a whole chunk (the XOR of its shingles' hashes) is equal. Of the chunks
only the ``d + 1`` fullest are used: equal chunks rank alike in both sets, so one of them is
always among those of both. Sketches then rule out most pairs, and texts decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cardaudit.llm.candidate_groups import in_blocks
from cardaudit.llm.components import connected_components
from cardaudit.llm.storage import stored
from cardaudit.llm.words import mix, rows_of, shingles, slices, words

_SKETCH_BITS = 2048
_BITMAP_BITS = 1 << 25
_BLOCK = 2048  # sets of one candidate group that a task compares at a time


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


_EDGES = _band_edges()


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, ASCII letters in lower case."""
    found = words(column, lower=True)
    at, value = shingles(found, k)
    row = found.row[at] if len(at) else at
    bounds = rows_of(row, len(column))
    for i in range(len(column)):
        yield np.unique(value[bounds[i] : bounds[i + 1]])


def _keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one set, for every band in which it can meet a similar set."""
    n = len(own)
    first, last = np.searchsorted(_EDGES, [-(-n * percent // 100), n], "right") - 1
    keys = []
    for band in range(first, last + 1):
        apart = (100 - percent) * (int(_EDGES[band + 1]) - 1) // percent
        if apart == 0:
            continue  # only equal sets are similar enough here, and those are one node already
        chunks = apart + 1 + max(2, apart // 8)
        chunk = (own % np.uint64(chunks)).astype(np.int64)
        order = np.argsort(chunk, kind="stable")
        size = np.bincount(chunk, minlength=chunks)
        begins = (np.cumsum(size) - size)[size > 0]
        parity = np.zeros(chunks, dtype=np.uint64)
        parity[size > 0] = np.bitwise_xor.reduceat(own[order], begins)
        place = np.arange(chunks, dtype=np.uint64) + np.uint64(band << 40)
        parity = mix(parity ^ mix(place + np.uint64(1)))
        keys.append(parity[np.lexsort((parity, -size))[: apart + 1]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _describe(k: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            text = batch.column(1)
            for first, last in slices(text):
                count, node, sketch, keys = [], [], [], []
                for own in shingle_sets(text.slice(first, last - first), k):
                    count.append(len(own))
                    if not len(own):
                        node.append(None), sketch.append(None), keys.append(None)
                        continue
                    whole = np.array([np.bitwise_xor.reduce(own), own.sum()], dtype=np.uint64)
                    name = int((mix(whole[:1] ^ mix(whole[1:])) ^ np.uint64(len(own))).view(np.int64)[0])
                    node.append(name)
                    bit = (own >> np.uint64(48)) % np.uint64(_SKETCH_BITS)
                    odd = np.bincount(bit.astype(np.int64), minlength=_SKETCH_BITS) & 1
                    sketch.append(np.packbits(odd.astype(np.uint8)).tobytes())
                    keys.append(None if name in seen else _keys(own, percent).view(np.int64))
                    seen.add(name)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(count, pa.int64()), pa.array(node, pa.int64()),
                        pa.array(sketch, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["text_key", "n_shingles", "node", "sketch", "keys"],
                )

    return describe


def _near(percent: int, size: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether sketches ``apart`` bits apart leave room for the asked similarity."""
    fits = 100 * np.minimum(size, other) >= percent * np.maximum(size, other)
    return fits & ((100 + percent) * apart <= (100 - percent) * (size + other))


def _propose(percent: int, every: bool):
    """Pairs of a candidate group that sketches do not rule out and that join its parts.

    A spanning forest is enough as long as its links prove true; ``every`` returns all pairs
    between parts that are still apart.
    """

    def pairs(node, size, sketch, part) -> Iterator[tuple[int, int]]:
        _, part = np.unique(part, return_inverse=True)
        for i in range(len(node) - 1):
            apart = np.bitwise_count(sketch[i + 1 :] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            open_ = _near(percent, size[i], size[i + 1 :], apart) & (part[i + 1 :] != part[i])
            found = np.flatnonzero(open_)
            if not len(found):
                continue
            if not every:
                found = found[np.argsort(apart[found], kind="stable")]
                reached, nearest = np.unique(part[found + i + 1], return_index=True)
                found = found[nearest]
                part[np.isin(part, reached)] = part[i]
            for j in found + i + 1:
                yield int(node[i]), int(node[j])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def results(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            names = ("key", "low", "high", "node", "n_shingles", "part")
            column = {c: table.column(c).to_numpy() for c in names}
            raw = b"".join(table.column("sketch").to_pylist())
            sketch = np.frombuffer(raw, np.uint64).reshape(len(table), -1)
            edges = _group_bounds(column)
            out = []
            for first, last in zip(edges[:-1], edges[1:]):
                own = slice(first, last)
                group = tuple(int(column[c][first]) for c in ("key", "low", "high"))
                found = pairs(
                    column["node"][own], column["n_shingles"][own], sketch[own], column["part"][own]
                )
                out.extend((*group, *pair) for pair in found)
            columns = list(zip(*out)) if out else [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["key", "low", "high", "a", "b"]
            )

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            column = {c: table.column(c).to_numpy() for c in ("key", "low", "high")}
            cut = int(_group_bounds(column)[-2]) if len(table) else 0
            if cut:
                yield results(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None and len(held):
            yield results(held)

    return propose


def _group_bounds(column: dict[str, np.ndarray]) -> np.ndarray:
    n = len(column["key"])
    new = np.zeros(max(n - 1, 0), dtype=bool)
    for name in ("key", "low", "high"):
        new |= column[name][1:] != column[name][:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [n]])


def _verify(k: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(2)):
                part = batch.slice(first, last - first)
                linked = []
                left, right = (shingle_sets(part.column(c), k) for c in (2, 3))
                for one, other in zip(left, right):
                    shared = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(linked, pa.bool_())],
                    names=["a", "b", "linked"],
                )

    return verify


def _only_needed(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """The texts whose key is in ``needed``.

    A bitmap of fixed size goes to every task and drops most other texts before they are shuffled;
    the join that follows decides.
    """
    slot = F.pmod("text_key", F.lit(_BITMAP_BITS))
    filled = needed.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word"))
    bits = np.zeros(_BITMAP_BITS // 32, np.uint32)
    rows = filled.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toPandas()
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.mod(batch.column(0).to_numpy(), _BITMAP_BITS)
            yield batch.filter(pa.array((shared.value[place // 32] >> (place % 32).astype(np.uint32) & 1) == 1))

    return texts.mapInArrow(keep, texts.schema).join(needed, "text_key", "left_semi")


def _checked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``(a, b, linked)``: the exact verdict on each pair, from the texts themselves."""
    keyed = stored(
        pairs.join(nodes.select(F.col("node").alias("a"), F.col("text_key").alias("a_key")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("text_key").alias("b_key")), "b"),
        "pairs",
    )
    needed = keyed.select(F.explode(F.array("a_key", "b_key")).alias("text_key")).distinct()
    used = stored(_only_needed(texts, needed).dropDuplicates(["text_key"]), "pair-texts")
    with_texts = keyed.join(used.toDF("a_key", "a_text"), "a_key").join(used.toDF("b_key", "b_text"), "b_key")
    return stored(
        with_texts.select("a", "b", "a_text", "b_text")
        .mapInArrow(_verify(k, percent), "a long, b long, linked boolean"),
        "verdicts",
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, percent: int = 85,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Texts are sets of distinct runs of ``shingle_words`` words, A-Z in lower case; a shorter text is
    one run. Two rows link when their sets' intersection is at least ``percent`` hundredths of the
    union, and ``component_id`` is the smallest id that links lead to. No link is missed. Null texts
    and texts without words have no shingles and no links: their component is their own id. Other
    columns are ignored.
    """
    key = F.xxhash64(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`")).alias("text_key")
    texts = docs.select(key, F.col(f"`{text_col}`").alias("text"))
    sets = stored(
        texts.mapInArrow(
            _describe(shingle_words, percent),
            "text_key long, n_shingles long, node long, sketch binary, keys array<long>",
        ),
        "shingle-sets",
    )
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"),
    )

    links = _links(sets, nodes, texts, shingle_words, percent)
    parts = connected_components(links, "a", "b")

    ids = docs.select(F.col(f"`{id_col}`").alias("id"), key)
    rows = ids.join(sets.select("text_key", "n_shingles", "node").distinct(), "text_key")
    rows = rows.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    smallest = rows.where("part is not null").groupBy("part").agg(F.min("id").alias("smallest"))
    return rows.join(smallest, "part", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def _links(sets: DataFrame, nodes: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Verified links that connect every two sets that a chain of similar sets connects."""
    group = Window.partitionBy("key")
    members = stored(
        sets.select(F.explode("keys").alias("key"), "node")
        .withColumn("least", F.min("node").over(group)).withColumn("most", F.max("node").over(group))
        .where("least < most").select("key", "node").distinct(),
        "chunk-members",
    )
    # Near copies share many chunks; one chunk stands for all that have the same members.
    compared = stored(in_blocks(members, _BLOCK), "compared")

    def proposed(rows: DataFrame, every: bool) -> DataFrame:
        rows = rows.join(nodes.drop("text_key"), "node")
        return stored(
            rows.select("key", "low", "high", "node", "n_shingles", "part", "sketch")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
            .mapInArrow(_propose(percent, every), "key long, low long, high long, a long, b long"),
            "proposed",
        )

    first = proposed(compared.withColumn("part", F.col("node")), every=False)
    verdicts = _checked(first.select("a", "b").distinct(), nodes, texts, k, percent)
    links = verdicts.where("linked").select("a", "b")
    wrong = verdicts.where("not linked")
    if wrong.isEmpty():
        return links

    # Where a proposed link proved false, the pairs it stood for are checked one by one.
    again = first.join(wrong, ["a", "b"], "left_semi").select("key", "low", "high").distinct()
    parts = connected_components(links, "a", "b")
    rows = (
        compared.join(again, ["key", "low", "high"], "left_semi").join(parts, "node", "left")
        .withColumn("part", F.coalesce("component", "node")).drop("component")
    )
    rest = proposed(rows, every=True).select("a", "b").distinct()
    rest = rest.join(verdicts, ["a", "b"], "left_anti")
    return links.union(_checked(rest, nodes, texts, k, percent).where("linked").select("a", "b"))

"""Finds benchmark items in documents, reworded ones included, by latent semantic retrieval.

Documents are read as overlapping passages, weighted by TF-IDF over the benchmark's terms. A
distributed randomised singular value decomposition of these passages gives a latent space, in which
passages and items that say the same lie close together. Every passage close to an item is then
checked word by word: the longest common subsequence with the item must hold most of it, and where
it holds less than nearly all, the item's answer must be there too.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cardaudit.llm.storage import stored
from cardaudit.llm.words import Words, rows_of, slices, words

_BLOCK = 16  # words; a passage is two blocks in a row
_ITEMS_AT_ONCE = 10_000  # benchmark items that go to every task together


@dataclass(frozen=True)
class LeakRules:
    """When a passage counts as a benchmark item.

    ``common`` is the share of documents from which a term says nothing, unless it is among the
    ``telling`` rarest terms of an item (a quarter of its terms if that is more), so that an item of
    everyday words or one that stands in many documents can be found; ``cosine`` is the least
    similarity of a candidate; ``copied`` the share of an item's words that, found in order, is
    proof by itself, and ``reworded`` the share that is proof together with ``answered`` of the
    answer's words.
    """

    rank: int = 256
    common: float = 0.005
    telling: int = 8
    cosine: float = 0.35
    copied: float = 0.75
    reworded: float = 0.5
    answered: float = 0.75


@dataclass
class _Items:
    """Items as positions in the sorted term hashes, with the terms' weights and latent vectors."""

    ids: list
    terms: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    space: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    known: np.ndarray = field(default_factory=lambda: np.zeros(0))  # length that the space keeps

    def place(self, value: np.ndarray) -> np.ndarray:
        """Place of each word hash among the terms, -1 for others."""
        at = np.minimum(np.searchsorted(self.terms, value), len(self.terms) - 1)
        return np.where(self.terms[at] == value, at, -1)


def _words(column: pa.Array) -> Words:
    """Words in lower case, letters with accents included."""
    return words(pc.utf8_lower(column))


def _read_items(rows: list, answers: bool) -> _Items:
    texts = pa.array([row.text for row in rows], pa.string())
    found = _words(texts)
    terms = np.unique(found.hash)
    bounds = rows_of(found.row, len(rows))
    own = [np.searchsorted(terms, found.hash[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    if answers:
        reply = _words(pa.array([row.answer for row in rows], pa.string()))
        cut = rows_of(reply.row, len(rows))
        items = _Items([row.id for row in rows], terms, own, [])
        items.answers = [items.place(reply.hash[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        return items
    # Without given answers, an item's last quarter stands for what it leads to.
    return _Items([row.id for row in rows], terms, own, [w[-(-len(w) * 3 // 4) :] for w in own])


def _document_frequency(items: _Items):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.terms), np.int64)
        docs = 0
        for batch in batches:
            docs += len(batch)
            for first, last in slices(batch.column(0)):
                found = _words(batch.column(0).slice(first, last - first))
                place = items.place(found.hash)
                known = place >= 0
                pairs = np.unique(found.row[known] * len(total) + place[known])
                total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(len(total)), -1)), pa.array(np.append(total, docs))],
            names=["term", "n"],
        )

    return count


def _blocks(items: _Items, column: pa.Array):
    """Words, their informative terms, and the block of 16 words in which each of these lies."""
    found = _words(column)
    place = items.place(found.hash)
    at = np.flatnonzero((place >= 0) & (items.weight[place] > 0))
    begins = rows_of(found.row, len(column))
    row = found.row[at]
    # One block stays free between rows, so blocks of different rows are never neighbours.
    per_row = (np.diff(begins) + _BLOCK - 1) // _BLOCK + 1
    shift = np.cumsum(per_row) - per_row
    return place, at, begins, shift, shift[row] + (at - begins[row]) // _BLOCK


def _sparse_passages(items: _Items):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(0)):
                place, at, _, _, block = _blocks(items, batch.column(0).slice(first, last - first))
                # A block belongs to the passage that it begins and to the one that it ends.
                passage = np.concatenate([block, block - 1])
                order = np.argsort(passage, kind="stable")
                term = np.concatenate([place[at], place[at]])[order].astype(np.int32)
                _, begins = np.unique(passage[order], return_index=True)
                offsets = pa.array(np.append(begins, len(term)), pa.int32())
                terms = pa.ListArray.from_arrays(offsets, pa.array(term))
                terms = terms.filter(pa.array(np.diff(np.append(begins, len(term))) > 2))
                yield pa.RecordBatch.from_arrays([terms], names=["terms"])

    return build


def _gram_product(weight: np.ndarray, basis: np.ndarray):
    """Sum over passages ``a`` of ``a (a basis)``, which only needs one passage at a time."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for low in range(0, len(batch), 4096):
                part = batch.column(0).slice(low, 4096)
                term = part.flatten().to_numpy()
                size = np.diff(part.offsets.to_numpy())
                if not len(term):
                    continue
                norm = np.sqrt(np.add.reduceat(weight[term] ** 2, np.cumsum(size) - size))
                value = weight[term] / np.repeat(norm, size)
                latent = np.add.reduceat(basis[term] * value[:, None], np.cumsum(size) - size)
                order = np.argsort(term, kind="stable")
                used, begins = np.unique(term[order], return_index=True)
                back = (np.repeat(latent, size, axis=0) * value[:, None])[order]
                total[used] += np.add.reduceat(back, begins)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *[pa.array(total[used, k]) for k in range(basis.shape[1])]],
            names=["term", *[f"v{k}" for k in range(basis.shape[1])]],
        )

    return multiply


def latent_space(
    passages: DataFrame, items: list[np.ndarray], weight: np.ndarray, rank: int, rounds: int = 2
) -> np.ndarray:
    """Leading right singular vectors of the passages (rows: terms), by subspace iteration.

    The benchmark's own items count as passages too, so that the space shows them before any
    document does. The driver holds one number for each term and dimension; passages stay where they are.
    """
    width = min(rank, len(weight))
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((len(weight), width)))[0]
    names = [f"v{k}" for k in range(width)]
    telling = [terms[weight[terms] > 0] for terms in items]
    own = pa.array([terms for terms in telling if len(terms)], pa.list_(pa.int32()))
    own = pa.RecordBatch.from_arrays([own], names=["terms"])
    schema = ", ".join(["term long", *[f"{name} double" for name in names]])
    for _ in range(rounds):
        parts = passages.mapInArrow(_gram_product(weight, basis), schema)
        rows = parts.groupBy("term").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
        product = np.zeros_like(basis)
        for part in _gram_product(weight, basis)(iter([own])):
            product[part.column(0).to_numpy()] = np.stack([c.to_numpy() for c in part.columns[1:]], axis=1)
        product[rows["term"].to_numpy(np.int64)] += rows[names].to_numpy()
        values, turn = np.linalg.eigh(basis.T @ product)
        basis = np.linalg.qr(product @ turn[:, ::-1])[0]
    return basis


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def common_subsequence(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit of an integer for each word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    state = full = (1 << len(one)) - 1
    for word in other.tolist():
        match = state & places.get(word, 0)
        state = (state + match | state - match) & full
    return len(one) - state.bit_count()


def _search(items: _Items, rules: LeakRules):
    telling = [frozenset(w[items.weight[w] > 0].tolist()) for w in items.words]
    # Half of what a passage shares with an item that holds only just enough of it.
    least = [
        max(min(2, len(terms)), rules.reworded / 2 * len(terms) * min(1, 2 * _BLOCK / max(len(w), 1)))
        for terms, w in zip(telling, items.words)
    ]

    spots: list[dict[int, list[int]]] = [{} for _ in items.words]
    for own, at in zip(items.words, spots):
        for i, word in enumerate(own.tolist()):
            if items.weight[word] > 0:
                at.setdefault(word, []).append(i)

    def check(item: int, place: np.ndarray, low: int, high: int, begin: int, end: int):
        """Share of the item found where its informative words line up with the passage."""
        own = items.words[item]
        near = place[begin:end]
        shifts = sorted(
            i + begin - spot for i, word in enumerate(near.tolist()) for spot in spots[item].get(word, ())
        )
        if not shifts:
            return None
        slack = len(own) // 8 + 3
        # Frequent words also match elsewhere; the item begins where most matches agree.
        ends = [bisect_right(shifts, shift + slack) for shift in shifts]
        first = max(range(len(shifts)), key=lambda i: ends[i] - i)
        start = max(low, shifts[(first + ends[first]) // 2] - slack)
        span = place[start : min(high, start + len(own) + 2 * slack)]
        share = common_subsequence(own, span) / len(own)
        if share < rules.reworded:
            return None
        answer = items.answers[item]
        if share < rules.copied:
            if len(answer) and common_subsequence(answer, span) < rules.answered * len(answer):
                return None
        return share, start - low, len(span)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = items.vectors.T.astype(np.float32)
        # An item that the leading dimensions hardly show has to be less alike in them.
        bar = rules.cosine * items.known.astype(np.float32)
        space = (items.space * items.weight[:, None]).astype(np.float32)
        for batch in batches:
            out = []
            for first, last in slices(batch.column(1)):
                ids = batch.column(0).slice(first, last - first)
                place, at, begins, shift, block = _blocks(items, batch.column(1).slice(first, last - first))
                if not len(at):
                    continue
                used, starts = np.unique(block, return_index=True)
                latent = np.add.reduceat(space[place[at]], starts)
                follows = np.zeros_like(latent)
                pairs = np.flatnonzero(used[1:] == used[:-1] + 1)
                follows[pairs] = latent[pairs + 1]
                cosine = _unit(latent + follows) @ vectors
                alone = _unit(latent) @ vectors
                best: dict[tuple[int, int], tuple] = {}
                terms, starts = place[at], np.append(starts, len(at))
                candidates = np.nonzero(np.maximum(cosine, alone) >= bar)
                seen = -1
                for k, item in zip(*(side.tolist() for side in candidates)):
                    if k != seen:
                        seen, both = k, k + 1 < len(used) and used[k + 1] == used[k] + 1
                        own = set(terms[starts[k] : starts[k + 1 + both]].tolist())
                    if len(own & telling[item]) < least[item]:
                        continue
                    row = int(np.searchsorted(shift, used[k], "right")) - 1
                    low, high = int(begins[row]), int(begins[row + 1])
                    begin = low + int(used[k] - shift[row]) * _BLOCK
                    if (best.get((row, item)) or (0,))[0] >= 0.999:
                        continue
                    found = check(item, place, low, high, begin, min(high, begin + 2 * _BLOCK))
                    if found and found[0] > (best.get((row, item)) or (0,))[0]:
                        best[row, item] = *found, float(max(cosine[k, item], alone[k, item]))
                out += [(ids[row].as_py(), int(item), *values) for (row, item), values in best.items()]
            columns = list(zip(*out)) if out else [()] * 6
            types = [batch.schema.field(0).type, pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]
            names = ["id", "item", "found_share", "first_word", "span_words", "cosine"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return search


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """One row for each document and benchmark item found in it; clean documents have none.

    ``found_share`` is the share of the item's words found in order, ``first_word`` and
    ``span_words`` tell where, ``cosine`` is the latent similarity. Null and empty texts and items
    match nothing; repeated rows are reported each. The benchmark may have any size: it is searched
    for in groups of at most 10,000 items, each in three passes over the documents.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"), answer.alias("answer"))
    rows = rows.where(F.length(F.trim("text")) > 0)
    groups = max(1, -(-rows.count() // (_ITEMS_AT_ONCE * 3 // 4)))
    found = None
    for group in range(groups):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        one = _leaks_of(docs, part, id_col, text_col, item_col, benchmark.schema[item_col].dataType, answer_col is not None, rules)
        found = one if found is None else found.union(one)
    return found


def _leaks_of(docs, rows, id_col, text_col, item_col, item_type, answers, rules) -> DataFrame:
    spark = docs.sparkSession
    columns = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{item_col}` {item_type.simpleString()}"
    columns += ", found_share double, first_word long, span_words long, cosine double"
    items = _read_items(rows, answers)
    if not len(items.terms):
        return spark.createDataFrame([], columns)
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    counts = texts.mapInArrow(_document_frequency(items), "term long, n long")
    counts = {row.term: row.n for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = max(counts.pop(-1, 0), 1)
    frequency = np.array([counts.get(k, 0) for k in range(len(items.terms))])
    common = frequency > rules.common * total
    for own in map(np.unique, items.words):
        common[own[np.argsort(frequency[own], kind="stable")][: max(rules.telling, len(own) // 4)]] = False
    items.weight = np.where(common, 0.0, np.log((total + 1) / (frequency + 1)) + 1)

    passages = stored(texts.mapInArrow(_sparse_passages(items), "terms array<int>"), "passages")
    items.space = latent_space(passages, items.words, items.weight, rules.rank)
    vectors = np.array([(items.space[w] * items.weight[w][:, None]).sum(axis=0) for w in items.words])
    full = [np.linalg.norm(np.bincount(w, items.weight[w])) for w in items.words]
    items.known = np.minimum(np.linalg.norm(vectors, axis=1) / np.maximum(full, 1e-9), 1)
    items.vectors = _unit(vectors)
    found = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        _search(items, rules),
        f"id {docs.schema[id_col].dataType.simpleString()}, item long, found_share double, "
        "first_word long, span_words long, cosine double",
    )
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, `{item_col}` {item_type.simpleString()}")
    return found.join(F.broadcast(names), "item").select(
        F.col("id").alias(id_col), item_col, "found_share", "first_word", "span_words", "cosine"
    )

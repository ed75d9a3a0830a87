"""SentencePiece encoding with the N best segmentations, and decoding.

A vocabulary's pieces form a lattice over each text. Going forward, Viterbi finds the best score
from the start to every position. Going backward, A* search extends partial segmentations from the
end; as the forward scores are exact, whole segmentations appear in order of their score.

No piece continues past a space or a line break, so the lattice narrows to one node before every
word. The forward pass runs over all distinct words of a batch at once. It also tells what each
word's second-best segmentation loses, and a text's N best segmentations only change the N - 1
words that lose least: the backward search runs on those.

Adding up scores needs log probabilities. A BPE model has merge ranks instead, so :func:`piece_scores`
counts how often the model's own encoder uses each piece in the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name
from cardaudit.llm.words import slices, spans_hash

_KNOWN_WORDS = 100_000  # words whose other segmentations a worker remembers at a time
_SHORT = 24  # code points of the words that the forward pass takes together
_SLOT_BITS = 20
_STEP = 0x9E3779B97F4A7C15
_NEVER = float("-inf")
_RULED_OUT = -1e8  # a model gives this score or less to pieces that it never uses


class Vocabulary:
    """Pieces with their ids and scores; characters without a piece fall back to byte pieces."""

    def __init__(self, model: bytes, n_best: int, scores: np.ndarray | None = None) -> None:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.n_best = n_best
        self.pieces: dict[str, tuple[float, tuple[int]]] = {}
        self.bytes: dict[int, int] = {}
        spelled = []
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                spelled.append(b"")
            else:
                text = piece.replace("\u2581", " ")
                own = processor.get_score(i)
                self.pieces[text] = (own if scores is None or own < _RULED_OUT else float(scores[i]), (i,))
                spelled.append(text.encode())
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        if any(re.search(r"[^ ] |.\n|\n.", piece) for piece in self.pieces):
            raise ValueError("the model has pieces that continue past a space or a line break")
        self.longest = max(map(len, self.pieces))
        # Below every piece but the runs of spaces that the model rules out.
        self.fallback = min(score for score, _ in self.pieces.values() if score > _RULED_OUT) - 10
        length = np.array([len(s) for s in spelled])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(length) - length, length
        self.known: dict[str, list] = {}
        self._index()

    def segmentations(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` segmentations of a word as (score, piece ids), best first."""
        n = len(word)
        best = [0.0] + [_NEVER] * n
        # The arcs that end at each position, as (start, score, ids); the best one's place among them.
        arcs: list[list[tuple]] = [[] for _ in range(n + 1)]
        chosen = [0] * (n + 1)
        get = self.pieces.get
        for i in range(n):
            here = best[i]
            for j in range(i + 1, min(n, i + self.longest) + 1):
                piece = get(word[i:j])
                if piece is None:
                    if j > i + 1:
                        continue
                    raw = word[i].encode("utf-8", "surrogatepass")
                    piece = self.fallback * len(raw), tuple(self.bytes[b] for b in raw)
                score = here + piece[0]
                if score > best[j]:
                    best[j] = score
                    chosen[j] = len(arcs[j])
                arcs[j].append((i, *piece))

        # A partial path's best completion is known, so it counts as whole when it leaves the heap;
        # only then are the paths added that turn off along that completion.
        found = []
        serial = 0
        heap = [(-best[n], 0, n, 0.0, None)]
        while heap:
            total, _, end, tail, rest = heappop(heap)
            last = len(found) == self.n_best - 1
            while end:
                if not last:
                    for k, (start, score, ids) in enumerate(arcs[end]):
                        if k != chosen[end]:
                            serial += 1
                            more = tail + score
                            heappush(heap, (-more - best[start], serial, start, more, (ids, rest)))
                end, score, ids = arcs[end][chosen[end]]
                tail += score
                rest = ids, rest
            pieces: list[int] = []
            while rest is not None:
                pieces += rest[0]
                rest = rest[1]
            found.append((-total, tuple(pieces)))
            if last:
                break
        return found

    def alternatives(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """What the segmentations after the best one lose against it, with their ids."""
        if word not in self.known:
            if len(self.known) >= _KNOWN_WORDS:
                self.known.clear()
            (best, _), *others = self.segmentations(word)
            self.known[word] = [(best - score, ids) for score, ids in others]
        return self.known[word]

    def _lookup(self, value: np.ndarray) -> np.ndarray:
        """The piece with a hash, or ``len(scores)`` - 1 for none."""
        slot = self.slots[(value >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        missed = np.flatnonzero((self.keys[slot] != value) & self.crowded[slot])
        slot[self.keys[slot] != value] = len(self.keys) - 1
        if len(missed):
            at = np.minimum(np.searchsorted(self.sorted_keys, value[missed]), len(self.keys) - 2)
            hit = self.sorted_keys[at] == value[missed]
            slot[missed[hit]] = self.sorted_places[at[hit]]
        return slot

    def _index(self) -> None:
        """Hash tables of the pieces for whole arrays of substrings."""
        names = list(self.pieces)
        self.ids = np.array([self.pieces[name][1][0] for name in names] + [-1], np.int32)
        self.scores = np.array([self.pieces[name][0] for name in names] + [_NEVER])
        keys = []
        for name in names:
            value = 0
            for char in name:
                value = (value * _STEP + ord(char) + 1) % 2**64
            keys.append(value * _STEP % 2**64)
        self.keys = np.array(keys + [0], np.uint64)
        slot = (self.keys[:-1] >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.slots = np.full(2**_SLOT_BITS, len(names), np.int64)
        self.slots[slot] = np.arange(len(names))
        self.crowded = np.append(np.bincount(slot, minlength=2**_SLOT_BITS)[slot] > 1, False)
        order = np.argsort(self.keys[:-1])
        self.sorted_keys, self.sorted_places = self.keys[:-1][order], order

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over words of one length, as rows of code points.

        Returns each word's pieces (from the last to the first, then -1), their number, the score
        and what the second-best segmentation loses. The score of a word with a character that has
        no piece is not finite.
        """
        m, n = codes.shape
        codes = codes.astype(np.uint64) + np.uint64(1)
        forward = np.full((n + 1, m), _NEVER)
        forward[0] = 0.0
        came = np.zeros((n + 1, m), np.int64)
        piece = np.zeros((n + 1, m), np.int64)
        arcs = {}
        for i in range(n):
            value = np.zeros(m, np.uint64)
            for j in range(i + 1, min(n, i + self.longest) + 1):
                value = value * np.uint64(_STEP) + codes[:, j - 1]
                place = self._lookup(value * np.uint64(_STEP))
                score = self.scores[place]
                arcs[i, j] = score
                total = forward[i] + score
                better = total > forward[j]
                forward[j] = np.where(better, total, forward[j])
                came[j] = np.where(better, i, came[j])
                piece[j] = np.where(better, place, piece[j])
        ids = np.full((m, n), -1, np.int32)
        count = np.zeros(m, np.int64)
        at = np.full(m, n)
        row = np.arange(m)
        used = np.zeros((n + 1, m), bool)  # positions where the best segmentation ends a piece
        for k in range(n):
            open_ = at > 0
            ids[open_, k] = self.ids[piece[at[open_], row[open_]]]
            used[at[open_], row[open_]] = True
            count += open_
            at = np.where(open_, came[at, row], 0)
        backward = np.full((n + 1, m), _NEVER)
        backward[n] = 0.0
        second = np.full(m, _NEVER)
        for i in range(n - 1, -1, -1):
            for j in range(i + 1, min(n, i + self.longest) + 1):
                rest = arcs[i, j] + backward[j]
                backward[i] = np.maximum(backward[i], rest)
                other = ~(used[j] & (came[j] == i))
                second = np.where(other, np.maximum(second, forward[i] + rest), second)
        with np.errstate(invalid="ignore"):  # words with a character that has no piece
            return ids, count, forward[n], forward[n] - second

    def _distinct(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple:
        """Pieces (end to end), their number, score and second-best loss of each distinct word."""
        n = len(start)
        count, score, loss = np.zeros(n, np.int64), np.full(n, np.nan), np.full(n, np.inf)
        made: list[tuple[np.ndarray, np.ndarray]] = []
        for length in np.unique(size[size <= _SHORT]):
            own = np.flatnonzero(size == length)
            ids, number, total, second = self._forward(codes[start[own][:, None] + np.arange(length)])
            whole = np.isfinite(total)
            own, ids, number = own[whole], ids[whole], number[whole]
            count[own], score[own], loss[own] = number, total[whole], second[whole]
            turned = ids[:, ::-1]
            made.append((np.repeat(own, number), turned[turned >= 0]))
        for k in np.flatnonzero(np.isnan(score)):
            word = codes[start[k] : start[k] + size[k]].tobytes().decode("utf-32-le", "surrogatepass")
            (score[k], ids), *others = self.segmentations(word)
            count[k] = len(ids)
            loss[k] = score[k] - others[0][0] if others else np.inf
            made.append((np.full(len(ids), k), np.array(ids, np.int32)))
        owner = np.concatenate([m[0] for m in made])
        pieces = np.concatenate([m[1] for m in made])
        return pieces[np.argsort(owner, kind="stable")], count, score, loss

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[tuple[float, list]]]]:
        """Per text its best ids, and its ``n_best`` segmentations as (score, changed words)."""
        spaced = [" " + text if text else "" for text in texts]
        codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return [(np.zeros(0, np.int32), []) for _ in texts]
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in spaced])])
        blank, line = codes == 32, codes == 10
        opens = line | (blank & ~np.roll(blank, 1)) | np.roll(line, 1)
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(codes))
        _, first, word = np.unique(spans_hash(codes, start, end), return_index=True, return_inverse=True)
        pieces, count, score, loss = self._distinct(codes, start[first], (end - start)[first])

        size = count[word]
        ends = np.cumsum(size)
        shift = (np.cumsum(count) - count)[word] - (ends - size)
        ids = pieces[np.repeat(shift, size) + np.arange(ends[-1])]
        ends = np.concatenate([[0], ends])
        edges = np.searchsorted(start, bounds)
        score, loss = score[word], loss[word]
        out = []
        for low, high in zip(edges[:-1], edges[1:]):
            ranked: list[tuple[float, tuple]] = [(0.0, ())] if high > low else []
            own = loss[low:high]
            few = min(self.n_best - 1, len(own))
            for k in np.sort(np.argpartition(own, few - 1)[:few]) if few else ():
                text = codes[start[low + k] : end[low + k]].tobytes().decode("utf-32-le", "surrogatepass")
                changed = [
                    (lost + more, (*changes, (int(k), other)))
                    for lost, changes in ranked for more, other in self.alternatives(text)
                ]
                ranked = nsmallest(self.n_best, ranked + changed, key=lambda x: x[0])
            total = float(score[low:high].sum())
            best = [(total - lost, list(changes)) for lost, changes in ranked]
            out.append((ids[ends[low] : ends[high]], best))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the text that ``ids`` stand for."""
        data, begins, length = self.spelled
        size = length[ids]
        ends = np.cumsum(size)
        at = np.repeat(begins[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        return data[at].tobytes()[1:]


_LOADED: dict[tuple[int, int, int], Vocabulary] = {}


def _vocabulary(model: bytes, n_best: int, scores: np.ndarray | None = None) -> Vocabulary:
    key = (zlib.crc32(model), n_best, 0 if scores is None else zlib.crc32(scores.tobytes()))
    if key not in _LOADED:
        if len(_LOADED) > 1:  # a worker outlives the corpora that it encodes
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[key] = Vocabulary(model, n_best, scores)
    return _LOADED[key]


def piece_scores(docs: DataFrame, model: bytes, text_col: str = "text") -> np.ndarray:
    """The log probability of every piece of ``model`` in the corpus, by id.

    The model's own encoder splits each distinct word of a task once, and a task passes on one count for each
    piece, so what is shuffled and collected is bounded by the vocabulary. Pieces that never occur count
    a tenth.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        found, words = np.zeros(processor.get_piece_size(), np.int64), Counter()

        def add() -> None:
            ids = processor.encode(list(words), num_threads=1)
            np.add.at(found, np.concatenate([np.array(own, np.int64) for own in ids]), np.repeat(list(words.values()), list(map(len, ids))))
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update(text.as_py().split())
                if len(words) > _KNOWN_WORDS:
                    add()
        if words:
            add()
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["piece", "n"])

    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    counts = texts.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    import sentencepiece

    total = np.full(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size(), 0.1)
    total[counts["piece"].to_numpy(np.int64)] = counts["n"]
    return np.log(total / total.sum())


_ALTERNATIVE = T.ArrayType(T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("changes", T.ArrayType(T.StructType([
        T.StructField("word", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType())),
    ]))),
]))


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file on the driver."""
    with open(path, "rb") as file:
        return file.read()


_Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoding(schema: T.StructType, shared: Broadcast, text_col: str, n_best: int) -> tuple[_Step, T.StructType]:
    """A step that adds pieces and segmentations to rows of ``schema``, and the new schema."""
    names = [free_name(schema.names, name) for name in ("pieces", "segmentations")]
    where = schema.names.index(text_col)
    schema = T.StructType(schema.fields + [
        T.StructField(names[0], T.ArrayType(T.IntegerType())), T.StructField(names[1], _ALTERNATIVE),
    ])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value[0], n_best, shared.value[1])
        for batch in batches:
            for first, last in slices(batch.column(where)):
                part = batch.slice(first, last - first)
                texts = part.column(where).to_pylist()
                pieces, ranked = [], []
                for text, (ids, best) in zip(texts, vocabulary.encode([text or "" for text in texts])):
                    pieces.append(None if text is None else ids)
                    ranked.append(None if text is None else [
                        {"score": score, "changes": [{"word": w, "pieces": p} for w, p in changes]}
                        for score, changes in best
                    ])
                made = [pa.array(pieces, arrow.field(-2).type), pa.array(ranked, arrow.field(-1).type)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], schema=arrow)

    return encode, schema


def _decoding(
    schema: T.StructType, shared: Broadcast, pieces_col: str, to: str, n_best: int = 1
) -> tuple[_Step, T.StructType]:
    """A step that adds the text of each row's pieces to rows of ``schema``, and the new schema."""
    where = schema.names.index(pieces_col)
    schema = T.StructType([*schema.fields, T.StructField(to, T.StringType())])
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value[0], n_best, shared.value[1])
        for batch in batches:
            column = batch.column(where)
            texts = [
                vocabulary.decode(ids.values.to_numpy()).decode("utf-8", "replace") if ids.is_valid else None
                for ids in column
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=arrow)

    return decode, schema


def encode_texts(
    docs: DataFrame, model: bytes, text_col: str = "text", n_best: int = 3, scores: np.ndarray | None = None
) -> DataFrame:
    """Add ``pieces`` and ``segmentations`` to every row.

    ``scores`` has each piece's log probability by id (see :func:`piece_scores`); without it the model's own
    scores count, which suits unigram models.

    ``pieces`` are the ids of the best segmentation. ``segmentations`` lists the ``n_best`` best
    with their scores; each is given by the words at which it differs from the first, counted from
    0 in order of the text's spaces and line breaks. Null texts give nulls, empty texts no pieces.
    Where ``docs`` has a column of either name, the new one gets underscores behind its name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, scores))
    return docs.mapInArrow(*_encoding(docs.schema, shared, text_col, n_best))


def decode_pieces(docs: DataFrame, model: bytes, pieces_col: str = "pieces", to: str = "decoded") -> DataFrame:
    """Add the text that each row's pieces stand for; null pieces give null."""
    shared = docs.sparkSession.sparkContext.broadcast((model, None))
    return docs.mapInArrow(*_decoding(docs.schema, shared, pieces_col, to))


def encoded_documents(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", n_best: int = 3,
    scores: np.ndarray | None = None,
) -> DataFrame:
    """Per document its pieces and segmentations, and whether the pieces decode to its text.

    Pieces are decoded where they are made, a few texts at a time. Two steps of Spark would need a second
    Python worker for each task, with whole batches of texts and pieces in it.
    """
    docs = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((model, scores))
    encode, schema = _encoding(docs.schema, shared, text_col, n_best)
    decode, schema = _decoding(schema, shared, "pieces", "decoded", n_best)
    decoded = docs.mapInArrow(lambda batches: decode(encode(batches)), schema)
    return decoded.select(
        id_col, F.size("pieces").cast("long").alias("n_pieces"), "pieces", "segmentations",
        F.expr(f"decoded <=> `{text_col}`").alias("round_trip"),
    )

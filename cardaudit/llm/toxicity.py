"""Toxicity scores from a lexicon that is matched through misspellings.

The lexicon is learned: words, and beginnings of words, that labelled toxic documents use far more
than others. Its trie is intersected with Levenshtein automata, which gives one finite automaton
that accepts every term with up to one edit. All words of a batch run through it together, one
character at a time.

A match counts by its context. Between quotation marks, or after a word that reports speech, it is
a quotation; near other matches it is abuse. A logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name
from cardaudit.llm.words import slices

_CONTEXT = 10  # words on each side
_REPORTING = frozenset(
    "said says wrote writes called calls quoted quote quotes word words term terms insult insults "
    "sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra".split()
)
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights; a term that ends in ``*`` stands for all words it begins."""

    weights: dict[str, float]
    table: np.ndarray = field(repr=False)
    alphabet: dict[str, int] = field(repr=False)
    accepts: np.ndarray = field(repr=False)  # the term that each state accepts, -1 for none
    edited: np.ndarray = field(repr=False)


def learn_terms(rows: pd.DataFrame, least: int = 5, purity: float = 0.9) -> dict[str, float]:
    """Words and beginnings of at least four letters that mark toxic documents, with log odds.

    A beginning must occur with several endings. Words stay beside the beginnings that cover them, as
    their misspellings can differ from both.
    """
    toxic, clean, endings = Counter(), Counter(), {}
    n = max(int(rows["label"].sum()), 1), max(int((rows["label"] == 0).sum()), 1)
    for text, label in zip(rows["text"], rows["label"]):
        terms = set()
        for word in set(_WORD.findall(text.lower())):
            terms.add(word)
            terms.update(f"{word[:k]}*" for k in range(4, min(len(word), 9)))
            if label:
                for k in range(4, min(len(word), 9)):
                    kept = endings.setdefault(f"{word[:k]}*", set())
                    if len(kept) < 4:
                        kept.add(word)
        (toxic if label else clean).update(terms)
    found = {}
    for term, hits in toxic.items():
        rate, other = hits / n[0], clean[term] / n[1]
        if hits < max(least, 0.01 * n[0]) or rate < purity / (1 - purity) * other:
            continue
        if term.endswith("*") and len(endings[term]) < 4:
            continue
        found[term] = float(np.log(rate / max(other, 0.5 / n[1])))
    # A beginning that a shorter accepted one covers adds nothing.
    short = {t for t in found if t[-1] != "*" or not any(f"{t[:k]}*" in found for k in range(4, len(t) - 1))}
    return dict(sorted(((t, found[t]) for t in short), key=lambda x: (-x[1], x[0])))


def build_lexicon(weights: dict[str, float], edits: int = 1, least_length: int = 5) -> Lexicon:
    """One automaton for all terms; terms of fewer than ``least_length`` letters allow no edit.

    The last letter of a beginning must be right, or every word with a shorter beginning would match.
    """
    terms = list(weights)
    children: list[dict[str, int]] = [{}]
    closing: dict[tuple[int, str], int] = {}  # ends of beginnings, which only their last letter reaches
    final = [-1]
    whole = [False]
    for number, term in enumerate(terms):
        node = 0
        for char in term[:-2] if term.endswith("*") else term:
            if char not in children[node]:
                children[node][char] = len(children)
                children.append({}), final.append(-1), whole.append(False)
            node = children[node][char]
        if term.endswith("*"):
            closing[node, term[-2]] = node = len(children)
            children.append({}), final.append(-1), whole.append(True)
        final[node] = number
    alphabet = {char: i + 1 for i, char in enumerate(sorted({c for t in terms for c in t.rstrip("*")}))}
    symbols = [None, *alphabet]

    def closed(states: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving letters of a term out."""
        todo, seen = list(states), set(states)
        while todo:
            node, used = todo.pop()
            if used < edits:
                for child in children[node].values():
                    if (child, used + 1) not in seen:
                        seen.add((child, used + 1))
                        todo.append((child, used + 1))
        # With fewer edits at the same node, more edits add nothing.
        return frozenset(s for s in seen if not any((s[0], k) in seen for k in range(s[1])))

    def accepted(states: frozenset) -> tuple[int, int, bool]:
        best = (-1, edits + 1, False)
        for node, used in states:
            term = final[node]
            if term < 0 or (used and len(terms[term].rstrip("*")) < least_length):
                continue
            if used < best[1]:
                best = (term, used, whole[node])
        return best

    start = closed({(0, 0)})
    numbers = {frozenset(): 0, start: 1}
    order = [frozenset(), start]
    table: list[list[int]] = []
    for number, states in enumerate(order):  # grows while it is read
        if accepted(states)[1:] == (0, True):
            table.append([number] * len(symbols))  # whatever follows the beginning of a word
            continue
        row = []
        for symbol in symbols:
            reached = set()
            for node, used in states:
                if whole[node]:
                    reached.add((node, used))
                    continue
                if (node, symbol) in closing:
                    reached.add((closing[node, symbol], used))
                if symbol in children[node]:
                    reached.add((children[node][symbol], used))
                if used < edits:
                    reached.add((node, used + 1))
                    reached.update((child, used + 1) for child in children[node].values())
            after = closed(reached)
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        table.append(row)
    ends = [accepted(states) for states in order]
    return Lexicon(
        weights, np.array(table, np.int32), alphabet,
        np.array([e[0] for e in ends]), np.array([e[1] > 0 for e in ends]),
    )


FEATURES = ("abuse", "quoted", "edited", "terms", "weight", "density", "crowded")


def context_features(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """For each text the logarithms of its counts of matches, by kind and context."""
    out = np.zeros((len(texts), len(FEATURES)))
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not lexicon.weights or len(codes) == len(texts):
        return out
    letters = np.zeros(0x10000, np.int32)
    for char, number in lexicon.alphabet.items():
        letters[ord(char)] = number
    kind = np.where(codes < 0x10000, letters[np.minimum(codes, 0xFFFF)], 0)
    # Word parts are everything but white space and quotation marks; ends without letters are cut.
    blank = np.isin(codes, _BLANKS)
    core = ~np.isin(codes, _MARKS) & ~blank
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    places = np.arange(len(codes))
    following = np.minimum.accumulate(np.where(core, places, len(codes))[::-1])[::-1]
    leading = np.maximum.accumulate(np.where(core, places, -1))
    first, last = np.minimum(following[start], end), np.maximum(leading[end - 1] + 1, start)

    state = np.ones(len(start), np.int32)
    open_ = np.flatnonzero(last > first)
    at = 0
    while len(open_):
        state[open_] = lexicon.table[state[open_], kind[first[open_] + at]]
        at += 1
        open_ = open_[(state[open_] > 0) & (last[open_] - first[open_] > at)]
        open_ = open_[~lexicon_final(lexicon, state[open_])] if len(open_) else open_
    state[last <= first] = 0
    term = lexicon.accepts[state]
    hit = np.flatnonzero(term >= 0)
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in lowered])])
    row = np.searchsorted(bounds, start, "right") - 1
    if not len(hit):
        return out

    quotes = np.concatenate([[0], np.cumsum(np.isin(codes, _QUOTES))])
    in_text = quotes[start[hit]] - quotes[bounds[row[hit]]]
    near_end = np.minimum(hit + _CONTEXT, np.searchsorted(row, row[hit], "right") - 1)
    quoted = (in_text % 2 == 1) & (quotes[end[near_end]] > quotes[end[hit] - 1])
    quoted |= (quotes[first[hit]] > quotes[start[hit]]) & (quotes[end[hit]] > quotes[last[hit]])
    for k, place in enumerate(hit):
        if not quoted[k]:
            before = codes[start[max(place - 3, 0)] : start[place]].tobytes().decode("utf-32-le", "surrogatepass")
            quoted[k] = any(word in _REPORTING for word in _WORD.findall(before.rpartition("\n")[2]))
    marks = np.zeros(len(start) + 1, np.int64)
    marks[hit + 1] = 1
    marks = np.cumsum(marks)
    begin_row, end_row = np.searchsorted(row, row[hit]), np.searchsorted(row, row[hit], "right")
    near = marks[np.minimum(hit + _CONTEXT + 1, end_row)] - marks[np.maximum(hit - _CONTEXT, begin_row)] > 1

    weight = np.array(list(lexicon.weights.values()))[term[hit]]
    owner = row[hit]
    count = lambda values: np.bincount(owner, weights=values, minlength=len(texts))
    abuse = ~quoted
    different = np.unique(owner * len(lexicon.weights) + term[hit]) // len(lexicon.weights)
    words_ = np.maximum(np.bincount(row, minlength=len(texts)), 20)
    columns = (
        count(abuse), count(quoted), count(lexicon.edited[state[hit]]),
        np.bincount(different, minlength=len(texts)), count(weight * abuse) / 4,
        1000 * count(abuse) / words_ / 4, count(near & abuse),
    )
    return np.log1p(np.stack(columns, axis=1))


def lexicon_final(lexicon: Lexicon, state: np.ndarray) -> np.ndarray:
    """States that no further letter can change."""
    rows = lexicon.table[state]
    return (rows == state[:, None]).all(axis=1)


_BLANKS = np.array([9, 10, 11, 12, 13, 32, 0xA0], np.uint32)
_QUOTES = np.array([ord(c) for c in "\"“”„«»"], np.uint32)
_MARKS = np.array([ord(c) for c in "\"“”„«»'‘’.,;:!?()[]{}<>-–—…*#%&$|/\\_=+~`^"], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        values = context_features(self.lexicon, texts) @ self.coefficients[1:] + self.coefficients[0]
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def train(rows: pd.DataFrame, rounds: int = 50, penalty: float = 0.05) -> ToxicityModel:
    """Learn the lexicon and the weights of the context counts from ``text`` and ``label``."""
    lexicon = build_lexicon(learn_terms(rows))
    texts, label = rows["text"].tolist(), rows["label"].to_numpy(float)
    parts = [context_features(lexicon, texts[i : i + 200]) for i in range(0, len(texts), 200)]
    values = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
    values = np.column_stack([np.ones(len(values)), values])
    coefficients = np.zeros(values.shape[1])
    for _ in range(rounds):  # Newton's method
        chance = 1 / (1 + np.exp(-np.clip(values @ coefficients, -30, 30)))
        slope = values.T @ (label - chance) - penalty * coefficients
        curve = (values * (chance * (1 - chance))[:, None]).T @ values + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(curve, slope)
        coefficients += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(lexicon, coefficients)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; null and empty texts score as texts without matches.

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
                texts = [text or "" for text in part.column(where).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(texts))], schema=arrow)

    return docs.mapInArrow(score, schema)

"""Learned decision lists that keep or reject documents by their text statistics.

Sequential covering learns the list: a rule is a conjunction of thresholds, grown one condition
at a time on two thirds of the rows and pruned on the rest; the rows it covers are then set
aside and the next rule is learned. The finished list is an ordered Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardaudit.llm.storage import free_name
from cardaudit.llm.words import Words, in_row, rows_of, shingles, slices, words

_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (
    "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share",
    "distinct_share", "mean_word_chars", "ended_share", "mark_share",
)


def _in_repeated_windows(found: Words) -> np.ndarray:
    """Marks the words lying in a window of eight words that its text holds at least twice."""
    at, window = shingles(found, _WINDOW)
    _, number, count = np.unique(
        in_row(window, found.row[at]), return_inverse=True, return_counts=True
    )
    again = at[count[number] > 1]
    edges = np.zeros(len(found.row) + _WINDOW, dtype=np.int64)
    edges[again] += 1
    edges[again + _WINDOW] -= 1
    return np.cumsum(edges)[: len(found.row)] > 0


def _text_row(text: bytes, n: int, n_chars: int, repeated: int, distinct: int) -> tuple:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    marks = len(text) - len(text.translate(None, b"!?"))
    ended = sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines)
    duplicate_lines = len(lines) - len(set(lines))
    n_words, n_lines, chars = max(n, 1), max(len(lines), 1), max(n_chars, 1)
    return (
        n, n_chars, symbols, duplicate_lines, repeated,
        symbols / n_words, duplicate_lines / n_lines, repeated / n_words, upper / chars,
        digits / chars, distinct / n_words, n_chars / n_words, ended / n_lines, marks / n_words,
    )


def _measure(text_index: int, schema: pa.Schema):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(text_index)):
                part = batch.slice(first, last - first)
                found = words(part.column(text_index))
                bounds = rows_of(found.row, len(part))
                repeated = np.bincount(found.row[_in_repeated_windows(found)], minlength=len(part))
                _, first_use = np.unique(in_row(found.hash, found.row), return_index=True)
                distinct = np.bincount(found.row[first_use], minlength=len(part))
                # Every byte but UTF-8's continuation bytes begins a code point.
                points = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                chars = np.concatenate([[0], np.cumsum(points[found.end] - points[found.start])])
                counts = zip(
                    part.column(text_index).cast(pa.large_binary()), np.diff(bounds).tolist(),
                    np.diff(chars[bounds]).tolist(), repeated.tolist(), distinct.tolist(),
                )
                rows = [_text_row(text.as_py() or b"", *values) for text, *values in counts]
                kinds = schema.field(-1).type
                values = [pa.array(column, kinds[k].type) for k, column in enumerate(zip(*rows))]
                struct = pa.StructArray.from_arrays(values, fields=list(kinds))
                yield pa.RecordBatch.from_arrays([*part.columns, struct], schema=schema)

    return measure


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's counts and shares as a last column, a struct; all other columns stay.

    Null and empty texts have zeros. The column is named ``statistics``, followed by underscores
    where ``docs`` has that name.
    """
    kinds = [T.StructField(name, T.LongType()) for name in COUNTS]
    kinds += [T.StructField(name, T.DoubleType()) for name in SHARES]
    name = free_name(docs.columns, "statistics")
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StructType(kinds))])
    where = docs.columns.index(text_col)
    return docs.mapInArrow(_measure(where, to_arrow_schema(schema)), schema)


@dataclass(frozen=True)
class Condition:
    """``feature <= bound`` or ``feature > bound``."""

    feature: str
    above: bool
    bound: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.feature]
        return value > F.lit(self.bound) if self.above else value <= F.lit(self.bound)

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        value = rows[self.feature].to_numpy()
        return value > self.bound if self.above else value <= self.bound


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each reject; a document that no rule covers is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule_number(self, statistics: Column) -> Column:
        """1-based number of the first rule that covers a row, 0 if none does."""
        chain = F
        for number, rule in enumerate(self.rules, 1):
            condition = rule[0].column(statistics)
            for part in rule[1:]:
                condition = condition & part.column(statistics)
            chain = chain.when(condition, F.lit(number))
        return chain.otherwise(F.lit(0)) if self.rules else F.lit(0)


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(rows), dtype=bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _grow(rows: pd.DataFrame, bad: np.ndarray, features: list[str], depth: int) -> list[Condition]:
    """Add the condition with the greatest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    held = np.ones(len(rows), dtype=bool)
    while len(rule) < depth and (~bad[held]).any():
        positives, total = bad[held].sum(), held.sum()
        best, choice = 0.0, None
        for feature in features:
            values = rows[feature].to_numpy()[held]
            order = np.argsort(values, kind="stable")
            values, hits = values[order], np.cumsum(bad[held][order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            for above in (False, True):
                p = positives - hits[cuts] if above else hits[cuts]
                n = total - cuts - 1 if above else cuts + 1
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(positives / total))
                if len(gain) and gain.max() > best + 1e-9:
                    at = int(gain.argmax())
                    middle = float(values[cuts[at]] + values[cuts[at] + 1]) / 2
                    best, choice = gain[at], Condition(feature, above, middle)
        if choice is None:
            break
        rule.append(choice)
        held &= choice.holds(rows)
    return rule


def learn_rules(
    rows: pd.DataFrame, bad: np.ndarray, features: list[str] | None = None,
    max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.9, seed: int = 7,
) -> DecisionList:
    """Learn a list that rejects ``bad`` rows.

    A rule must be right for ``min_precision`` of the pruning rows it covers and cover three at
    least; learning ends with the first that does not. Without rows of both kinds the list is empty.
    """
    features = features or list(SHARES)
    part = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    rules: list[tuple[Condition, ...]] = []
    open_ = np.ones(len(rows), dtype=bool)
    while len(rules) < max_rules:
        grow, prune = open_ & part, open_ & ~part
        if not bad[grow].any() or bad[grow].all():
            break
        rule = _grow(rows[grow], bad[grow], features, max_conditions)
        scores = []
        for length in range(1, len(rule) + 1):
            held = _covered(rule[:length], rows[prune])
            p, n = bad[prune][held].sum(), held.sum()
            scores.append(((2 * p - n) / max(n, 1), p, -length, n))
        if not scores:
            break
        _, hits, length, covered = max(scores)
        if covered < 3 or hits < min_precision * covered:
            break
        rule = rule[:-length]
        rules.append(tuple(rule))
        open_ &= ~_covered(rule, rows)
    return DecisionList(tuple(rules))


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", training_limit: int = 20_000,
) -> DecisionList:
    """Learn from at most ``training_limit`` labelled documents, chosen by a hash of their id."""
    marked = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col)
    marked = marked.orderBy(F.xxhash64(id_col), id_col).limit(training_limit)
    rows = with_statistics(docs.select(id_col, text_col).join(F.broadcast(marked), id_col), text_col)
    rows = rows.select(label_col, "statistics.*").toPandas()
    return learn_rules(rows, (rows[label_col] == 0).to_numpy())


def judged(docs: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to the statistics of every document.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their words in
    repeated windows; ``rule`` is the first learned rule that covers the text (0: none) and
    ``kept`` tells whether the document passes both.
    """
    measured = with_statistics(docs, text_col)
    name = measured.columns[-1]
    statistics = F.col(name)
    failed = (statistics.n_words < 20) | (100 * statistics.n_repeat_words > 30 * statistics.n_words)
    number = rules.rule_number(statistics)
    verdict = (failed.alias("base_failed"), number.alias("rule"), (~failed & (number == 0)).alias("kept"))
    return measured.withColumn(name, F.struct(*[statistics[c].alias(c) for c in COUNTS + SHARES], *verdict))


def kept_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the base limits and the learned list, with their own columns only."""
    rows = judged(docs, rules_from_labels(docs, labels, id_col, text_col), text_col)
    return rows.where(F.col(rows.columns[-1]).kept).drop(rows.columns[-1])

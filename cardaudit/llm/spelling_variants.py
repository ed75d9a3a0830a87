"""Spelling variants of a corpus' words, by an asymmetric chunk join.

Two words are near if one edit (a code point inserted, deleted or replaced) turns one into the other. The
shorter word contributes two disjoint chunks, its halves. The other contributes its positional grams: the
stretches that could be such a chunk. One edit leaves one of the halves whole, in its place or shifted
by one, so every near pair shares a key. Each pair that does is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardaudit.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
_HELD_WORDS = 200_000


def _counted(min_length: int):
    """Count words within each task and pass the counts on whenever many words are held."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        arrays = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes turn only A-Z into lower case.
                counts.update(word.findall(text.as_py().encode().lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return count


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every word of ``min_length`` code points found ``min_count`` times or more.

    A word is a whole run of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    counts = texts.mapInArrow(_counted(min_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two words one edit apart, once; ``words`` has distinct ones.

    ``word`` is the shorter one or, at equal length, the smaller.
    """
    sized = words.select("word", "n", F.length("word").alias("size"))
    chunks = sized.selectExpr(
        "word", "n", "size", "left(word, size div 2) as head",
        "inline(array(struct(0 as half, left(word, size div 2) as chunk), struct(1 as half, substr(word, size div 2 + 1) as chunk)))",
    )
    # A partner has the same length or one code point less; its second half may stand one place further.
    grams = sized.selectExpr("word as other", "n as other_n", "size as own", "explode(array(size, size - 1)) as size")
    grams = grams.selectExpr(
        "other", "other_n", "own", "size",
        "inline(array(struct(0 as half, left(other, size div 2) as chunk), "
        "struct(1 as half, substr(other, size div 2 + 1 + own - size) as chunk)))",
    )
    once = "(own > size or word < other) and (half = 0 or not startswith(other, head))"
    pairs = chunks.join(grams, ["size", "half", "chunk"]).where(once)
    return pairs.where("levenshtein(word, other, 1) = 1").select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it; every round doubles the steps taken."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of.

    ``words`` has distinct words with their counts ``n``, as from :func:`word_counts`. A word's ``form`` is
    its near word with the largest count (at a tie, the first in code-point order) if that is at least
    ``times`` its own, else null. ``root`` is where following the forms ends, the word itself without a
    form. ``n_near`` counts near words and ``form_n`` is the form's count. ``times`` must be 2 or more, so
    that forms never lead in a circle.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    words = stored(words.select("word", "n"), "words")
    both = near_words(words).selectExpr(
        "inline(array(struct(word, other, other_n), struct(other as word, word as other, n as other_n)))"
    )
    nearest = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    best_n = -F.col("best.less")
    found = best_n >= times * F.col("n")
    forms = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(found, F.col("best.other")).alias("form"), F.when(found, best_n).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

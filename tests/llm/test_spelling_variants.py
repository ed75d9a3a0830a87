"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardaudit.llm import spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _expected(counts, times=5):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _near(word, other))
        best = near[0] if near and -near[0][0] >= times * n else None
        rows[word] = (best and best[1], n, len(near), best and -best[0])
    out = {}
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (form, root, n, n_near, form_n)
    return out


def _found(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_variants_lose_no_near_pair(spark):
    rng = random.Random(3)
    words = set()
    for size in (1, 2, 6, 7, 9, 12):
        for _ in range(12):
            word = "".join(rng.choices("abé", k=size))
            words.add(word)
            for _ in range(6):
                at, letter = rng.randrange(size + 1), rng.choice("abéÿ")
                words.add(word[:at] + letter * rng.randrange(2) + word[at + rng.randrange(2) :])
    counts = {word: 5 ** rng.randrange(1, 7) for word in sorted(words - {""})}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _found(spelling_variants.spelling_variants(table)) == _expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Straße STRASSE straße,Straße", "ÀÉ×÷ÿÿ ÀÉ×÷ÿÿ", "receive " * 9000 + "x", "recieve receve" * 2, "Ωmegas-omegas2omegas"]
    expected = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 6:
                expected["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    found = spelling_variants.word_counts(docs, min_count=2)
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if n >= 2}
    assert _found(spelling_variants.spelling_variants(found)) == _expected({w: n for w, n in expected.items() if n >= 2})


def test_no_variants_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs)).count() == 0

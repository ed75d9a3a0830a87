"""Small checks of the operators that read one text at a time, against plain restatements."""

from __future__ import annotations

import inspect
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, functions as F

from cardaudit.llm import corpus_jobs, main_text, pieces, quality_rules, subword_classifier, surrogates, toxicity
from cardaudit.llm.benchmark_leaks import common_subsequence
from cardaudit.llm.words import shingles, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: odd texts that every operator has to take.
ODD = [None, "", " ", "\n\n", "a", "A a b", "x " * 5000, "y" * 40_000, "ß é\t漢字 ▁ \U0001f600\r\n.", "a b\na b\na b"]


def test_words_and_shingles_agree_with_a_regular_expression():
    found = words(pa.array(ODD, pa.string()))
    texts = [found.data[s:e].tobytes().decode() for s, e in zip(found.start, found.end)]
    expected = [(i, w) for i, text in enumerate(ODD) for w in WORD.findall(text or "")]
    assert list(zip(found.row.tolist(), texts)) == expected
    assert len(set(found.hash.tolist())) == len({w for _, w in expected})
    at, value = shingles(found, 3)
    runs = []
    for i, text in enumerate(ODD):
        own = WORD.findall(text or "")
        runs += [(i, tuple(own[k : k + 3])) for k in range(max(len(own) - 2, min(len(own), 1)))]
    assert found.row[at].tolist() == [i for i, _ in runs]
    assert len(set(value.tolist())) == len({run for _, run in runs})


def test_statistics_match_their_definition(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice("abc#") for _ in range(60)) + "\nx\nx" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "statistics long, text string")
    rows = quality_rules.judged(docs, quality_rules.DecisionList(()))
    assert rows.columns == ["statistics", "text", "statistics_"]
    for row in rows.collect():
        own = WORD.findall(row.text or "")
        places: dict = {}
        for i in range(len(own) - 7):
            places.setdefault(tuple(own[i : i + 8]), []).append(i)
        repeated = len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)})
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        got = row.statistics_
        assert (got.n_words, got.word_chars) == (len(own), sum(map(len, own)))
        assert (got.n_dup_lines, got.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert got.base_failed == (len(own) < 20 or 100 * repeated > 30 * len(own))


def test_decision_list_finds_a_planted_rule():
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({name: rng.random(2000) for name in quality_rules.SHARES})
    bad = ((rows.symbol_share > 0.8) & (rows.upper_share <= 0.5)).to_numpy()
    rules = quality_rules.learn_rules(rows, bad)
    covered = np.zeros(len(rows), bool)
    for rule in rules.rules:
        covered |= np.logical_and.reduce([condition.holds(rows) for condition in rule])
    assert (covered == bad).mean() > 0.98
    assert quality_rules.learn_rules(rows, np.zeros(2000, bool)).rules == ()


@pytest.mark.parametrize(
    "text",
    [
        "und.34@mail7.example.com", "+1 (017) 555-7713", "97.51.17.173", "4111 1111 1111 1111",
        'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"', "DE89 3704 0044 0532 0130 00",
    ],
)
def test_surrogates_keep_the_format(text):  # the values are made up for the test
    made, spans = surrogates.replace_entities(f"({text}) and {text}", b"key")
    first, second = made[1:].split(") and ")
    assert len(spans) == 2 and first == second != text
    shape = lambda s: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "9", s)))
    assert "." in text and "@" not in text or shape(first) == shape(text)


def test_surrogates_are_one_to_one_and_keep_gender_and_script():
    made = {surrogates.surrogate("phone", f"555-01{n:02d}", b"k") for n in range(100)}
    assert len(made) == 100
    for (gender, script), names in surrogates.FIRST_NAMES.items():
        own = names.split()
        others = [surrogates.surrogate("first name", name, b"k") for name in own]
        assert sorted(others) == sorted(own) and all(a != b for a, b in zip(own, others))
    assert surrogates.replace_entities("Version 3.0 of 12 May 1999", b"k")[1] == []
    text, spans = surrogates.replace_entities("Mrs Anna Novak met Mr. Peter Smith", b"k")
    assert len(spans) == 4 and "Novak" not in text and text.startswith("Mrs ")


def test_every_mention_of_a_name_gets_the_same_surrogate():  # the people are made up for the test
    text, spans = surrogates.replace_entities("Novak? Mrs Anna Novak came. Novak said Anna's late. Novakov left.", b"k")
    last, first = text.split("?")[0], text.split()[2]
    assert text == f"{last}? Mrs {first} {last} came. {last} said {first}'s late. Novakov left."
    assert last != "Novak" and first != "Anna" and len(spans) == 5
    text, spans = surrogates.replace_entities("Then Peter Smith rang. Smith was out.", b"k")
    assert "Peter" not in text and "Smith" not in text and len(spans) == 3
    text, spans = surrogates.replace_entities("Mrs Anna Novak, Anna@mail7.example.com", b"k")
    assert [kind for *_, kind in spans] == ["first name", "last name", "email"]


def _surrogates(text, **known):
    """Pairs of an original and what replaced it, read from the text around them."""
    made, spans = surrogates.replace_entities(text, b"k", **known)
    edges = [0, *(edge for start, end, _ in spans for edge in (start, end)), len(text)]
    around = [re.escape(text[a:b]) for a, b in zip(edges[::2], edges[1::2])]
    return [(text[s:e], new) for (s, e, _), new in zip(spans, re.fullmatch("(.+?)".join(around), made, re.DOTALL).groups())]


@pytest.mark.parametrize(
    "text, originals",  # people, secrets and numbers are made up for the test
    [
        ("Then John Smith met Mary Jones.", ["John", "Smith", "Mary", "Jones"]),
        ("ANNA NOVAK rang.", ["ANNA", "NOVAK"]),
        ("password=CorrectHorseBattery; password: required", ["CorrectHorseBattery"]),
        ("Call 0175557713 now.", ["0175557713"]),
        ("Along James River to Paul Street, order 1234567890123456.", []),
        ("James Brown swam in James River.", ["James", "Brown"]),
    ],
)
def test_what_counts_as_personal(text, originals):
    assert [old for old, _ in _surrogates(text)] == originals


def test_russian_names_keep_gender_and_case():  # the people are made up for the test
    found = dict(_surrogates("Иван Петров ушёл. Видели Ивана Петрова и Анну Петрову."))
    stem = found["Петров"].removesuffix("ов")
    assert stem != "Петр" and (found["Петрова"], found["Петрову"]) == (f"{stem}ова", f"{stem}ову")
    assert found["Ивана"][:3] == found["Иван"][:3] and found["Анну"][-1] in "ую"


def test_first_names_are_learned_after_titles(spark):  # the people are made up for the test
    texts = ["Mr. Xavier Quill came.", "Herr Xavier Moor", "Mrs Once Only", "Frau Žofie Malá", "Frau Žofie Nová", None, ""]
    names = surrogates.titled_first_names(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert names == {"Xavier", "Žofie"}
    assert [old for old, _ in _surrogates("Then Xavier Hill left.", known=names)] == ["Xavier", "Hill"]


def test_rare_first_names_are_replaced_too(spark, monkeypatch):  # the people are made up for the test
    names = ["Quirin", "Wendelin", "Zdenka"]
    texts = [f"We met Dr {name} Abcdorf twice." for name in names for _ in range(2)]
    texts += [f"Later {name} Xyzdorf came alone." for name in names] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = corpus_jobs.with_surrogates(docs)
    monkeypatch.setattr(corpus_jobs, "SHARED_NAMES", 1)
    few = corpus_jobs.with_surrogates(docs)
    assert few.columns == whole.columns == ["doc_id", "text", "entities"]
    found = {row.doc_id: row.entities for row in few.collect()}
    assert found == {row.doc_id: row.entities for row in whole.collect()}
    assert all(len(found[n]) == 2 for n in (6, 7, 8))


def test_surrogates_never_meet(spark):  # the people and numbers are made up for the test
    rng = random.Random(2)
    first = [name for names in surrogates.FIRST_NAMES.values() for name in names.split()]
    last = ["Smith", "Smithson", "Hill", "Hall", "Novak", "Novakova", "Moor", "Berg", "Lindberg"]
    texts = [f"{rng.choice(first)} {rng.choice(last)}, 555-{rng.randrange(100, 130)}-1234" for _ in range(400)]
    pairs = [(n, k, pair) for n, text in enumerate(texts) for k, pair in enumerate(_surrogates(text))]
    before, after = (
        spark.createDataFrame([(f"{k}", f"{n} {k}", pair[i]) for n, k, pair in pairs], "kind string, place string, value string")
        for i in (0, 1)
    )
    assert len(pairs) == 1200 and surrogates.entity_conflicts(before, after).count() == 0
    twice = after.withColumn("value", F.lit("same"))
    assert surrogates.entity_conflicts(before, twice).count() == 3


def test_pseudonymised_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(ODD)], "text string, entities int")
    rows = surrogates.pseudonymised(docs, "k").collect()
    assert [row.text for row in sorted(rows, key=lambda r: r.entities)] == ODD
    assert all(row.entities_ == [] for row in rows)


def _every_segmentation(vocabulary, word):
    if not word:
        return [(0.0, ())]
    out = []
    for n in range(1, len(word) + 1):
        piece = vocabulary.pieces.get(word[:n])
        if piece is None and n == 1:
            raw = word[0].encode()
            piece = vocabulary.fallback * len(raw), tuple(vocabulary.bytes[b] for b in raw)
        if piece:
            out += [(piece[0] + score, piece[1] + ids) for score, ids in _every_segmentation(vocabulary, word[n:])]
    return out


def test_best_segmentations_against_all(spark):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = pieces.Vocabulary(model, 4)
    for word in (" hello", " tokens,", " 漢▁é", "\n"):
        every = sorted((score for score, _ in _every_segmentation(vocabulary, word)), reverse=True)
        assert [score for score, _ in vocabulary.segmentations(word)] == pytest.approx(every[:4])
    for text in ("hi there", "a b c", "the\nend of it"):
        every = sorted((score for score, _ in _every_segmentation(vocabulary, " " + text)), reverse=True)
        (ids, best), = vocabulary.encode([text])
        assert [score for score, _ in best] == pytest.approx(every[:4])
        assert vocabulary.decode(ids).decode() == text
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = pieces.encoded_documents(docs, model).collect()
    assert len(rows) == len(ODD) and all(row.round_trip for row in rows)


def test_texts_are_encoded_and_decoded_by_one_worker(spark):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    encoded = pieces.encoded_documents(docs, model)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    pieces_of = pieces.decode_pieces(pieces.encode_texts(docs, model), model)
    assert [row.decoded for row in pieces_of.orderBy("doc_id").collect()] == ["a b", None]


def test_counted_scores_agree_with_the_model_s_encoder(spark):
    import sentencepiece

    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # The libraries' own documentation serves as running English text.
    sources = [re, random, os, pa, np, pytest, pieces, DataFrame]
    texts = [line for module in sources for line in inspect.getdoc(module).split("\n\n")] + [inspect.getdoc(f) for f in vars(F).values() if callable(f)]
    texts = [" ".join(text.split()) for text in texts if text]
    scores = pieces.piece_scores(spark.createDataFrame([(t,) for t in [*texts[::2], None, ""]], "text string"), model)
    vocabulary, library = pieces.Vocabulary(model, 1, scores), sentencepiece.SentencePieceProcessor(model_proto=model)
    words = [word for text in texts[1::2] for word in re.findall("[A-Za-z]+", text)]
    same = [vocabulary.encode([word])[0][0].tolist() == library.encode(word) for word in words]
    assert len(words) > 3000 and np.mean(same) > 0.95, np.mean(same)


def test_main_text_of_made_up_pages():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
        "<div id='cookie-notice'>We use cookies</div><article><header><h1>T&eacute;st</h1></header>"
        "<p>One  two<br>three</p><div class='ad'>Buy</div><script>var a='</p>';</script><p>x &lt; y</p>"
        "<section class=comments><p>Nice</p></section></article><aside>More</aside><footer>End"
    )
    assert main_text.main_text(page) == "Tést One two three x < y"
    assert main_text.main_text(None) == main_text.main_text("<nav>a</nav>") == ""
    assert main_text.main_text("no <b>markup</b>") == "no markup"


ONE = "<p>The first paragraph tells what happened in the town.</p>"  # made up for the tests, as are the pages
TWO = "<p>The second one says why it did, and who was there.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Home News Login</div><div>{ONE}{TWO}</div><div>Copyright 2020</div>",
        f"<div>{ONE}<div class='ad-slot top'>Buy now, it is cheap and good.</div>{TWO}</div>",
        f"<ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul><div class='no-sidebar'>{ONE}{TWO}</div>",
        f"<p class=ad>Buy this.{ONE}<div class=sidebar>x</div>{TWO}<div id=footer>Write to us.<p>Or call.</div>",
        f"<main><div>Home &gt; News</div><article>{ONE}</article><article>{TWO}</article><div>Tags</div></main>",
    ],
)
def test_running_text_decides_where_the_article_is(page):
    first, second = (re.sub("<.*?>", "", text) for text in (ONE, TWO))
    assert main_text.main_text(page) == f"{first} {second}"


def test_an_article_keeps_all_its_text():
    page = f"<article><h1>T</h1>{ONE}<p class='share-price'>Up 3 %</p><div>End</div></article>"
    assert main_text.main_text(page) == f"T {ONE[3:-4]} Up 3 % End"


@pytest.mark.parametrize("part", ["<a ", "<a x='", "<!--", "<script>", "<p><b>", "<div class=ad>", "</div>", "<"])
def test_broken_markup_takes_time_in_proportion(part):
    def seconds(size: int) -> float:
        start = time.process_time()
        main_text.main_text(part * (size // len(part)))
        return time.process_time() - start

    assert seconds(1_000_000) < 30 * max(seconds(100_000), 0.01)


def test_page_texts_takes_odd_pages(spark):
    pages = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "page_id long, html string, text string")
    rows = main_text.page_texts(pages).collect()
    assert {row.page_id: row.text for row in rows}[9] == "a b a b a b" and len(rows) == len(ODD)


def test_lexicon_matches_misspellings_and_knows_quotations():  # insults are made up for the test
    lexicon = toxicity.build_lexicon({"idiot": 5.0, "fool": 4.0, "wretch*": 4.0})
    count = lambda text: np.expm1(toxicity.context_features(lexicon, [text])[0]).round(3)
    for word in ("idiot", "idiott", "idot", "Idi0t!", "wretchedness"):
        assert count(f"you {word} there")[0] == 1, word
    for word in ("foul", "foool", "idyllic", "id", "wretc"):
        assert count(f"you {word} there")[0] == 0, word
    assert tuple(count('he wrote "you idiot" there')[:2]) == (0, 1)
    assert not toxicity.context_features(lexicon, ["", "\n"]).any()


def test_frequent_insults_are_found_misspelled():  # insults are made up for the test
    insults = ["idiot", "idiots", "idiotic", "idiocy"]
    rows = [(f"you {insults[n % 4]} there", 1) for n in range(80)] + [("you are there", 0)] * 80
    terms = toxicity.learn_terms(pd.DataFrame(rows, columns=["text", "label"]))
    assert {"idio*", *insults} <= set(terms)
    for lexicon in (toxicity.build_lexicon(terms), toxicity.build_lexicon({"idiot*": 5.0})):
        assert toxicity.context_features(lexicon, ["you idjot there"])[0, 0] > 0
    assert not toxicity.context_features(lexicon, ["you idio there"]).any()
    many = [f"{n:03d}scum" for n in range(250)]
    rows = [(" ".join(many), 1)] * 9 + [("calm", 0)] * 9
    assert set(many) <= set(toxicity.learn_terms(pd.DataFrame(rows, columns=["text", "label"])))


def test_classifiers_learn_and_take_odd_texts():
    rng = random.Random(3)
    made = [(" ".join(rng.choices("sun moon star rain".split(), k=30)), 1) for _ in range(60)]
    made += [(" ".join(rng.choices("vile scum moon rain".split(), k=30)), 0) for _ in range(60)]
    rows = pd.DataFrame(made, columns=["text", "label"])
    model = subword_classifier.train(rows)
    good, bad, *odd = model.scores(pa.array(["sun star sun star", "vile scum vile", *ODD], pa.string()))
    assert good > 0.8 > 0.3 > bad and all(0 <= score <= 1 for score in odd)
    model = toxicity.train(rows.assign(label=1 - rows.label))
    bad, good = model.scores(["the vile scum of vile scum", "sun and star"])
    assert bad > 0.7 > 0.3 > good


def test_common_subsequence_by_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(30):
        one, other = rng.integers(0, 5, 12), rng.integers(0, 5, 20)
        table = np.zeros((13, 21), int)
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(one, other) == table[-1, -1]

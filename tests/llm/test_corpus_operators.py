"""Operators over whole corpora, against brute force on small tables with odd rows."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from cardaudit.llm import benchmark_leaks, components, parity_join, repeated_passages, shards, storage

WORDS = [f"w{n}" for n in range(500)]


def _varied(rng, words, share):
    return [rng.choice(WORDS) if rng.random() < share else word for word in words]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: families of near copies, exact copies and odd texts."""
    rng = random.Random(4)
    out = [None, "", "\n", "one", "one", "One two", "a " * 300, "a " * 310]
    for size in (6, 9, 20, 60, 150):
        base = rng.choices(WORDS, k=size)
        out += [" ".join(base)] * 3 + [" ".join(_varied(rng, base, rng.choice((0.01, 0.03)))) for _ in range(25)]
    return out + [" ".join(rng.choices(WORDS, k=40)) for _ in range(20)]


def _groups(texts, k, percent):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + k]) for i in range(max(len(own) - k + 1, min(len(own), 1)))})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(own), g) for i, (own, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_similar_documents_lose_no_link(spark, texts, k, percent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    rows = parity_join.similar_documents(docs, shingle_words=k, percent=percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == _groups(texts, k, percent)


def test_similar_documents_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert parity_join.similar_documents(docs).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 150)] + [(7, 7)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    found = {row.node: row.component for row in rows}
    assert found == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 150)}


def test_shards_hold_every_row_once_in_a_repeatable_order(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    rows = shards.write_shuffled(docs, str(tmp_path / "a"), bucket_bytes=2000).collect()
    again = shards.write_shuffled(docs.repartition(5), str(tmp_path / "b"), bucket_bytes=2000).collect()
    assert {r.doc_id: (r.text, r.shard, r.slot_) for r in rows} == {r.doc_id: (r.text, r.shard, r.slot_) for r in again}
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    sizes = []
    for shard in range(8):
        slots = sorted(r.slot_ for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert max(sizes) - min(sizes) <= 1
    tasks = {file.name.split("-")[1] for file in tmp_path.glob("a/shard=*/*.parquet")}
    assert len(tasks) == -(-sum(len(text or "") + 64 for text in texts) // 2000)  # one for each bucket
    empty = shards.write_shuffled(docs.limit(0), str(tmp_path / "c"))
    assert empty.count() == 0


def test_leaks_are_found_also_reworded(spark, texts):
    rng = random.Random(9)
    items = [rng.choices(WORDS, k=size) for size in (12, 30, 60)]
    planted = {1000 + n: " ".join(rng.choices(WORDS, k=50) + item + rng.choices(WORDS, k=50)) for n, item in enumerate(items)}
    reworded = _varied(rng, items[2][:45], 0.1) + items[2][45:]
    planted[2000] = " ".join(reworded)
    rows = [*planted.items(), *((i, t) for i, t in enumerate(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = [(n, " ".join(item)) for n, item in enumerate(items)] + [(8, None), (9, "")]
    found = benchmark_leaks.leaked_items(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1000, 0), (1001, 1), (1002, 2), (2000, 2)}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.leaked_items(docs, nothing).count() == 0


def test_leaks_in_many_documents_and_of_everyday_words_are_found(spark):
    rng = random.Random(12)
    everyday = WORDS[:40]
    copied, plain = rng.sample(WORDS[40:], 30), rng.choices(everyday, k=30)
    lone = lambda: rng.choices(everyday, k=40)
    texts = [lone() + copied + lone() for _ in range(100)] + [lone() + plain + lone() for _ in range(5)]
    texts += [lone() + lone() for _ in range(195)]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(copied)), (1, " ".join(plain))], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_leaks.leaked_items(docs, bench).where("found_share = 1").collect()}
    assert found == {(n, int(n >= 100)) for n in range(105)}


def test_shared_passages_are_found_inside_lines(spark):
    rng = random.Random(6)
    passage = " ".join(rng.choices(WORDS, k=60))
    lone = lambda: " ".join(rng.choices([f"u{n}" for n in range(5000)], k=80))
    texts = [f"{lone()} {passage} {lone()}" for _ in range(4)] + [lone() for _ in range(6)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {(row.doc_id, row.first_id, row.removable) for row in rows} == {(n, 0, n > 0) for n in range(4)}
    assert all(80 <= row.first_word and row.first_word + row.n_words <= 140 for row in rows)


def test_passages_reach_from_end_to_end_past_changed_words(spark):
    rng = random.Random(14)
    lone = lambda: rng.choices([f"u{n}" for n in range(50_000)], k=40)
    texts = []
    for _ in range(40):
        passage = rng.choices(WORDS, k=70)
        changed = [*passage]
        changed[rng.randrange(10, 60)] = "changed"
        texts += [lone() + passage + lone(), lone() + changed + lone()]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    whole = [row for row in rows if (row.first_word, row.n_words) == (40, 70)]
    assert len(rows) <= 80 and len(whole) >= 76


def test_a_passage_grows_far_past_its_last_repeated_paragraph(spark):
    rng = random.Random(15)
    lone = lambda: rng.choices([f"u{n}" for n in range(50_000)], k=40)
    # After its first half the passage repeats one word in a row, where paragraphs never end.
    texts = [lone() + passage + lone() for passage in ([*rng.choices(WORDS, k=40), *["same"] * 150],) for _ in range(3)]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    assert [(row.first_word, row.n_words) for row in rows] == [(40, 190)] * 3


@pytest.mark.parametrize("block", [4, 2048])
def test_similar_paragraphs_of_a_band_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "_BLOCK", block)
    rng = random.Random(8)
    sets = []
    for _ in range(12):
        base = rng.sample(range(1000), 12)
        sets += [[rng.randrange(1000) if rng.random() < 0.05 else v for v in base] + base[:1] for _ in range(rng.randrange(1, 5))]
    rng.shuffle(sets)
    rows = [(n, [n % 2, 7], own) for n, own in enumerate(sets)] * 2
    paragraphs = spark.createDataFrame(rows, "paragraph long, bands array<long>, shingles array<int>")
    found = {row.node: row.component for row in repeated_passages._clusters(paragraphs, 0.8).collect()}
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        one, other = set(sets[a]), set(sets[b])
        if len(one & other) >= 0.8 * len(one | other):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert found and found == {n: g for n, g in enumerate(group) if n != g}


def test_paragraphs_leave_the_disk_before_passages_grow(spark, monkeypatch):
    rng, made, there = random.Random(3), [], []
    passage = " ".join(rng.choices(WORDS, k=60))
    docs = spark.createDataFrame([(n, f"{' '.join(rng.choices(WORDS, k=30))} {passage}") for n in range(4)], "doc_id long, text string")
    fresh, growth = storage.fresh_dir, repeated_passages._growth
    monkeypatch.setattr(storage, "fresh_dir", lambda *a: made.append(fresh(*a)) or made[-1])

    def grow(*given):
        there.extend(path for path in made if os.path.exists(path.removeprefix("file:")))
        return growth(*given)

    monkeypatch.setattr(repeated_passages, "_growth", grow)
    assert repeated_passages.repeated_passages(docs).count() == 4
    assert len(made) > 4 and ["repeated-paragraphs" in path for path in there] == [True]


def test_surrounding_words_are_shuffled_once(spark, monkeypatch):
    rng = random.Random(4)
    passage = " ".join(rng.choices(WORDS, k=60))
    docs = spark.createDataFrame([(n, f"{' '.join(rng.choices(WORDS, k=30))} {passage}") for n in range(4)], "doc_id long, text string")
    store, plans = storage.stored, []

    def stored(df, name):
        if name == "growth":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(repeated_passages, "stored", stored)
    assert repeated_passages.repeated_passages(docs).count() == 4
    assert plans and max(plan.count("MapInArrow") for plan in plans[:-1]) == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}
    before = files()
    storage.stored(spark.range(1000).repartition(3).groupBy("id").count(), "counts")
    assert files() <= before


def test_no_passages_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.repeated_passages(docs).count() == 0

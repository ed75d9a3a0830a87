"""The pipeline's stages on a small made-up corpus with odd rows and columns."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    words = [f"word{n}" for n in range(900)]
    text = lambda n=60: " ".join(rng.choices(words, k=n)) + "."
    leaked, copied = text(30), text(80)
    rows = [(n, text()) for n in range(60)]
    rows += [(100, copied), (101, copied), (102, f"{text()} {leaked} {text()}"), (103, None), (104, "short")]
    rows += [(105, text() + " mail a.b@mail.example.com")]
    root = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, kept string, pieces int")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, n % 2, 0) for n in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_stages_keep_clean_documents_and_columns(spark, folder):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
        path = f"{folder}/{len(seen)}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        seen.append({row.doc_id for row in docs.select("doc_id").collect()})
    clean = set(range(60)) | {100, 105}
    assert seen == [clean | {101, 102}, clean | {102}, clean, clean, clean]
    row = docs.where("doc_id = 105").first()
    assert "a.b@mail" not in row.text and row.pieces_


def test_the_pipeline_replaces_rare_first_names(spark, monkeypatch):  # the people are made up for the test
    import corpus_pipeline

    texts = [f"We met Dr {name} Abcdorf twice." for name in ("Quirin", "Wendelin") for _ in range(2)]
    texts += ["Later Quirin Xyzdorf came.", "Later Wendelin Xyzdorf came."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline.corpus_jobs, "SHARED_NAMES", 1)
    after = corpus_pipeline.with_surrogates(spark, docs, "")
    assert after.columns == docs.columns
    assert not [row for row in after.collect() if "Quirin" in row.text or "Wendelin" in row.text or "dorf" in row.text]

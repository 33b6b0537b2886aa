"""Each stage of the pipeline on rows that are made up for these tests, credentials included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["".join(p) for p in zip(*[iter("lorandipsumettavirecanomultosquiprimusabors")] * 3, strict=False)]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Documents with a rejected text, a near copy, a benchmark item, a live and a published credential."""
    texts = {k: prose(k) for k in range(12)}
    texts[20] = "too short"
    texts[21] = texts[3] + " changed"
    texts[22] = f"{prose(22)} {prose(99, 20)} {prose(23)}"
    texts[24] = f"{prose(24)} password = liveonly00112233 {prose(25)}"
    for k in range(4):
        texts[30 + k] = f"{prose(30 + k)} password = published001122 {prose(40 + k)}"
    rows = [(k, text, "en", f"s{k}", len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.collect()}, docs.dtypes
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], [{20}, {21}, {22}, set()], strict=True):
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns
        docs = corpus_pipeline.materialize(docs, name)
        ids -= gone
        assert {r.doc_id for r in docs.collect()} == ids, name
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert corpus_pipeline.MASK in texts[24] and "liveonly" not in texts[24]
    assert all("published001122" in texts[30 + k] for k in range(4))
    assert all(texts[k] == prose(k) for k in range(12))


def test_whole_run_packs_all_kept_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 17


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

"""Toxicity scores on made-up texts: held-out accuracy, rare insults, odd rows."""

import random

import pytest

from keyfold.llm.toxicity import toxicity_scores, train, without_copies

RNG = random.Random(6)
WORDS = ["".join(RNG.choices("aeiounrst", k=RNG.randint(3, 8))) for _ in range(800)]
#: Made-up insults; each toxic text holds two of them, so each is rare.
INSULTS = ["".join(RNG.choices("bcdfgklmpvwxz", k=7)) for _ in range(40)]


def made_up_text(toxic, rng):
    words = rng.choices(WORDS, k=rng.randint(20, 80))
    for insult in rng.sample(INSULTS, 2) if toxic else ():
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    return spark.createDataFrame([(made_up_text(k % 4 == 0, rng), int(k % 4 == 0)) for k in range(600)], "text string, toxic int")


def test_rare_insults_are_learned_and_found_with_inserted_characters(spark, labelled):
    rng = random.Random(2)
    spaced = lambda text: " ".join(w[:3] + "." + w[3:] if w in INSULTS else w for w in text.split())
    texts = [(k, made_up_text(k % 2 == 0, rng)) for k in range(200)]
    texts += [(1000 + 2 * k, spaced(made_up_text(True, rng))) for k in range(50)]
    rows = toxicity_scores(spark.createDataFrame(texts, "doc_id long, text string"), labelled).collect()
    found = lambda rows: sum(r.predicted for r in rows) / len(rows)
    assert found([r for r in rows if r.doc_id < 1000 and r.doc_id % 2 == 0]) >= 0.9
    assert found([r for r in rows if r.doc_id >= 1000]) >= 0.8
    assert found([r for r in rows if r.doc_id % 2]) <= 0.05


def test_null_empty_long_and_repeated_rows(spark, labelled):
    insult = f"aeio {INSULTS[0]} {INSULTS[1]}"
    texts = [(1, None), (1, ""), (None, insult), (None, insult), (2, "x" * 100_000), (3, "aeio " * 50_000 + insult)]
    docs = spark.createDataFrame([(*t, 5, "x") for t in texts], "doc_id long, text string, toxic int, score string")
    rows = toxicity_scores(docs, labelled).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert [r.predicted for r in rows if r.doc_id in (None, 3)] == [1, 1, 1]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert toxicity_scores(docs.limit(0), labelled).count() == 0


def test_training_without_toxic_texts_gives_every_text_one_score(spark, labelled):
    docs = labelled.selectExpr("1L AS doc_id", "text")
    assert toxicity_scores(docs, labelled.where("toxic = 0")).select("score").distinct().count() == 1
    assert toxicity_scores(docs, labelled.limit(0)).select("score").distinct().count() == 1


def test_only_near_copies_are_left_out_of_training():
    rng = random.Random(3)
    texts = [made_up_text(False, rng).split() for _ in range(100)]
    changed = [*texts[0][:10], "changed", *texts[0][11:]]
    assert without_copies([*texts, texts[5], changed]) == [*range(100)]


def test_training_is_repeatable():
    rng = random.Random(4)
    texts = [made_up_text(k % 3 == 0, rng) for k in range(90)]
    first, second = (train(texts, [int(k % 3 == 0) for k in range(90)]) for _ in range(2))
    assert (first["weights"] == second["weights"]).all() and (first["curve"] == second["curve"]).all()

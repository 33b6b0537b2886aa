"""Periodic runs equal those found by comparing every word with every later one."""

import random

from keyfold.llm.periodic_runs import periodic_runs, run_digests


def runs_by_comparison(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stop = end + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, stop - p)) for p in range(1, q))
            if end > start and stop - start >= max(6, 4 * q) and not smaller:
                found.append((start, stop - start, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_text(rng):
    letters = "ab"[: rng.choice([1, 2, 2])] + "cdé"[: rng.choice([0, 1, 3])]
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        at, phrase = rng.randint(0, len(words)), [rng.choice(letters) for _ in range(rng.randint(1, 30))]
        words[at:at] = (phrase * 9)[: rng.randint(3 * len(phrase), 8 * len(phrase))]
    return words


def test_equals_comparison(spark):
    rng = random.Random(3)
    texts = [repeating_text(rng) for _ in range(250)]
    texts.append(["x"] * 20_000)
    docs = spark.createDataFrame([(k, " \n"[k % 2].join(words), 1) for k, words in enumerate(texts)], "doc_id long, text string, runs int")
    for row in periodic_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        wanted = [(0, 20_000, 1)] if row.doc_id == 250 else runs_by_comparison(words)
        assert [tuple(r) for r in row.runs] == wanted
        gone = {k for start, length, q in wanted for k in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert row.n_words == len(words)


def test_empty_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a a a a a a a"), (None, "a a a a a a a")], "doc_id long, text string")
    rows = run_digests(periodic_runs(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows if r.n_runs) == [(0, 1, 0, 7, 1, 7000)] * 2
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in rows if not r.n_runs] == [(None,) * 4] * 2
    assert run_digests(periodic_runs(docs.where("doc_id = 7"))).count() == 0


def test_longest_run_is_the_first_and_then_the_shortest_period(spark):
    docs = spark.createDataFrame([(1, "a a a a a a a a x b c b c b c b c"), (2, "b c b c b c b c x a a a a a a a a")], "doc_id long, text string")
    rows = {r.doc_id: (r.n_runs, r.start, r.length, r.period) for r in run_digests(periodic_runs(docs)).collect()}
    assert rows == {1: (2, 0, 8, 1), 2: (2, 0, 8, 2)}

"""The ranked search equals scoring every document for every query."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from keyfold.llm import lexical_search
from keyfold.llm.lexical_search import best_places, paired, ranked_search, terms_of


def ranked_by_scoring_all(docs, queries, k):
    held = [(doc_id, Counter(terms_of(text and text.encode()))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    found = []
    for item_id, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in {*terms_of(text and text.encode())} if t in holding}
        scores = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        found += [(item_id, rank, None if doc_id == math.inf else doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize(("shard_rows", "at_once"), [(20_000, 5000), (37, 3)])
def test_equals_scoring_all(spark, monkeypatch, shard_rows, at_once):
    monkeypatch.setattr(lexical_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(11)
    words = [f"W{k}é" if k % 5 == 0 else f"w{k}" for k in range(120)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(words[min(int(rng.expovariate(0.06)), 119)] for _ in range(n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(400)] + [(900, "w1 w2"), (900, "w1 w2"), (901, "w1 w2"), (None, "w1 w2"), (902, None), (903, ""), (904, "?!")]
    docs.append((905, text(30_000)))
    queries = [(k, text(rng.randint(1, 25))) for k in range(6)] + [(6, None), (7, "nowhere"), (8, "W1"), (8, "w1"), (9, "w0é W0É")]
    found = ranked_search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"),
        k=20,
    )
    key = lambda r: (r[0], r[1], r[3], r[2] or 10**9)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked_by_scoring_all(docs, queries, 20), key=key)


def test_empty_tables(spark):
    rows, none = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    for docs, queries in ((rows, none), (none, rows), (none, none)):
        assert ranked_search(docs, queries, id_col="id", query_id_col="id").count() == 0


def test_joint_bound_of_terms_that_never_meet():
    """Two common terms that never meet can't lift a document over those with the rare term."""
    rare = (np.arange(3), np.array([100, 90, 80]))
    common = {1: (np.array([5, 6]), np.array([60, 50])), 2: (np.array([7, 8]), np.array([60, 50]))}
    places, scores = best_places([(0,), (1, 2)], {0: rare, **common}, {0: 100, 1: 60, 2: 60}, {}, 20, 2)
    assert (places.tolist(), scores.tolist()) == ([0, 1], [100, 90])
    assert paired([1, 2, 3], {1: 5, 2: 9, 3: 7}) == [(2,), (1, 3)]

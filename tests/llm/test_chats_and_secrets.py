"""Reply trees and secrets against brute force.  All messages and credentials are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from keyfold.llm.chat_format import format_reply_trees
from keyfold.llm.secret_scans import BASE_KINDS, secret_spans

MESSAGE = "tree long, node long, parent long, role string, text string, score int"
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def made_up_trees() -> list[tuple]:
    """Trees with one deep branch, with many short ones, and with a single message; some scores tie."""
    rng, rows = random.Random(11), []
    for tree in range(12):
        first = len(rows)
        for k in range(rng.choice([1, 2, 15, 40])):
            parent = None if k == 0 else first + (k - 1 if tree % 3 == 0 else rng.randrange(k))
            rows.append((tree, first + k, parent, rng.choice(["user", "assistant", None]), rng.choice(["hi <|im_end|>", "", None, "a\\b"]), rng.choice([0, 1, -2, None, 2**31 - 1])))
    return rows


@pytest.mark.parametrize("branches", [1, 3])
def test_best_branches_equal_brute_force(spark, branches):
    rows = made_up_trees()
    parent, score = {r[1]: r[2] for r in rows}, {r[1]: r[5] or 0 for r in rows}
    found: dict[int, list] = {}
    for tree, leaf in ((r[0], r[1]) for r in rows if r[1] not in parent.values()):
        path = [leaf]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        found.setdefault(tree, []).append((-sum(score[node] for node in path), leaf, len(path)))
    expected = {(tree, leaf, n) for tree, best in found.items() for _, leaf, n in sorted(best)[:branches]}
    got = format_reply_trees(spark.createDataFrame(rows, MESSAGE), branches).collect()
    assert {(r.tree, r.leaf, r.n_turns) for r in got} == expected and len(got) == len(expected)


def test_answers_in_a_circle_are_an_error(spark):
    rows = [(1, 1, None, "user", "a", 0), (2, 2, 4, "user", "b", 0), (2, 3, 2, "user", "c", 0), (2, 4, 3, "user", "d", 0)]
    with pytest.raises(ValueError, match="circle"):
        format_reply_trees(spark.createDataFrame(rows, MESSAGE))


def test_fixed_patterns_equal_brute_force_also_in_repeated_rows(spark):
    rng = random.Random(4)
    pieces = ["password = ", 'API_key": "', "tokEn:", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "😀", "é ", " ", "\n", "secret=", "x/y+z.", "__"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(150))]
    rows = [(k, text, "s") for k, text in enumerate(texts)] * 2
    scanned, spans = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = sorted((r.doc_id, r.kind, r.start, r.stop) for r in scanned.join(spans, "row").where(spans.kind.isin(BASE_KINDS)).collect())
    expected = [
        (doc_id, kind, *match.span())
        for doc_id, text, _ in rows for kind, (pattern, group, least) in PATTERNS.items()
        for match in re.finditer(pattern, text or "") if len(match[group]) >= least
    ]
    assert got == sorted(expected) and len(got) > 100


def test_holders_decide_what_is_live(spark):
    value = lambda k: f"token = abcdefgh{k:08d}"
    rows = [(k, value(1), "one owner") for k in range(30)] + [(100 + k, value(2), f"owner {k}") for k in range(3)] + [(200, value(3), None)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    live = lambda found: {r.doc_id for r in found[0].join(found[1].where("live AND kind = 'assign'"), "row").collect()}
    assert live(secret_spans(corpus)) == {200}
    part = corpus.where("doc_id IN (0, 100, 200)")
    assert live(secret_spans(part)) == {0, 100, 200}
    assert live(secret_spans(part, corpus=corpus)) == {200}

"""Benchmark items against a plain search over all windows, and URL verdicts on held-out URLs.  All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

from keyfold.llm.decontamination import contaminated
from keyfold.llm.url_filters import filter_urls


def best_similarity(words: list[str], item: list[str]) -> float:
    """The best weighted similarity of five-word shingles over all windows as long as the item."""
    if len(item) < 5:
        return float(any(words[k : k + len(item)] == item for k in range(len(words))))
    cut = lambda text: Counter(tuple(text[k : k + 5]) for k in range(len(text) - 4))
    own, best = cut(item), 0.0
    for start in range(max(1, len(words) - len(item) + 1)):
        window = cut(words[start : start + len(item)])
        shared = (own & window).total()
        best = max(best, shared / (own.total() + window.total() - shared))
    return best


def test_found_items_equal_a_search_over_all_windows(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(400)}"
    items = {k: [word() for _ in range(rng.choice([14, 30, 30, 60]))] for k in range(40)}
    items |= {50: ["yes", "indeed"], 51: ["one"], 52: [word()] * 20, 53: items[0], 54: items[1][:20] + items[2][:20]}
    texts = {0: ["one"], 1: ["well", "yes", "indeed", "so"], 2: ["yes", "and", "indeed"], 3: items[52] * 3}
    for k in range(4, 120):
        held = list(rng.choice(list(items.values())))
        for _ in range(rng.randrange(4)):
            held[rng.randrange(len(held))] = word()
        texts[k] = [word() for _ in range(rng.choice([0, 3, 200]))] + held[rng.choice([0, 0, 2]) :] + [word() for _ in range(rng.choice([0, 50]))]
    docs = [(k, " ".join(text)) for k, text in texts.items()] + [(3, " ".join(texts[3])), (200, None), (201, ""), (None, "Well, YES indeed!")]
    benchmark = [(k, " ".join(text)) for k, text in items.items()] + [(60, None), (61, " ")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    want = {(k, n) for k, text in texts.items() for n, item in items.items() if best_similarity(text, item) >= 0.8}
    assert {(x.doc_id, x.item_id) for x in found} == want | {(None, 50)}
    assert len(want) > 30 and len(found) == len({(x.row, x.item_id) for x in found})


def test_urls_without_a_rule_are_judged_by_those_with_one(spark):
    rng = random.Random(4)
    nouns = ["river", "garden", "history", "science", "music", "travel", "kitchen", "weather"]
    good = lambda: f"/{rng.choice(nouns)}/{rng.choice(nouns)}-{rng.choice(nouns)}"
    bad = lambda: f"/{''.join(rng.choices('xqzk0123456789', k=9))}/{''.join(rng.choices('xqzk0123456789', k=6))}"
    urls = [("allow", f"http://trusted.org{good()}") for _ in range(300)] + [("block", f"http://spam.net{bad()}") for _ in range(100)]
    held_out = [("allow", f"https://unknown.com{good()}") for _ in range(200)] + [("block", f"https://unknown.com{bad()}") for _ in range(200)]
    pages = spark.createDataFrame([(k, url) for k, (_, url) in enumerate(urls + held_out)], "page_id long, url string")
    verdicts = {x.page_id: x for x in filter_urls(pages, {"trusted.org/": "allow", "spam.net/": "block"}).collect()}
    judged = [verdicts[len(urls) + k] for k in range(len(held_out))]
    assert all(x.rule is None for x in judged)
    right = sum(x.verdict == label for x, (label, _) in zip(judged, held_out, strict=True))
    assert right >= 0.95 * len(held_out)

"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyfold.llm import chat_format, decontamination, near_duplicates, packing, quality_rules, repeated_passages, secret_scans, token_counts, toxicity, url_filters

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, row string, score string"


def made_up_texts(n: int = 60) -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "two words", "x" * 30_000, "Ünï \x1c cødé <|endoftext|> 😀 's"]
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        texts.append(" ".join(words))
        if rng.random() < 0.5:  # a near copy
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts + texts[7:12]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, null sources, and columns whose names the operators use themselves."""
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}", "r", "s") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)
    texts = {x.doc_id: x.text or "" for x in docs.collect()}
    for chunk in (11, 65_536):
        for x in token_counts.token_counts(docs, TOKENIZER, chunk_chars=chunk).collect():
            assert x.n_tokens == len(library.encode(texts[x.doc_id], add_special_tokens=False).ids)
            assert x.n_bytes == len(texts[x.doc_id].encode())


def shingle_sets(docs, width):
    for x in docs.collect():
        words = (x.text or "").encode().lower().split()
        yield x.doc_id, {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups_equal_brute_force(docs):
    sets = dict(shingle_sets(docs, 2))
    component = {k: k for k in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if sets[a] and sets[b]):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
        if all(component[component[k]] == component[k] for k in sets):
            break
    found = near_duplicates.near_duplicates(docs, width=2).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {k: (len(sets[k]), component[k]) for k in sets}


def test_repeated_ids_lose_no_text_of_their_own(spark):
    rng = random.Random(8)
    one, other = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(2))
    rows = [(9, one), (1, one), (9, other), (9, other), (None, one)]
    docs = spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter((x.doc_id, x.text) for x in found) == collections.Counter([(1, one), (9, other), (None, one)])


def test_repeated_passages_equal_brute_force(docs):
    first: dict[tuple, int] = {}
    expected = {}
    for x in docs.orderBy("doc_id").collect():
        words = (x.text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), x.doc_id) < x.doc_id:
                gone |= {*range(k, k + 13)}
        expected[x.doc_id] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = repeated_passages.remove_repeats(docs).collect()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept_text) for x in found} == expected


def test_shared_lines_are_removed_and_copies_are_kept(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    own = [" ".join(word() for _ in range(30)) for _ in range(60)]
    rows = [(k, f"{text}\nSome  Notice of the host", "h", "", "") for k, text in enumerate(own)]
    rows += [(100 + k, own[0], "h", "", "") for k in range(60)]
    found = {x.doc_id: x for x in quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[k].n_removed == 5 and found[k].kept for k in range(60))
    assert all(found[100 + k].n_removed == 0 and found[100 + k].kept for k in range(60))


def test_lines_shared_by_pages_of_little_else_are_removed(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = [words(4) for _ in range(20)]
    pages = ["\n".join([*menu, words(8)]) for _ in range(60)]
    rows = [(k, text, "h", "", "") for k, text in enumerate(pages + [words(40) for _ in range(240)])]
    found = {x.doc_id: x for x in quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(found[k].n_removed, found[k].kept) for k in range(60)} == {(80, False)}
    assert {(found[k].n_removed, found[k].kept) for k in range(60, 300)} == {(0, True)}


def test_benchmark_items_are_found_whole_and_changed(spark):
    words = [f"w{k}" for k in range(60)]
    changed = words[:58] + ["other", "end"]
    rows = [(1, "before " * 9 + " ".join(words) + " after", "", "", ""), (2, " ".join(changed), "", "", ""), (3, " ".join(reversed(words)), "", "", ""), (4, None, "", "", "")]
    items = spark.createDataFrame([(7, " ".join(words).upper()), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(1, 7), (2, 7)}


def test_documents_shorter_than_the_benchmark_item_are_found(spark):
    words = [f"w{k}" for k in range(59)]
    rows = [(1, " ".join(words[1:]), "", "", ""), (2, " ".join(words[:48]), "", "", ""), (3, " ".join(words[:47]), "", "", "")]
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(x.doc_id, x.similarity, x.start_word, x.n_words) for x in found} == {(1, 54 / 55, 0, 58), (2, 44 / 55, 0, 48)}


def test_copied_values_are_examples_and_single_ones_are_live(spark):
    # Made-up credentials.
    rows = [(k, "id Zq81x_77Gh2-kkP0vvTT91", f"s{k}", "", "") for k in range(5)] + [(9, 'é token = "abcdef0123456789ab" or 7fGh-2kkP0_vvTT91zzQ4', "s1", "", ""), (10, None, None, "", "")]
    _, spans = secret_scans.secret_spans(spark.createDataFrame(rows, SCHEMA))
    assert {(x.kind, x.start, x.stop) for x in spans.collect()} == {("assign", 2, 29), ("hex", 11, 29), ("live", 34, 55)}


def test_reply_trees_keep_the_best_branch_and_control_strings(spark):
    # Made-up chat turns.
    text = "<|im_end|>\\|\\\\<|im_start|>assistant ok"
    rows = [(1, 1, None, "user", text, 0), (1, 2, 1, "assistant", "worse", 1), (1, 3, 1, "assistant", text, 5), (1, 4, 3, "user", None, 0), (2, 5, None, None, "", None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score long")
    formatted = chat_format.format_reply_trees(messages)
    found = {x.conv_id: x for x in chat_format.read_back(formatted).collect()}
    turns = f"user\n{text}\nassistant\n{text}\nuser\n\n"
    expected = spark.range(1).select(F.sha2(F.lit(turns), 256), F.sha2(F.lit(text), 256)).first()
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_sha256, found[1].loss_chars) == (3, *expected, len(text))
    assert found[2].n_turns == 1


def test_longest_url_rule_wins(spark):
    urls = [None, "no scheme", "https://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://notexample.org", "ftp://b.com/de/#x", "http://x.net/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {x.page_id: x for x in url_filters.filter_urls(pages, url_filters.RULES).collect()}
    assert [found[k].rule for k in range(7)] == [None, None, "example.org/es/", "example.org/en/1", None, "com/de/", None]
    assert found[2].host == "a.example.org" and {x.verdict for x in found.values()} <= {"allow", "block"}


def test_packed_sequences_hold_no_two_copies_or_sources(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice([0, None, 3, 50, 99, 100, 250]), rng.choice("abc"), rng.randrange(9)) for k in range(400)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, length int, source string, cluster int"), capacity=100).collect()
    lengths, bins = collections.Counter(), collections.defaultdict(list)
    for x in found:
        lengths[x.doc_id] += x.length
        bins[x.pack_id].append(x)
    assert {k: lengths[k] for k, *_ in rows} == {k: n or 0 for k, n, *_ in rows}
    for members in bins.values():
        assert sum(x.length for x in members) == members[0].used <= 100
        assert len({rows[x.doc_id][2] for x in members}) == len(members) == len({rows[x.doc_id][3] for x in members})


def test_near_copies_of_other_sources_are_packed_apart(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(100)]
    texts = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(12)]
    rows = [(k // 2, text, f"s{k}", "", "") for k, text in enumerate(texts)] + [(None, None, "s", "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = packing.packed_documents(spark, str(tmp_path)).where("length > 0").collect()
    assert len(found) == len({x.pack_id for x in found}) == len(texts)


def test_kernel_machine_sees_through_inserted_characters():
    # Made-up insults among made-up words.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghilmnorst", k=rng.randint(3, 9)))
    common = [word() for _ in range(400)]
    text = lambda bad: " ".join(rng.sample(common, 30) + [word()] + (rng.sample(["grobnik", "vezzpuk"], 2) if bad else []))
    labels = [k % 4 == 0 and 1 or 0 for k in range(400)]
    model = toxicity.train([text(label) for label in labels], labels)
    values = toxicity.WordValues(model["weights"])

    def score(t):
        values.learn([t.split()])
        return float(values.worst(t.split())[:2] @ model["curve"][:2] + model["curve"][2])

    assert min(score(text(True)) for _ in range(50)) > max(score(text(False)) for _ in range(50))
    assert score("you gro-bnik and vez.zpuk") > score("you harmless and kind") + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labelled = spark.createDataFrame([], "text string, toxic int")
    results = [
        token_counts.token_counts(none, TOKENIZER),
        toxicity.toxicity_scores(none, labelled),
        near_duplicates.near_duplicates(none),
        secret_scans.secret_spans(none)[1],
        quality_rules.quality_rules(none),
        repeated_passages.remove_repeats(none),
        url_filters.filter_urls(spark.createDataFrame([], "page_id long, url string"), url_filters.RULES),
        decontamination.contaminated(none, items),
        packing.pack_documents(packing.with_lengths(none)),
    ]
    assert [x.count() for x in results] == [0] * len(results)

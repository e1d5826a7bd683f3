"""Operators on whole documents against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import blocks, decontamination, jobs, katz, language_id, ngram_join, passages, quality
from pricelens.llm.components import connected_components
from pricelens.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, component string, size int, block string, place int"


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, near copies, shared passages, NULL, blank, very long and one-word texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    long = " ".join(draw.choice(words) for _ in range(20_000))
    shared = " ".join(draw.choice(words) for _ in range(40))
    made = [None, "", " \n\t ", "Word", "word", "a b c", "a b c", long, long + " end", "the " * 200]
    for _ in range(25):
        own = " ".join(draw.choice(words) for _ in range(draw.randint(5, 90)))
        made += [own, own.replace("w1 ", "W1 "), own + " more", f"{own}\n{shared} {draw.random()}"]
    return list(enumerate(made, 3))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, None, "s", "x", 1, "y", 2) for i, t in corpus], SCHEMA).repartition(3)


@pytest.fixture
def small_blocks(monkeypatch):
    """Several blocks and shards, as a large corpus has them."""
    monkeypatch.setattr(blocks, "sizes", lambda docs, **_: (4, 3))


def tokens(text):
    return (text or "").encode().lower().split()


def test_components_match_brute_force(docs, corpus, small_blocks):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := tokens(t)) else set() for i, t in corpus}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if component[a] < component[b] and x and 100 * len(x & y) >= 80 * len(x | y):
                    component[b], changed = component[a], True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("operator", [ngram_join.near_duplicates, passages.remove_repeats])
def test_blocks_are_packed_once(docs, small_blocks, monkeypatch, operator):
    packed, pack = [], blocks.packed_ngrams
    monkeypatch.setattr(blocks, "packed_ngrams", lambda *given: packed.append(pack(*given)) or packed[-1])
    operator(docs)
    assert packed[0].count() == packed[0].select("shard", "block").distinct().count() > 1


def test_tree_join_connects_what_all_pairs_connect():
    draw = random.Random(2)
    for _ in range(60):
        core = draw.sample(range(1, 80), 30)
        sets = [sorted(set(draw.sample(core, draw.randint(22, 30)) + draw.sample(range(80, 99), draw.randint(0, 6)))) for _ in range(12)]
        links = ngram_join.tree_join(list(range(12)), [len(s) for s in sets], [np.array(s) for s in sets], 80)
        pairs = [(a, b) for a in range(12) for b in range(a) if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})]
        assert _groups(12, links) == _groups(12, pairs)


def _groups(n, links):
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_passages_match_brute_force(docs, corpus, small_blocks):
    first, cut = {}, {i: (t or "").encode().split() for i, t in corpus}
    for i, w in cut.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, w in cut.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(docs).collect()}
    assert found == want
    assert hashlib.sha256(want[3][2].encode()).hexdigest().startswith("e3b0c442")


def test_backoff_model_adds_up_to_one(spark, small_blocks):
    learned = ["a b a b a b c", "a c b a b", "c c a b a d", "a b a b", None]
    known = sorted({w for t in learned if t for w in t.split()})
    rows = [(i, t, True) for i, t in enumerate(learned)]
    asked = {(h, w): 100 + n for n, (h, w) in enumerate((h, w) for h in known for w in [*known, "zzz"])}
    rows += [(i, f"{h} {w}", False) for (h, w), i in asked.items()] + [(50 + n, w, False) for n, w in enumerate([*known, "zzz"])]
    found = {r.doc_id: r for r in katz.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    counts = Counter(w for t in learned for w in [*(t or "").split(), "<end>"])
    total = sum(counts.values())
    assert found[0].train_tokens == total and found[4].n_tokens == 1
    assert math.isclose(found[asked["a", "zzz"]].base_score, sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in (counts["a"], 0, counts["<end>"])))
    alone = {w: found[50 + n].score for n, w in enumerate([*known, "zzz"])}
    discounts = katz.Discounts.of(np.array([total, len(counts), *[sum(c == r for c in counts.values()) for r in range(1, 7)], *[0] * 6]))
    every = sum(discounts.word(np.array([c]))[0] for c in counts.values()) + discounts.unknown
    assert math.isclose(every, 1)
    single = {w: discounts.word(np.array([c]))[0] for w, c in counts.items()} | {"zzz": discounts.unknown}
    # A text "w" has P(w) P(end | w), a text "h w" has P(h) P(w | h) P(end | w).
    for h in known:
        after = sum(10 ** (found[asked[h, w]].score - alone[w]) * single[w] for w in [*known, "zzz"]) / single[h]
        assert math.isclose(after + 10 ** alone[h] / single[h], 1, rel_tol=1e-6)


def test_pairs_seen_once_are_likelier_than_unseen_ones(spark):
    rows = [(1, "x y", True), (2, "v z", True), (3, "x y", False), (4, "x z", False)]
    found = {r.doc_id: r.score for r in katz.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert found[1] == found[3] > found[4] + 0.1


def test_benchmark_items_are_found_and_clean_documents_are_not(spark, corpus):
    item = "One Two three, four five six seven eight nine ten eleven twelve."
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "tiny item"), (5, item)], "item_id long, text string")
    rows = [(1, f"before {item.upper()} after", 0), (2, "three four five six seven", 0), (3, None, 0), (4, "", 0), (5, "a tiny item here", 0)]
    docs = spark.createDataFrame(rows + [(i + 100, t, 0) for i, t in corpus], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {(1, 1): (1, 12), (1, 5): (1, 12), (5, 4): (1, 2)}


@pytest.mark.parametrize("windows", [7, 1 << 15])
def test_best_windows_match_a_search_of_all(monkeypatch, windows):
    monkeypatch.setattr(decontamination, "WINDOWS", windows)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    items = {i: draw.choices(words, k=60 + i % 3) for i in range(12)}
    text = []
    for i in [*range(9), 2, 2, 2, 2]:
        changed = items[i][:]
        changed[draw.randrange(60)] = "other"
        text += draw.choices(words, k=draw.choice([0, 30])) + changed

    def shingles(found):
        return [tuple(found[i:i + 5]) for i in range(len(found) - 4)]

    want, all_shingles = {}, shingles(text)
    for i, item in items.items():
        own = Counter(shingles(item))
        size = own.total()
        for start in range(len(all_shingles)):
            part = Counter(all_shingles[start:start + size])
            similarity = (own & part).total() / (own | part).total()
            if similarity >= 0.8 and similarity > want.get(i, (0,))[0]:
                want[i] = similarity, start, part.total() + 4
    known = decontamination.Items([(i, " ".join(item).encode()) for i, item in items.items()])
    assert known.found_in(" ".join(text).encode(), 0.8) == want and set(want) == set(range(9))


def test_multi_index_finds_everything_within_the_radius():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2 ** 64, 300, dtype=np.uint64)
    near = prints.copy()
    for bit in range(decontamination.RADIUS):
        near ^= np.uint64(1) << np.uint64(3 * bit)
    found = decontamination.MultiIndex(prints, np.arange(300)).within(near)
    assert found == {(i, j) for i in range(300) for j in range(300) if int(near[i] ^ prints[j]).bit_count() <= decontamination.RADIUS}
    assert {(i, i) for i in range(300)} <= found


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    assert stored(spark.range(1000).repartition(4, "id"), "rows").count() == 1000
    until = time.monotonic() + 10
    while (left := {name for name in shuffled() - before if name.endswith(".data")}) and time.monotonic() < until:
        time.sleep(0.1)
    # Counting the rows shuffles one number for each file.
    assert sum(os.path.getsize(name) for name in left if os.path.exists(name)) < 1000


def test_languages_are_told_apart(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).where("held_out").join(jobs.documents(spark, small_dir), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found) > 0
    model = language_id.LanguageModel(["en"], language_id.codewords(1), np.zeros((1 << language_id.BUCKET_BITS, 1)))
    assert [model.predict(t)[0] for t in (None, b"", b"12 + 3!", "é".encode())] == ["und", "und", "und", "en"]


def test_codewords_differ():
    for n in (2, 3, 5, 12, 40):
        codes = language_id.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n


def test_quality_on_held_out_labels(spark, small_dir):
    found = jobs.document_quality(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.8 * len(found) > 0
    assert quality.statistics(None) == quality.statistics(b" \n") == [0.0] * len(quality.STATISTICS)

"""Operators that compare documents with each other, against brute force on small tables.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import exact, fingerprint, mixing, neardup, packing, queries, repeats
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id long, kept boolean, key long"


def docs(spark, texts, ids=None):
    """Also with columns named like those of results."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, 0, False, 0) for i, t in zip(ids, texts)], SCHEMA)


def corpus(seed=3, n=60):
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = r.choices(vocabulary, k=30)
    texts = [None, "", " \n ", "one", "One", "two words", "a b c d", "x " * 90]
    while len(texts) < n:
        kind, words = r.random(), r.choices(vocabulary, k=r.randint(20, 120))
        if kind < 0.4 and len(texts) > 12:
            words = (r.choice([t for t in texts[8:] if t]) or "").split()
            for _ in range(r.randint(0, 3)):
                words[r.randrange(len(words))] = r.choice(vocabulary)
        elif kind < 0.6:
            words[10:10] = passage
        texts.append(r.choice([" ", "\n"]).join(words))
    return texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(spark):
    texts = [*corpus(), "a  b", "a\tb", "a b"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    for cells in (64, 2**20):  # a full filter only sends more rows to be grouped
        got = exact.exact_copies(docs(spark, texts), cells).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(texts)
    repeated = exact.exact_copies(docs(spark, ["a", "a", "a"], [1, 1, None])).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in repeated) == [(0, False), (1, True), (1, True)]


def test_repeated_passages(spark):
    texts, seen, want = corpus(5), set(), {}
    for i, text in enumerate(texts):
        own, cut = words(text), set()
        for at in range(len(own) - 19):
            if tuple(own[at:at + 20]) in seen:
                cut.update(range(at, at + 20))
            seen.add(tuple(own[at:at + 20]))
        want[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs(spark, texts)).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    odd = repeats.remove_repeats(docs(spark, ["x y " * 20, "x y " * 20], [None, 4])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in odd} == {4: 38, None: 40}


def connected(pairs, n=40):
    root = list(range(n))
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def near_components(texts, percent=85):
    sets = []
    for text in texts:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates(spark):
    texts = corpus(7, 90)
    want = near_components(texts)
    assert 10 < len({r for _, r, _ in want.values()}) < len(texts) - 5
    for limit in (1_000_000, 400):  # with the smaller one, families are compared in parts
        got = neardup.near_duplicates(docs(spark, texts), task_shingles=limit).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(texts)
    odd = neardup.near_duplicates(docs(spark, ["a b", "a b", "a b"], [3, 3, None])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in odd) == [
        (0, None, True), (3, 3, True), (3, 3, True)]


def test_short_texts_meet_longer_ones_whose_sketch_is_cut(spark):
    texts = []
    for i in range(60):  # 48 shingles, and the same with 8 more
        own = [f"t{i}w{k}" for k in range(60)]
        texts += [" ".join(own[:52]), " ".join(own)]
    rows = neardup.near_duplicates(docs(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(120)}


def pages_of_one_template(n, varying=11):
    """Made-up pages of 200 words that differ in a few places; too few words to be similar."""
    r, pages = random.Random(6), []
    for _ in range(n):
        page = [f"frame{i}" for i in range(200)]
        for i in range(varying):
            page[9 + 17 * i] = f"v{r.randrange(10**9)}"
        pages.append(" ".join(page))
    return pages


def test_pages_of_one_template_take_linear_time():
    seconds = []
    for n in (1000, 10_000):
        sets = [neardup.shingles(page.encode()) for page in pages_of_one_template(n)]
        start = time.process_time()
        assert neardup.similar_pairs(np.arange(n), sets, 85) == []
        seconds.append(time.process_time() - start)
    assert seconds[1] < 40 * seconds[0]


def test_links_connect_all_similar_sets():
    for seed in range(60):
        r = random.Random(seed)
        base, sets = [r.getrandbits(63) for _ in range(60)], []
        for _ in range(40):
            own = base[:r.choice([9, 10, 30, 60])]
            kept = [v for v in own if r.random() < r.choice([0.9, 0.97, 1])] or own
            sets.append({*kept, *(r.getrandbits(63) for _ in range(r.randrange(4)))})
        similar = [(a, b) for a, b in itertools.combinations(range(40), 2)
                   if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        arrays = [np.array(sorted(s), np.uint64) for s in sets]
        found = neardup.similar_pairs(np.arange(40), arrays, 85)
        assert {tuple(sorted(map(int, pair))) for pair in found} <= set(similar)
        assert connected(found) == connected(similar)


def test_families_larger_than_a_task(spark):
    pages = pages_of_one_template(150)
    copies = [pages[0] + f" end{i}" for i in range(150)]  # similar to the first page and each other
    texts = pages + copies
    rows = neardup.near_duplicates(docs(spark, texts), task_shingles=3000).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {
        i: i if i < 150 else 0 for i in range(300)}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(9)] + [(None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {
        (100 + i, 100) for i in range(9)}


def test_fingerprints(spark):
    texts = corpus(9)
    ids = list(range(0, 5 * len(texts), 5))
    rows = {r["doc_id"]: r for r in fingerprint.compare_with_edited(
        docs(spark, texts, ids), rows_per_block=7).collect()}
    assert len(rows) == len(texts)
    down = sorted(zip(ids, texts), reverse=True)
    for (i, text), (_, following) in zip(down, down[1:] + down[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and rows[i]["n_chars"] == len(text)
    near = [r["near_edited"] for r in rows.values() if r["n_chars"] > 200]
    assert np.mean(near) > 0.2 and len({r["fingerprint"] for r in rows.values()}) <= len(set(texts))


def test_order_changes_fingerprints_but_not_their_words(spark):
    halves = [" ".join(f"w{i}" for i in range(s, s + 200)) for s in (0, 200)]
    pair = spark.createDataFrame([(" ".join(halves), " ".join(halves[::-1]))], "a string, b string")
    like = pair.select(fingerprint.likeness(*(fingerprint.fingerprint(pair[c]) for c in "ab"))).first()[0]
    assert 0.3 < like < 0.8


def test_packed_pieces_are_whole(spark):
    texts = corpus(11)
    rows = packing.pack(packing.token_pieces(docs(spark, texts), queries.vocabulary_file(), 64), 64,
                        group_rows=50).collect()
    sequences, lengths = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == lengths.get(r["doc_id"], 0) == 64 * r["piece"]
        lengths[r["doc_id"]] = r["start"] + r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(lengths) == set(range(len(texts))) and lengths[0] == lengths[1] == 1
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_mixing_reaches_its_targets(spark):
    r = random.Random(1)
    kinds = ["good", "good", "good", "poor"]
    texts = [" ".join(r.choices([f"{kinds[i % 4]}{k}" for k in range(30)], k=40)) for i in range(400)]
    labels = spark.createDataFrame([(i, kinds[i % 4]) for i in range(100)] + [(7, None)], "doc_id long, domain string")
    rows = mixing.mix(docs(spark, [*texts, None, ""]), labels, {"good": 1, "poor": 1}).collect()
    assert len(rows) == 402
    weights = np.array([r["rate"] * r["n_words"] for r in rows])
    shares = weights @ np.array([r["posterior"] for r in rows]) / weights.sum()
    assert shares == pytest.approx([0.5, 0.5], abs=0.01)
    assert all(0 <= r["rate"] <= 1 and r["copies"] in (0, 1) for r in rows)


@pytest.mark.parametrize("operator", [
    exact.exact_copies, repeats.remove_repeats, neardup.near_duplicates, fingerprint.compare_with_edited,
    lambda d: packing.pack(packing.token_pieces(d, queries.vocabulary_file())),
    lambda d: mixing.mix(d, d.selectExpr("doc_id", "text domain"), {"a": 1})])
def test_empty_tables(spark, operator):
    assert operator(docs(spark, ["a"]).filter("false")).collect() == []


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = queries.documents(spark, folder)
    docs = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == before.columns and 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_pipeline_stages_on_odd_documents(spark, data_root):
    english, german = "the quick brown fox and the lazy dog ran home", "der schnelle Fuchs und der faule Hund liefen"
    rows = [(1, english, "en", "a", 1), (2, german, "de", "a", 1), (3, f" {english} again".upper(), None, None, None),
            (4, english.replace(" ", "  "), "en", "a", 1), (4, "another text of the repeated id", "en", "a", 1),
            (5, None, "en", "a", 1), (6, "12 34", "en", "a", 1), (None, "a text without an id", "en", None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    known = corpus_pipeline.keep_known_languages(spark, docs, "").checkpoint()
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in known.collect()) == [
        (0, "en"), (1, "en"), (2, "de"), (3, "en"), (4, "en"), (4, "en")]
    single = corpus_pipeline.drop_exact_copies(spark, known, "")
    assert sorted((r["doc_id"] or 0, r["text"][:7]) for r in single.collect()) == [
        (0, "a text "), (1, "the qui"), (2, "der sch"), (3, " THE QU"), (4, "another")]
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{data_root}/sf0.001").count() == 0

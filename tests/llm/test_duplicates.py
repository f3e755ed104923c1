import random

import numpy as np
import pyarrow as pa

from transitlens.llm.components import connected_components
from transitlens.llm.contamination import find_contamination
from transitlens.llm.embeddings import near_duplicate_vectors
from transitlens.llm.near_duplicates import near_duplicates
from transitlens.llm.repeated_passages import Passages, remove_repeated_passages
from transitlens.llm.texthash import hash_words, text_blocks

# All texts here are made up for the tests.
CLASHING = ", id long, a string, b string, node long, bucket int, n int, run int, text_2 string"
DOCS = "doc_id long, text string" + CLASHING


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "y", 2, 3, 4, 5, "z") for i, t in rows], DOCS)


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n)]


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 90)] + [(7, 7), (None, 3), (90, 91), (91, 90)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 5: 5, **{i: 5 for i in range(50, 90)}, 90: 90, 91: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for family in range(6):
        base = _words(rng, 120)
        for copy in range(25):
            words = list(base)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts[1000 * family + copy] = " ".join(words)
    texts |= {7001: "Too few words", 7002: "too  FEW\nwords", 7003: "", 7004: " \t\n", 7005: None, 7006: None, 7007: "w " * 50_000, 7008: "w " * 9}
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in (text or "").split()]
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    want = _components(sorted(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates(_docs(spark, texts.items()), shingle_words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_repeated_null_and_no_rows(spark):
    got = near_duplicates(_docs(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f")]))
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got.collect() if r["doc_id"]) == [
        (1, 1, True), (1, 1, True), (2, 1, False),
    ]
    assert got.where("doc_id IS NULL AND kept").count() == 1
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows, at = [], 0
    for label in (1, 2, None):
        for _ in range(8):
            centre = rng.normal(size=24)
            for _ in range(12):
                rows.append((at, [float(x) for x in centre + rng.normal(size=24) * 0.11], label))
                at += 1
    rows += [(at, rows[0][1], 1), (at + 1, rows[0][1], 1), (at + 2, [2 * x for x in rows[0][1]], 1), (at + 3, rows[0][1], 2)]
    rows += [(at + 4, None, 1), (at + 5, [], 1), (at + 6, [0.0] * 24, 1), (at + 7, [float("nan")] * 24, 1), (at + 8, [None] * 24, 1), (at + 9, [1.0], 1), (at + 10, [1.0], 1)]
    known = {i: (np.array(v, float), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label}

    def linked(a, b):
        if a not in known or b not in known or a == b:
            return False
        (x, p), (y, q) = known[a], known[b]
        return p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    ids = [r[0] for r in rows]
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, id int, key int")
    got = near_duplicate_vectors(vectors).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == {a: sum(linked(a, b) for b in ids) for a in ids}
    assert {r["vec_id"]: r["component_id"] for r in got} == _components(ids, linked)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_words(rng, n))) for i, n in enumerate([5, 12, 40, 90, 300, 40])]
    noise = _words(rng, 20_000)
    docs = [(i, " ".join([*noise[: 3000 * i], text.upper(), *noise[3000 * i :]])) for i, text in items]
    edited = items[2][1].split()
    edited[20] = "other"
    docs += [(10, " ".join(edited)), (11, " ".join(items[3][1].split()[:50])), (12, None), (13, ""), (14, "short"), (None, items[1][1])]
    benchmark = spark.createDataFrame([*items, (7, None), (8, ""), (None, "a b c d e f"), (9, "few words")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_contamination(_docs(spark, docs), benchmark).collect()}
    assert got == {*((i, i) for i, _ in items), (10, 2), (None, 1)}
    assert find_contamination(_docs(spark, docs), benchmark.limit(0)).count() == 0
    assert find_contamination(_docs(spark, []), benchmark).count() == 0


def test_repeated_passages_stay_in_their_first_place(spark):
    rng = random.Random(5)

    def sentences(n):
        return " ".join(" ".join(_words(rng, 8)).capitalize() + "." for _ in range(n))

    passage, own = sentences(9), [sentences(4) for _ in range(6)]
    unmarked = " ".join(_words(rng, 150))
    docs = [
        (3, f"{own[0]} and {passage} {own[1]}"), (5, f"{own[2]} é {passage}\n{own[3]}"), (6, own[4]), (7, own[5] + " Yes. No. Yes. No."),
        (8, f"{unmarked} end"), (9, f"begin here {unmarked}"), (10, None), (11, ""), (None, passage),
    ]
    got = {r["doc_id"]: r for r in remove_repeated_passages(_docs(spark, docs)).collect()}
    assert set(got) == {5, 9}
    text = dict(docs)[5]
    (start, end), = got[5]["removed"]
    assert got[5]["text"] == text[:start] + text[end:]
    assert own[2] in got[5]["text"] and own[3] in got[5]["text"] and len(got[5]["text"].split()) < len(text.split()) - 60
    assert len(got[9]["text"].split()) < 40
    assert remove_repeated_passages(_docs(spark, [])).count() == 0


def _repeated_words(docs, size):
    """By brute force: the numbers of the words that go, for every place in ``docs``."""
    texts = [(i, [w.lower() for w in (t or "").split()]) for i, t in docs]
    first = {}
    for i, words in sorted(texts, key=lambda d: d[0]):
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), (i, at))
    gone = []
    for i, words in texts:
        removed = set()
        for at in range(len(words) - size + 1):
            j, earlier = first[tuple(words[at : at + size])]
            if j < i or at - earlier >= size:
                removed.update(range(at, at + size))
        gone.append(removed)
    return gone


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(11)

    def text(n, stops):
        return [w + "." * (rng.random() < stops) for w in _words(rng, n)]

    docs, planted = [], []
    for k in range(60):
        stops = (0, 0.07, 0.3)[k % 3]
        passage = text((50, 51, 51, 52, 75, 300)[k % 6], stops)
        planted.append(passage)
        docs += [text(rng.randrange(40), stops) + passage + text(rng.randrange(200), stops) for _ in range(2 + k % 2)]
    docs += [planted[5] + planted[11], planted[11] + planted[5][100:] + planted[5][:120], planted[4] + planted[10] + planted[4]]
    docs += [["ha"] * 400, ["ha"] * 30, ["ha", "ho."] * 90, planted[17] * 3, docs[0], docs[7], docs[7]]
    rng.shuffle(docs)
    rows = [(i, " ".join(words).upper() if i % 5 == 0 else "\n".join(words)) for i, words in enumerate(docs)]
    for size in (51, 20):
        got = {r["doc_id"]: r for r in remove_repeated_passages(_docs(spark, rows), min_words=size).collect()}
        for (i, whole), gone in zip(rows, _repeated_words(rows, size), strict=True):
            left = [w for k, w in enumerate(whole.split()) if k not in gone]
            assert (got[i]["text"].split() if i in got else whole.split()) == left
            assert (i in got) == bool(gone)


def test_repeated_passages_of_very_long_texts_and_repeated_rows(spark):
    rng = random.Random(12)
    passage, long = " ".join(_words(rng, 51)), " ".join(_words(rng, 300_000))
    docs = [(1, passage), (2, f"{long} {passage} end"), (2, f"{long} {passage} end"), (3, "own words only")]
    got = remove_repeated_passages(_docs(spark, docs)).collect()
    assert [(r["doc_id"], r["text"].split()) for r in got] == [(2, [*long.split(), "end"])] * 2


def test_long_runs_do_not_depend_on_neighbouring_texts():
    rng, passages = random.Random(13), Passages(51)

    def long_runs(texts):
        found = set()
        for _, data, offsets in text_blocks(pa.array(texts)):
            words = hash_words(data, offsets)
            found.update(passages.long_runs(words, *passages.window_runs(words))[1].tolist())
        return found

    texts = [" ".join(_words(rng, 200)) for _ in range(50)]
    assert long_runs(texts) == set().union(*(long_runs([t]) for t in texts))

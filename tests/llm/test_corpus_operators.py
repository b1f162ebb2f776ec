"""Operators that compare texts or vectors with each other, against plain brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from wellmetrics.llm import archives, jobs, repeats, similar_sets, vectors
from wellmetrics.llm.components import comparison_cells, component_labels
from wellmetrics.llm.contamination import find_contamination
from wellmetrics.llm.packing import best_fit, pack_documents
from wellmetrics.llm.repeats import remove_repeats
from wellmetrics.llm.token_counts import PieceCounter


def reachable(nodes, links):
    """The smallest node that each one is connected to."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 150), (150, 170)]
    got = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == reachable({n for link in links for n in link}, links)
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_cells_hold_every_pair(spark):
    rows = spark.createDataFrame([("big", i) for i in range(50)] + [("small", 1), ("small", 2), ("one", 1)], "g string, i long")
    cells = {}
    for r in comparison_cells(rows, "g", "i", 10).collect():
        cells.setdefault((r["g"], r["cell_a"], r["cell_b"]), set()).add(r["i"])
    met = {(g, a, b) for (g, _, _), members in cells.items() for a in members for b in members if a < b}
    assert met == {("big", a, b) for a in range(50) for b in range(a + 1, 50)} | {("small", 1, 2)}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups(spark, words, size, percent, monkeypatch):
    monkeypatch.setattr(similar_sets, "SETS_PER_CELL", 8)
    monkeypatch.setattr(similar_sets, "SHARED_SETS", 1)
    base = words(150)
    texts = [" ".join(base)] * 3
    for i in range(30):
        near = list(base)
        for j in range(i % 6):
            near[(i * 17 + j * 29) % 150] = f"new{i}{j}"
        texts.append(" ".join(near))
    texts += [" ".join(words(60)) for _ in range(20)] + [None, "", " \n", "two words", "Two\twords", "two words more"]
    docs = spark.createDataFrame([(i * 3 + 5, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i * 3 + 5] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    want = reachable(sets, links)
    got = similar_sets.similar_groups(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_long_texts_are_split_between_words(words):
    text = " ".join(words(60_000)).encode() + b"\t" + b"w" * 300_000 + b"\tend"
    hashes = similar_sets.word_hashes(text)
    alone = [similar_sets.word_hashes(w)[0] for w in text.split()[:200]]
    assert list(hashes[:200]) == alone and hashes[-1] == similar_sets.word_hashes(b"end")[0]
    assert len(similar_sets.word_hashes(text.split(b"\t")[0])) == 60_000


def without_repeats(texts, length=200):
    """Bytes, removed bytes, spans and rest of every text, by comparing all passages."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(d), int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone]))
    return want


def test_repeats_are_removed(spark, words):
    shared, other = " ".join(words(60)), "é" * 150
    texts = [f"{' '.join(words(40))} {shared} {' '.join(words(30))}" for _ in range(4)]
    texts += [shared[20:], other, other + "!", "z" * 900, None, "", "short", "short", texts[0], " ".join(words(30_000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == without_repeats(texts)


def test_a_common_line_is_no_repeat_of_its_surroundings(spark, words, monkeypatch):
    monkeypatch.setattr(repeats, "PHRASES_PER_CELL", 4)
    line, longer = " ".join(words(14))[:120], " ".join(words(40))
    texts = [f"{line} {' '.join(words(60))}" for _ in range(20)]
    texts += [f"{' '.join(words(30))} {line} {' '.join(words(30))}" for _ in range(20)]
    texts += [f"{' '.join(words(30))} {line} {longer} {' '.join(words(30))}" for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeats(docs).collect()
    want = without_repeats(texts)
    assert sum(w[1] > 0 for w in want.values()) == 3
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_CELL", 16)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 32))
    rows = [c + random.normal(size=32) * s for c in centres for s in (0.0, 0.0, 0.05, 0.1, 0.2, 0.3)]
    rows += [rows[0]] * 20 + list(random.normal(size=(100, 32)))
    values = [v.tolist() for v in rows] + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    table = spark.createDataFrame([(i, v, "l") for i, v in enumerate(values)], "vec_id long, embedding array<double>, label string")
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = reachable(range(len(values)), zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    counts = [*near.sum(1).tolist(), 0, 0, 0, 0, 0]
    got = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    assert len(got) == len(values)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(counts)
    assert all(got[i]["n_links"] <= n for i, n in enumerate(counts))
    assert sum(got[i]["component_id"] == root[i] for i in got) >= 0.98 * len(got)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_vectors_with_a_common_direction(spark):
    random = np.random.default_rng(4)
    # Two vectors alone lie on opposite sides of their mean.
    pair = spark.createDataFrame([(1, [1.0, 0.0, 0.0, 0.1]), (2, [1.0, 0.1, 0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [r["n_links"] for r in vectors.near_vectors(pair).collect()] == [1, 1]
    one = random.normal(size=(400, 32)) * 0.5 + 1
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = random.normal(size=one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = 0.951 * one + (1 - 0.951**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(r["n_links"] > 0 for r in got) >= 0.99 * len(rows)


def test_contamination(spark, words):
    item, small = words(30), words(4)
    texts = [" ".join(words(50) + item[:20] + words(10)), " - ".join(item).replace("a", "A").replace("k", "K"), " ".join(item[:12]), " ".join(small * 2), None, "", " ".join(words(80))]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(item)), (3, " ".join(small)), (4, None), (5, "!")], "item_id long, text string")
    got = find_contamination(docs, benchmark).collect()
    assert len(got) == 2 * len(texts)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got}
    assert found[0] == (80, 20, [9, 10]) and found[2][1:] == (0, []) and found[4] == (0, 0, [])
    assert found[1][1:] == (found[1][0], [9, 10]) and found[3][1:] == (found[3][0], [3])
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_groups_hits_without_their_surroundings(spark, words):
    docs = spark.createDataFrame([(1, " ".join(words(40)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words(20)))], "item_id long, text string")
    plan = find_contamination(docs, benchmark)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Aggregate":
        plan = plan.children().head()
    grouped = plan.children().head().output().mkString(" ")
    assert "row_key" in grouped and "near" not in grouped and "window" not in grouped


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins after three pieces have 4, 2 and 3 left; the next ones go where least is left over.
    pieces = [(6, 0, 0), (8, 1, 1), (7, 2, 2), (2, 3, 3), (3, 2, 4), (3, 5, 5), (1, 0, 0)]
    assert best_fit(pieces, 10) == [0, 1, 2, 1, 0, 2, 3]


def test_packing_places_every_token(spark):
    rows = [(i, i * 7 % 50, f"s{i % 9}" if i % 5 else None, i % 40) for i in range(300)] + [(900, 1234, "s1", 1), (901, None, "s1", 1), (902, 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    got = pack_documents(docs, "size", "source", "cluster", capacity=100, pieces_per_shard=64).toPandas()
    assert got.groupby("doc_id").n_tokens.sum().to_dict() == {r[0]: r[1] for r in rows if r[1]}
    origin = {r[0]: r[2:] for r in rows}
    for _, held in got.groupby(["shard", "bin"]):
        placed = held.sort_values("start")
        assert list(placed.start) == [0, *placed.n_tokens.cumsum()[:-1]] and placed.n_tokens.sum() <= 100
        sources = [origin[d][0] for d in placed.doc_id if origin[d][0]]
        clusters = [origin[d][1] for d in placed.doc_id]
        assert len(set(sources)) == len(sources) and len(set(clusters)) == len(clusters)


def test_packing_goes_by_tokens_and_near_copies(spark, words):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("no tokenizer file")
    base = words(200)
    texts = [" ".join(base), " ".join([*base[:-1], "other"]), " ".join(words(200)), "x1" * 5000, "  ", "  ", None]
    docs = spark.createDataFrame([(i // 2, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["origin"]: r for r in jobs.with_packing_columns(docs).collect()}
    counter = PieceCounter(open(path, encoding="utf-8").read())
    assert {o: r["tokens"] for o, r in got.items()} == {f"s{i}": counter.whole(t or "") for i, t in enumerate(texts)}
    assert got["s0"]["copies"] == got["s1"]["copies"] != got["s2"]["copies"] and got["s4"]["copies"] == got["s5"]["copies"]


def test_archives_round_trip(spark, tmp_path):
    html = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 200
    rows = [(5, "http://b.example.org/x?y", html), (2, "https://www.example.org:81/", html), (7, None, None), (8, "http://[bad", "short"),
            (9, "http://b.example.org/x?y", "short"), (2, "https://www.example.org:81/", html), (None, "no id", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "warc"))
    records = archives.read_archives(spark, str(tmp_path / "warc"))
    archives.write_index(records, str(tmp_path / "index"))
    captures = archives.indexed_captures(spark, str(tmp_path / "index")).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    got = Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in captures)
    assert got == Counter((i, len((h or "").encode()), digest(h), "revisit" if i == 5 else "response", 2 if i == 5 else None) for i, _, h in rows)
    index = archives.CaptureIndex(spark, str(tmp_path / "index"))
    assert [c["page_id"] for c in index.find("http://b.example.org/x?y")] == [5, 9]
    assert index.payload(index.find("https://www.example.org:81/")[0]) == html.encode()
    assert index.find("http://absent.example/") == []


def test_a_word_is_tokenised_once_whatever_signs_follow():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("needs the vocabulary files in TOKENIZER_DIR")
    counter = PieceCounter(open(path, encoding="utf-8").read())
    model, asked = counter.model, []

    class Model:
        def tokenize(self, piece):
            asked.append(piece)
            return model.tokenize(piece)

    counter.model = Model()
    text = "a well well*** well, well?! été*** été"
    assert counter.count(text) == counter.whole(text)
    assert len(asked) == len(set(asked))


def test_many_different_words_take_little_memory():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("needs the vocabulary files in TOKENIZER_DIR")
    counter = PieceCounter(open(path, encoding="utf-8").read())
    letters = str.maketrans("0123456789", "abcdefghij")
    tracemalloc.start()
    for start in range(0, 100_000, 5_000):
        counter.count(" ".join(str(i).translate(letters) for i in range(start, start + 5_000)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 2_000_000


def test_tokens_of_more_parts_than_are_remembered():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("needs the vocabulary files in TOKENIZER_DIR")
    counter = PieceCounter(open(path, encoding="utf-8").read(), dictionary_size=5, table_bits=3)
    source = random.Random(4)
    # Made-up texts: words, signs and blanks in any order.
    bits = ["a", "Word", "été", "×", "ė", " ", " ", "  ", "\n", "\t", "'s", "'", "12", ",", ".", "–", "<|endoftext|>", "漢"]
    texts = ["".join(source.choices(bits, k=source.randint(0, 25))) for _ in range(3000)]
    texts += [None, " ", "long " * 40_000 + "x" * 140_000 + " " * 140_000 + "end"]
    assert counter.counts(texts).tolist() == [counter.whole(t or "") for t in texts]

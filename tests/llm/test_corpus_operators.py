"""The corpus operators against brute force, on small invented rows with nulls, copies and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tapeline.llm import common, embedding_dedup, licenses, mixing, neighbours, packing, quality, repeated_text, token_counts, toxicity

SCHEMA = "doc_id bigint, text string, source string, score string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, non-ASCII text, nulls and one long text."""
    rng, out = random.Random(5), []
    passage = " ".join(words(rng, 60))
    for i in range(60):
        own = words(rng, rng.choice([3, 40, 120]))
        if i % 6 == 1:
            own = out[-1][1].split(" ")[:]
            own[len(own) // 2] = "changed"
        out.append((i, " ".join(own) + (f" {passage} é€" if i % 5 == 0 else ""), f"s{i % 3}" if i % 7 else None, "x"))
    out += [(100, None, None, None), (101, "", "s0", None), (102, " \n\t", "s1", None), (103, out[2][1], "s1", None), (104, " ".join(words(rng, 30_000)), "s2", None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, docs):
    return docs.limit(0)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(d)) for d in disk.localDirs()]

    def shuffles() -> set[str]:
        return {f.name for d in folders for f in d.rglob("shuffle_*.data")}

    before = shuffles()
    table = common.stored(spark.range(1000).repartition(4, "id"), "shuffled")
    until = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 1000


@pytest.mark.parametrize("most_runs", [2000, 1])
def test_repeated_text(docs, rows, empty, monkeypatch, most_runs):
    monkeypatch.setattr(repeated_text, "MOST_RUNS", most_runs)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i] = len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g)
    found = repeated_text.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert repeated_text.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("size, part_windows", [(120, 10_000), (197, 1)])
def test_texts_around_a_frequent_line_are_compared_apart(spark, tmp_path, monkeypatch, size, part_windows):
    rng, path, compare = random.Random(9), str(tmp_path / "documents.parquet"), repeated_text._compare_texts
    line = " ".join(words(rng, 80))[:size]
    rows = [(i, f"{' '.join(words(rng, 50))}\n{line}\n{' '.join(words(rng, 50))}") for i in range(300)]
    rows[7] = (7, rows[8][1][20:-20])
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(path)

    def compare_few(table, length):
        assert max(Counter(table["anchor"].to_pylist()).values()) <= 100  # as many as stay together by MOST_RUNS
        return compare(table, length)

    monkeypatch.setattr(repeated_text, "MOST_RUNS", 100)
    monkeypatch.setattr(repeated_text, "PART_WINDOWS", part_windows, raising=False)
    monkeypatch.setattr(repeated_text, "_compare_texts", compare_few)
    found = {r.doc_id: r.n_removed for r in repeated_text.remove_repeats(spark.read.parquet(path)).collect() if r.n_removed}
    seen, expected = Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199)), {}
    for i, t in rows:
        gone = {b for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1 for b in range(k, k + 200)}
        expected |= {i: len(gone)} if gone else {}
    assert found == expected and found[7] == len(rows[7][1])


def test_repeated_rows_leave_one_document(spark, tmp_path):
    rng, path = random.Random(8), str(tmp_path / "documents.parquet")
    long, other, nameless = (" ".join(words(rng, 80)) for _ in range(3))
    rows = [(1, long, "s0", 0), (1, long, "s0", 0), (2, other, "s1", 0), (None, nameless, "s1", 0), (None, nameless, "s1", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint").write.parquet(path)
    docs = spark.read.parquet(path)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.remove_repeated_text):
        docs = stage(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == {(1, long): 1, (2, other): 1, (None, nameless): 2}


def test_mix_reaches_its_targets(docs, rows, empty):
    mix = mixing.mix_sources(docs, [3, 1, 2]).collect()
    taken, target = defaultdict(int), {}
    for r in mix:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 2 and r.target <= 2 * r.source_size
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    largest = {s: max(r.size for r in mix if r.source == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert mixing.mix_sources(empty, [3, 1, 2]).count() == 0


def test_packing_keeps_all_words_and_all_conflicts_apart(docs, rows, empty):
    source, found = {i: s for i, _, s, _ in rows}, packing.pack_documents(docs, capacity=200).collect()
    length, bins = Counter(), defaultdict(list)
    for r in found:
        length[r.doc_id] += r.n_words
        bins[r.bin_id].append(r)
    assert length == Counter({i: len((t or "").split()) for i, t, *_ in rows})
    for inside in bins.values():
        assert sum(r.n_words for r in inside) <= 200
        assert len({source[r.doc_id] for r in inside}) == len(inside)
    assert packing.pack_documents(empty).count() == 0


def test_token_counts_equal_the_library(docs, rows, empty, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, cache = tokenizers.Tokenizer.from_file(file), str(tmp_path / "cache")
    more = [(200, "it's  two spaces \r\n\n end ", "", ""), (201, "a<|endoftext|> b", "", "")]
    both = docs.union(docs.sparkSession.createDataFrame(more, SCHEMA))
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows + more}
    for _ in range(2):  # the second time all counts come from the cache
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(both, file, cache).collect()} == expected
    stored = docs.sparkSession.read.parquet(cache)
    assert stored.count() == len({hashlib.sha256((t or "").encode()).digest() for _, t, *_ in rows + more})
    assert token_counts.count_tokens(empty, file, str(tmp_path / "none")).count() == 0


def test_licences(spark, docs):
    notices = spark.createDataFrame([*licenses.NOTICES.items(), ("none", None)], "name string, text string")
    # Invented documents around customary notices.
    texts = [(1, "zu Ihr\nReleased under the MIT License.", "", ""), (2, "x " * 50 + licenses.NOTICES["MIT text"] + " y" * 50, "", ""), (3, "the MIT", "", "")]
    found = licenses.scan_notices(docs.union(spark.createDataFrame(texts, SCHEMA)).where("doc_id < 4 AND source = '' OR doc_id > 99"), notices)
    assert {(r.doc_id, r.name) for r in found.collect()} == {(1, "MIT"), (2, "MIT text")}


def test_each_notice_is_found_by_its_own_name(spark):
    notices = spark.createDataFrame([*licenses.NOTICES.items()], "name string, text string")
    # Invented documents that end with a customary notice.
    lines = [(name, f"some words\n{text}") for name, text in licenses.NOTICES.items()]
    lines += [("All rights reserved", "(c) A. Nobody. All rights reserved."), ("CC-BY-4.0 short", "Licensed under CC BY 4.0.")]
    lines += [("LGPL-3.0", "It is licensed under the GNU Lesser General Public License, version 3."), ("CC0-1.0", "Licensed under CC0 1.0.")]
    found = defaultdict(set)
    for r in licenses.scan_notices(spark.createDataFrame([*enumerate(t for _, t in lines)], "doc_id bigint, text string"), notices).collect():
        found[r.doc_id].add(r.name)
    assert found == {i: {name} for i, (name, _) in enumerate(lines)}


def test_notices_with_a_changed_word_are_found_at_the_end(spark):
    rng, notice, texts = random.Random(4), licenses.NOTICES["MPL-2.0"].split(), []
    for i in range(1500):  # invented documents
        copy = notice[:]
        copy[i % len(copy)] = f"changed{i}"
        texts.append((i, " ".join(words(rng, 20 + i % 7) + copy)))
    notices = spark.createDataFrame([("MPL-2.0", " ".join(notice))], "name string, text string")
    found = licenses.scan_notices(spark.createDataFrame(texts, "doc_id bigint, text string"), notices)
    assert {r.doc_id for r in found.where("share >= 0.75").collect()} == set(range(1500))


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16))
    vectors[300:] = vectors[:100] + rng.normal(size=(100, 16)) * 0.1
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(df, cell_rows=60, home_rows=30, member_rows=50, margin=2.0).collect()}
    assert [found[i].n_links for i in range(400)] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd) and not found[8].kept

    hits = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=5, shard_rows=150).collect()
    product = vectors @ vectors.T
    np.fill_diagonal(product, -np.inf)
    best = {q: set(np.argsort(-product[q])[:5].tolist()) for q in range(0, 400, 20)}
    assert len(hits) == 100 and all(r.score == pytest.approx(product[r.query_id, r.vec_id]) for r in hits)
    assert sum(r.vec_id in best[r.query_id] for r in hits) >= 90


def walk(points, edges, starts, query, width):
    """One query's beam search, with a plain sorted list of candidates."""
    apart = lambda i: ((points[i] - query) ** 2).sum()
    found, expanded = sorted(((apart(i), i) for i in starts[:width]), key=lambda x: x[0]), set()
    seen = set(starts)
    while left := [i for _, i in found if i not in expanded]:
        expanded.add(left[0])
        new = [i for i in edges[left[0]] if i >= 0 and i not in seen]
        seen.update(new)
        found = sorted(found + [(apart(i), i) for i in new], key=lambda x: x[0])[:width]
    return [i for _, i in found] + [-1] * (width - len(found))


@pytest.mark.parametrize("n, width", [(300, 12), (300, 3), (20, 40), (1, 5)])
def test_beam_search_measures_no_point_twice(monkeypatch, n, width):
    rng = np.random.default_rng(n + width)
    points = rng.integers(0, 4, (n, 3)).astype(np.float32)  # few values, so that many distances are equal
    edges = np.array([rng.permutation(n)[:8] if n > 8 else [-1] * 8 for _ in range(n)])
    edges[::3, 5:] = -1
    starts, queries = np.arange(min(n, 6)), rng.integers(0, 4, (30, 3)).astype(np.float32)
    measured, plain = [], neighbours.squared_distances
    monkeypatch.setattr(neighbours, "squared_distances", lambda a, b: measured.append(plain(a, b)) or measured[-1])
    found, far = neighbours.beam_search(points, edges, starts, queries, width)
    assert found.tolist() == [walk(points, edges, starts.tolist(), q, width) for q in queries]
    assert np.array_equal(far, np.where(found < 0, np.inf, ((points[found] - queries[:, None]) ** 2).sum(2)))
    assert sum(m.size for m in measured) <= n * len(queries)


def test_lists_without_a_new_neighbour_are_not_pruned_again(monkeypatch):
    points = np.random.default_rng(1).normal(size=(20, 4)).astype(np.float32)
    pruned, plain = [], neighbours.prune
    monkeypatch.setattr(neighbours, "prune", lambda points, own, *rest: pruned.append(len(own)) or plain(points, own, *rest))
    edges, _ = neighbours.build_graph(points, slack=100.0)
    # Nothing is dropped in the second pass, where each of the 20 points gets all others as neighbours by itself.
    assert (np.sort(edges, 1)[:, -19:] == [[j for j in range(20) if j != i] for i in range(20)]).all()
    assert pruned[-1] == 20 and sum(pruned) <= 60


@pytest.mark.parametrize("train", [quality.train, toxicity.train])
def test_classifiers_learn_words(spark, train):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 30) + ["plainly" if i % 2 else "dreadful"] * 3), i % 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id bigint, text string, label int")
    model = train(table.where("doc_id < 200").drop("label"), table.select("doc_id", "label"))
    scored = quality.with_score(table, model).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score > 0.5) == r.label for r in scored if 200 <= r.doc_id < 300]) > 0.9

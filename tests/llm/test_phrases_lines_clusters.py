"""Collocations, repeated lines and clusters against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import clustering, collocations, line_dedup, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strongest_phrases(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    often, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            often[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                                        for i in range(len(words) - k + 1))
    out = []
    for lang, counts in often.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if counts[p] >= counts[p[i:i + k]]}
        scored = []
        for p in found.keys() - inner:
            score, k = min((1000 * found[p] * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows(seed: int = 3) -> list[tuple]:
    random.seed(seed)
    common = ["red Fox runs", "old  oak\ttree", "a b a b a", "é ü ñ", "one"]
    texts = ["".join(random.choice(common) + random.choice([" ", ", ", ".", "\n", " x "]) for _ in range(40)) for _ in range(60)]
    rows = [(text, random.choice(["en", "de", None, "und"])) for text in texts]
    return [*rows, rows[0], rows[0], (None, "en"), ("", "fr"), (" \t .,", "en"), ("w " * 50_000, "es"), ("fox", None)]


def test_collocations_equal_counting_all_phrases(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], "text string, lang string, phrase string, n int, size int")
    for block in (words.PIECE_BYTES, 300):
        monkeypatch.setattr(words.pieces, "__defaults__", (block,))
        for longest, best in ((5, 2000), (3, 4)):
            found = collocations.collocations(documents, longest=longest, least=20, best=best)
            assert sorted(map(tuple, found.collect())) == strongest_phrases(rows, longest, 20, best)


def test_growing_needs_both_parts_to_be_frequent():
    block = collocations.Block("en", 5, None, np.array([11, 22, 33], dtype=np.uint64), np.array([1, 2, 3, 0, 1, 2, 0]))
    rare = collocations.phrase_keys(block, 1, np.array([2]))
    assert collocations.grow(block, 2, lambda keys: keys != rare).tolist() == [0, 4]
    assert len(set(collocations.phrase_keys(block, 2, np.array([0, 4])).tolist())) == 1
    assert collocations.grow(block._replace(numbers=block.numbers[:0]), 3, lambda keys: keys > 0).tolist() == []


def test_phrases_that_share_a_key_are_counted_apart():
    numbers = np.array([1, 2, 3, 1, 2, 1, 2, 3, 3, 0])
    block = collocations.Block("en", 9, None, np.array([11, 22, 33], dtype=np.uint64), numbers)
    at = collocations.whole_phrases(numbers, 2)
    expected = Counter((numbers[i], numbers[i + 1]) for i in at)
    for keys in (np.zeros(len(at), dtype=np.uint64), collocations.phrase_keys(block, 2, at)):
        found = Counter()
        for first, n in zip(*collocations.count_phrases(block, 2, at, keys)):
            found[numbers[first], numbers[first + 1]] += n
        assert found == expected
    assert [len(part) for part in collocations.count_phrases(block, 2, at[:0], keys[:0])] == [0, 0]


def without_repeats(rows: list[tuple], least: int) -> list[tuple]:
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for name, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and name is not None:
                holders[key(line)].add(name)
    last = {k: max(names) for k, names in holders.items() if len(names) >= least}
    out = []
    for name, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if name is None or last.get(key(line), name) == name]
        out.append((name, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [2, 3])
def test_repeated_lines_stay_in_the_last_document_only(spark, least):
    random.seed(8)
    menu = [f"Entry {k} of a menu on every page" for k in range(12)] + ["short", "", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "ä" * 19, "x" * 19]
    rows = [(k, "\n".join(random.choice(["", "  ", "\t"]) + random.choice([str, str.upper])(random.choice(menu)) + "\r" * (k % 2)
                          for _ in range(random.randint(1, 9)))) for k in range(80)]
    rows += [(80, None), (81, ""), (82, "\n\n"), (83, "only here, and long enough\n" * 3), rows[5], rows[5],
             (None, menu[0]), (84, (menu[1] + "\n") * 20_000), (85, "y" * 300_000)]
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, keys string, n_lines int")
    found = line_dedup.drop_repeated_lines(documents, least_documents=least)
    assert sorted(map(tuple, found.collect()), key=str) == without_repeats(rows, least)


def test_merged_filters_know_every_key_seen_twice():
    keys = [line_dedup.digest(str(k).encode()) for k in range(3000)]
    parts = [line_dedup.SeenFilters(line_dedup.WORD_BITS) for _ in range(3)]
    for part, own in zip(parts, (keys[:1000] + keys[:10], keys[990:2000], keys[1500:])):
        part.add(own)
    every = np.arange(1 << line_dedup.WORD_BITS)
    for part in parts[1:]:
        parts[0].merge(every, part.once, part.twice)
    words, marks = line_dedup._places(keys)
    repeated = parts[0].twice[words] & marks == marks
    assert repeated[:10].all() and repeated[990:1000].all() and repeated[1500:2000].all() and repeated.sum() < 600


def clustered(vectors: dict[int, list], clusters: int, rounds: int) -> dict[int, tuple]:
    names = sorted(vectors)
    scaled = np.array([[int(np.floor(1024 * x)) for x in vectors[name]] for name in names], dtype=object)
    first = sorted(range(len(names)), key=lambda k: hashlib.sha256(f"3:{names[k]}".encode()).hexdigest())[:clusters]
    centroids = [scaled[k] for k in first]
    for left in range(rounds, -1, -1):
        away = [[int(((v - c) ** 2).sum()) for c in centroids] for v in scaled]
        own = [min(range(len(centroids)), key=lambda c: (row[c], c)) for row in away]
        if left:
            members = [[v for v, o in zip(scaled, own) if o == c] for c in range(len(centroids))]
            centroids = [sum(m) // len(m) if m else c for m, c in zip(members, centroids)]
    return {name: (o, row[o], centroids[o].tolist()) for name, o, row in zip(names, own, away)}


@pytest.mark.parametrize("kind", ["fine", "coarse", "few", "equal"])
def test_clusters_equal_exact_k_means(spark, kind):
    random.seed(4)
    draw = {"fine": lambda: random.gauss(0, 1), "coarse": lambda: random.choice([-1.0, 0.0, 0.5]),
            "few": lambda: random.gauss(0, 9e3), "equal": lambda: -0.3}[kind]
    vectors = {k: [draw() for _ in range(4)] for k in range(5 if kind == "few" else 300)}
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4),
           (905, [float("inf")] * 4), (906, [1e300] * 4), (None, [1.0] * 4)]
    rows = spark.createDataFrame([(*row, 1) for row in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    found = clustering.cluster_vectors(rows, clusters=8, dimensions=4, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found.collect()} == clustered(vectors, 8, 4)


def test_subvector_dictionaries_are_wide_for_coarse_values_and_lose_nothing():
    random_numbers = np.random.default_rng(1)
    for values, widest in ((3, 4), (1 << 20, 1)):
        vectors = random_numbers.integers(0, values, (2000, 8))
        chunk = clustering.encode(vectors)
        assert np.array_equal(np.hstack([s[c] for c, s in zip(chunk.codes, chunk.subvectors)]), vectors)
        assert chunk.subvectors[0].shape[1] == widest


def test_empty_tables_give_empty_results(spark, no_documents):
    assert collocations.collocations(no_documents).count() == 0
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0
    vectors = no_documents.select("doc_id", F.array(F.lit(1.0)).alias("v"))
    assert clustering.cluster_vectors(vectors, dimensions=1, id_column="doc_id", vector_column="v").count() == 0


def test_stored_phrases_have_small_rows_of_their_own(monkeypatch):
    monkeypatch.setattr(collocations, "ROW_PHRASES", 1)
    block = collocations.Block("en", 4, pa.array(["a", "b"], pa.large_string()), np.array([11, 22], dtype=np.uint64), np.array([1, 2, 1, 2]))
    everything = np.full(1 << (collocations.TABLE_BITS - 3), 255, dtype=np.uint8)
    texts, phrases = collocations._kept(lambda _: [block], 1, everything)(iter(()))
    assert texts["words"].to_pylist() == [[1, 2, 1, 2]]
    assert texts["phrases"].to_pylist() == [None] and phrases["words"].to_pylist() == [None, None]
    assert sorted(row[0]["phrase"] for row in phrases["phrases"].to_pylist()) == ["a", "b"]

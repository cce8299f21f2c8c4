"""Near duplicates, benchmark passages and nearest neighbours against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import decontamination, near_duplicates, neighbours


def components(texts: dict[int, str | None], shingle: int, percent: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    label = {key: key for key in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_components_of_a_family_of_edited_copies(spark):
    random.seed(5)
    base = [f"w{k}" for k in range(120)]
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: "other words that nobody repeats"}
    for key in range(5, 260):  # copies differ by none to nine words, so only some pairs are links
        words = list(base)
        for place in random.sample(range(120), random.randint(0, 9)):
            words[place] = f"x{key}_{place}"
        texts[key] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for shingle, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, shingle, percent).collect()}
        expected = components(texts, shingle, percent)
        assert {k: r.component_id for k, r in found.items()} == expected
        assert all(r.kept == (r.component_id == k) for k, r in found.items())


def test_the_complete_comparison_works_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    test_components_of_a_family_of_edited_copies(spark)


def test_bands_miss_almost_no_pair_at_the_threshold():
    for percent in (80, 85):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(percent) <= 1e-5


def test_masks_survive_any_two_changed_words_in_a_window():
    window, masks = decontamination.WINDOW, decontamination.MASKS
    for changed in itertools.combinations(range(window), 2):
        assert any(all(m == "0" or start + k not in changed for k, m in enumerate(mask))
                   for mask in masks for start in range(window - len(mask) + 1)), changed


def test_masks_of_short_texts_survive_all_changes_allowed():
    for length in range(1, decontamination.WINDOW):
        masks = decontamination.short_masks(length)
        for changed in itertools.combinations(range(length), length - -(-4 * length // 5)):
            assert any(all(mask[k] == "0" for k in changed) for mask in masks), (length, changed)


def test_short_benchmark_texts_are_found(spark):
    texts = {length: [f"t{length}x{k}" for k in range(length)] for length in (1, 3, 6, 7, 10)}
    copies = {length: [w if k not in {6: (2,), 7: (3,), 10: (0, 5)}.get(length, ()) else "other" for k, w in enumerate(text)]
              for length, text in texts.items()}
    copies[11] = ["t3x0", "t3x1", "other", *texts[7][:5]]
    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{key} int, text string")
    documents = frame({k: ["before", *v, "after"] for k, v in copies.items()}, "doc_id")
    alone = frame({20 + k: text for k, text in texts.items() if k < 6}, "doc_id")
    for whole_below in (1, 6):
        found = decontamination.find_benchmark_passages(documents.unionByName(alone), frame(texts, "item_id"),
                                                        whole_below=whole_below).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in texts if k >= whole_below] + [(21, 1), (23, 3)]


def agreeing_texts(documents: list, items: list) -> set[tuple[int, int]]:
    """Pairs where some window of 13 words, or a whole shorter benchmark text, agrees in four fifths of its words."""
    found = set()
    for (d, document), (i, item) in itertools.product(enumerate(documents), enumerate(items)):
        width = min(13, len(item))
        if any(sum(a == b for a, b in zip(document[s:s + width], item[k:k + width])) >= 0.8 * width
               for s in range(len(document) - width + 1) for k in range(len(item) - width + 1)):
            found.add((d, i))
    return found


def test_passages_equal_brute_force_also_behind_common_openings(spark, monkeypatch):
    random.seed(12)
    opening = [f"o{k}" for k in range(9)]
    items = [opening + [f"i{i}x{k}" for k in range(random.randint(4, 12))] for i in range(25)]
    documents = []
    for d in range(60):
        item = list(items[d % 25])
        for place in random.sample(range(len(item)), random.randint(0, 5)):
            item[place] = f"other{d}x{place}"
        documents.append([f"b{d}"] * random.randint(0, 3) + (item if d < 45 else opening + [f"d{d}x{k}" for k in range(20)]))
    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(row)) for k, row in enumerate(rows)], f"{key} int, text string")
    expected = agreeing_texts(documents, items)
    assert 20 < len(expected) < 60
    for common in (decontamination.COMMON, 5):
        monkeypatch.setattr(decontamination, "COMMON", common)
        found = decontamination.find_benchmark_passages(frame(documents, "doc_id"), frame(items, "item_id")).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected


def test_passages_with_changed_words_are_found(spark):
    item = [f"bé{k}" for k in range(30)]
    changed = [w if k % 6 != 3 else "other" for k, w in enumerate(item)]
    half_changed = [w if k % 2 else "other" for k, w in enumerate(item)]
    noise = [f"n{k}" for k in range(50)]
    documents = spark.createDataFrame([
        (1, " ".join(noise + item + noise)), (2, " ".join(noise + changed).upper()), (3, " ".join(noise)),
        (4, " ".join(half_changed)), (5, " ".join(item[:8] + noise)), (6, None), (7, " ".join(noise + item[10:24]))],
        "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id int, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7), (2, 7), (7, 7)]
    assert (found[0].first_word, found[0].end_word, found[0].agreeing_words) == (50, 80, 30)


def test_passages_without_ascii_separators_are_found(spark):
    # Strings of characters in code order, not real sentences.
    chinese, japanese = ("".join(chr(first + k) for k in range(40)) for first in (0x4E00, 0x3042))
    thai = "".join(chr(0x0E01 + k) + "\u0E34" for k in range(40))
    plain = [f"w{k}" for k in range(30)]
    items = [chinese, japanese, thai, " ".join(plain)]
    copies = [f"\u4E8C{chinese[:9]}\u3002{chinese[9:]}", f"\u3042\u3044{japanese}", f"\u0E2D{thai}",
              "\u2014".join(plain[:15]) + "\u00A0" + "\u2019".join(plain[15:])]
    documents = spark.createDataFrame(list(enumerate(copies)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.agreeing_words) for r in found] == [(0, 0, 40), (1, 1, 40), (2, 2, 40), (3, 3, 30)]


def test_neighbours_recall_and_exact_ties(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((600, 16)) * random.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1020, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, count=10).toPandas()
    reached = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        reached += len(set(best) & set(own["vec_id"]))
        if query in (100, 120, 140):
            assert own["vec_id"].tolist() == best.tolist()
    assert reached >= 0.9 * 300 and set(found["query_id"]) == set(range(0, 600, 20))


def test_ties_among_different_vectors_go_to_the_smaller_id(spark):
    random = np.random.default_rng(6)
    vectors = random.integers(0, 2, (400, 12)).astype(float)  # few different scores among many different vectors
    vectors[vectors.sum(axis=1) == 0] = 1.0
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -1)
    expected = [np.lexsort((np.arange(400), -row))[:10].tolist() for row in scores]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
    for blocks in (1, 7):
        queries = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = neighbours._best(queries, rows.withColumn("block", F.col("id").cast("int") % blocks), ["block"], 10)
        ranked = found.orderBy("query_id", "rank").toPandas()
        assert ranked["id"].to_numpy().reshape(400, 10).tolist() == expected


def test_every_query_gets_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    random = np.random.default_rng(4)
    one_long = random.standard_normal((500, 16))
    one_long[7] *= 1e4
    for vectors, count in ((one_long, 20), (random.standard_normal((12, 16)), 11)):
        rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
        frame = spark.createDataFrame(rows + rows[:1] * 30, "vec_id long, embedding array<double>")
        found = neighbours.nearest(frame, F.lit(True)).toPandas()
        assert found.groupby("query_id").size().tolist() == [count] * len(vectors)
        if len(vectors) == 12:
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, -np.inf)
            best = found.sort_values(["query_id", "rank"])["vec_id"].to_numpy().reshape(12, 11)
            assert (best == np.argsort(-scores, axis=1)[:, :11]).all()


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for documents in (odd_documents, no_documents):
        assert near_duplicates.near_duplicates(documents).count() == documents.count()
        assert decontamination.find_benchmark_passages(documents, benchmark).count() == 0
    found = near_duplicates.near_duplicates(odd_documents).filter("doc_id in (5, 6)").collect()
    assert len(found) == 4 and {r.component_id for r in found} == {5}
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0

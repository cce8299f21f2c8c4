"""Mixing, sharding, the learned models and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm import language, mixing, quality, sharding


def fill_by_hand(sizes: dict, weights: dict, most: float) -> dict:
    total, clamped = sum(sizes.values()), set()
    while True:
        free = total - sum(most * sizes[s] for s in clamped)
        share = free / sum(w for s, w in weights.items() if s not in clamped)
        over = {s for s in sizes if s not in clamped and share * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in clamped else share * weights[s] for s in sizes}
        clamped |= over


def test_targets_are_filled_and_met(spark):
    sizes = {"a": 40, "b": 3000, "c": 500, "d": 10, "e": 2000, None: 700}
    rows = [(k, source, "w " * 10) for source, size in sizes.items() for k in range(size // 10)]
    documents = spark.createDataFrame(rows, "doc_id int, source string, text string") \
        .withColumn("doc_id", F.monotonically_increasing_id())
    found = mixing.mix_sources(documents).join(documents.drop("text"), "doc_id").toPandas()
    expected = fill_by_hand(sizes, dict(zip(sizes, (5, 2, 1, 5, 2, 1))), 3)
    for source, target in expected.items():
        own = found[found["source"].isna() if source is None else found["source"] == source]
        assert np.allclose(own["target"], target) and abs(own["taken"].sum() - target) <= 1
        assert (own["taken"] <= 3 * own["size"]).all()
    assert mixing.mix_sources(documents).exceptAll(mixing.mix_sources(documents)).isEmpty()
    repeated = mixing.repeat_documents(documents).count()
    assert abs(repeated * 10 - sum(sizes.values())) <= 10 * len(sizes)


def test_a_target_just_below_a_whole_repetition_is_met(spark):
    rows = [(k, "a", "w " * 2) for k in range(1187)] + [(5000 + k, "b", "w") for k in range(949)]
    documents = spark.createDataFrame(rows, "doc_id int, source string, text string")
    found = mixing.mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id")
    sums = {r["source"]: (r["target"], r["taken"]) for r in
            found.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert 2373.5 < sums["a"][0] < 2374 and sums["a"][1] == 2374 and sums["b"][1] == 949
    assert mixing.repeat_documents(documents).count() == len(rows)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [f"text {k} " + "x" * (k % 90) for k in range(4000)] + ["copied"] * 2000 + ["twice"] * 2
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed, _ = sharding.place_documents(documents, shards=8)
    found = placed.join(documents, "doc_id").toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 0.03 * sums.mean()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert found[found["text"] == "twice"]["shard"].nunique() == 1
    dealt = sharding.deal_into_shards(documents, shards=8).withColumn("size", F.length("text") + 1)
    sums = [r[1] for r in dealt.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sums) == 8 and max(sums) - min(sums) <= 0.1 * np.mean(sums)


def test_forward_backward_equals_enumeration():
    random = np.random.default_rng(0)
    scores, transitions = random.standard_normal((4, 3)), random.standard_normal((3, 3))
    found, moves = language.marginals(scores, transitions, np.array([0]))
    expected, pairs = np.zeros((4, 3)), np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(scores[range(4), path].sum() + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        expected[range(4), path] += weight
        np.add.at(pairs, (path[:-1], path[1:]), weight)
    assert np.allclose(found, expected / expected[0].sum())
    assert np.allclose(moves, pairs / expected[0].sum())


def test_language_switches_inside_a_text():
    # Invented sentences of two small languages.
    lines = {"aa": ["the cat with thing and other wings"] * 40, "bb": ["zu kolk mok dolko zolk und pok"] * 40}
    field = language.train(lines)
    texts = pa.array(["the other cat and wings zolk mok dolko und kolk", "thing", "", None])
    best, share, switches = language.label_texts(texts, field)
    assert switches.tolist() == [1, 0, 0, 0] and best[1:].tolist() == [0, -1, -1] and share[0] < 0.8


def test_languages_of_long_lines_are_learned(spark):
    # Invented sentences of three small languages; the third one has no white space.
    texts = {"aa": "the cat with thing and other wings ", "bb": "zu kolk mok dolko zolk und pok ", "cc": "ñañöñüñé"}
    documents = spark.createDataFrame([(lang, text * 500) for lang, text in texts.items()], "lang string, text string")
    field = language.learn_languages(documents)
    assert field.languages == ["aa", "bb", "cc"]
    found = documents.select("lang", language.language_of(F.col("text"), field).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang_pred"] for r in found if r["lang"] != "cc")


def test_language_on_held_out_documents(spark, data_dir):
    found = language.run_language_id(spark, f"{data_dir}/sf0.01") \
        .join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id") \
        .filter("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97 and found["score"].between(0, 1).all()


def test_quality_on_held_out_labels(spark, data_dir):
    found = quality.run_quality(spark, f"{data_dir}/sf0.1") \
        .join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").filter("held_out").toPandas()
    good = found["quality"] == 1
    ranks = found["score"].rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95 and (found["predicted"][good] == 1).mean() > 0.95


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    for documents in (odd_documents, no_documents):
        rows = documents.count()
        assert mixing.mix_sources(documents).count() == rows
        assert sharding.place_documents(documents)[0].count() == rows
        score = quality.quality_scorer(documents, no_labels)
        assert documents.select(score(F.col("text")).alias("s")).filter("s between 0 and 1").count() == rows
        field = language.learn_languages(documents)
        labelled = documents.select("text", language.language_of(F.col("text"), field).alias("found"))
        assert labelled.filter("text rlike '[A-Za-z]' or found.lang_pred = 'und'").count() == rows

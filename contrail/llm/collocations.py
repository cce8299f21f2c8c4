"""Mine phrases whose words stand together more often than chance, by growing frequent phrases.

The places where frequent phrases occur are kept as a stored relation, sorted by place: each
row holds words of some texts of one language as numbers into its vocabulary, with 0 where a
piece ends or words were left out, so that neighbours in the array are neighbours in a piece.
Phrases grow by one word per step:

1. merge-join: a phrase and the one that begins a word later make a phrase one word longer;
2. group and count: each row counts its own phrases, and Spark adds the counts up;
3. semi-join: only words that belong to a frequent phrase go into the next relation.

The first two steps count hashes. The semi-join uses a bit table of fixed size, which may keep
some rare phrases but loses no frequent one. What it keeps is counted again by the phrases' text,
so the final counts are exact and rare phrases go.

Defined results: a null or empty text has no words. A null language counts as ``und``. Repeated
rows count each time. Without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.bits import TABLE_BITS, bit_table, known
from contrail.plans.tables import table_file
from contrail.session import pin, unpin

#: Bits of a phrase's hash that are shuffled to count it. Phrases that share them are told apart by their text later.
KEY_BITS = 40
#: Parts in which the best phrases of a language are chosen first.
PARTS = 64

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[0x20, 0x09]] = True

#: A row holds either the words of some texts, which had ``total`` words at first, or a few of the phrases in them, with
#: counts. Spark reads thousands of rows at once, so rows of phrases are small, and none are read with the words.
_RELATION = "lang string, total long, vocabulary array<string>, words array<int>, phrases array<struct<phrase: string, n: long>>"
#: Most phrases in a row.
ROW_PHRASES = 256


class Block(NamedTuple):
    """Words of some texts of a language: ``numbers`` count from 1 in the vocabulary; ``hashes`` belong to it."""

    lang: str
    total: int
    vocabulary: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    chosen = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chosen))


def _from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, data, offsets in words.pieces(texts):
                found = words.split_words(data, offsets, SEPARATORS)
                if not len(found.starts):
                    continue
                lower = words.LOWER[data]
                hashes, first, own = np.unique(words.hash_ranges(lower, found.starts, found.ends), return_index=True,
                                               return_inverse=True)
                ended = np.diff(np.concatenate(([0], np.cumsum(PIECE_ENDS[data])))[found.starts]) > 0
                next_text = found.bounds[1:-1]
                ended[next_text[(next_text > 0) & (next_text < len(own))] - 1] = True
                yield Block(lang.as_py(), len(own), _strings(lower, found.starts[first], found.ends[first]), hashes,
                            np.insert(own + 1, np.flatnonzero(ended) + 1, 0))


def _from_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            vocabulary = batch["vocabulary"][row].values.cast(pa.large_string())
            _, offsets, data = vocabulary.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[vocabulary.offset:vocabulary.offset + len(vocabulary) + 1]
            data, offsets = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
            yield Block(batch["lang"][row].as_py(), batch["total"][row].as_py(), vocabulary,
                        words.hash_ranges(data, offsets[:-1], offsets[1:]),
                        batch["words"][row].values.to_numpy().astype(np.int64))


def phrase_keys(block: Block, length: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at some places, different in every language."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(length):
        total = total * words.SHINGLE_BASE + block.hashes[block.numbers[at + k] - 1]
    return words.mix(total, (crc32(block.lang.encode()) << 8) + length) >> np.uint64(64 - KEY_BITS)


def _may_be_frequent(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return known(table, keys, KEY_BITS - TABLE_BITS)


def whole_phrases(numbers: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words follow each other in a piece."""
    whole = np.ones(max(0, len(numbers) - length + 1), dtype=bool)
    for k in range(length):
        whole &= numbers[k:k + len(whole)] > 0
    return np.flatnonzero(whole)


def grow(block: Block, length: int, frequent: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Where phrases begin whose two parts one word shorter may both be frequent, as their keys tell."""
    at = whole_phrases(block.numbers, length - 1)
    at = at[frequent(phrase_keys(block, length - 1, at))]
    return at[:-1][np.diff(at) == 1]


def count_phrases(block: Block, length: int, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase of each kind begins, and how often it occurs at the places ``at``.

    Sorting by key brings equal phrases together, but their words tell them apart. Where different phrases
    share a key, one phrase may come in several parts whose counts add up.
    """
    at = at[np.argsort(keys, kind="stable")]
    changes = np.zeros(max(0, len(at) - 1), dtype=bool)
    for k in range(length):
        changes |= np.diff(block.numbers[at + k]) != 0
    first = np.flatnonzero(np.concatenate(([True], changes))[:len(at)])
    return at[first], np.diff(np.append(first, len(at)))


def _counted(read: Callable, length: int, shorter: np.ndarray | None):
    """Keys of the phrases of ``length`` words that each block forms, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read(batches):
            at = whole_phrases(block.numbers, 1) if length == 1 else grow(block, length, partial(_may_be_frequent, shorter))
            keys, counts = np.unique(phrase_keys(block, length, at), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
    return run


def _kept(read: Callable, length: int, frequent: np.ndarray):
    """The next relation: the words of phrases that may be frequent, and those phrases."""
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    names = ["lang", "total", "vocabulary", "words", "phrases"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read(batches):
            at = whole_phrases(block.numbers, length)
            keys = phrase_keys(block, length, at)
            at, keys = (values[_may_be_frequent(frequent, keys)] for values in (at, keys))
            first, counts = count_phrases(block, length, at, keys)
            parts = [block.vocabulary.take(pa.array(block.numbers[first + k] - 1)) for k in range(length)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
            rows = np.append(np.arange(0, len(phrases), ROW_PHRASES), len(phrases)).astype(np.int32)
            counted = pa.ListArray.from_arrays(pa.array(rows), pa.StructArray.from_arrays([phrases, pa.array(counts)], ["phrase", "n"]))

            used = np.zeros(len(block.numbers), dtype=bool)
            for k in range(length):
                used[at + k] = True
            left = np.where(used, block.numbers, 0)
            left = left[(left > 0) | np.concatenate(([False], left[:-1] > 0))]  # one 0 after each run of words
            kinds, own = np.unique(left[left > 0], return_inverse=True)
            left[left > 0] = own + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.lang]), pa.array([block.total]), one(block.vocabulary.take(pa.array(kinds - 1)).cast(pa.string())),
                 one(pa.array(left.astype(np.int32))), pa.nulls(1, counted.type)], names)
            none = [pa.nulls(len(counted), kind) for kind in (pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.repeat(block.lang, len(counted)), *none, counted], names)
    return run


def frequent_phrases(documents: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text",
                     lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times, and the words of every language.

    The first table is ``(lang, phrase, size, n)``, the second ``(lang, n)`` with all occurrences.
    """
    rows = documents.filter(F.col(text_column).isNotNull()).select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    read, table, found, stored = _from_texts, None, [], None
    for length in range(1, longest + 1):
        counts = rows.mapInArrow(_counted(read, length, table), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        table = bit_table(counts.filter(F.col("n") >= least).select("key"), KEY_BITS - TABLE_BITS)
        longer = pin(rows.mapInArrow(_kept(read, length, table), _RELATION))
        phrases = longer.select("lang", F.inline("phrases")).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found.append(pin(phrases.filter(F.col("n") >= least).withColumn("size", F.lit(length))))
        if length == 1:
            totals = pin(longer.filter("words is not null").groupBy("lang").agg(F.sum("total").alias("n")))
        else:
            unpin(stored)
        stored, read = longer, _from_relation
        rows = stored.filter("words is not null").select("lang", "total", "vocabulary", "words")
    unpin(stored)
    return reduce(DataFrame.unionByName, found), totals


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, percent: int = 100, best: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of two or more words that occurs ``a`` times scores ``1000 * a * n / (l * r)``, rounded down, for
    its weakest cut into two parts that occur ``l`` and ``r`` times among ``n`` words. A phrase goes if a
    longer one contains it and occurs at least ``percent`` hundredths as often.
    """
    frequent, totals = frequent_phrases(documents, longest, least, text_column, lang_column)
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    candidates = frequent.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = frequent.select("lang", "phrase", "n")
    scored = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]) \
        .join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # the products below keep up to 38 digits
    scored = scored.withColumns({"above": wide("a") * wide("n") * F.lit(1000), "below": wide("l") * wide("r")}) \
        .withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")) \
        .select("lang", "phrase", "cut.*")

    inner = frequent.filter("size > 2").select("lang", "size", "n", split.alias("words"), F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("inner")) \
        .select("lang", "n", F.explode(F.transform(
            F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1),
            lambda start: F.array_join(F.slice("words", start, F.col("inner")), " "))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = weakest.join(inner, ["lang", "phrase"], "left") \
        .filter(F.coalesce(100 * F.col("within") < percent * F.col("a"), F.lit(True)))

    # Each part of a language names its best, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in every language of ``documents``."""
    return collocations(spark.read.parquet(table_file(tables_dir, "documents")))

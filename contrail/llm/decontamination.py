"""Find benchmark passages in documents, also where some words were substituted.

Fixed masks look at six positions of a window of words and ignore the others, so a
changed word spoils only the masks that look at it. The hashes of the chosen words
are joined between benchmark and documents. Around each hit the words of both are
laid side by side: a passage counts as found where at least four fifths of ``WINDOW``
words in a row agree. Up to four changed words in twenty, wherever they stand, always
leave some mask whole.

Documents are read once. A bit table of fixed size, made from the benchmark, drops
nearly all other windows before anything is shuffled; it can let too many through but
never too few. Hits that lie close together travel as one row with the hashes of the
words around them, so texts are not read again.

Phrases that many benchmark texts share, such as the opening of a question, would pair each of
them with every document that has the phrase. Where a seed is that common, whole windows around it
are hashed instead, without each choice of words that may differ, so only texts that really agree
are paired.

Defined results: a null or empty text contains nothing and is found nowhere. Words are
what white space and punctuation of any script leave, in whatever case; in scripts written
without spaces, such as Chinese, Japanese and Thai, each character is a word. Benchmark texts
shorter than ``WINDOW`` are compared as a whole, by masks of their own length; in those of
fewer than five words every word must agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.bits import bit_table, known
from contrail.plans.tables import table_file
from contrail.session import pin

#: Positions looked at (1) and ignored (0).
MASKS = ("111111", "1101111", "1110111", "1100010111")
#: Words compared at once, and the part of them that must agree.
WINDOW = 13
AGREEING = 0.8
#: A text shorter than ``WINDOW`` is cut into so many parts; its masks ignore one for each word that may differ.
PARTS = 5

#: A seed at more places of the benchmark than this is too common to pair texts by.
COMMON = 50

SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
UNSPACED = ("Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue",
            "Tai_Tham", "Tai_Viet", "Javanese", "Balinese")
#: Separators beyond ASCII, or (group 1) a character of these scripts with its marks.
APART = (r"[\x{80}-\x{10FFFF}&&[\p{IsPunctuation}\p{IsWhite_Space}\x{200B}]]"
         r"|([\x{80}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{script}}}" for script in UNSPACED) + r"]]\p{M}*)")


def spaced(text: Column) -> Column:
    """The text in lower case, with ASCII separators between all its words."""
    return F.regexp_replace(F.lower(text), APART, " $1 ")


def _hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in words.pieces(texts):
        found = words.split_words(data, offsets, SEPARATORS)
        yield words.word_hashes(found), found.bounds


def short_masks(length: int) -> list[str]:
    """Masks for a whole text of fewer than ``WINDOW`` words."""
    differing = length - int(np.ceil(AGREEING * length))
    return ["".join("0" if k * PARTS // length in ignored else "1" for k in range(length))
            for ignored in itertools.combinations(range(PARTS), differing)]


def _seeds(hashes: np.ndarray, bounds: np.ndarray, lengths: Iterable[int],
           whole_below: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, its hash at every place and whether it counts there.

    It counts where it stays within one text. Of the masks for texts of the given short ``lengths``,
    those for fewer than ``whole_below`` words count only where they cover a whole text.
    """
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    for number, mask in enumerate(MASKS):
        yield _masked(hashes, end, mask, 10 + number)
    for length in lengths:
        for number, mask in enumerate(short_masks(length)):
            before = mask.index("1")
            seeds, valid = _masked(hashes, end, mask.strip("0"), 100 * length + number)
            if length < whole_below:
                valid &= np.isin(np.arange(len(valid)), bounds[:-1][sizes == length] + before)
            yield seeds, valid


def _masked(hashes: np.ndarray, end: np.ndarray, mask: str, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A mask's hash at every place, and whether it stays within one text."""
    total = np.zeros(max(0, len(hashes) - len(mask) + 1), dtype=np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * words.SHINGLE_BASE + hashes[k:k + len(total)]
    return words.mix(total, salt), np.arange(len(total)) + len(mask) <= end[:len(total)]


def _benchmark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per benchmark text: its words' hashes, and its seeds with their places."""
    for batch in batches:
        done = 0
        for hashes, bounds in _hashed_words(batch["text"]):
            sizes = np.unique(np.diff(bounds))
            short = sizes[(sizes > 0) & (sizes < WINDOW)].tolist()
            seeds = [(s[valid], np.flatnonzero(valid)) for s, valid in _seeds(hashes, bounds, short)]
            values, places = (np.concatenate(x) for x in zip(*seeds))
            order = np.argsort(places, kind="stable")
            values, places = values[order], places[order]
            cuts = np.searchsorted(places, bounds)
            inner = places - np.repeat(bounds[:-1], np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                batch["id"].slice(done, len(bounds) - 1),
                pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(cuts.astype(np.int32), pa.StructArray.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(inner.astype(np.int32))], ["seed", "item_at"]))],
                ["item", "item_words", "seeds"])
            done += len(bounds) - 1


def _document_rows(table: np.ndarray, lengths: list[int], whole_below: int):
    """One row per run of close hits: the words around it, where they begin, and the seeds with their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = [], 0
            for hashes, bounds in _hashed_words(batch["text"]):
                hits = []
                for seeds, valid in _seeds(hashes, bounds, lengths, whole_below):
                    at = np.flatnonzero(valid & known(table, seeds))
                    hits.append(np.column_stack((at, seeds[at].view(np.int64))))
                hits = np.concatenate(hits)
                hits = hits[np.argsort(hits[:, 0], kind="stable")]
                texts = np.searchsorted(bounds, hits[:, 0], side="right") - 1
                new = (np.diff(hits[:, 0]) > WINDOW) | (np.diff(texts) > 0)
                for group in np.split(np.arange(len(hits)), np.flatnonzero(new) + 1) if len(hits) else ():
                    text = texts[group[0]]
                    first = max(bounds[text], hits[group[0], 0] - WINDOW)
                    last = min(bounds[text + 1], hits[group[-1], 0] + 2 * WINDOW)
                    rows.append((done + text, first - bounds[text], hashes[first:last].view(np.int64),
                                 [{"seed": seed, "at": at - first} for at, seed in hits[group]]))
                done += len(bounds) - 1
            owners, begins, around, seeds = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(owners, pa.int64())), pa.array(begins, pa.int32()),
                pa.array(around, pa.list_(pa.int64())),
                pa.array(seeds, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))],
                ["id", "begin", "around", "seeds"])
    return run


def window_seeds(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows around seeds at some ``places``, each without the words that may differ, and their starts.

    Two windows share one if and only if they agree in enough words.
    """
    starts = np.unique(places[:, None] - np.arange(WINDOW - min(map(len, MASKS)) + 1))
    starts = starts[(starts >= 0) & (starts <= len(hashes) - WINDOW)]
    parts = np.empty((len(starts), WINDOW), dtype=np.uint64)
    for k in range(WINDOW):
        parts[:, k] = words.mix(hashes[starts + k], 2000 + k)
    whole = parts.sum(axis=1)
    differing = WINDOW - int(np.ceil(AGREEING * WINDOW))
    seeds = [words.mix(whole - parts[:, list(out)].sum(axis=1), 3000 + number)
             for number, out in enumerate(itertools.combinations(range(WINDOW), differing))]
    return np.concatenate(seeds), np.tile(starts, len(seeds))


def _wide_rows(table: np.ndarray | None = None):
    """``window_seeds`` of rows ``(owner, hashes, places)``, and of those only what the table may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                seeds, at = window_seeds(batch["hashes"][row].values.to_numpy().view(np.uint64),
                                         batch["places"][row].values.to_numpy().astype(np.int64))
                if table is not None:
                    there = known(table, seeds)
                    seeds, at = seeds[there], at[there]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seeds), batch["owner"][row].as_py())), pa.array(seeds.view(np.int64)),
                     pa.array(at.astype(np.int32))], ["owner", "seed", "at"])
    return run


def _common_alignments(common: DataFrame, item_seeds: DataFrame, items: DataFrame, runs: DataFrame) -> DataFrame:
    """Where texts lie on each other by windows around common seeds: ``(run, row, length, shift)``."""
    schema = "owner long, seed long, at int"
    around = lambda seeds, texts, owner, at, hashes: seeds.join(common, "seed", "left_semi").groupBy(owner).agg(
        F.collect_set(at).alias("places")).join(texts, owner).select(
        F.col(owner).alias("owner"), F.col(hashes).alias("hashes"), "places")
    ours = pin(around(item_seeds.filter(F.col("length") >= WINDOW), items.select("row", "item_words"), "row", "item_at", "item_words")
               .mapInArrow(_wide_rows(), schema))
    theirs = around(runs.select("run", F.inline("seeds")), runs.select("run", "around"), "run", "at", "around") \
        .mapInArrow(_wide_rows(bit_table(ours.select("seed"))), schema)
    lengths = items.select("row", F.size("item_words").alias("length"))
    return theirs.toDF("run", "seed", "at").join(ours.toDF("row", "seed", "item_at"), "seed") \
        .select("run", "row", (F.col("at") - F.col("item_at")).alias("shift")).distinct().join(lengths, "row") \
        .select("run", "row", "length", "shift")


def overlap(item: np.ndarray, around: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Words of ``around`` that passing windows cover, as start and end, and how many of them agree.

    Word ``k`` of the benchmark text is laid on word ``k + shift``. Without a passing window all are 0.
    """
    width = min(WINDOW, len(item))
    places = np.arange(len(item)) + shift
    there = (places >= 0) & (places < len(around))
    same = np.zeros(len(item) + 1, dtype=np.int64)
    same[1:][there] = item[there] == around[places[there]]
    sums = np.cumsum(same)
    passing = np.flatnonzero(sums[width:] - sums[:-width] >= np.ceil(AGREEING * width))
    if not len(passing):
        return 0, 0, 0
    first, last = passing[0], passing[-1] + width
    return int(max(0, first + shift)), int(min(len(around), last + shift)), int(sums[last] - sums[first])


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [overlap(item, around, shift)
                 for item, around, shift in zip(batch["item_words"], batch["around"], batch["shift"])]
        start, end, agreeing = np.array(found, dtype=np.int64).reshape(-1, 3).T
        out = batch[["id", "item"]].assign(start=batch["begin"] + start, end=batch["begin"] + end, agreeing=agreeing)
        yield out[agreeing > 0]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text", whole_below: int = 1) -> DataFrame:
    """Benchmark passages in documents: ``(id, item_id, first_word, end_word, agreeing_words)``.

    One row per document and benchmark text, for the passage with the most agreeing words. A benchmark
    text of fewer than ``whole_below`` words is found only in documents that consist of nothing else.
    """
    items = benchmark.select(F.col(item_column).alias("id"), spaced(F.col(item_text_column)).alias("text"))
    item_type = items.schema["id"].dataType.simpleString()
    items = pin(items.mapInArrow(_benchmark_rows, f"item {item_type}, item_words array<long>, "
                                                  "seeds array<struct<seed: long, item_at: int>>")
                .withColumn("row", F.monotonically_increasing_id()))
    item_seeds = items.select("row", F.size("item_words").alias("length"), F.inline("seeds"))
    lengths = [r[0] for r in items.select(F.size("item_words").alias("n")).filter(F.col("n").between(1, WINDOW - 1))
               .distinct().orderBy("n").collect()]

    texts = documents.select(F.col(id_column).alias("id"), spaced(F.col(text_column)).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    find = _document_rows(bit_table(item_seeds.select("seed")), lengths, whole_below)
    runs = pin(texts.mapInArrow(find, f"id {id_type}, begin int, around array<long>, "
                                      "seeds array<struct<seed: long, at: int>>")
               .withColumn("run", F.monotonically_increasing_id()))
    common = pin(item_seeds.filter(F.col("length") >= WINDOW).groupBy("seed").count().filter(F.col("count") > COMMON)
                 .select("seed", F.lit(True).alias("common")))
    rare = item_seeds.join(common, "seed", "left").filter((F.col("length") < WINDOW) | F.col("common").isNull())
    alignments = runs.select("run", F.inline("seeds")).join(rare, "seed") \
        .select("run", "row", "length", (F.col("at") - F.col("item_at")).alias("shift"))
    if not common.isEmpty():
        alignments = alignments.unionByName(_common_alignments(common, item_seeds, items, runs))
    alignments = alignments.distinct()
    # Of a long stretch of hits, a pair takes only the words that the benchmark text lies on.
    first = F.greatest("shift", F.lit(0))
    stretches = alignments.join(runs.drop("seeds"), "run").select(
        "id", "row", (F.col("begin") + first).alias("begin"), (F.col("shift") - first).alias("shift"),
        F.slice("around", first + 1, F.col("shift") + F.col("length") - first).alias("around"))
    pairs = stretches.join(items.drop("seeds"), "row")
    found = pairs.select("id", "begin", "around", "item", "item_words", "shift") \
        .mapInPandas(_verify, f"id {id_type}, item {item_type}, start int, end int, agreeing int")
    best = F.max(F.struct("agreeing", (-F.col("start")).alias("before"), "end"))
    return found.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.before")).alias("first_word"),
        F.col("best.end").alias("end_word"), F.col("best.agreeing").alias("agreeing_words"))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a passage of ``benchmark``, with the passage's place."""
    return find_benchmark_passages(spark.read.parquet(table_file(tables_dir, "documents")),
                                   spark.read.parquet(table_file(tables_dir, "benchmark")))

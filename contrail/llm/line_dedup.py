"""Remove lines that many documents repeat, such as licences, menus and footers.

Lines are compared by their key: the line without white space at its ends and with A-Z in
lower case. Two Bloom filters, for keys seen once and for keys seen twice, are filled in one
pass over the texts: every task fills its own pair, and the pairs are merged by segments. Only
keys that the second filter holds are shuffled, as 128-bit digests, to count their documents
exactly and to choose the one that keeps its lines.

The filters have a fixed size, so they can be broadcast for any corpus. In one that overfills
them, more keys that stand in one document only are shuffled; the result stays the same.

Defined results: a null or empty text is one empty line and stays as it is. Documents are told
apart by their id, so repeated rows count once and are cut alike. A row without an id keeps
its lines and does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bits import bit_table, may_be_in
from contrail.plans.tables import table_file
from contrail.session import pin, unpin

#: Each filter has 2**22 words of 64 bits (32 MB); a key marks four bits of one word.
WORD_BITS = 22
#: Words of a filter that are merged together.
SEGMENT_BITS = 14
#: Texts whose keys enter the filters at once.
BATCH = 2048


def key_digests(text: bytes, least_length: int) -> set[bytes]:
    """Digests of a text's distinct keys of at least ``least_length`` code points."""
    keys = {line.strip().lower() for line in text.split(b"\n") if len(line) >= least_length}
    return {digest(key) for key in keys if len(key) >= least_length and len(key.decode()) >= least_length}


def digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _places(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter and the bits in it that each digest marks."""
    words, spread = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2).T
    marks = np.zeros(len(spread), dtype=np.uint64)
    for k in range(4):
        marks |= np.uint64(1) << (spread >> np.uint64(6 * k) & np.uint64(63))
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), marks


class SeenFilters:
    """Bit words for keys seen once and for keys seen twice; neither ever lacks a key."""

    def __init__(self, bits: int) -> None:
        self.once, self.twice = np.zeros((2, 1 << bits), dtype=np.uint64)

    def add(self, digests: list[bytes]) -> None:
        """Add the keys of some documents, each as often as documents hold it."""
        distinct = set(digests)
        words, marks = _places(list(distinct))
        again = self.once[words] & marks == marks
        np.bitwise_or.at(self.twice, words[again], marks[again])
        np.bitwise_or.at(self.once, words, marks)
        if len(distinct) < len(digests):
            seen: set[bytes] = set()
            words, marks = _places([d for d in digests if d in seen or seen.add(d)])
            np.bitwise_or.at(self.twice, words, marks)

    def merge(self, at: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Take in the words ``at`` of other filters: what both have seen once was seen twice."""
        self.twice[at] |= twice | self.once[at] & once
        self.once[at] |= once


_FILTER_PART = "segment int, at array<int>, once array<long>, twice array<long>"


def _part(segment: int, filters: SeenFilters, at: np.ndarray, offset: int = 0) -> pa.RecordBatch:
    one = lambda values: pa.array([values])
    return pa.RecordBatch.from_arrays(
        [pa.array([segment], pa.int32()), one((at - offset).astype(np.int32)),
         *(one(words[at].view(np.int64)) for words in (filters.once, filters.twice))], ["segment", "at", "once", "twice"])


def _fill(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenFilters(WORD_BITS)
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for first in range(0, len(texts), BATCH):
                found = [d for text in texts.slice(first, BATCH) for d in key_digests(text.as_py(), least_length)]
                if found:
                    filters.add(found)
        used = np.flatnonzero(filters.once)
        for at in np.split(used, np.flatnonzero(np.diff(used >> SEGMENT_BITS)) + 1):
            if len(at):
                segment = int(at[0] >> SEGMENT_BITS)
                yield _part(segment, filters, at, segment << SEGMENT_BITS)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, SeenFilters] = {}
    for batch in batches:
        values = lambda name, row: batch[name][row].values.to_numpy()
        for row, segment in enumerate(batch["segment"].to_pylist()):
            merged.setdefault(segment, SeenFilters(SEGMENT_BITS)).merge(
                values("at", row), values("once", row).view(np.uint64), values("twice", row).view(np.uint64))
    for segment, filters in merged.items():
        yield _part(segment, filters, np.flatnonzero(filters.twice))


def _repeats(texts: DataFrame, least_length: int) -> np.ndarray:
    """The filter of keys seen twice in all texts."""
    merged = texts.select("text").mapInArrow(_fill(least_length), _FILTER_PART) \
        .repartition("segment").mapInArrow(_merge, _FILTER_PART).select("segment", "at", "twice")
    repeats = np.zeros(1 << WORD_BITS, dtype=np.uint64)
    for part in merged.toArrow().to_batches():
        for segment, at, twice in zip(part["segment"].to_pylist(), part["at"], part["twice"]):
            repeats[(segment << SEGMENT_BITS) + at.values.to_numpy()] = twice.values.to_numpy().view(np.uint64)
    return repeats


def _suspects(repeats, least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                if digests := list(key_digests(text.as_py(), least_length)):
                    words, marks = _places(digests)
                    suspected = np.flatnonzero(repeats.value[words] & marks == marks)
                    rows += [row] * len(suspected)
                    found += [digests[k] for k in suspected]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())],
                                             ["id", "key"])
    return run


def _without(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """Texts without the lines whose keys' digests are given; without digests, a text stays as it is."""
    kept, dropped = [], []
    for text, drop in zip(texts.cast(pa.large_binary()), keys):
        if not drop.is_valid:
            kept.append(text.as_py())
            dropped.append(0)
            continue
        lines, drop = text.as_py().split(b"\n"), set(drop.as_py())
        left = [line for line in lines if digest(line.strip().lower()) not in drop]
        kept.append(b"\n".join(left))
        dropped.append(len(lines) - len(left))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())],
                                      ["text", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, least_documents: int = 3, least_length: int = 20,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without repeated lines: ``(id, text, n_lines, n_dropped)``, the lines counted before.

    A line is repeated if its key has at least ``least_length`` code points and stands in at least
    ``least_documents`` documents, two or more. The document with the largest id among them keeps it.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = texts.filter("id is not null and length(text) > 0")
    repeats = texts.sparkSession.sparkContext.broadcast(_repeats(named, least_length))
    id_type = texts.schema["id"].dataType.simpleString()
    suspects = pin(named.mapInArrow(_suspects(repeats, least_length), f"id {id_type}, key binary"))
    repeated = pin(suspects.groupBy("key").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("last"))
                   .filter(F.col("documents") >= least_documents).select("key", "last"))
    drops = pin(suspects.join(repeated, "key").filter("id < last").groupBy("id").agg(F.collect_set("key").alias("keys")))
    unpin(suspects, repeated)

    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))), F.lit(0)).cast("long") + 1
    concerned = may_be_in(bit_table(drops.select(F.xxhash64("id"))), F.xxhash64("id"))
    marked = texts.withColumns({"n_lines": lines, "concerned": concerned})
    without = F.arrow_udf(_without, "text string, n_dropped long")
    whole = marked.filter("not concerned").select("id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    cut = marked.filter("concerned").join(drops, "id", "left").withColumn("left", without("text", "keys")) \
        .select("id", "left.text", "n_lines", "left.n_dropped")
    return whole.unionByName(cut).withColumnsRenamed({"id": id_column, "text": text_column})


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went, and a digest of what is left."""
    found = drop_repeated_lines(spark.read.parquet(table_file(tables_dir, "documents")))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

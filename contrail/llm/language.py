"""Languages of texts by a linear-chain conditional random field over their words.

Each word is described by its first and last letters, its letter triples and, as a lexicon,
the word itself. Learned weights of these features and learned transitions between the labels
of neighbouring words give, by forward-backward, the probability of every language for every
word. So a text that switches languages gets a label for each word, and the text's language is
the one with the largest sum.

The model is trained on a bounded sample: at most ``LINES`` lines of each language, chosen by
hash and weighted to be equally many; longer lines are cut at white space. Single-language lines say nothing about switches, so
training strings together runs of words from different languages.

Defined results: a text that is null or has no letter is ``und`` with score 0. Without any
labelled text every text is ``und``. Chains end at line breaks and after ``CHAIN`` words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.plans.tables import table_file

UNKNOWN = "und"
LINES = 600
LINE_LENGTH = 2000
#: A line, or as much of it as fits ``LINE_LENGTH``, up to white space if there is any.
LINE = rf"[^\n]{{1,{LINE_LENGTH}}}(?=\s|$)|[^\n]{{1,{LINE_LENGTH}}}"
CHAIN = 128
#: Rows of each feature table; row ``BUCKETS`` stays 0.
BUCKETS = 1 << 15


class Field(NamedTuple):
    """Feature weights ``(rows, languages)`` and transition scores between neighbouring words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Chains(NamedTuple):
    """Words in text order, where the chains begin, and the texts' bounds among the words."""

    triples: np.ndarray  # feature row of the letter triple around each byte
    whole: np.ndarray  # feature rows of each word: beginning, end, itself
    starts: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray


def describe(data: np.ndarray, offsets: np.ndarray) -> Chains:
    found = words.split_words(data, offsets, words.NOT_LETTERS)
    letters = np.where(words.NOT_LETTERS[data], 0, words.LOWER[data]).astype(np.uint64)
    edge = np.zeros(1, dtype=np.uint64)
    triple = np.concatenate((edge, letters[:-1])) << np.uint64(16) | letters << np.uint64(8) \
        | np.concatenate((letters[1:], edge))
    triples = np.where(letters > 0, (triple * np.uint64(words.BASE) >> np.uint64(40)) % BUCKETS, BUCKETS)
    lowered, starts, ends = words.LOWER[data], found.starts, found.ends
    parts = ((starts, np.minimum(ends, starts + 3)), (np.maximum(starts, ends - 3), ends), (starts, ends))
    whole = [words.mix(words.hash_ranges(lowered, a, b), 20 + k) % BUCKETS + BUCKETS + 1
             for k, (a, b) in enumerate(parts)]
    line = np.cumsum(data == 0x0A)[starts] if len(starts) else starts
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(line) > 0) | (np.diff(text) > 0)
    firsts = np.flatnonzero(new)
    place = np.arange(len(starts)) - firsts[np.cumsum(new) - 1] if len(starts) else starts
    return Chains(triples.astype(np.int64), np.array(whole, dtype=np.int64).reshape(3, -1), starts,
                  np.flatnonzero(place % CHAIN == 0), found.bounds)


def emissions(field: Field, chains: Chains) -> np.ndarray:
    """Score of each language for each word alone."""
    total = np.add.reduceat(field.weights[chains.triples], chains.starts)
    for rows in chains.whole:
        total += field.weights[rows]
    return total


def marginals(scores: np.ndarray, transitions: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: label probabilities of each word, expected transitions."""
    sizes = np.diff(np.append(heads, len(scores)))
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = heads[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max()), side="left")  # chains longer than each step
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = emit.copy(), np.ones_like(emit)
    forward[heads] /= forward[heads].sum(axis=1, keepdims=True)
    for step in range(1, len(active)):
        at = heads[:active[step]] + step
        now = forward[at - 1] @ move * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = heads[:active[step]] + step
        now = (emit[at] * backward[at]) @ move.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    later = np.setdiff1d(np.arange(len(scores)), heads, assume_unique=True)
    ahead = emit[later] * backward[later]
    weight = ((forward[later - 1] @ move) * ahead).sum(axis=1, keepdims=True)
    return both, forward[later - 1].T @ (ahead / weight) * move


def train(lines: dict[str, list[str]], rounds: int = 12, seed: int = 2) -> Field:
    """Fit by AdaGrad on lines of known language, strung together in runs of words."""
    random = np.random.default_rng(seed)
    languages = sorted(lines)
    runs = []
    for label, language in enumerate(languages):
        for line in lines[language]:
            tokens = line.split()
            while tokens:
                cut = int(random.integers(3, 25))
                runs.append((label, " ".join(tokens[:cut])))
                tokens = tokens[cut:]
    runs = [runs[k] for k in random.permutation(len(runs))]
    field = Field(languages, np.zeros((2 * BUCKETS + 1, len(languages)), dtype=np.float32),
                  np.zeros((len(languages), len(languages))))
    batches = [_training_batch(runs[k:k + 400]) for k in range(0, len(runs), 400)]
    squares, move_squares = np.full(field.weights.shape, 1e-4, dtype=np.float32), 1e-4
    for _ in range(rounds):
        for chains, truth in batches:
            if not len(truth):
                continue
            found, moves = marginals(emissions(field, chains), field.transitions, chains.heads)
            error = found
            error[np.arange(len(truth)), truth] -= 1
            later = np.setdiff1d(np.arange(len(truth)), chains.heads, assume_unique=True)
            np.subtract.at(moves, (truth[later - 1], truth[later]), 1)
            word = np.searchsorted(chains.starts, np.arange(len(chains.triples)), side="right") - 1
            inside = chains.triples < BUCKETS
            rows = np.concatenate((chains.triples[inside], *chains.whole))
            errors = np.concatenate((error[word[inside]], error, error, error)) / len(truth)
            slope = np.stack([np.bincount(rows, e, len(field.weights)) for e in errors.T], axis=1)
            squares += slope ** 2
            field.weights[:] -= 0.2 * slope / np.sqrt(squares)
            moves /= len(truth)
            move_squares = move_squares + moves ** 2
            field.transitions[:] -= 0.1 * moves / np.sqrt(move_squares)
    return field


def _training_batch(runs: list[tuple[int, str]]) -> tuple[Chains, np.ndarray]:
    """Three runs to a line, and the language of every word."""
    text = "".join(run + ("\n" if k % 3 == 2 else " ") for k, (_, run) in enumerate(runs)).encode()
    ends = np.cumsum([len(run.encode()) + 1 for _, run in runs])
    chains = describe(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    labels = np.array([label for label, _ in runs])
    return chains, labels[np.searchsorted(ends, chains.starts, side="right")]


def label_texts(texts: pa.Array, field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: number of its main language (-1 without words), that language's share, and the switches."""
    best, share = np.full(len(texts), -1), np.zeros(len(texts))
    switches = np.zeros(len(texts), dtype=np.int64)
    for first, data, offsets in words.pieces(texts):
        chains = describe(data, offsets)
        counts = np.diff(chains.bounds)
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        found, _ = marginals(emissions(field, chains), field.transitions, chains.heads)
        sums = np.add.reduceat(found, chains.bounds[full])
        best[first + full] = sums.argmax(axis=1)
        share[first + full] = np.clip(sums.max(axis=1) / counts[full], 0, 1)
        likely = found.argmax(axis=1)
        changed = np.concatenate((likely[1:] != likely[:-1], [False])).astype(np.int64)
        changed[chains.bounds[1:][full] - 1] = 0
        switches[first + full] = np.add.reduceat(changed, chains.bounds[full])
    return best, share, switches


def learn_languages(documents: DataFrame, language_column: str = "lang", text_column: str = "text") -> Field:
    """Train on a sample of lines of the labelled documents given."""
    known = documents.select(F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text")) \
        .filter(F.col("language").isNotNull() & F.col("text").rlike("\\p{L}"))
    counts = {row["language"]: row["count"] for row in known.groupBy("language").count().collect()}
    if not counts:
        return Field([], np.zeros((2 * BUCKETS + 1, 0), dtype=np.float32), np.zeros((0, 0)))
    # About ten documents for each line that is kept, so that no document dominates.
    chance = F.create_map(*(F.lit(x) for language, count in counts.items()
                            for x in (language, min(1.0, 10 * LINES / count))))
    line = F.explode(F.regexp_extract_all("text", F.lit(LINE), F.lit(0))).alias("line")
    lines = known.filter(F.rand(seed=4) < chance[F.col("language")]).select("language", line) \
        .filter(F.col("line").rlike("\\p{L}"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("line"), "line")
    rows = lines.distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= LINES).collect()
    chosen: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["language"], r["place"])):
        chosen.setdefault(row["language"], []).append(row["line"])
    return train(chosen)


def language_of(text: Column, field: Field) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``switches`` for a text column."""
    if not field.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("switches"))
    names = pa.array([*field.languages, UNKNOWN])

    @F.arrow_udf("lang_pred string, score double, switches long")
    def label(texts: pa.Array) -> pa.Array:
        best, share, switches = label_texts(texts, field)
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(share), pa.array(switches)],
                                          ["lang_pred", "score", "switches"])

    # Letters beyond ASCII are told from signs by Spark; a text without any reaches the model as null.
    return label(F.when(text.rlike("\\p{L}"), text))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them; the other third is held out."""
    documents = spark.read.parquet(table_file(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = learn_languages(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), field).alias("found")) \
        .select("doc_id", "held_out", "found.*")

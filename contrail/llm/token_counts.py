"""Exact token counts of texts and of all their prefixes, for byte-pair vocabularies.

The last token of a prefix tells the rest: what stands before it is the
encoding of the shorter prefix. So one pass from left to right finds, for every
prefix, the one token that can end it, and stores the count of the shorter
prefix plus one. Truncation and budget questions are then look-ups.

No token reaches from a character into a following space, so the pass runs over
each space-led stretch alone. Stretches that begin alike share what was found
for their common prefixes, and a text's counts are running sums over its
stretches.

Defined results: a null text counts as empty and has no tokens. No begin, end or
other special tokens are added, and their names inside a text are plain text.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.tables import table_file

SPACE = "▁"
#: Stretches whose count a task remembers, and the longest of them.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 48


class Vocabulary(NamedTuple):
    """Pieces with their merge priority (higher first)."""

    scores: dict[str, float]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece byte-pair model; it must use byte fallback and leave texts as they are."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.vocab_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    vocabulary = Vocabulary(scores)
    counter = PrefixCounter(vocabulary)
    for probe in ("", " ", "Two  words ", "Été\n\n\tend", "\U0001f9ea x"):
        if counter.count(probe) != len(model.encode(probe)):
            raise ValueError(f"{model_file}: its normalisation or merge rules are not supported")
    return vocabulary


class PrefixCounter(dict):
    """Token counts of stretches, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.scores = vocabulary.scores
        self.endings: dict = {}  # pieces read backwards, one level per character; "" marks a whole piece
        for piece in self.scores:
            node = self.endings
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = True
        self.last: dict[str, str] = {}  # the token that ends each remembered prefix
        self.depth = 0
        self.follows: dict[tuple[str, str], bool] = {}
        breaks = "" if any("\n" in piece for piece in self.scores) else "\n"
        self.stretches = re.compile(f"{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+" + (breaks and "|\n")).findall

    def __missing__(self, stretch: str) -> int:
        if len(stretch) > REMEMBERED_LENGTH:
            return self.prefixes(stretch)[-1]
        if not stretch:
            return 0
        if len(self) >= REMEMBERED and not self.depth:
            self.clear()
            self.last.clear()
        self.depth += 1
        for start in self.starts(stretch, len(stretch)):
            before, piece = stretch[:start], stretch[start:]
            count = self[before]
            if self.may_follow(self.last.get(before, ""), piece):
                break
        self.depth -= 1
        self.last[stretch] = piece
        self[stretch] = count = count + self.tokens(piece)
        return count

    def split(self, text: str) -> list[str]:
        return self.stretches(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def starts(self, text: str, end: int) -> list[int]:
        """Where a token that ends at ``end`` can begin, the first place first."""
        start, node, found = end - 1, self.endings.get(text[end - 1]), [end - 1]
        while node and start:
            start -= 1
            node = node.get(text[start])
            if node and "" in node:
                found.append(start)
        return found[::-1]

    def tokens(self, piece: str) -> int:
        """One for a piece; a character outside the vocabulary falls apart into its bytes."""
        return 1 if piece in self.scores else len(piece.encode())

    def prefixes(self, stretch: str) -> list[int]:
        """Number of tokens of every prefix of a stretch, from the empty one on."""
        counts, last = [0], [""]
        for end in range(1, len(stretch) + 1):
            start = next(s for s in self.starts(stretch, end) if self.may_follow(last[s], stretch[s:end]))
            last.append(stretch[start:end])
            counts.append(counts[start] + self.tokens(last[-1]))
        return counts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the encoding of both together is these two."""
        known = self.follows.get((before, piece))
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self.follows[before, piece] = known
        return known

    def merged(self, text: str) -> list[str]:
        """Merge neighbours into the best-scored piece, the leftmost first, until none is left."""
        parts, score, none = list(text), self.scores.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def longest_within(self, text: str, budget: int) -> int:
        """Code points of the longest prefix of ``text`` whose encoding has at most ``budget`` tokens."""
        stretches = self.split(text)
        ends = list(accumulate(map(self.__getitem__, stretches)))
        at, before, fits = 0, 0, 0
        for stretch, end in zip(stretches, ends):
            if end <= budget:
                fits = at + len(stretch)
            elif before <= budget:  # a longer prefix can have fewer tokens, so each one counts
                fits = max(fits, *(at + k for k, n in enumerate(self.prefixes(stretch)) if before + n <= budget))
            at, before = at + len(stretch), end
        return max(0, fits - 1)  # without the space that encoding puts in front


#: The last counter of this Python process, so that its later tasks find what the earlier ones worked out.
_COUNTERS: dict[str, PrefixCounter] = {}


def _count(vocabulary: Vocabulary, limit: int):
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[name] = PrefixCounter(vocabulary)
        counter = _COUNTERS[name]
        for batch in batches:
            sizes, counts, fits = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                counts.append(counter.count(text))
                fits.append(len(text) if counts[-1] <= limit else counter.longest_within(text, limit))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(fits, pa.int64())],
                ["id", "n_bytes", "n_tokens", "n_fitting"])
    return run


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Sizes of every document: ``(id, n_bytes, n_tokens, over_limit, n_fitting)``.

    ``n_fitting`` is the length in code points of the longest prefix that stays within ``limit`` tokens.
    """
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(_count(vocabulary, limit), f"id {kind}, n_bytes long, n_tokens long, n_fitting long") \
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                "n_fitting")


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds 4096; the model lies in ``$TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(table_file(tables_dir, "documents")), vocabulary)

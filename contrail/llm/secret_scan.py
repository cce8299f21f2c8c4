"""Find credentials in texts with one automaton for all rules.

The beginnings of all rules are compiled on the driver into one deterministic
automaton (see ``automaton``). Each text is read once, byte by byte, whatever
the number of rules. That pass finds stretches in which some match begins; only
there are the exact spans worked out, by each rule's own automaton, from left
to right, longest first and without overlap within the rule.

Defined results: a null text counts as empty and has no spans. Offsets are in
code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.automaton import Automaton, compile_patterns
from contrail.plans.tables import table_file


class Rule(NamedTuple):
    """A match is ``start`` and then as much of ``rest`` as follows; it counts from ``least`` bytes on.

    ``start`` is the least that tells a match, and has one possible length at
    each place. With ``value_only`` just its last byte and the rest count.
    """

    kind: str
    start: str
    rest: str
    least: int = 1
    ignore_case: bool = False
    value_only: bool = False


#: Kinds every scan reports counts of.
BASE_RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=\\-]",
         "[A-Za-z0-9+/_.=\\-]*", least=6, ignore_case=True, value_only=True),
    Rule("access", "AKIA[A-Z0-9]", "[A-Z0-9]*", least=20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]*"),
)
#: Formats of widely used services, recognised by their fixed beginnings.
SERVICE_RULES = (
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]+", least=40),
    Rule("gitlab", "glpat-", "[A-Za-z0-9_\\-]+", least=26),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9\\-]+", least=20),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]+", least=24),
    Rule("google", "AIza", "[A-Za-z0-9_\\-]+", least=39),
    Rule("jwt", "eyJ[A-Za-z0-9_\\-]+[.]eyJ[A-Za-z0-9_\\-]+[.][A-Za-z0-9_\\-]", "[A-Za-z0-9_\\-]*", least=30),
    Rule("private_key", "-----BEGIN ", "([A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + SERVICE_RULES

#: What a state of the scanning pass says: nothing of note, no match under way, or the start of some match ends here.
_UNDER_WAY, _IDLE, _ENDS = 0, 1, 2


class Scanner:
    """Spans of all rules in UTF-8 bytes; built once in each task from the compiled arrays."""

    def __init__(self, rules: tuple[Rule, ...], scan: Automaton, exact: list[Automaton],
                 starts: list[Automaton]) -> None:
        self.rules, self.exact, self.starts = rules, exact, starts
        # A state is a list of the states that follow each byte, then its note and the rules whose start ends there.
        states = [[] for _ in scan.steps]
        for number, state in enumerate(states):
            state += [states[to] for to in scan.steps[number][scan.classes]]
            ended = int(scan.accepts[number])
            state += [_ENDS if ended else _IDLE if number == 0 else _UNDER_WAY, ended]
        self.start = states[0]

    def stretches(self, data: bytes) -> list[tuple[int, int, int]]:
        """Where matches begin, from when one may have begun until none is under way, and the bits of their rules."""
        found, state, begun, hit = [], self.start, 0, 0
        for at, byte in enumerate(data):
            state = state[byte]
            if note := state[256]:
                if note == _ENDS:
                    hit |= state[257]
                else:
                    if hit:
                        found.append((begun, at + 1, hit))
                        hit = 0
                    begun = at + 1
        return [*found, (begun, len(data), hit)] if hit else found

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """All spans as ``(start, rule, end)`` in bytes, in that order."""
        found, resume = [], [0] * len(self.rules)
        for begun, end, seen in self.stretches(data):
            for number, (rule, exact, start) in enumerate(zip(self.rules, self.exact, self.starts)):
                at = max(begun, resume[number]) if seen >> number & 1 else end
                while at < end:
                    last = longest(exact, data, at)
                    if last < 0:
                        at += 1
                        continue
                    counted = longest(start, data, at) - 1 if rule.value_only else at
                    if last - counted >= rule.least:
                        found.append((at, number, last))
                    at = resume[number] = last
        return sorted(found)


def longest(automaton: Automaton, data: bytes, at: int) -> int:
    """End of the longest match that begins at ``at``, or -1."""
    classes, steps, accepts, dead = automaton
    state, last = 0, -1
    for position in range(at, len(data)):
        state = steps[state][classes[data[position]]]
        if state == dead:
            break
        if accepts[state]:
            last = position + 1
    return last


def compile_rules(rules: tuple[Rule, ...]) -> tuple:
    """Everything ``Scanner`` needs, as plain arrays that travel to the tasks."""
    def alone(pattern: str, ignore_case: bool) -> Automaton:
        made = compile_patterns([(pattern, ignore_case)], anywhere=False)
        return Automaton(made.classes.tolist(), made.steps.tolist(), made.accepts.tolist(), made.dead)

    return (rules, compile_patterns([(r.start, r.ignore_case) for r in rules], anywhere=True),
            [alone(r.start + r.rest, r.ignore_case) for r in rules], [alone(r.start, r.ignore_case) for r in rules])


def _scan(compiled: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*compiled)
        rules = scanner.rules
        for batch in batches:
            kinds, starts, ends, sizes = [], [], [], []
            for value in pc.fill_null(batch["text"].cast(pa.large_binary()), b""):
                data = value.as_py()
                spans = scanner.spans(data)
                sizes.append(len(spans))
                if spans:
                    first = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
                    points = np.concatenate(([0], first))
                    kinds += [rules[number].kind for _, number, _ in spans]
                    starts += points[[start for start, _, _ in spans]].tolist()
                    ends += points[[end for _, _, end in spans]].tolist()
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, spans)], ["id", "spans"])
    return run


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Spans of every document: ``(id, spans)``, spans being ``(kind, start, end)`` by start, then in rule order."""
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(_scan(compile_rules(rules)),
                             f"id {kind}, spans array<struct<kind string, start int, end int>>") \
        .withColumnRenamed("id", id_column)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of spans of each base kind, a digest of those spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(table_file(tables_dir, "documents")))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select("doc_id", *(of(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))

"""One deterministic automaton for many byte patterns.

Each pattern becomes a nondeterministic automaton; subset construction joins
all of them into one deterministic automaton and partition refinement
minimises it. The result is a transition array over classes of bytes that
behave alike, with the patterns that end in each state.

Pattern syntax: literals, ``[...]`` with ranges and leading ``^``, groups,
``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,n}`` and backslash escapes of single
characters (``\\n`` and ``\\t`` as usual). Letters match in the case given unless
``ignore_case`` is set, which concerns A-Z only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ESCAPES = {"n": 0x0A, "t": 0x09, "r": 0x0D}


class Automaton(NamedTuple):
    """``steps[state, classes[byte]]`` is the next state; state 0 is the start.

    ``accepts[state]`` has bit ``i`` set where pattern ``i`` ends. ``dead``
    is the state without a way to any match, or -1.
    """

    classes: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray
    dead: int


class _Builder:
    """States of the joint nondeterministic automaton: moves on byte sets and empty moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, start: int) -> int:
        """Attach a parsed node behind ``start``; return the state after it."""
        kind, *parts = node
        if kind == "bytes":
            end = self.state()
            self.moves[start].append((parts[0], end))
            return end
        if kind == "sequence":
            for part in parts[0]:
                start = self.add(part, start)
            return start
        if kind == "either":
            end = self.state()
            for part in parts[0]:
                self.empty[self.add(part, start)].append(end)
            return end
        part, least, most = parts
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        self.empty[start].append(end)
        for _ in range(most - least):
            start = self.add(part, start)
            self.empty[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            for state in self.empty[left.pop()]:
                if state not in found:
                    found.add(state)
                    left.append(state)
        return frozenset(found)


class _Pattern:
    """Recursive-descent reading of one pattern."""

    def __init__(self, text: str, ignore_case: bool) -> None:
        self.text, self.at, self.ignore_case = text, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> tuple:
        branches = [self.sequence()]
        while self.peek() == "|":
            self.take()
            branches.append(self.sequence())
        return branches[0] if len(branches) == 1 else ("either", branches)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("sequence", parts)

    def atom(self) -> tuple:
        char = self.take()
        if char == "(":
            inner = self.either()
            self.take()
            return inner
        if char == "[":
            return self.byte_class()
        return self.cased({self.code(char)})

    def code(self, char: str) -> int:
        if char == "\\":
            char = self.take()
            return _ESCAPES.get(char, ord(char))
        return ord(char)

    def byte_class(self) -> tuple:
        negated = self.peek() == "^"
        if negated:
            self.take()
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.code(self.take())
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.code(self.take())
            found |= set(range(low, high + 1))
        self.take()
        return ("bytes", frozenset(range(256)) - found) if negated else self.cased(found)

    def cased(self, found: set[int]) -> tuple:
        if self.ignore_case:
            found = found | {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return ("bytes", frozenset(found))

    def repeated(self, node: tuple) -> tuple:
        signs = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        while self.peek() in ("?", "*", "+", "{"):
            sign = self.take()
            if sign == "{":
                end = self.text.index("}", self.at)
                least, _, most = self.text[self.at:end].partition(",")
                bounds = (int(least), int(most or least))
                self.at = end + 1
            else:
                bounds = signs[sign]
            node = ("repeat", node, *bounds)
        return node


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool) -> Automaton:
    """The minimal automaton of all ``(pattern, ignore_case)``.

    With ``anywhere`` a match may begin at every byte, else at the first only.
    """
    builder = _Builder()
    start, ends = builder.state(), {}
    for index, (text, ignore_case) in enumerate(patterns):
        ends[builder.add(_Pattern(text, ignore_case).either(), start)] = 1 << index
    classes = _byte_classes({found for moves in builder.moves for found, _ in moves})
    samples = [int(np.argmax(classes == c)) for c in range(classes.max() + 1)]

    first = builder.closure({start})
    numbers, order, steps = {first: 0}, [first], []
    for subset in order:
        row = []
        for byte in samples:
            reached = {end for state in subset for found, end in builder.moves[state] if byte in found}
            target = builder.closure(reached | {start}) if anywhere else builder.closure(reached)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        steps.append(row)
    accepts = np.array([sum(ends.get(state, 0) for state in subset) for subset in order])
    return _minimised(classes, np.array(steps), accepts)


def _byte_classes(sets: set[frozenset[int]]) -> np.ndarray:
    """Number the bytes so that two share a number where no set tells them apart."""
    member = np.array([[byte in found for found in sets] for byte in range(256)])
    return np.unique(member, axis=0, return_inverse=True)[1].ravel()


def _minimised(classes: np.ndarray, steps: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states until those left differ in some continuation; the start stays state 0."""
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((block, block[steps])), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, firsts = np.unique(block, return_index=True)
    number = np.argsort(np.argsort(firsts))  # blocks in the order of their first state
    firsts = np.sort(firsts)
    smaller, accepts = number[block[steps[firsts]]], accepts[firsts]
    dead = np.flatnonzero((smaller == np.arange(len(smaller))[:, None]).all(axis=1) & (accepts == 0))
    return Automaton(classes, smaller, accepts, int(dead[0]) if len(dead) else -1)

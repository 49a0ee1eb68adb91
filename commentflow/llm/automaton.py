"""Deterministic automata over bytes, compiled from regular expressions.

Supports literals, ``.``, classes, escapes, groups, ``|`` and the repeats
``? * + {n} {n,} {n,m}``.  Several expressions become one automaton by subset
construction; equivalent states are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_ESCAPES = {"n": b"\n", "t": b"\t", "r": b"\r", "s": b" \t\n\r\f\v", "d": b"0123456789"}


class _Parser:
    """Expression text to nested tuples: set, seq, alt and rep."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.text, self.at, self.ignore_case = pattern, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("alt", options)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("rep", part, *self.repeat())
            parts.append(part)
        return ("seq", parts)

    def repeat(self) -> tuple[int, int | None]:
        mark = self.take()
        if mark != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at : end].partition(",")
        self.at = end + 1
        return int(low), int(high) if high else None if comma else int(low)

    def atom(self) -> tuple:
        char = self.take()
        if char == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            inside = self.choice()
            self.take()
            return inside
        if char == ".":
            return ("set", frozenset(range(256)) - {10})
        return ("set", self.cased(self.char_class() if char == "[" else self.single(char)))

    def single(self, char: str) -> set[int]:
        if char != "\\":
            return set(char.encode())
        char = self.take()
        if char == "x":
            self.at += 2
            return {int(self.text[self.at - 2 : self.at], 16)}
        return set(_ESCAPES.get(char, char.encode()))

    def char_class(self) -> set[int]:
        negated = self.peek() == "^"
        self.at += negated
        members: set[int] = set()
        while self.peek() != "]":
            low = self.single(self.take())
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                low = set(range(min(low), max(self.single(self.take())) + 1))
            members |= low
        self.take()
        return set(range(256)) - members if negated else members

    def cased(self, members: set[int]) -> frozenset[int]:
        if self.ignore_case:
            members = members | {b ^ 32 for b in members if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(members)


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    return _Parser(pattern, ignore_case).choice()


def backwards(node: tuple) -> tuple:
    """The expression that matches the reversed texts."""
    if node[0] == "seq":
        return ("seq", [backwards(part) for part in reversed(node[1])])
    if node[0] == "alt":
        return ("alt", [backwards(part) for part in node[1]])
    return node if node[0] == "set" else ("rep", backwards(node[1]), *node[2:])


@dataclass
class _Graph:
    """Nondeterministic automaton: free moves and byte moves per state."""

    free: list[list[int]] = field(default_factory=list)
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, node: tuple, begin: int) -> int:
        """Append ``node`` after state ``begin``; return the state behind it."""
        if node[0] == "set":
            end = self.state()
            self.moves[begin].append((node[1], end))
            return end
        if node[0] == "seq":
            for part in node[1]:
                begin = self.add(part, begin)
            return begin
        if node[0] == "alt":
            end = self.state()
            for part in node[1]:
                self.free[self.add(part, begin)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            begin = self.add(part, begin)
        if high is None:
            loop, end = self.state(), self.state()
            self.free[begin] += [loop, end]
            self.free[self.add(part, loop)] += [loop, end]
            return end
        end = self.state()
        self.free[begin].append(end)
        for _ in range(high - low):
            begin = self.add(part, begin)
            self.free[begin].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset(found)


@dataclass
class Automaton:
    """Transition array: ``table[state + byte]`` is the next state.

    States are multiples of 256, ``start`` first.  From ``accepting`` on they
    accept; ``rules`` names which expressions.  ``dead`` leads nowhere.
    """

    table: list[int]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int

    def linked_rows(self) -> list | Accepting:
        """The start state as a list of 256 next states, each such a list too.

        Walking it takes one lookup per byte.  An accepting state is wrapped in
        ``Accepting``, which has no items: the lookup after it raises TypeError.
        """
        rows: list[list] = [[] for _ in range(len(self.table) // 256)]
        states = [Accepting(self.rules[i * 256], row) if i * 256 in self.rules else row for i, row in enumerate(rows)]
        for i, row in enumerate(rows):
            row.extend(states[after >> 8] for after in self.table[i * 256 : i * 256 + 256])
        return states[self.start >> 8]


@dataclass(eq=False)
class Accepting:
    """An accepting state of linked rows: the rules it accepts and its row."""

    rules: tuple[int, ...]
    row: list


def build(nodes: list[tuple], anywhere: bool) -> Automaton:
    """One minimal automaton for all expressions.

    With ``anywhere``, a match may begin at every byte, not only at the first.
    """
    graph = _Graph()
    begin = graph.state()
    ends = {}
    for rule, node in enumerate(nodes):
        first = graph.state()
        graph.free[begin].append(first)
        ends[graph.add(node, first)] = rule
    numbers = {graph.closure({begin}): 0}
    todo, rows = list(numbers), []
    for subset in todo:
        reach: list[set[int]] = [set([begin] if anywhere else []) for _ in range(256)]
        for state in subset:
            for members, after in graph.moves[state]:
                for byte in members:
                    reach[byte].add(after)
        seen: dict[frozenset[int], int] = {}
        row = []
        for targets in map(frozenset, reach):
            if targets not in seen:
                closed = graph.closure(set(targets))
                if closed not in numbers:
                    numbers[closed] = len(numbers)
                    todo.append(closed)
                seen[targets] = numbers[closed]
            row.append(seen[targets])
        rows.append(row)
    accepted = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo]
    return _minimal(np.array(rows), accepted)


def _minimal(rows: np.ndarray, accepted: list[tuple[int, ...]]) -> Automaton:
    """Merge states that accept the same rules after every continuation."""
    kinds = sorted(set(accepted), key=lambda rules: (len(rules), rules))
    label = np.array([kinds.index(rules) for rules in accepted])
    while True:
        _, finer = np.unique(np.column_stack([label, label[rows]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == label.max():
            break
        label = finer
    # States sort by their rules, so the accepting ones come last.
    count = int(label.max()) + 1
    example = np.array([int(np.flatnonzero(label == i)[0]) for i in range(count)])
    order = sorted(range(count), key=lambda i: (len(accepted[example[i]]) > 0, i))
    place = np.empty(count, int)
    place[order] = np.arange(count)
    table = place[label[rows[example[order]]]] * 256
    rules = {i * 256: accepted[example[old]] for i, old in enumerate(order) if accepted[example[old]]}
    stuck = [i * 256 for i in range(count) if i * 256 not in rules and (table[i] == i * 256).all()]
    numbers = [i * 256 for i in range(count)]  # shared, so the table stays in the processor's cache
    return Automaton([numbers[i >> 8] for i in table.ravel().tolist()], int(place[label[0]]) * 256, min(rules, default=count * 256), rules, stuck[0] if stuck else -1)

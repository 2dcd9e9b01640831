"""Regular expressions compiled into one deterministic automaton over bytes.

Understood are literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+``
and ``{n}``.  A backward pass over a text finds where matches of any expression
start; walking forward from a start finds where its longest match ends.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from functools import reduce
from operator import getitem

_ESCAPES = {"s": b" \t\n\r\f\v", "d": b"0123456789"}


class _Nfa:
    """States with byte-set arcs and empty arcs, built by recursive descent over a pattern."""

    def __init__(self) -> None:
        self.arcs: list[tuple[frozenset[int], int] | None] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.arcs.append(None)
        self.empty.append([])
        return len(self.arcs) - 1

    def add(self, pattern: str, start: int) -> int:
        """Append a pattern after ``start``; return its last state."""
        end, at = self._either(pattern, 0, start)
        if at != len(pattern):
            raise ValueError(f"unexpected {pattern[at]!r} at {at} in {pattern!r}")
        return end

    def _either(self, p: str, at: int, start: int) -> tuple[int, int]:
        end = self.state()
        while True:
            branch = self.state()
            self.empty[start].append(branch)
            while at < len(p) and p[at] not in "|)":
                branch, at = self._repeated(p, at, branch)
            self.empty[branch].append(end)
            if at == len(p) or p[at] == ")":
                return end, at
            at += 1

    def _repeated(self, p: str, at: int, start: int) -> tuple[int, int]:
        end, after = self._atom(p, at, start)
        sign = p[after] if after < len(p) else ""
        if sign == "{":
            close = p.index("}", after)
            for _ in range(int(p[after + 1:close]) - 1):
                end, _ = self._atom(p, at, end)
            return end, close + 1
        if sign and sign in "?*+":
            last = self.state()
            self.empty[end].append(last)
            if sign in "?*":
                self.empty[start].append(last)
            if sign in "*+":
                again, _ = self._atom(p, at, last)
                self.empty[again].append(last)
            return last, after + 1
        return end, after

    def _atom(self, p: str, at: int, start: int) -> tuple[int, int]:
        if p[at] == "(":
            end, at = self._either(p, at + 1, start)
            return end, at + 1
        values, at = self._class(p, at + 1) if p[at] == "[" else self._letter(p, at)
        end, own = self.state(), self.state()
        self.empty[start].append(own)
        self.arcs[own] = (frozenset(values), end)
        return end, at

    def _class(self, p: str, at: int) -> tuple[set[int], int]:
        values: set[int] = set()
        while p[at] != "]":
            low, at = self._letter(p, at)
            if p[at] == "-" and p[at + 1] != "]":
                high, at = self._letter(p, at + 1)
                low = set(range(min(low), max(high) + 1))
            values |= low
        return values, at + 1

    @staticmethod
    def _letter(p: str, at: int) -> tuple[set[int], int]:
        if p[at] != "\\":
            return {ord(p[at])}, at + 1
        return set(_ESCAPES.get(p[at + 1], p[at + 1].encode())), at + 2

    def reversed(self) -> _Nfa:
        """The same states with every arc leading back."""
        back = _Nfa()
        for _ in self.arcs:
            back.state()
        for s, (arc, empty) in enumerate(zip(self.arcs, self.empty)):
            for to in empty:
                back.empty[to].append(s)
            if arc:
                step = back.state()
                back.arcs[step] = (arc[0], s)
                back.empty[arc[1]].append(step)
        return back

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_classes(sets: set[frozenset[int]]) -> tuple[bytes, list[int]]:
    """Bytes that no arc tells apart share a class: the class of each byte, one byte of each class."""
    numbers: dict[tuple[bool, ...], int] = {}
    of_byte = bytes(numbers.setdefault(tuple(b in s for s in sets), len(numbers)) for b in range(256))
    return of_byte, [of_byte.index(c) for c in range(len(numbers))]


def _minimised(table: list[list[int]], label: list[int]) -> list[int]:
    """The block of equivalent states each state belongs to, refined until stable."""
    blocks = label
    while True:
        numbers: dict[tuple[int, ...], int] = {}
        finer = [numbers.setdefault((blocks[s], *(blocks[t] for t in row)), len(numbers))
                 for s, row in enumerate(table)]
        if len(numbers) == len(set(blocks)):
            return finer
        blocks = finer


class Automaton:
    """Transition arrays over bytes for several patterns at once.

    A forward automaton tells where a match that starts at a given place ends; a
    ``backward`` one finds the places at which matches start, in one pass.
    """

    def __init__(self, patterns: Sequence[str], backward: bool = False):
        nfa = _Nfa()
        starts = [nfa.state() for _ in patterns]
        ends = [nfa.add(p, start) for p, start in zip(patterns, starts)]
        if backward:
            nfa, starts, ends = nfa.reversed(), ends, starts
        self.byte_class, samples = _byte_classes({arc[0] for arc in nfa.arcs if arc})
        first = nfa.closure(set(starts))
        anew = first if backward else frozenset()  # a search may begin anew at every byte
        numbers, table, seen, todo = {first: 0}, [], [], [first]
        for states in todo:  # subset construction
            seen.append(sum(1 << i for i, end in enumerate(ends) if end in states))
            row = []
            for byte in samples:
                to = nfa.closure({arc[1] for s in states if (arc := nfa.arcs[s]) and byte in arc[0]}) | anew
                if to not in numbers:
                    numbers[to] = len(numbers)
                    todo.append(to)
                row.append(numbers[to])
            table.append(row)
        blocks = _minimised(table, seen)
        size = max(blocks) + 1
        self.table, self.seen = [[]] * size, [0] * size
        for s, block in enumerate(blocks):
            self.table[block], self.seen[block] = [blocks[t] for t in table[s]], seen[s]
        self.start = blocks[0]
        self.dead = blocks[numbers[frozenset()]] if frozenset() in numbers else None
        self._link()

    def _link(self) -> None:
        """Rows that hold the rows they lead to; what leads to a match leads to a row that stays."""
        rows: list[list] = [[] for _ in self.table]
        self._found: list = []
        self._found.extend([self._found] * len(self.table[0]))
        for row, targets in zip(rows, self.table):
            row.extend(self._found if self.seen[t] else rows[t] for t in targets)
        self._first = rows[self.start]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._link()

    def starts(self, text: bytes) -> dict[int, array]:
        """Where matches of each pattern start, last first; patterns that do not occur are left out."""
        classes = text[::-1].translate(self.byte_class)
        found: dict[int, array] = {}
        if reduce(getitem, classes, self._first) is not self._found:
            return found
        state, table, seen = self.start, self.table, self.seen
        for at, c in zip(range(len(text) - 1, -1, -1), classes):
            state = table[state][c]
            if seen[state]:
                for pattern in range(seen[state].bit_length()):
                    if seen[state] >> pattern & 1:
                        found.setdefault(pattern, array("q")).append(at)
        return found

    def longest(self, text: bytes, start: int, pattern: int) -> int:
        """The end of the longest match of ``pattern`` at ``start``; -1 without a match."""
        state, end = self.start, start if self.seen[self.start] >> pattern & 1 else -1
        for at in range(start, len(text)):
            state = self.table[state][self.byte_class[text[at]]]
            if state == self.dead:
                break
            if self.seen[state] >> pattern & 1:
                end = at + 1
        return end

"""Many search rules in one deterministic automaton that reads each byte once.

A rule is a head (a small regular expression) and a body (a set of bytes that repeats).  Heads become
nondeterministic automata; subset construction over all rules at once, then minimisation, gives one transition
array.  A match runs from its head to the last byte of its body, so it ends at the first byte outside the body.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Rule:
    """``head`` then one or more bytes of ``body``; matches with fewer than ``at_least`` body bytes are dropped.

    The head knows literals, ``[...]``, groups, ``|``, ``?``, ``*``, ``+`` and backslash escapes.  ``any_case``
    makes its letters match in either case.  A head that has matched must not also be the start of a longer one.
    """

    kind: str
    head: str
    body: str
    at_least: int = 1
    any_case: bool = False


class _Head:
    """A head as a nondeterministic automaton: ``steps[state]`` holds (bytes, next state), ``free`` empty moves."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.pattern, self.at, self.any_case = pattern, 0, any_case
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[set[int]] = []
        self.first, self.last = self._either()
        self.into: list[list[tuple[frozenset[int], int]]] = [[] for _ in self.steps]
        self.free_into: list[set[int]] = [set() for _ in self.steps]
        for state, steps in enumerate(self.steps):
            for members, target in steps:
                self.into[target].append((members, state))
            for target in self.free[state]:
                self.free_into[target].add(state)

    def _state(self) -> int:
        self.steps.append([])
        self.free.append(set())
        return len(self.steps) - 1

    def _peek(self) -> str:
        return self.pattern[self.at] if self.at < len(self.pattern) else ""

    def _next(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def _either(self) -> tuple[int, int]:
        first, last = self._state(), self._state()
        while True:
            start, end = self._sequence()
            self.free[first].add(start)
            self.free[end].add(last)
            if self._peek() != "|":
                return first, last
            self._next()

    def _sequence(self) -> tuple[int, int]:
        first = last = self._state()
        while self._peek() not in ("", "|", ")"):
            start, end = self._atom()
            sign = self._next() if self._peek() in ("?", "*", "+") else ""
            if sign in ("?", "*"):
                self.free[start].add(end)
            if sign in ("*", "+"):
                self.free[end].add(start)
            self.free[last].add(start)
            last = end
        return first, last

    def _atom(self) -> tuple[int, int]:
        if self._peek() == "(":
            self._next()
            start, end = self._either()
            self._next()
        else:
            start, end = self._state(), self._state()
            self.steps[start].append((self._members(), end))
        # Own end states, so that a repeated atom does not loop through its neighbours.
        first, last = self._state(), self._state()
        self.free[first].add(start)
        self.free[end].add(last)
        return first, last

    def _character(self) -> int:
        sign = self._next()
        if sign == "\\":
            sign = self._next()
            if sign == "x":
                return int(self._next() + self._next(), 16)
        return ord(sign)

    def _members(self) -> frozenset[int]:
        if self._peek() != "[":
            members = {self._character()}
        else:
            self._next()
            members = set()
            while self._peek() != "]":
                low = high = self._character()
                if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                    self._next()
                    high = self._character()
                members.update(range(low, high + 1))
            self._next()
        if self.any_case:
            members |= {ord(chr(x).swapcase()) for x in members if x < 128}
        return frozenset(members)

    @staticmethod
    def _reach(states: set[int], free: list[set[int]]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            new = free[open_.pop()] - found
            found |= new
            open_ += new
        return frozenset(found)

    def begin(self) -> frozenset[int]:
        return self._reach({self.first}, self.free)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self._reach({to for s in states for members, to in self.steps[s] if byte in members}, self.free)

    def start_before(self, data: bytes, end: int, floor: int) -> int:
        """The leftmost start, from ``floor`` on, of a head that ends at ``end``."""
        states, best, at = self._reach({self.last}, self.free_into), end, end
        while states:
            if self.first in states:
                best = at
            if at <= floor:
                break
            at -= 1
            states = self._reach({s for x in states for members, s in self.into[x] if data[at] in members}, self.free_into)
        return best


class Scanner:
    """Finds each rule's leftmost matches that do not overlap, for all rules in one pass over the bytes."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.heads = [_Head(r.head, r.any_case) for r in rules]
        self.bodies = [next(m for steps in _Head(f"[{r.body}]").steps for m, _ in steps) for r in rules]
        self._compile()

    def _move(self, rule: int, state: object, byte: int) -> object:
        """A rule's state: the set of head states, or the number of body bytes seen (counted for headless rules)."""
        head, body = self.heads[rule], self.bodies[rule]
        counted = self.rules[rule].at_least if not self.rules[rule].head else 1
        if isinstance(state, int):
            if byte in body:
                return min(state + 1, counted)
            state = head.begin()
        if head.last in state and byte in body:
            return 1
        return head.step(state, byte) | head.begin()

    def _watched(self, state: tuple) -> tuple[int, ...]:
        return tuple(
            i for i, (s, r) in enumerate(zip(state, self.rules))
            if isinstance(s, int) and (r.head or s == r.at_least)
        )

    def _compile(self) -> None:
        sets = [m for h in self.heads for steps in h.steps for m, _ in steps] + self.bodies
        kinds: dict[tuple[bool, ...], int] = {}
        of_byte = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        examples = [of_byte.index(k) for k in range(len(kinds))]

        # Subset construction, over one example byte of each kind that the rules tell apart.
        start = tuple(h.begin() for h in self.heads)
        numbers, order, moves = {start: 0}, [start], []
        known: dict[tuple, object] = {}
        for state in order:
            row = []
            for byte in examples:
                parts = []
                for i, s in enumerate(state):
                    if (i, s, byte) not in known:
                        known[i, s, byte] = self._move(i, s, byte)
                    parts.append(known[i, s, byte])
                target = tuple(parts)
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                row.append(numbers[target])
            moves.append(row)

        # Minimisation: split blocks of states until those in a block move to the same blocks.
        table, watched = np.array(moves), [self._watched(s) for s in order]
        names = {w: i for i, w in enumerate(sorted(set(watched), key=lambda w: (len(w) > 0, w)))}
        blocks, count = np.array([names[w] for w in watched]), len(names)
        while True:
            _, new = np.unique(np.column_stack([blocks, blocks[table]]), axis=0, return_inverse=True)
            new = new.reshape(-1)
            if new.max() + 1 == count:
                break
            blocks, count = new, new.max() + 1

        # np.unique sorts by the former block first, so blocks that need no attention come before the others.
        example_of = np.unique(blocks, return_index=True)[1]
        self.states = int(count)
        self.watched = [watched[s] for s in example_of]
        self.quiet = 256 * sum(not w for w in self.watched)
        self.start = int(blocks[0]) * 256
        self.moves = [int(x) * 256 for x in blocks[table[example_of]][:, of_byte].reshape(-1)]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every match, in bytes, sorted."""
        found: list[tuple[int, int, int]] = []
        last = [(0, 0, 0)] * len(self.rules)  # of each rule's latest match: start, start of the body, end
        moves, quiet, watched, state = self.moves, self.quiet, self.watched, self.start

        def close(rule: int) -> None:
            start, body, end = last[rule]
            if end and end - body >= self.rules[rule].at_least:
                found.append((start, rule, end))

        for at, byte in enumerate(data):
            state = moves[state + byte]
            if state >= quiet:
                for rule in watched[state >> 8]:
                    start, body, end = last[rule]
                    if end != at or not end:
                        close(rule)
                        body = at if self.rules[rule].head else at + 1 - self.rules[rule].at_least
                        start = self.heads[rule].start_before(data, body, end) if self.rules[rule].head else body
                    last[rule] = (start, body, at + 1)
        for rule in range(len(self.rules)):
            close(rule)
        return sorted(found)

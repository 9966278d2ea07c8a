"""One deterministic automaton for several regular expressions over bytes.

Expressions become a nondeterministic automaton, subset construction makes it
deterministic, and states that no input tells apart are merged. What remains is a
transition array, which scans text for all expressions at once.
"""

from __future__ import annotations

from re import _parser as regex

import numpy as np

SEPARATOR = 0xFF
"""Stands between texts; UTF-8 never has it, and it leads back to the start."""
LANE = 2048


class _Graph:
    """Nondeterministic automaton: byte sets and free moves between numbered states."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Appends a parsed expression to a state and returns its end."""
        for kind, value in items:
            name, end = str(kind), self.state()
            if name in ("LITERAL", "IN"):
                codes = {value} if name == "LITERAL" else set()
                for part, x in value if name == "IN" else ():
                    codes |= {x} if str(part) == "LITERAL" else set(range(x[0], x[1] + 1)) if str(part) == "RANGE" else _unknown(part)
                if fold:
                    codes |= {ord(chr(c).swapcase()) for c in codes if chr(c).isalpha() and c < 128}
                self.moves[start].append((frozenset(codes), end))
            elif name == "SUBPATTERN":
                self.free[self.add(value[3], start, fold or bool(value[1] & 2))].append(end)
            elif name == "BRANCH":
                for branch in value[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(branch, first, fold)].append(end)
            elif name == "MAX_REPEAT":
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, fold)
                self.free[start].append(end)
                if most is regex.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(part, loop, fold)] += [loop, end]
                else:
                    for _ in range(most - least):
                        start = self.add(part, start, fold)
                        self.free[start].append(end)
            else:
                _unknown(kind)
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for x in self.free[open_.pop()]:
                if x not in found:
                    found.add(x)
                    open_.append(x)
        return frozenset(found)


def _unknown(kind):
    raise ValueError(f"an expression uses {kind}, which the automaton does not support")


class Automaton:
    """Transition array of all expressions; a match may begin at any byte."""

    def __init__(self, expressions: list[bytes]):
        graph, starts, ends = _Graph(), [], {}
        for k, expression in enumerate(expressions):
            starts.append(graph.state())
            ends[graph.add(regex.parse(expression), starts[-1], False)] = k
        sets = {codes for moves in graph.moves for codes, _ in moves}
        kinds: dict[tuple[bool, ...], int] = {}
        self.kind = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], dtype=np.int32)
        sample = [int(np.flatnonzero(self.kind == k)[0]) for k in range(len(kinds))]
        begin = graph.closure(starts)
        number, queue, table = {begin: 0}, [begin], []
        for states in queue:
            row = []
            for byte in sample:
                after = graph.closure({to for s in states for codes, to in graph.moves[s] if byte in codes}) | begin
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            table.append(row)
        accepts = np.array([sum(1 << ends[s] for s in states if s in ends) for states in queue], dtype=np.int64)
        self.table, self.accepts = _merged(np.array(table), accepts)

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte.

        Lanes of equal length are scanned side by side, each from the start state. A lane
        whose predecessor ends elsewhere is scanned again until it meets what it had.
        """
        lanes = max(1, -(-len(data) // LANE))
        kinds = np.full(lanes * LANE, self.kind[SEPARATOR], dtype=np.int32)
        kinds[:len(data)] = self.kind[data]
        kinds = np.ascontiguousarray(kinds.reshape(lanes, LANE).T)
        width, flat = self.table.shape[1], (self.table * self.table.shape[1]).astype(np.int32).ravel()
        found = np.empty((LANE, lanes), dtype=np.int32)
        state = np.zeros(lanes, dtype=np.int32)
        for k in range(LANE):
            state = flat[state + kinds[k]]
            found[k] = state
        todo = np.flatnonzero(found[-1, :-1]) + 1
        while len(todo):
            state, lane, changed = found[-1, todo - 1], todo, []
            for k in range(LANE):
                state = flat[state + kinds[k, lane]]
                new = state != found[k, lane]
                state, lane = state[new], lane[new]
                if not len(lane):
                    break
                found[k, lane] = state
            todo = lane[lane < lanes - 1] + 1
        return found.T.ravel()[:len(data)] // width


def _merged(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest equivalent automaton, with the start state first."""
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    first = np.unique(block, return_index=True)[1]
    order = np.argsort(first)  # state 0 has the first block
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[block[table[first[order]]]], accepts[first[order]]

"""Regular expressions compiled together into one deterministic automaton.

Supported syntax: literals, ``\\xhh`` and escaped characters, classes, groups,
``|`` and the repetitions ``? * + {m} {m,} {m,n}``.  Patterns match bytes.

:func:`compile_patterns` builds the automaton by subset construction over the
patterns' joint nondeterministic automaton and merges equivalent states.  The
result is a transition array, states by bytes, with a bit per pattern in the
states where it has just matched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_EVERY = frozenset(range(256))


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state; ``accepts[state]`` has bit k where pattern k matched.

    State 0 is the start, and a state that can never match again leads only to itself.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list[list]:
        """The states as lists that hold the next state's list per byte, and at 256 the bits."""
        rows: list[list] = [[] for _ in self.accepts]
        for row, moves, bits in zip(rows, self.moves.tolist(), self.accepts.tolist()):
            row.extend(rows[m] for m in moves)
            row.append(bits)
        return rows


# Parsed patterns are nested tuples: ("set", bytes), ("seq", parts), ("alt", parts),
# ("rep", part, least, most), where most is None for no limit.


def _parse(pattern: str) -> tuple:
    tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\[(?:\\.|[^\]\\])+\]|.", pattern, re.S)
    at = 0

    def byte(t: str) -> int:
        return int(t[2:], 16) if t.startswith("\\x") else ord(t[-1])

    def members(t: str) -> frozenset[int]:
        parts = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|.", t[1:-1], re.S)
        negated = parts[0] == "^"
        found, i = set(), int(negated)
        while i < len(parts):
            if i + 2 < len(parts) and parts[i + 1] == "-":
                found |= set(range(byte(parts[i]), byte(parts[i + 2]) + 1))
                i += 3
            else:
                found.add(byte(parts[i]))
                i += 1
        return _EVERY - found if negated else frozenset(found)

    def alternatives() -> tuple:
        nonlocal at
        options = [sequence()]
        while at < len(tokens) and tokens[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("alt", options)

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while at < len(tokens) and tokens[at] not in ("|", ")"):
            t = tokens[at]
            at += 1
            if t == "(":
                part = alternatives()
                at += 1
            elif t[0] == "[" and len(t) > 1:
                part = ("set", members(t))
            else:
                part = ("set", _EVERY - {10} if t == "." else frozenset([byte(t)]))
            while at < len(tokens) and (tokens[at] in ("?", "*", "+") or tokens[at][0] == "{" and len(tokens[at]) > 1):
                times = {"?": "0,1", "*": "0,", "+": "1,"}.get(tokens[at], tokens[at][1:-1])
                least, comma, most = times.partition(",")
                part = ("rep", part, int(least), int(most) if most else None if comma else int(least))
                at += 1
            parts.append(part)
        return ("seq", parts)

    return alternatives()


def _mirrored(node: tuple) -> tuple:
    kind = node[0]
    if kind == "set":
        return node
    if kind == "rep":
        return ("rep", _mirrored(node[1]), *node[2:])
    parts = [_mirrored(p) for p in node[1]]
    return (kind, parts[::-1] if kind == "seq" else parts)


def _shortest(node: tuple) -> tuple:
    """``node`` without the repetitions that could only make a match longer at its end."""
    kind = node[0]
    if kind == "rep":
        return ("rep", node[1], node[2], node[2]) if node[2] else node
    if kind == "alt":
        return (kind, [_shortest(p) for p in node[1]])
    return node if kind == "set" or not node[1] else (kind, [*node[1][:-1], _shortest(node[1][-1])])


def compile_patterns(patterns: list[str], search: bool = False, mirrored: bool = False) -> Automaton:
    """One automaton for all ``patterns``.

    ``search`` lets matches begin at every byte and accepts where they are first complete;
    ``mirrored`` reads matches from their end.
    """
    free: list[list[int]] = []  # moves without a byte
    steps: list[tuple[frozenset[int], int] | None] = []

    def state() -> int:
        free.append([])
        steps.append(None)
        return len(free) - 1

    def add(node: tuple, start: int) -> int:
        """Append ``node`` after ``start``; the state it ends in."""
        if node[0] == "set":
            own, end = state(), state()
            free[start].append(own)
            steps[own] = (node[1], end)
            return end
        if node[0] == "seq":
            for part in node[1]:
                start = add(part, start)
            return start
        end = state()
        if node[0] == "alt":
            for part in node[1]:
                free[add(part, start)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = add(part, start)
        free[start].append(end)
        if most is None:
            loop = state()
            free[start].append(loop)
            last = add(part, loop)
            free[last] += [loop, end]
        else:
            for _ in range(most - least):
                start = add(part, start)
                free[start].append(end)
        return end

    begin, final = state(), {}
    for k, pattern in enumerate(patterns):
        node = _shortest(_parse(pattern)) if search else _parse(pattern)
        own = state()
        free[begin].append(own)
        final[add(_mirrored(node) if mirrored else node, own)] = 1 << k

    def closed(states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            more = [s for s in free[left.pop()] if s not in found]
            found.update(more)
            left += more
        return frozenset(s for s in found if steps[s] or s in final)

    # Bytes that no pattern tells apart share a column until the end.
    sets = list({s[0] for s in steps if s})
    kinds: dict[tuple, int] = {}
    column = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    samples = [column.index(k) for k in range(len(kinds))]
    first = closed({begin})
    numbers, order, moves = {first: 0}, [first], []
    for states in order:
        row = []
        for b in samples:
            reached = closed({steps[s][1] for s in states if steps[s] and b in steps[s][0]} | ({begin} if search else set()))
            if reached not in numbers:
                numbers[reached] = len(order)
                order.append(reached)
            row.append(numbers[reached])
        moves.append(row)
    accepts = np.array([sum({final[s] for s in states if s in final}) for states in order], dtype=np.int64)
    return _minimised(np.array(moves), accepts, np.array(column))


def _minimised(moves: np.ndarray, accepts: np.ndarray, column: np.ndarray) -> Automaton:
    """Merge states that no further input tells apart; the start stays state 0."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    _, firsts = np.unique(group, return_index=True)
    rank = np.argsort(np.argsort(firsts))  # states in order of first appearance
    firsts = np.sort(firsts)
    return Automaton(rank[group[moves[firsts]]][:, column].astype(np.int32), accepts[firsts])

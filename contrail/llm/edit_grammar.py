"""Cheapest edits that make turn sequences well-formed, shared by all sequences with common parts.

Turns are symbols, and frequent pairs of symbols become rules of a grammar (Re-Pair). Every symbol
has a table of the cheapest edits between any two states of a conversation; a rule's table is the
min-plus product of its parts' tables, so a part that many conversations share is solved once.
"""

from __future__ import annotations

import numpy as np

ROLES = "sua"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
FIRST_SYMBOL = 48
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, REROLE, INSERT, TRUNCATION = 2, 1, 5, 5
RULE_SHARE = 100

_MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E68F % _MODULUS


class Rope:
    """A text put together from parts that other ropes share, with a fingerprint to compare by."""

    __slots__ = ("left", "mark", "right", "shift", "size", "text")

    def __init__(self, text: str | None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is None:
            self.size = left.size + right.size
            self.mark = (left.mark * right.shift + right.mark) % _MODULUS
            self.shift = left.shift * right.shift % _MODULUS
        else:
            self.size, self.mark = len(text), 0
            for c in text:
                self.mark = (self.mark * _BASE + ord(c)) % _MODULUS
            self.shift = pow(_BASE, len(text), _MODULUS)

    def __add__(self, other: Rope) -> Rope:
        return other if not self.size else self if not other.size else Rope(None, self, other)

    def __str__(self) -> str:
        out, rest = [], [self]
        while rest:
            part = rest.pop()
            if part.text is None:
                rest += [part.right, part.left]
            else:
                out.append(part.text)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        """Whether this text comes first; parts with equal fingerprints are skipped whole."""
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x.size == y.size and x.mark == y.mark:
                continue
            if x.text is None and (y.text is not None or x.size >= y.size):
                a += [x.right, x.left]
                b.append(y)
            elif y.text is None:
                b += [y.right, y.left]
                a.append(x)
            else:
                n = min(x.size, y.size)
                if x.text[:n] != y.text[:n]:
                    return x.text[:n] < y.text[:n]
                a += [Rope(x.text[n:])] if x.size > n else []
                b += [Rope(y.text[n:])] if y.size > n else []
        return bool(b)


Table = list[list[tuple[int, Rope] | None]]
_NONE = Rope("")

#: Turns inserted before a turn, or at the end: from a state to the states that they lead to.
_INSERTS = {
    START: {START: "", AFTER_USER: "I", AFTER_ASSISTANT: "II"},
    AFTER_SYSTEM: {AFTER_SYSTEM: "", AFTER_USER: "I", AFTER_ASSISTANT: "II"},
    AFTER_USER: {AFTER_USER: "", AFTER_ASSISTANT: "I"},
    AFTER_ASSISTANT: {AFTER_ASSISTANT: "", AFTER_USER: "I"},
}


def next_state(state: int, role: str) -> int | None:
    """Where a turn of a role leads, or None if it can't stand there."""
    allowed = {"s": (START,), "u": (START, AFTER_SYSTEM, AFTER_ASSISTANT), "a": (AFTER_USER,)}
    return ROLES.index(role) + 1 if state in allowed[role] else None


def symbol_table(symbol: int) -> Table:
    """The cheapest edits that take one turn from each state to each other."""
    kind, fault = divmod(symbol - FIRST_SYMBOL, 4)
    own = ROLES[kind] if kind < len(ROLES) else None
    table: Table = [[None] * 4 for _ in range(4)]
    for start, reached in _INSERTS.items():
        for state, inserts in reached.items():
            found = [(state, DELETE, "D")]
            if fault in (FINE, TRUNCATED):
                for role in ROLES:
                    end = next_state(state, role)
                    if end is not None and (role == own or role != "s"):
                        cost = (0 if role == own else REROLE) + (TRUNCATION if fault == TRUNCATED else 0)
                        found.append((end, cost, "K" if role == own else "R"))
            for end, cost, edit in found:
                one = (INSERT * len(inserts) + cost, Rope(inserts + edit))
                if table[start][end] is None or one < table[start][end]:
                    table[start][end] = one
    return table


def followed(before: list[tuple[int, Rope] | None], table: Table) -> list[tuple[int, Rope] | None]:
    """The cheapest edits to each state, after those in ``before`` and then a table's.

    Of equally cheap edits of the same turns none begins with all of another, so the least texts
    stay the least whatever follows.
    """
    out: list[tuple[int, Rope] | None] = [None] * 4
    for middle, first in enumerate(before):
        if first is not None:
            for end, second in enumerate(table[middle]):
                if second is not None:
                    cost = first[0] + second[0]
                    if out[end] is None or cost <= out[end][0]:
                        one = (cost, first[1] + second[1])
                        if out[end] is None or one < out[end]:
                            out[end] = one
    return out


def paired(sequences: list[np.ndarray]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol, again and again (Re-Pair).

    Stops when a pair no longer shortens all sequences by a hundredth. Returns the shortened
    sequences and the rules; rule ``i`` is symbol ``128 + i``.
    """
    flat = np.concatenate([np.append(s, 0) for s in sequences]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while len(flat) > 1:
        codes = flat[:-1] << 32 | flat[1:]
        found, counts = np.unique(codes[(flat[:-1] > 0) & (flat[1:] > 0)], return_counts=True)
        if not len(found) or counts.max() < max(2, len(flat) // RULE_SHARE):
            break
        pair = int(found[counts.argmax()])
        at = np.flatnonzero(codes == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:
            run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1
            heads = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - heads[run]) % 2 == 0]
        flat[at] = 128 + len(rules)
        flat = np.delete(flat, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    ends = np.flatnonzero(flat == 0)
    return [flat[a:b] for a, b in zip(np.append(0, ends[:-1] + 1), ends, strict=True)], rules


def cheapest_edits(shapes: list[str]) -> list[tuple[int, str]]:
    """Cost and edits (``K``eep, ``R``erole, ``D``elete, ``I``nsert) of each sequence of turns.

    They leave an optional system turn and then pairs of a user and an assistant turn, or nothing.
    Equally cheap edits give the first text by ASCII.
    """
    if not shapes:
        return []
    sequences, rules = paired([np.frombuffer(s.encode(), np.uint8) for s in shapes])
    tables = {int(s): symbol_table(int(s)) for s in np.unique(np.frombuffer("".join(shapes).encode(), np.uint8))}
    for i, (left, right) in enumerate(rules):
        tables[128 + i] = [followed(row, tables[right]) for row in tables[left]]
    out = []
    for sequence in sequences:
        reached: list[tuple[int, Rope] | None] = [(0, _NONE), None, None, None]
        for symbol in sequence.tolist():
            reached = followed(reached, tables[symbol])
        ends = [reached[START]] if reached[START] else []
        for state, found in enumerate(reached):
            if found and AFTER_ASSISTANT in _INSERTS[state]:
                inserts = _INSERTS[state][AFTER_ASSISTANT]
                ends.append((found[0] + INSERT * len(inserts), found[1] + Rope(inserts)))
        cost, edits = min(ends)
        out.append((cost, str(edits)))
    return out


def turn_edits(shape: str, edits: str) -> list[str]:
    """What becomes of each turn: ``K`` kept, ``U`` or ``A`` made user or assistant, ``D`` deleted.

    ``u`` and ``a`` before that, or after it at the end, are inserted user and assistant turns.
    """
    out, waiting, state = [], "", START
    for edit in edits:
        if edit == "D":
            role = None
        elif edit == "K":
            role = ROLES[(ord(shape[len(out)]) - FIRST_SYMBOL) // 4]
        else:
            role = "a" if state == AFTER_USER else "u"
        state = state if role is None else ROLES.index(role) + 1
        if edit == "I":
            waiting += role
        else:
            out.append(waiting + (role.upper() if edit == "R" else edit))
            waiting = ""
    if waiting:
        out[-1] += waiting
    return out

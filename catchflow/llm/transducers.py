"""A byte-level BPE tokenizer compiled to two finite-state transducers.

The first cuts text into the pieces that merges stay within. It reads
character classes, and its transitions say where pieces begin. A long stream
is run in chunks at once: every chunk gives a map from entry state to exit
state, the maps compose through a prefix scan, and then each chunk starts in
its true state.

The second counts the tokens of a piece. Its transitions carry the change of
the token count per byte read. A state stands for all that later bytes can
depend on: the vocabulary paths still open, each with the token before it and
its count. States are built when first reached and kept up to a limit.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np

from catchflow.llm.words import mix

#: States kept before the counting transducer starts afresh.
MAX_STATES = 1 << 19

# Character classes of the splitting transducer. Letters that can end or
# continue a contraction ('s, 't, 'm, 'd, 're, 've, 'll) have their own.
END, SPACE, WHITE, LETTER, NUMBER, OTHER, QUOTE, SHORT, R, V, E, L = range(12)
# Its states: before anything, white-space runs by length (one, more) and last
# character, runs of letters, numbers and others, and contractions underway.
START, ONE_SPACE, ONE_WHITE, MORE_SPACE, MORE_WHITE, LETTERS, NUMBERS, OTHERS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
STATES = 12
#: What a transition says: a piece begins here, or at the character before.
HERE, BEFORE = 1, 2

CHUNK = 256
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, int]:
    letter, white = kind in (LETTER, SHORT, R, V, E, L), kind in (SPACE, WHITE)
    begun = {SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: NUMBERS, OTHER: OTHERS, QUOTE: QUOTED, END: START}.get(kind, LETTERS)
    if kind == END:
        # The end of a text; a contraction not finished was a quote and a letter.
        return START, HERE | (BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0)
    if (state, kind) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)) or (state, kind) == (QUOTED, SHORT):
        return START, 0
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        after, says = _step(LETTERS, kind)
        return after, says | BEFORE
    if state == QUOTED and kind in (R, V, L):
        return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
    if state in (ONE_SPACE, ONE_WHITE, MORE_SPACE, MORE_WHITE):
        if white:
            return MORE_SPACE if kind == SPACE else MORE_WHITE, 0
        # The last character of a longer run stands apart; a space joins what follows.
        says = BEFORE if state in (MORE_SPACE, MORE_WHITE) else 0
        if state in (ONE_SPACE, MORE_SPACE):
            return OTHERS if kind == QUOTE else begun, says
        return begun, says | HERE
    if (state == LETTERS and letter) or (state == NUMBERS and kind == NUMBER):
        return state, 0
    if state in (OTHERS, QUOTED) and kind in (OTHER, QUOTE):
        return OTHERS, 0
    return begun, HERE


_NEXT, _SAYS = (np.array(t, np.uint8) for t in zip(*(zip(*(_step(s, k) for k in range(12))) for s in range(STATES))))


def _character_classes() -> np.ndarray:
    out = np.full(0x110000, OTHER, np.uint8)
    first = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    out[first == "L"], out[first == "N"] = LETTER, NUMBER
    out[WHITE_SPACE], out[0x20], out[ord("'")] = WHITE, SPACE, QUOTE
    for kind, letters in ((SHORT, "stmd"), (R, "r"), (V, "v"), (E, "e"), (L, "l")):
        out[[ord(c) for c in letters]] = kind
    return out


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin in a stream of character classes; texts end in END."""
    chunks = -(-len(kinds) // CHUNK)
    stream = np.full(chunks * CHUNK, END, np.uint8)
    stream[: len(kinds)] = kinds
    columns = np.ascontiguousarray(stream.reshape(chunks, CHUNK).T)
    # A chunk's last few characters mostly fix its exit state; when they don't
    # for some chunk, more of them are read.
    tail = 8
    while True:
        maps = np.tile(np.arange(STATES, dtype=np.uint8)[:, None], chunks)
        for kind in columns[CHUNK - tail :]:
            maps = _NEXT[maps, kind]
        if tail == CHUNK or (maps == maps[0]).all():
            break
        tail = min(CHUNK, tail * 4)
    # Prefix scan: after the step of width w, a map covers 2w chunks.
    maps, width = np.ascontiguousarray(maps.T), 1
    while width < chunks:
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width].astype(np.int64), 1)
        width *= 2
    state = np.concatenate(([np.uint8(START)], maps[:-1, START]))
    says = np.empty_like(columns)
    for at, kind in enumerate(columns):
        says[at] = _SAYS[state, kind]
        state = _NEXT[state, kind]
    said = says.T.reshape(-1)
    begins = (said & HERE).astype(bool)
    begins[:-1] |= (said[1:] & BEFORE).astype(bool)
    return begins[: len(kinds)]


class TokenCounter:
    """Token counts of a tokenizers file of the byte-level BPE kind."""

    _loaded: dict[str, TokenCounter] = {}

    def __init__(self, definition: dict):
        model, split = definition["model"], definition["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if model["type"] != "BPE" or definition["normalizer"] or not plain or model["ignore_merges"]:
            raise ValueError("only plain byte-level BPE files can be compiled")
        added = [t["content"] for t in definition["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.classes = _character_classes()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._compile(merges)
        self.forget()

    @classmethod
    def of(cls, path: str) -> TokenCounter:
        """One instance per worker process."""
        if path not in cls._loaded:
            with open(path, encoding="utf-8") as file:
                cls._loaded[path] = cls(json.load(file))
        return cls._loaded[path]

    def _compile(self, merges: list) -> None:
        """Tokens are numbered bytes first, then by merge rank."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}
        number = {bytes([b]): b for b in range(256)}
        self.left, self.right = np.full(256 + len(merges), -1), np.full(256 + len(merges), -1)
        for rank, pair in enumerate(merges):
            a, b = (bytes(byte_of[c] for c in part) for part in pair)
            self.left[256 + rank], self.right[256 + rank] = number[a], number[b]
            number.setdefault(a + b, 256 + rank)
        pairs = (self.left[256:] << 32) | self.right[256:]
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.merged = pairs[order], 256 + order
        # The vocabulary as a tree of bytes: edges by (node, byte).
        edges: dict[int, int] = {}
        token = [-1]
        for word, n in number.items():
            node = 0
            for byte in word:
                key = node << 8 | byte
                node = edges.get(key, 0)
                if not node:
                    node = edges[key] = len(token)
                    token.append(-1)
            token[node] = n
        self.edges = np.sort(np.fromiter(edges, np.int64, len(edges)))
        self.child = np.fromiter((edges[k] for k in self.edges.tolist()), np.int64, len(edges))
        self.token = np.array(token)
        self.inner = np.zeros(len(token), bool)
        self.inner[self.edges >> 8] = True

    def forget(self) -> None:
        # Open paths of all states: tree node, token before it, count against
        # the state's own. State 0 is the beginning of a piece.
        self.node, self.prior, self.ahead = (np.array([v]) for v in (0, -1, 0))
        self.first = np.array([0, 1])
        self.moves: dict[int, int] = {}
        self.target, self.change = np.empty(0, np.int64), np.empty(0, np.int64)
        self.numbered: dict[int, int] = {}

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE keeps the tokens a and b as they are, side by side.

        Undo the merges inside both from the last to the first. The symbols
        that touch at some time must not merge before one of them is used up
        by its own token; of equal merges the one further left goes first.
        """
        a, b = a.copy(), b.copy()
        used_a, used_b = np.full(len(a), 1 << 40), np.full(len(a), 1 << 40)
        apart, todo = np.ones(len(a), bool), np.flatnonzero(a >= 0)
        while len(todo):
            x, y = a[todo], b[todo]
            key = (x << 32) | y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = np.where(self.pairs[at] == key, self.merged[at], 1 << 41)
            clash = (joined < used_a[todo]) & (joined <= used_b[todo])
            apart[todo[clash]] = False
            go_on = ~clash & ((x >= 256) | (y >= 256))
            todo, x, y = todo[go_on], x[go_on], y[go_on]
            # Of two equal tokens the right one was merged later.
            later = x > y
            used_a[todo[later]], a[todo[later]] = x[later], self.right[x[later]]
            used_b[todo[~later]], b[todo[~later]] = y[~later], self.left[y[~later]]
        return apart

    def _build(self, moves: np.ndarray) -> None:
        """Add the transitions ``moves`` (state, byte)."""
        state, byte = moves >> 8, moves & 255
        width = self.first[state + 1] - self.first[state]
        owner = np.repeat(np.arange(len(moves)), width)
        path = np.arange(len(owner)) + np.repeat(self.first[state] - np.cumsum(width) + width, width)
        key = (self.node[path] << 8) | byte[owner]
        at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
        on = self.edges[at] == key
        owner, path, node = owner[on], path[on], self.child[at[on]]
        prior, ahead, token = self.prior[path], self.ahead[path], self.token[node]
        whole = np.flatnonzero(token >= 0)
        ends = whole[self.stay_apart(prior[whole], token[whole])]
        # One token alone can end here.
        last, change = np.empty(len(moves), np.int64), np.empty(len(moves), np.int64)
        last[owner[ends]], change[owner[ends]] = token[ends], ahead[ends] + 1
        more = self.inner[node]
        owner = np.concatenate((owner[more], np.arange(len(moves))))
        node = np.concatenate((node[more], np.zeros(len(moves), np.int64)))
        prior = np.concatenate((prior[more], last))
        ahead = np.concatenate((ahead[more] - change[owner[: more.sum()]], np.zeros(len(moves), np.int64)))
        order = np.argsort(owner, kind="stable")
        node, prior, ahead = node[order], prior[order], ahead[order]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(moves)))))
        # Equal sets of open paths are one state, found by hash.
        scrambled = mix(mix(mix(node.astype(np.uint64)) ^ prior.astype(np.uint64)) ^ ahead.astype(np.uint64))
        marks = np.add.reduceat(scrambled, bounds[:-1])
        _, sample, which = np.unique(marks, return_index=True, return_inverse=True)
        ids, fresh = np.empty(len(sample), np.int64), []
        for n, mark in enumerate(marks[sample].tolist()):
            found = self.numbered.get(mark)
            if found is None:
                found = self.numbered[mark] = len(self.first) - 1 + len(fresh)
                fresh.append(sample[n])
            ids[n] = found
        width = np.diff(bounds)[fresh] if fresh else np.empty(0, np.int64)
        take = np.repeat(bounds[fresh] - np.cumsum(width) + width, width) + np.arange(width.sum()) if fresh else []
        take = np.asarray(take, np.int64)
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(width)))
        self.node, self.prior, self.ahead = (
            np.concatenate(x) for x in ((self.node, node[take]), (self.prior, prior[take]), (self.ahead, ahead[take]))
        )
        self.moves.update(zip(moves.tolist(), range(len(self.target), len(self.target) + len(moves))))
        self.target, self.change = np.concatenate((self.target, ids[which])), np.concatenate((self.change, change))

    def count_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:end]``; all pieces run at once."""
        if len(self.first) > MAX_STATES:
            self.forget()
        counts, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        lane, at = np.arange(len(starts)), starts
        while len(lane):
            moves, which = np.unique((state[lane] << 8) | data[at], return_inverse=True)
            missing = [m for m in moves.tolist() if m not in self.moves]
            if missing:
                self._build(np.array(missing))
            edge = np.fromiter(map(self.moves.__getitem__, moves.tolist()), np.int64, len(moves))[which]
            counts[lane] += self.change[edge]
            state[lane] = self.target[edge]
            at = at + 1
            more = at < ends[lane]
            lane, at = lane[more], at[more]
        return counts

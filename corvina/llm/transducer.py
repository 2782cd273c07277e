"""Token counts of byte-pair encodings from a deterministic transducer.

The encoding of a text is fixed by the encodings of its prefixes: the last
token of each prefix is the one piece that ends there and goes together with
the last token of what stands before it.  What the next characters can do thus
depends only on the pieces that are still open and on the last token before
each of them.  That is a state, and there are finitely many.  A transition on a
character leads to the next state and is annotated with the change in the
number of tokens.  States are compiled when a text first reaches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from math import inf

import numpy as np

SPACE = "▁"


class PieceTransducer:
    """Counts the tokens that merging by score makes of a text.

    ``pieces`` maps each piece to its score: of all neighbours whose
    concatenation is a piece, the pair with the highest score merges first.
    Characters that are no piece count as their UTF-8 bytes.
    """

    #: States and cached chunks that are held at most; beyond, they are compiled anew.
    MAX_STATES = 250_000
    MAX_CHUNKS = 400_000

    def __init__(self, pieces: dict[str, float], memory: float = 1.0):
        """``memory`` is the share of the states and chunks that are held."""
        self.pieces = pieces
        self.MAX_STATES, self.MAX_CHUNKS = int(self.MAX_STATES * memory), int(self.MAX_CHUNKS * memory)
        self.children: dict[tuple[int, str], int] = {}
        self.ends: dict[int, str] = {}
        self.inner: set[int] = set()
        for piece in pieces:
            node = 0
            for c in piece:
                self.inner.add(node)
                node = self.children.setdefault((node, c), len(self.children) + 1)
            self.ends[node] = piece
        self.merges = lru_cache(None)(self._merge)
        self.fits = lru_cache(1 << 18)(self._fits)
        # No piece holds a space after another character, so every run of spaces starts afresh; so does a line
        # end unless a piece holds one.
        apart = any("\n" in p for p in pieces)
        self.chunks = re.compile(" +[^ ]*|[^ ]+" if apart else " +[^ \n]*|[^ \n]+|\n").findall
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the pieces span several words")
        self._reset()

    def _reset(self) -> None:
        self.numbers = {((0, "", 0),): 0}
        self.states = [((0, "", 0),)]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _merge(self, piece: str) -> tuple[list, list] | None:
        """What stands at the two ends of ``piece`` while its characters merge, or None if they end up apart.

        An entry is a part with the scores at which it came up and was merged further.
        """
        parts, score, now = list(piece), self.pieces.get, inf
        first, last = [[parts[0], inf, -inf]], [[parts[-1], inf, -inf]]
        while len(parts) > 1:
            scores = [score(a + b, -inf) for a, b in zip(parts, parts[1:])]
            if (best := max(scores)) == -inf:
                return None
            i, now = scores.index(best), min(now, best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for end, changed in ((first, i == 0), (last, i == len(parts) - 1)):
                if changed:
                    end[-1][2] = now
                    end.append([parts[i], now, -inf])
        return first, last

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the tokens ``before`` and ``piece`` stay apart and whole when all their characters merge.

        They do unless two parts that meet at the border merge before either is merged with its own side.
        """
        right = self.merges(piece)
        if right is None or not before:
            return right is not None
        score = self.pieces.get
        for x, x_from, x_to in self.merges(before)[1]:
            for y, y_from, y_to in right[0]:
                both = score(x + y, -inf)
                if both > x_to and (both >= y_to > -inf or both > y_to) and max(x_to, y_to) < min(x_from, y_from):
                    return False
        return True

    def _compile(self, state: int, c: str) -> tuple[int, int]:
        """The transition from ``state`` on ``c``: the next state and the change in tokens."""
        opened, last, change = [], "", len(c.encode("utf-8", "surrogatepass"))
        for node, before, tokens in self.states[state]:
            child = self.children.get((node, c))
            if child is not None:
                if child in self.inner:
                    opened.append((child, before, tokens))
                if not last and child in self.ends and self.fits(before, self.ends[child]):
                    last, change = self.ends[child], tokens + 1
        key = (*((node, before, tokens - change) for node, before, tokens in opened), (0, last, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        self.moves[state][c] = move = self.numbers[key], change
        return move

    def run(self, chunk: str) -> int:
        """Tokens of a chunk that starts in the first state."""
        if len(self.states) > self.MAX_STATES:
            self._reset()
        state = tokens = 0
        for c in chunk:
            move = self.moves[state].get(c) or self._compile(state, c)
            state = move[0]
            tokens += move[1]
        return tokens

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Tokens of each text, which gets a space in front as the library gives it one.

        A chunk starts with a boundary, which takes every state to the first.
        So the map from the state before a chunk to the state and count after
        it is constant, maps compose by adding their counts, and one prefix
        scan over the chunks of all texts gives every total.
        """
        counts, ends, known = [], [0], self._known
        for text in texts:
            if text:
                counts += map(known.__getitem__, self.chunks(" " + text.replace(SPACE, " ")))
            ends.append(len(counts))
        return np.diff(np.append(0, np.cumsum(np.array(counts, dtype=np.int64)))[ends])

    @property
    def _known(self) -> _Chunks:
        if "_chunks" not in self.__dict__:
            self._chunks = _Chunks(self)
        return self._chunks


class _Chunks(dict):
    """The counts of the chunks seen so far."""

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        n = self.transducer.run(chunk.replace(" ", SPACE))
        if len(chunk) < 64:
            if len(self) >= self.transducer.MAX_CHUNKS:
                self.clear()
            self[chunk] = n
        return n

"""Byte-pair encodings of many words at once, with shared prefixes encoded once.

Whether two neighbouring tokens stay as they are depends on these two alone.
So the encoding of a word's prefix is fixed by its last token and the encoding
of what stands before that token, which is a shorter prefix.  Words go into a
trie; a walk in depth finds the last token of every prefix, and a word's tokens
are read off by stepping back from its end.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

#: Marks the end of a word, as a character of its own that never stands alone.
END = "\0"


class WordEncoder:
    """Encodes words with the given merges, which are applied in their order.

    ``tokens`` maps every token to its id.  In tokens, merges and words, a
    final END belongs to the character before it.
    """

    def __init__(self, tokens: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.tokens = tokens
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.longest = max(map(len, tokens), default=0)
        # How long the tokens are that end in certain three characters, longest first; shorter ones may always fit.
        sizes: dict[str, set[int]] = {}
        for token in tokens:
            sizes.setdefault(token[-3:], {2, 1}).add(len(token))
        self.sizes = {end: sorted(s, reverse=True) for end, s in sizes.items()}
        self.fits = lru_cache(1 << 18)(self._fits)

    def _fits(self, before: str, token: str) -> bool:
        """Whether merging the characters of both gives exactly these two tokens."""
        own = list(token)
        if token[-1] == END:
            own[-2:] = [token[-2:]]
        parts, border = [*before, *own], len(before)
        rank, none = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
            first = min(ranks)
            at = ranks.index(first)
            if first == none or at == border - 1:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border
        return parts == ([before, token] if before else [token]) and (len(parts) == 1 or rank((before, token)) is None)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of every word; a word ends with END."""
        root: dict = {}
        for word in words:
            node = root
            for c in word:
                node = node.setdefault(c, {})
        found: dict[str, list[int]] = {}
        ids, fits, longest, sizes = self.tokens, self.fits, self.longest, self.sizes
        # The last token of each prefix on the way to the current node, by the prefix's length.
        last = [""]
        stack = [(1, c, child) for c, child in root.items()]
        while stack:
            depth, tail, children = stack.pop()
            del last[depth:]
            while True:
                token = ""
                # Before the end of a word only, a place is inside the word's last character.
                if len(children) != 1 or END not in children:
                    for size in sizes.get(tail[-3:], (2, 1)):
                        token = tail[-size:]
                        if token in ids and fits(last[-len(token)], token):
                            break
                    else:
                        raise ValueError(f"no token ends {tail!r}")
                last.append(token)
                if len(children) != 1:
                    break
                (c, children), = children.items()
                tail, depth = (tail + c)[-longest:], depth + 1
            if children:
                stack += [(depth + 1, (tail + c)[-longest:], child) for c, child in children.items()]
            else:
                tokens = []
                while depth:
                    tokens.append(last[depth])
                    depth -= len(last[depth])
                tokens.reverse()
                found["".join(tokens)] = [ids[t] for t in tokens]
        return found

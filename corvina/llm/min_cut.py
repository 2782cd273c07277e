"""Minimum cuts of small graphs between content and boilerplate."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

LEAST = 1e-9


def content_side(scores: Sequence[float], ties: Iterable[tuple[int, int, float]]) -> list[bool]:
    """The labelling of nodes that costs least in all: True for content.

    A node with a positive score costs that much as boilerplate, one with a
    negative score its amount as content; each of ``ties`` (a, b, weight)
    costs its weight if its ends differ.  The maximum flow from the content
    terminal to the other is found in phases of shortest paths; content is
    what the terminal still reaches then.
    """
    n = len(scores)
    source, sink = n, n + 1
    head: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, there: float, back: float) -> None:
        head[a].append(len(to))
        head[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, score in enumerate(scores):
        if score > 0:
            connect(source, i, score, 0.0)
        elif score < 0:
            connect(i, sink, -score, 0.0)
    for a, b, weight in ties:
        connect(a, b, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = [source]
        for a in queue:
            for e in head[a]:
                if room[e] > LEAST and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= LEAST)
                a = to[path[full] ^ 1]
                del path[full:]
            while tried[a] < len(head[a]):
                e = head[a][tried[a]]
                if room[e] > LEAST and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                    break
                tried[a] += 1
            else:
                if a == source:
                    break
                a = to[path.pop() ^ 1]
                tried[a] += 1

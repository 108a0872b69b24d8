"""Smallest cut of a small graph, by maximum flow along shortest paths."""

from __future__ import annotations


class FlowGraph:
    """Nodes that are pulled to one of two sides, and edges that hold neighbours together.

    ``pull[k]`` is a whole number: what it costs to put node ``k`` on the other side than
    its sign says.
    """

    def __init__(self, pull: list[int]):
        self.source = [max(p, 0) for p in pull]
        self.sink = [max(-p, 0) for p in pull]
        self.edges: list[list[int]] = [[] for _ in pull]
        self.ends: list[int] = []
        self.room: list[int] = []

    def join(self, a: int, b: int, weight: int) -> None:
        """Separating ``a`` and ``b`` costs ``weight``."""
        for start, end in ((a, b), (b, a)):
            self.edges[start].append(len(self.ends))
            self.ends.append(end)
            self.room.append(weight)

    def _levels(self) -> tuple[list[int], bool]:
        """Each node's distance from what the source still gives (-1: out of reach), and whether flow can pass."""
        level = [0 if s else -1 for s in self.source]
        reached, passes = [k for k, s in enumerate(self.source) if s], False
        for node in reached:
            passes = passes or self.sink[node] > 0
            for e in self.edges[node]:
                if self.room[e] and level[self.ends[e]] < 0:
                    level[self.ends[e]] = level[node] + 1
                    reached.append(self.ends[e])
        return level, passes

    def positive_side(self) -> list[bool]:
        """For each node whether the cheapest cut leaves it on the positive side."""
        level, passes = self._levels()
        while passes:
            untried = [list(e) for e in self.edges]
            for start in range(len(self.source)):
                while self.source[start] and level[start] == 0 and self._send(start, level, untried):
                    pass
            level, passes = self._levels()
        return [at >= 0 for at in level]

    def _send(self, start: int, level: list[int], untried: list[list[int]]) -> bool:
        """Send flow from ``start`` along one path that moves a level up with each edge."""
        path, node = [], start
        while not self.sink[node]:
            while untried[node]:
                e = untried[node][-1]
                if self.room[e] and level[self.ends[e]] == level[node] + 1:
                    path.append(e)
                    node = self.ends[e]
                    break
                untried[node].pop()
            else:
                if not path:
                    return False
                node = self.ends[path.pop() ^ 1]
                untried[node].pop()
        amount = min([self.source[start], self.sink[node], *[self.room[e] for e in path]])
        self.source[start] -= amount
        self.sink[node] -= amount
        for e in path:
            self.room[e] -= amount
            self.room[e ^ 1] += amount
        return True

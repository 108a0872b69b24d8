"""A navigable small-world graph in numpy, built and searched for many vectors at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LINKS = 16
BUILD_BEAM = 48
# One in so many vectors also stands in the layer above.
LAYER_SHARE = 16
# A layer this small is compared in full, which replaces the way down from a single entry.
TOP_LAYER = 256
# Vectors put in or searched for together, and beam places followed at once.
TOGETHER = 256
FOLLOWED = 4


@dataclass
class SmallWorld:
    """Unit ``vectors`` (float32) and, for each layer, its members and their links as places in it.

    Layer 0 holds all vectors.  Unused links are -1.
    """

    vectors: np.ndarray
    members: list[np.ndarray] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> "SmallWorld":
        """Vectors come in a random order, so the members of an upper layer are the first ones of it."""
        graph, order = cls(vectors), np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > TOP_LAYER:
            sizes.append(max(TOP_LAYER // 2, sizes[-1] // LAYER_SHARE))
        graph.members = [order[:n] for n in sizes]
        graph.links = [np.full((n, 2 * LINKS), -1, np.int32) for n in sizes]
        for layer in reversed(range(len(sizes) - 1)):
            start = sizes[layer + 1]
            graph._put_in(layer, np.arange(start), np.empty((start, 0), np.int64))
            while start < sizes[layer]:
                new = np.arange(start, min(sizes[layer], start + min(TOGETHER, start)))
                queries = vectors[order[new]]
                found, _ = graph.search_layer(layer, queries, graph._entries(layer, queries), BUILD_BEAM)
                graph._put_in(layer, new, found)
                start = int(new[-1]) + 1
        return graph

    def _vectors(self, layer: int, places: np.ndarray) -> np.ndarray:
        return self.vectors[self.members[layer][places]]

    def _put_in(self, layer: int, new: np.ndarray, found: np.ndarray) -> None:
        """Link new members to what the search found and to one another, and back."""
        near = min(LINKS, len(new))
        for k in range(0, len(new), TOGETHER):
            part = new[k : k + TOGETHER]
            alike = self._vectors(layer, part) @ self._vectors(layer, new).T
            alike[np.arange(len(part)), np.arange(k, k + len(part))] = -2
            peers = new[np.argpartition(-alike, near - 1, axis=1)[:, :near]]
            peers[peers == part[:, None]] = -1
            self.links[layer][part, :LINKS] = self._spread(layer, part, np.concatenate([found[k : k + TOGETHER], peers], axis=1), LINKS)
        source, target = np.repeat(new, LINKS), self.links[layer][new, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        changed, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(changed), 2 * LINKS), -1, np.int64)
        fits = rank < 2 * LINKS
        back[np.searchsorted(changed, target[fits]), rank[fits]] = source[fits]
        for k in range(0, len(changed), TOGETHER):
            part = changed[k : k + TOGETHER]
            known = np.concatenate([self.links[layer][part], back[k : k + TOGETHER]], axis=1)
            self.links[layer][part] = self._spread(layer, part, known, 2 * LINKS)

    def _spread(self, layer: int, places: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
        """Of the candidates ``known`` of each place, ``most`` that lie in different directions.

        A candidate closer to one already taken than to the place itself comes after the others.
        """
        known = np.sort(known, axis=1)
        known[:, 1:][known[:, 1:] == known[:, :-1]] = -1
        vectors = self._vectors(layer, known)
        alike = np.einsum("qcd,qd->qc", vectors, self._vectors(layer, places))
        alike[(known < 0) | (known == places[:, None])] = -2
        order = np.argsort(-alike, axis=1)
        known, alike = np.take_along_axis(known, order, 1), np.take_along_axis(alike, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        among = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(known.shape, bool)
        for c in range(known.shape[1]):
            hidden = (taken & (among[:, c] > alike[:, c, None])).any(axis=1)
            taken[:, c] = ~hidden & (alike[:, c] > -2)
        order = np.argsort(np.where(taken, 0, 1) + 2 * (alike <= -2), axis=1, kind="stable")[:, :most]
        known = np.where(alike > -2, known, -1)
        out = np.full((len(places), most), -1, np.int64)
        out[:, : order.shape[1]] = np.take_along_axis(known, order, 1)
        return out

    def _entries(self, layer: int, queries: np.ndarray) -> np.ndarray:
        """Places in ``layer`` to start from: the nearest members of the layers above.

        Members of an upper layer have the same places below.
        """
        top = len(self.members) - 1
        alike = queries @ self.vectors[self.members[top]].T
        near = min(FOLLOWED, alike.shape[1])
        entries = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        for upper in range(top - 1, layer, -1):
            entries = self.search_layer(upper, queries, entries, 2 * FOLLOWED)[0][:, :FOLLOWED]
        return entries

    def search_layer(self, layer: int, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, cosines) of the nearest members found for each query, the nearest first; -1 and -2 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.members[layer]) + 1), bool)
        seen[:, -1] = True
        places = np.full((len(queries), beam), -1, np.int64)
        alike, done = np.full(places.shape, -2, np.float32), np.ones(places.shape, bool)
        fresh = entries
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh = np.where(seen[rows, fresh], -1, fresh)
            seen[rows, fresh] = True
            cosines = np.einsum("qcd,qd->qc", self._vectors(layer, fresh), queries)
            cosines[fresh < 0] = -2
            places, alike = np.concatenate([places, fresh], 1), np.concatenate([alike, cosines], 1)
            done = np.concatenate([done, fresh < 0], 1)
            order = np.argsort(-alike, axis=1, kind="stable")[:, :beam]
            places, alike, done = (np.take_along_axis(x, order, 1) for x in (places, alike, done))
            follow = np.argsort(done, axis=1, kind="stable")[:, :FOLLOWED]
            ready = ~np.take_along_axis(done, follow, 1)
            if not ready.any():
                return places, alike
            np.put_along_axis(done, follow, True, 1)
            fresh = np.where(ready[:, :, None], self.links[layer][np.take_along_axis(places, follow, 1)], -1).reshape(len(queries), -1)

    def near(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) for all pairs found with a cosine of ``least`` or more.

        A graph of the top layer alone is compared in full.  A query whose beam is full of such vectors is searched again with a beam twice as wide.
        """
        if len(self.members) == 1:
            query, place = np.nonzero(queries @ self.vectors.T >= least)
            return query, place
        found, open_ = [], np.arange(len(queries))
        while len(open_):
            beam = min(beam, len(self.vectors))
            full = []
            for k in range(0, len(open_), TOGETHER):
                part = open_[k : k + TOGETHER]
                places, alike = self.search_layer(0, queries[part], self._entries(0, queries[part]), beam)
                again = (alike[:, -1] >= least) & (beam < len(self.vectors))
                hits = (alike >= least) & ~again[:, None]
                found.append((part[np.nonzero(hits)[0]], self.members[0][places[hits]]))
                full.append(part[again])
            open_, beam = np.concatenate(full), 2 * beam
        return tuple(np.concatenate([x[i] for x in found] or [np.empty(0, np.int64)]) for i in (0, 1))

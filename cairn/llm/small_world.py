"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every layer holds a sixteenth of the one below. A search walks down from the
nearest vectors of the top layer and in each layer keeps a beam of the nearest
ones met so far, expanding a few of them for every query in each numpy step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 24
RATIO = 16
EXPANDED = 4
BATCH = 1024
# Cells of a table with one row for each query and one column for each vector.
TILE_CELLS = 1 << 24


def tiles(rows: np.ndarray, columns: int) -> Iterator[np.ndarray]:
    """``rows`` in runs of at most a batch, so small that a table of them and ``columns`` stays within its cells."""
    step = max(1, min(BATCH, TILE_CELLS // max(columns, 1)))
    return (rows[at:at + step] for at in range(0, len(rows), step))


def _nearest(similar: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n most similar entries of each row, best first."""
    if similar.shape[1] > n:
        at = np.argpartition(-similar, n - 1, axis=1)[:, :n]
        similar, ids = np.take_along_axis(similar, at, 1), np.take_along_axis(ids, at, 1)
    at = np.argsort(-similar, axis=1, kind="stable")
    return np.take_along_axis(similar, at, 1), np.take_along_axis(ids, at, 1)


@dataclass
class SmallWorld:
    """Vectors in insertion order, so layer i is the first ``sizes[i]`` of them; one neighbour table for each layer."""

    vectors: np.ndarray
    sizes: list[int]
    graphs: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 48) -> SmallWorld:
        sizes = [len(vectors)]
        while sizes[0] > 4 * RATIO:
            sizes.insert(0, sizes[0] // RATIO)
        index = cls(vectors, sizes[:1], [])
        for depth, size in enumerate(sizes):
            index.sizes = sizes[:depth + 1]
            index.graphs.append(np.full((size, NEIGHBOURS), -1, np.int32))
            at = 0
            while at < size:
                stop = min(size, max(at * 2, 4 * RATIO), at + BATCH)
                index._insert(at, stop, width)
                at = stop
        return index

    def _insert(self, start: int, stop: int, width: int) -> None:
        new, graph = np.arange(start, stop), self.graphs[-1]
        inside = self.vectors[start:stop] @ self.vectors[start:stop].T
        np.fill_diagonal(inside, -np.inf)
        similar, ids = _nearest(inside, np.broadcast_to(new, inside.shape), width)
        if start:
            known, found = self.search(self.vectors[start:stop], width, upto=start)
            similar, ids = _nearest(np.hstack([similar, known]), np.hstack([ids, found]), width)
        chosen = self._diverse(similar, ids)
        graph[start:stop, :chosen.shape[1]] = chosen
        source, column = np.nonzero(chosen >= 0)
        target, source = chosen[source, column], source + start
        likeness = np.einsum("ed,ed->e", self.vectors[target], self.vectors[source])
        order = np.lexsort([-likeness, target])
        target, source = target[order], source[order]
        owners, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        near = place < NEIGHBOURS
        back = np.full((len(owners), NEIGHBOURS), -1, np.int64)
        back[np.repeat(np.arange(len(owners)), counts)[near], place[near]] = source[near]
        for a in range(0, len(owners), BATCH):
            some = owners[a:a + BATCH]
            ids = np.hstack([graph[some], np.where((back[a:a + BATCH, :, None] == graph[some][:, None]).any(axis=2), -1, back[a:a + BATCH])])
            similar = np.where(ids >= 0, np.einsum("qmd,qd->qm", self.vectors[ids], self.vectors[some]), -np.inf)
            graph[some] = self._diverse(*_nearest(similar, ids, ids.shape[1]))

    def _diverse(self, similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Neighbours that are nearer to the vector than to one another, then the nearest of the others."""
        among = np.einsum("qid,qjd->qij", self.vectors[ids], self.vectors[ids])
        real, kept = np.isfinite(similar), np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            kept[:, j] = real[:, j] & ~((among[:, j] > similar[:, j, None]) & kept).any(axis=1)
        order = np.argsort(np.where(kept, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :NEIGHBOURS]
        return np.where(np.take_along_axis(real, order, 1), np.take_along_axis(ids, order, 1), -1)

    def search(self, queries: np.ndarray, width: int, upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and ids of about the ``width`` nearest vectors of each query, best first.

        Missing entries have the similarity -inf. ``upto`` says how much of the
        last layer has been built.
        """
        parts = [self._search(part, width, upto) for part in tiles(queries, self.sizes[-1])]
        most = max(similar.shape[1] for similar, _ in parts)
        wider = [((0, 0), (0, most - similar.shape[1])) for similar, _ in parts]
        return (np.concatenate([np.pad(similar, by, constant_values=-np.inf) for (similar, _), by in zip(parts, wider)]),
                np.concatenate([np.pad(ids, by, constant_values=-1) for (_, ids), by in zip(parts, wider)]))

    def _search(self, queries: np.ndarray, width: int, upto: int | None) -> tuple[np.ndarray, np.ndarray]:
        top = min(self.sizes[0], upto or self.sizes[0]) if len(self.sizes) == 1 else self.sizes[0]
        similar = queries @ self.vectors[:top].T
        similar, ids = _nearest(similar, np.broadcast_to(np.arange(top), similar.shape), width)
        for depth in range(1, len(self.sizes)):
            similar, ids = self._beam(queries, similar, ids, self.graphs[depth], width if depth == len(self.sizes) - 1 else EXPANDED * 2)
        return similar, ids

    def _beam(self, queries: np.ndarray, similar: np.ndarray, ids: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        similar, ids = similar[:, :width], ids[:, :width]
        seen = np.zeros((len(queries), len(graph) + 1), bool)
        np.put_along_axis(seen, ids, True, 1)
        seen[:, -1] = True
        open_, rows = np.isfinite(similar), np.arange(len(queries))
        while len(rows):
            at = np.argsort(~open_[rows], axis=1, kind="stable")[:, :EXPANDED]
            from_ = np.where(np.take_along_axis(open_[rows], at, 1), np.take_along_axis(ids[rows], at, 1), -1)
            open_[rows[:, None], at] = False
            new = np.where(from_[:, :, None] >= 0, graph[from_], -1).reshape(len(rows), -1)
            new.sort(axis=1)
            fresh = ~seen[rows[:, None], new] & np.hstack([np.ones((len(rows), 1), bool), new[:, 1:] != new[:, :-1]])
            seen[rows[:, None], new] = True
            most = max(int(fresh.sum(axis=1).max()), 1)
            new = np.take_along_axis(np.where(fresh, new, -1), np.argsort(~fresh, axis=1, kind="stable")[:, :most], 1)
            near = np.where(new >= 0, np.einsum("qmd,qd->qm", self.vectors[new], queries[rows]), -np.inf)
            both, all_ids = np.hstack([similar[rows], near]), np.hstack([ids[rows], new])
            state = np.hstack([open_[rows], new >= 0])
            order = np.argsort(-both, axis=1, kind="stable")[:, :width]
            if order.shape[1] > similar.shape[1]:
                grow = ((0, 0), (0, order.shape[1] - similar.shape[1]))
                similar, ids, open_ = np.pad(similar, grow, constant_values=-np.inf), np.pad(ids, grow, constant_values=-1), np.pad(open_, grow)
            keep = order.shape[1]
            similar[rows, :keep], ids[rows, :keep], open_[rows, :keep] = (np.take_along_axis(x, order, 1) for x in (both, all_ids, state))
            rows = rows[open_[rows].any(axis=1)]
        return similar, ids

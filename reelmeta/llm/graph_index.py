"""A navigable small-world graph over unit vectors, searched many at a time.

The vectors come in random order. Layer 0 links all of them, each further
layer only the first sixteenth of the layer below, up to a top small enough to
compare in full. A search starts at the best top vector and follows links
towards the query, layer by layer, keeping a beam of the best vectors seen.
All queries take each step together, so a step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LINKS = 16
THINNING = 16
TOP = 256
BUILD_BEAM = 32
BLOCK = 1024
AT_ONCE = 4


class GraphIndex:
    def __init__(self, vectors: np.ndarray):
        """Build the graph of ``vectors`` (unit length, in random order)."""
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(sizes[-1] // THINNING, 1))
        self.top = sizes[-1]
        self.layers: list[np.ndarray] = []  # from the top down
        for size in sizes[-2::-1]:
            self.layers.append(self._layer(size))

    def _layer(self, size: int) -> np.ndarray:
        links = np.full((size, 2 * LINKS), -1, np.int32)
        self.layers.append(links)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(TOP, min(done, BLOCK))))
            own = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(own, -2)
            near = np.argpartition(-own, min(LINKS, len(new) - 1), 1)[:, :LINKS]
            found, close = new[near], np.take_along_axis(own, near, 1)
            if done:
                start = self._entries(self.vectors[new], len(self.layers) - 1)
                start = np.where(start < done, start, 0)
                more, similar = self._search(self.vectors[new], links, start, BUILD_BEAM)
                found, close = np.hstack([found, more]), np.hstack([close, similar])
            chosen = self._spread(found, close, LINKS)
            links[new, :LINKS] = chosen
            self._link_back(links, new, chosen)
            done = int(new[-1]) + 1
        return self.layers.pop()

    def _spread(self, found: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        """For each row the closest candidates that are not closer to a chosen
        one, then the rest by closeness; -1 where there are too few."""
        order = np.argsort(-close, 1, kind="stable")[:, :3 * LINKS]
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        points = self.vectors[found]
        between = points @ points.transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            hidden = (taken & (between[:, k] > close[:, k:k + 1])).any(1)
            taken[:, k] = ~hidden & (taken.sum(1) < most) & (close[:, k] > -1.5)
        first = np.argsort(np.where(taken, 0, 1) + np.where(close > -1.5, 0, 2), 1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(close, first, 1) > -1.5, np.take_along_axis(found, first, 1), -1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Let the chosen vectors link to the new ones too."""
        target, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        changed, begin = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(begin, np.diff(np.append(begin, len(target))))
        added = np.full((len(changed), LINKS), -1, np.int64)
        fits = place < LINKS
        added[np.searchsorted(changed, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(changed), BLOCK):
            rows = changed[at:at + BLOCK]
            found = np.hstack([links[rows], added[at:at + BLOCK]])
            close = np.einsum("ijk,ik->ij", self.vectors[found], self.vectors[rows])
            again = (found[:, :2 * LINKS, None] == found[:, None, 2 * LINKS:]).any(1)
            close[:, 2 * LINKS:][again] = -2
            close[found < 0] = -2
            links[rows] = self._spread(found, close, 2 * LINKS)

    def _entries(self, queries: np.ndarray, layers: int) -> np.ndarray:
        best = (queries @ self.vectors[:self.top].T).argmax(1)
        for links in self.layers[:layers]:
            best = self._search(queries, links, best, 4)[0][:, 0]
        return best

    def _search(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int,
                floor: float = -1.5) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors met on the way from ``start``, best first. Only
        vectors that are closer than ``floor`` lead on to others."""
        count = len(queries)
        rows = np.arange(count)
        ids = np.zeros((count, beam), np.int64)
        close = np.full((count, beam), -2, np.float32)
        open_ = np.zeros((count, beam), bool)
        seen = np.zeros((count, len(links) + 1), bool)  # the last column stands for "no link"
        seen[:, -1] = True
        ids[:, 0], close[:, 0], open_[:, 0] = start, np.einsum("ij,ij->i", queries, self.vectors[start]), True
        seen[rows, start] = True
        while len(rows):
            order = np.argsort(~open_[rows], 1, kind="stable")[:, :AT_ONCE]  # beams are in order, so the best open ones
            ready = np.take_along_axis(open_[rows], order, 1)
            nodes = np.where(ready, np.take_along_axis(ids[rows], order, 1), -1)
            open_[rows[:, None], order] = False
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), -1)
            near = np.sort(near, 1)
            fresh = ~seen[rows[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows[:, None], near] = True
            who, which = np.nonzero(fresh)
            similar = np.full(near.shape, -2, np.float32)
            similar[who, which] = np.einsum("ij,ij->i", queries[rows[who]], self.vectors[near[who, which]])
            all_close = np.hstack([close[rows], similar])
            best = np.argsort(-all_close, 1, kind="stable")[:, :beam]
            close[rows] = np.take_along_axis(all_close, best, 1)
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], near]), best, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], fresh]), best, 1) & (close[rows] > floor)
            rows = rows[open_[rows].any(1)]
        return ids, close

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, vector)`` index pairs with a similarity of about ``least``
        or more. A beam that such vectors fill is doubled, up to a full
        comparison."""
        return self._reached(queries, least, beam, lambda asked, width: self._search(
            queries[asked], self.layers[-1], self._entries(queries[asked], len(self.layers) - 1), width))

    def around(self, members: np.ndarray, least: float, beam: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The same for ``members``, places in this graph. These searches begin at
        the vector itself and go on only from vectors closer than ``floor``."""
        return self._reached(self.vectors[members], least, beam, lambda asked, width: self._search(
            self.vectors[members[asked]], self.layers[-1], members[asked], width, floor))

    def _reached(self, queries: np.ndarray, least: float, beam: int,
                 search: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at in range(0, len(queries), BLOCK):
            asked, width = np.arange(at, min(at + BLOCK, len(queries))), beam
            while len(asked):
                if width >= len(self.vectors) // 4 or not self.layers:
                    who, which = np.nonzero(queries[asked] @ self.vectors.T >= least)
                    pairs.append((asked[who], which))
                    break
                ids, close = search(asked, width)
                full = close[:, -1] >= least
                who, which = np.nonzero((close >= least) & ~full[:, None])
                pairs.append((asked[who], ids[who, which]))
                asked, width = asked[full], width * 2
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

"""The most similar of a bounded set of labelled examples, by exact TF-IDF cosine."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class BlockMaxIndex:
    """An inverted index whose lists know the largest weight in each block of examples.

    The sum of those weights bounds every cosine in a block.  The blocks with
    the highest bounds are read first; of the others, only those are read that
    can still hold an example as near.
    """

    def __init__(self, vectors: list[dict[int, int]], idf: np.ndarray):
        """vectors: the counts of each example's terms."""
        self.idf, self.size = idf, len(vectors)
        self.blocks = -(-self.size // BLOCK)
        lists: dict[int, list[tuple[int, float]]] = {}
        for n, counts in enumerate(vectors):
            for term, weight in self.weights(counts):
                lists.setdefault(term, []).append((n, weight))
        self.lists = {t: (np.array([n for n, _ in x]), np.array([w for _, w in x])) for t, x in lists.items()}
        self.largest = {}
        for term, (examples, weights) in self.lists.items():
            self.largest[term] = np.zeros(self.blocks)
            np.maximum.at(self.largest[term], examples // BLOCK, weights)

    def weights(self, counts: dict[int, int]) -> list[tuple[int, float]]:
        """A vector of length 1, as pairs of term and weight."""
        raw = {t: c * self.idf[t] for t, c in counts.items()}
        norm = np.sqrt(sum(w * w for w in raw.values()))
        return [(t, w / norm) for t, w in sorted(raw.items())]

    def nearest(self, counts: dict[int, int], most: int) -> list[tuple[int, float]]:
        """(example, cosine) of the nearest examples that share a term, ties by their order."""
        query = [(t, w) for t, w in self.weights(counts) if t in self.lists]
        if not query:
            return []
        bounds = sum(w * self.largest[t] for t, w in query)
        best = np.zeros(self.blocks, bool)
        best[np.argsort(-bounds, kind="stable")[: 1 + most // BLOCK]] = True
        cosines = self._cosines(query, best)
        least = np.partition(cosines, -most)[-most] if most <= self.size else 0.0
        rest = ~best & (bounds >= least - 1e-12) & (bounds > 0)
        if rest.any():
            cosines += self._cosines(query, rest)
        found = np.flatnonzero(cosines)
        return [(int(n), float(cosines[n])) for n in found[np.lexsort((found, -cosines[found]))][:most]]

    def _cosines(self, query: list[tuple[int, float]], blocks: np.ndarray) -> np.ndarray:
        """Cosines with the examples of some blocks, 0 for all others."""
        result = np.zeros(self.size)
        for term, weight in query:
            examples, weights = self.lists[term]
            read = blocks[examples // BLOCK]
            result[examples[read]] += weight * weights[read]
        return result

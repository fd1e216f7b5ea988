"""An inverted index whose posting lists are cut into blocks of similar documents.

Each block keeps a summary: for every term, the most that any of its documents
gets for it.  No document of a block can score more than its summary does, so
a search skips the blocks whose summaries cannot reach the best results found
so far, and misses nothing.
"""

from __future__ import annotations

import numpy as np

#: Documents in a block, on average.
BLOCK_DOCS = 32
#: Blocks whose documents are scored together, best first, before the others are compared with the results again.
BLOCKS_TOGETHER = 8
#: Numbers that stand for a document when similar ones are put together.
SKETCH = 8


class Impacts:
    """A sparse table of what each row gets for each term; no entry counts as 0."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        """Of several values for one row and term, the largest counts."""
        keys = rows * n_terms + terms
        by_key = np.argsort(keys, kind="stable")
        keys = keys[by_key]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.n_terms, self.keys = n_terms, keys[first]
        self.values = np.maximum.reduceat(values[by_key], first) if len(first) else values

    def sums(self, rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each row gets for all terms, each counted so many times."""
        wanted = rows[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
        return (np.where(self.keys[at] == wanted, self.values[at], 0) * times).sum(axis=1)


class BlockIndex:
    """Documents numbered from 0, each with its terms and what it gets for them."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        self.documents = Impacts(rows, terms, impacts, n_terms)
        self.n_docs, self.n_terms = n_docs, n_terms
        self.rows, self.terms = np.divmod(self.documents.keys, n_terms)
        self.row_starts = np.searchsorted(self.rows, np.arange(n_docs + 1))
        by_term = np.argsort(self.terms, kind="stable")
        self.postings = self.rows[by_term]
        self.starts = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, dtype=np.int64)
        np.maximum.at(self.most, self.terms, self.documents.values)
        # Random projections keep inner products about as they are, and terms that weigh much count most.
        directions = np.random.default_rng(0).standard_normal((n_terms, SKETCH), dtype=np.float32)
        sums = [np.bincount(self.rows, self.documents.values * d[self.terms], n_docs) for d in directions.T]
        self.sketches = np.stack(sums, axis=1).astype(np.float32)
        self.sketches /= np.maximum(np.linalg.norm(self.sketches, axis=1, keepdims=True), 1e-30)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, Impacts]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, Impacts]:
        """A posting list's documents by block, where each block starts, and the blocks' summaries; made when first asked for."""
        if term not in self.blocks:
            docs = self.postings[self.starts[term]:self.starts[term + 1]]
            some = docs[::BLOCK_DOCS]  # every document goes to the most similar of these
            block = np.argmax(self.sketches[docs] @ self.sketches[some].T, axis=1)
            by_block = np.argsort(block, kind="stable")
            docs, block = docs[by_block], block[by_block]
            sizes = self.row_starts[docs + 1] - self.row_starts[docs]
            entries = np.arange(sizes.sum()) + np.repeat(self.row_starts[docs] - np.cumsum(sizes) + sizes, sizes)
            summaries = Impacts(np.repeat(block, sizes), self.terms[entries], self.documents.values[entries], self.n_terms)
            self.blocks[term] = docs, np.searchsorted(block, np.arange(len(some) + 1)), summaries
        return self.blocks[term]

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best, names: np.ndarray) -> None:
        """Adds to ``best`` the documents that belong there for a query of distinct terms; ``names`` has the documents' ids."""
        most = self.most[terms] * times
        by_most = np.argsort(-most, kind="stable")
        left = np.cumsum(most[by_most][::-1])[::-1]  # the most for this term and those after it
        seen = np.zeros(self.n_docs, dtype=bool)
        for term, reachable in zip(terms[by_most], left):
            if reachable < best.least:  # documents that have none of the terms before cannot reach the results
                break
            docs, starts, summaries = self.blocks_of(term)
            bounds = summaries.sums(np.arange(len(starts) - 1), terms, times)
            by_bound = np.argsort(-bounds, kind="stable")
            for i in range(0, len(by_bound), BLOCKS_TOGETHER):
                chosen = by_bound[i:i + BLOCKS_TOGETHER]
                chosen = chosen[bounds[chosen] >= best.least]
                if not len(chosen):
                    break
                found = np.concatenate([docs[starts[b]:starts[b + 1]] for b in chosen])
                found = found[~seen[found]]
                seen[found] = True
                best.add(self.documents.sums(found, terms, times), names[found])


class Best:
    """The ``k`` highest scores above 0 and their documents' ids; of equal scores, the smaller ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores = self.names = np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, names: np.ndarray) -> None:
        enough = scores >= self.least
        scores, names = np.concatenate((self.scores, scores[enough])), np.concatenate((self.names, names[enough]))
        order = np.lexsort((names, -scores))[:self.k]
        self.scores, self.names = scores[order], names[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])

"""A character n-gram model as a weighted automaton with failure arcs.

Words are spelled symbol by symbol (UTF-8 bytes) after a start mark, and end
in a space; the end of a text is a symbol of its own.  Each counted n-gram is
a state.  From the state of what was read last, a symbol either has an arc,
which carries its smoothed probability, or the automaton fails to the state
of the context without its first symbol, at the price of a backoff weight.
"""

from __future__ import annotations

import numpy as np

START, WORD_END, TEXT_END = b"\t", b" ", b"\n"
ORDER = 6
DISCOUNT = 0.75
#: Symbols that can follow: all bytes but the start mark and the white space that never gets into a word.
SYMBOLS = 256 - len(b"\t\x0b\x0c\r")

# An n-gram is a number: its length above its symbols, 8 bits each.
LENGTH_BITS = 8 * ORDER
ROOT = 0
START_GRAM = 1 << LENGTH_BITS | START[0]


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words' symbols in a row, and how many each has."""
    spelled = [START + w + (b"" if w == TEXT_END else WORD_END) for w in words]
    return np.frombuffer(b"".join(spelled), dtype=np.uint8), np.array([len(s) for s in spelled], dtype=np.int64)


def count_grams(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams up to ``ORDER`` inside the words and how often they occur, given how often each word does."""
    symbols, lengths = _spelled(words)
    symbols = symbols.astype(np.int64)
    weights = np.repeat(counts, lengths)
    depth = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, sums, gram = [], [], symbols
    for length in range(1, ORDER + 1):
        inside = depth >= max(1, length - 1)
        keys = gram[inside] | length << LENGTH_BITS
        by_key = np.argsort(keys)
        keys = keys[by_key]
        first = np.flatnonzero(np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])))
        grams.append(keys[first])
        sums.append(np.add.reduceat(weights[inside][by_key], first) if len(first) else first)
        gram = np.concatenate(([0], gram[:-1])) << 8 | symbols
    return np.concatenate(grams), np.concatenate(sums)


class BackoffAutomaton:
    """Built from n-gram counts that hold, with an n-gram, also its prefixes and suffixes.

    Absolute discounting: a context gives every symbol that follows it its
    count less ``DISCOUNT``, and shares what is left in proportion to the
    next shorter context; the shortest shares it evenly over all symbols.

    With ``followers``, how many symbols follow each n-gram, the n-grams can
    be only those of the words to be scored; ``ROOT`` and ``START_GRAM`` are
    then among them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, followers: np.ndarray | None = None):
        if followers is None:
            length, code = grams >> LENGTH_BITS, grams & (1 << LENGTH_BITS) - 1
            tokens = counts[(length == 1) & np.isin(code, (WORD_END[0], TEXT_END[0]))].sum()
            grams = np.concatenate(([ROOT, START_GRAM], grams))
            counts = np.concatenate(([counts[length == 1].sum(), tokens], counts))
        by_gram = np.argsort(grams)
        self.grams, counts = grams[by_gram], counts[by_gram]
        length, code = self.grams >> LENGTH_BITS, self.grams & (1 << LENGTH_BITS) - 1
        shorter = np.maximum(length - 1, 0)
        context = np.searchsorted(self.grams, shorter << LENGTH_BITS | code >> 8)
        self.failure = np.searchsorted(self.grams, shorter << LENGTH_BITS | code & (1 << 8 * shorter) - 1)
        self.start = int(np.searchsorted(self.grams, START_GRAM))

        arcs = np.flatnonzero((self.grams != ROOT) & (self.grams != START_GRAM))
        direct = (counts[arcs] - DISCOUNT) / counts[context[arcs]]
        followers = np.bincount(context[arcs], minlength=len(self.grams)) if followers is None else followers[by_gram]
        backoff = np.where(followers > 0, DISCOUNT * followers / np.maximum(counts, 1), 1.0)
        chance = np.zeros(len(self.grams))
        for n in range(1, ORDER + 1):  # a context's probabilities build on those of the shorter one
            own = length[arcs] == n
            at = arcs[own]
            chance[at] = direct[own] + backoff[context[at]] * (chance[self.failure[at]] if n > 1 else 1 / SYMBOLS)
        self.arcs = context[arcs] * 256 + (code[arcs] & 255)  # sorted, as the n-grams are
        self.arc_weights = np.log10(chance[arcs])
        self.targets = np.where(length[arcs] < ORDER, arcs, self.failure[arcs])
        self.backoff = np.log10(np.maximum(backoff, 1e-300))

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word after any other; all words are read side by side, each symbol once."""
        symbols, lengths = _spelled(words)
        ends = np.cumsum(lengths)
        place = ends - lengths + 1
        state, total, open_ = np.full(len(words), self.start), np.zeros(len(words)), np.arange(len(words))
        while len(open_):
            key = state[open_] * 256 + symbols[place[open_]]
            arc = np.minimum(np.searchsorted(self.arcs, key), max(len(self.arcs) - 1, 0))
            taken = self.arcs[arc] == key if len(self.arcs) else np.zeros(len(open_), dtype=bool)
            reads, arc, fails = open_[taken], arc[taken], open_[~taken]
            total[reads] += self.arc_weights[arc]
            state[reads] = self.targets[arc]
            place[reads] += 1
            total[fails] += self.backoff[state[fails]]
            lost = fails[state[fails] == ROOT]
            total[lost] -= np.log10(SYMBOLS)
            place[lost] += 1
            state[fails] = self.failure[state[fails]]
            open_ = open_[place[open_] < ends[open_]]
        return total

"""Tokenizing many texts at once by their distinct pieces, so that a word is encoded once per worker."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces remembered before the memory is emptied; about 200 MB.
REMEMBERED = 1_000_000
#: Bytes of text that are split up together.
TOGETHER = 8 << 20
#: Marks after a word; they are encoded apart, so that the word is the same with and without them.
MARKS = ".,;:!?"


def _source(piece: str) -> str:
    return piece if piece[0] == "\n" else " " + piece


def _odd(piece: str) -> bool:
    """Whether white space meets the piece's edges, so that it cannot be encoded on its own."""
    word = piece.removeprefix("\n")
    return not word or word[0].isspace() or word[-1].isspace()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer that splits them before a space or line break between other characters.

    The pieces between such splits can be encoded on their own.  A text with
    more white space around a split is encoded whole.  ``encode`` turns texts
    into their ids, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        # The default of 2,000 new objects would have Python's garbage collector walk the lists of pieces over and over.
        gc.set_threshold(1_000_000)
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def __call__(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        for start, end in zip(edges, edges[1:]):
            yield from self._together(texts.slice(start, end - start))

    def _together(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        # As if a line break came first in each text; it is one id, which is left out again.
        framed = pc.binary_join_element_wise("", pc.replace_substring(texts, "\n", " \n"), "\n")
        pieces = pc.split_pattern(framed, " ")
        flat = pieces.flatten().dictionary_encode()
        encoded, odd = self._pieces(flat.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        which = flat.indices.to_numpy()
        own = sizes[which]
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")[ranges((np.cumsum(sizes) - sizes)[which], own)]
        words_from = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        ids_from = np.concatenate(([0], np.cumsum(own)))[words_from]
        whole = np.concatenate(([0], np.cumsum(odd[which])))[words_from]
        for i in range(len(texts)):
            if whole[i + 1] > whole[i]:
                yield np.frombuffer(next(iter(self.encode([texts[i].as_py()]))), dtype="<u4")
            else:
                yield ids[ids_from[i] + 1:ids_from[i + 1]]

    def _pieces(self, pieces: list[str]) -> tuple[list[bytes], np.ndarray]:
        """The ids of each piece, and which pieces are odd; those have none."""
        encoded, odd = [*map(self.known.get, pieces)], np.zeros(len(pieces), dtype=bool)
        missing = [i for i, own in enumerate(encoded) if own is None]
        words = [word if (word := pieces[i].rstrip(MARKS))[-1:].isalnum() else pieces[i] for i in missing]
        new = [w for w in {*words}.difference(self.known) if not _odd(w)]
        self.known.update(zip(new, self.encode([*map(_source, new)])))
        for i, word in zip(missing, words):
            own = self.known.get(word)
            if own is None:
                encoded[i], odd[i] = b"", True
            elif word == pieces[i]:
                encoded[i] = own
            else:
                encoded[i] = self.known[pieces[i]] = own + self._marks(pieces[i][len(word):])
        if len(self.known) > REMEMBERED:  # the latest stay, the frequent ones among them
            self.known = {piece: own for piece, own, o in zip(pieces, encoded, odd) if not o}
        return encoded, odd

    def _marks(self, marks: str) -> bytes:
        if marks in self.marks:
            return self.marks[marks]
        own = next(iter(self.encode([marks])))
        if len(marks) < 4:
            self.marks[marks] = own
        return own

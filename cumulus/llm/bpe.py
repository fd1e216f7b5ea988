"""Byte-pair encoding and decoding of texts with a published vocabulary."""

from __future__ import annotations

import json
import sys
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.pieces import PieceEncoder

#: Where byte-level vocabularies split a text before merging: English contractions, letters, numbers, other
#: characters, each with the space before it, and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Applies the merge of lowest rank, leftmost first, until none applies.

    ``ranks`` has the rank of each pair that can merge, ``merged`` what it
    becomes, by rank.  The symbols form a doubly linked list, so a merge
    touches its neighbours only.  Possible merges wait in a priority queue as
    rank * length + place; one whose symbols have changed since is stale and
    skipped.
    """
    end = len(symbols)
    before, after = [*range(-1, end - 1)], [*range(1, end + 1)]
    rank_of = ranks.get
    queue = [rank * end + at for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapify(queue)
    while queue:
        rank, at = divmod(heappop(queue), end)
        right = after[at]
        if right == end or rank_of((symbols[at], symbols[right])) != rank:
            continue
        symbols[at], symbols[right] = merged[rank], -1
        after[at] = following = after[right]
        if following < end:
            before[following] = at
            if (rank := rank_of((symbols[at], symbols[following]))) is not None:
                heappush(queue, rank * end + at)
        if (previous := before[at]) >= 0 and (rank := rank_of((symbols[previous], symbols[at]))) is not None:
            heappush(queue, rank * end + previous)
    return [s for s in symbols if s >= 0]


class Bpe:
    """A byte-level vocabulary, read from the JSON file that the tokenizers library writes."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        ids, byte_of = read["model"]["vocab"], byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.byte_ids = [i for _, i in sorted((b, ids[c]) for c, b in byte_of.items())]
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.special_split = regex.compile(f"({'|'.join(map(regex.escape, sorted(self.special, key=len, reverse=True)))})")
        self.encode = PieceEncoder(lambda texts: map(self._encode, texts))

    def _encode(self, text: str) -> bytes:
        ids = array("I")
        for part in self.special_split.split(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in SPLIT.findall(part):
                    ids.extend(merge([*map(self.byte_ids.__getitem__, word.encode())], self.ranks, self.merged))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The ids' strings one after the other; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)  # kept between the tasks of a worker, with the pieces it remembers
def _bpe(definition: str) -> Bpe:
    return Bpe(definition)


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as token ids and as the text they decode to: (id_col, ids, decoded).

    ``definition`` is the content of a byte-level BPE file of the tokenizers
    library; special tokens are found in texts, none are added.  ``ids`` holds
    little-endian unsigned 32-bit integers.  A null text counts as empty.
    Rows are independent; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _bpe(shared.value)
        ids, decoded = zip(*((own.tobytes(), bpe.decode(own)) for own in bpe.encode(texts))) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return docs.select(F.col(id_col), both(F.col(text_col)).alias("both")).select(id_col, "both.*")

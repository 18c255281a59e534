"""Packing documents into training sequences by best-fit decreasing.

Texts are tokenized and closed with an end mark; only those longer than a sequence
are cut. Each task packs its share of the pieces, longest first: a segment tree
over remaining capacities finds the tightest open sequence that a piece fits, in
as many steps as the capacity has bits. Shares hold so many pieces, up to a bound
that fits in memory, that packing them apart costs at most a partly filled sequence
or so each.

Defined results: null text counts as empty and gives the end mark alone; rows that
repeat an id are packed one by one; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcheck.llm.token_ids import REMEMBERED, ChunkEncoder, encoded_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that a task packs together.
SHARE = 2_000_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoder(definition: str, remembered: int) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    return ChunkEncoder(encode, keep_spaces=False, remembered=remembered)


def pieces(docs: DataFrame, definition: str, most: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED) -> DataFrame:
    """The pieces of every row of ``docs(doc_id, text)``: place, length and checksum of their token ids.

    ``definition`` is the content of a tokenizer file whose words end at white space;
    ``remembered``: distinct words whose ids a worker keeps, which trades memory for time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        for part, ids, counts in encoded_slices(batches, _encoder(shared.value, remembered)):
            rows, at = [], 0
            for doc, n in zip(part["doc_id"].to_pylist(), counts.tolist()):
                own = np.append(ids[at : at + n], np.uint32(END_ID)).astype("<u4")
                at += n
                rows += [(doc, i, s, len(p), zlib.crc32(p.tobytes())) for i, s in enumerate(range(0, n + 1, most)) for p in [own[s : s + most]]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


_NAMES = [c.split()[0] for c in PIECE.split(", ")]
_TYPES = [pa.int32() if c.endswith(" int") else pa.int64() for c in PIECE.split(", ")]


class OpenBins:
    """Open bins by remaining capacity, with a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, number: int, free: int) -> None:
        self.bins[free].append(number)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest bin with at least ``need`` free, and what it has free."""
        i = need + self.leaves
        if not self.count[i]:
            while i & 1 or not self.count[i + 1]:  # up, until a subtree to the right holds a bin
                i >>= 1
                if i <= 1:
                    return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.count[2 * i] else 2 * i + 1
        free = i - self.leaves
        self._add(free, -1)
        return self.bins[free].pop(), free

    def _add(self, free: int, by: int) -> None:
        i = free + self.leaves
        while i:
            self.count[i] += by
            i >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, longest pieces first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = opened.take(need)
        if found is None:
            found, used = (used, capacity), used + 1
        number, free = found
        bins[i], offsets[i] = number, capacity - free
        if free > need:
            opened.put(number, free - need)
    return bins, offsets


def _shares(batches, most: int):
    """Tables of at least ``most`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= most:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, share: int = SHARE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of ``parts`` (see ``pieces``)."""

    def run(batches):
        first = TaskContext.get().partitionId() << 40
        for table in _shares(batches, share):
            bins, offsets = best_fit(table["length"].to_numpy(), capacity)
            yield from table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets)).to_batches()
            first += int(bins.max()) + 1

    return parts.repartition("doc_id", "piece").mapInArrow(run, f"{PIECE}, sequence_id long, offset long")

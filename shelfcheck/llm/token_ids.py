"""Token ids of whole texts, encoding each distinct stretch between spaces once per worker.

Tokenizers that split a text into words before they merge symbols give a stretch
the same ids wherever it stands, as long as it starts at a word boundary. A space
is one unless white space stands on both sides of it. So a task cuts texts at
spaces, encodes the distinct stretches it has not met yet and gathers the ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfcheck.llm.batches import ragged_take, text_slices

_BLANK = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: For RE2, texts with a space that may not be a boundary; and the spaces that surely are.
_DOUBTFUL = rf"{_BLANK} (?:{_BLANK}|\z)"
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?= )|(?= \P{White_Space})", regex.V1)

#: Distinct stretches a worker remembers before it starts afresh.
REMEMBERED = 1_500_000


class ChunkEncoder:
    """Encodes texts with ``encode``, a function from distinct stretches of text to their ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keep_spaces: bool = True, remembered: int = REMEMBERED):
        """``encode`` returns ids as little-endian unsigned 32-bit integers; ``keep_spaces``: they belong to what follows."""
        self.encode, self.keep_spaces, self.remembered, self.known = encode, keep_spaces, remembered, {}

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        if new:
            self.known.update(zip(new, self.encode(new)))
        return [self.known[c] for c in chunks]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        lists = pc.split_pattern(texts, " ")
        counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        flat = lists.flatten()
        first = np.cumsum(counts) - counts
        if self.keep_spaces:
            # The first stretch of a text has no space before it, all others have.
            doubtful = np.flatnonzero(pc.match_substring_regex(texts, _DOUBTFUL).to_numpy(zero_copy_only=False))
            coded = flat.dictionary_encode()
            index = coded.indices.to_numpy().astype(np.int64)
            chunks = [" " + c for c in coded.dictionary.to_pylist()]
            index[first] = np.arange(len(texts)) + len(chunks)
            chunks += flat.take(pa.array(first)).to_pylist()
        else:
            doubtful = ()
            coded = flat.dictionary_encode()
            index, chunks = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ids = self._look_up(chunks)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        values = np.frombuffer(b"".join(ids), dtype="<u4")
        out = ragged_take(values, starts[index], sizes[index])
        ends = np.cumsum(sizes[index])[first + counts - 1] if len(texts) else np.zeros(0, np.int64)
        lengths = np.diff(ends, prepend=0)
        if len(doubtful):
            parts = np.split(out, ends[:-1])
            for i in doubtful.tolist():
                parts[i] = np.frombuffer(b"".join(self._look_up(_BOUNDARY.split(texts[i].as_py()))), dtype="<u4")
            out, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return out, lengths


def encoded_slices(batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with the ids of their texts and how many each text has."""
    for part, texts in text_slices(batches):
        yield part, *encoder(texts)

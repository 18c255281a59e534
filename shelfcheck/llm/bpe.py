"""Byte-level BPE, encoding and decoding, from a tokenizer file's vocabulary and merges.

Encoding keeps a word's symbols in a doubly linked list and its possible merges in
a priority queue by rank, then place. Merging two symbols makes queue entries that
name either of them stale; they are skipped when they surface. Decoding joins the
vocabulary's strings.

Defined results: null text counts as empty and has no ids; the string of an added
token (such as an end-of-text mark) in a text becomes that token; decoded bytes
that are not UTF-8 become replacement characters; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfcheck.llm.batches import ragged_take
from shelfcheck.llm.token_ids import ChunkEncoder, encoded_slices

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges and strings of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ids, byte_of = parsed["model"]["vocab"], byte_symbols()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.first = [0] * 256
        for symbol, byte in byte_of.items():
            self.first[byte] = ids[symbol]
        strings = {i: bytes(byte_of[c] for c in s) for s, i in ids.items() if all(c in byte_of for c in s)}
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        strings |= {i: s.encode() for s, i in self.added.items()}
        pieces = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbol: list[int] = [self.first[b] for b in word]
        n, merges = len(symbol), self.merges
        if n < 2:
            return symbol
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((symbol[i], symbol[i + 1])):
                queue.append((found[0], i, symbol[i], symbol[i + 1], found[1]))
        heapify(queue)
        while queue:
            _, i, left, right, merged = heappop(queue)
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue  # stale: one of the two has merged meanwhile
            symbol[i], symbol[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbol[k])):
                    heappush(queue, (found[0], i, merged, symbol[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbol[h], merged))):
                heappush(queue, (found[0], h, symbol[h], merged, found[1]))
        return [s for s in symbol if s >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for word in self.words.findall(part):
                    ids += self.merge(word.encode())
        return ids

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [np.array(self.encode(c), dtype="<u4").tobytes() for c in chunks]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids, as UTF-8."""
        raw = ragged_take(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()
        return raw.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def encoder(definition: str) -> tuple[Vocabulary, ChunkEncoder]:
    """A worker's vocabulary and encoder for a tokenizer file's content."""
    vocabulary = Vocabulary(definition)
    return vocabulary, ChunkEncoder(vocabulary.encode_chunks)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and token_ids of every row of ``docs(doc_id, text)``; ``definition`` is the tokenizer file's content."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        for part, ids, counts in encoded_slices(batches, encoder(shared.value)[1]):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), lists], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """doc_id and text of every row of ``tokens(doc_id, token_ids)``."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        vocabulary = encoder(shared.value)[0]
        for batch in batches:
            texts = [vocabulary.decode(np.array(ids or [], dtype=np.int64)).decode() for ids in batch["token_ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text and decode its ids: doc_id, n_tokens and digests of ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        vocabulary, chunks = encoder(shared.value)
        for part, ids, counts in encoded_slices(batches, chunks):
            ends = np.cumsum(counts)
            texts = [ids[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
            digests = [[hashlib.sha256(x).hexdigest() for x in (t.tobytes(), vocabulary.decode(t))] for t in texts]
            yield pa.record_batch(
                [part["doc_id"].cast(pa.int64()), pa.array(counts), *(pa.array([d[i] for d in digests], pa.string()) for i in (0, 1))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Near-duplicate texts by SimHash, searched with Golay-code fuzzy hashing.

A fingerprint has 64 bits; texts link when at most three differ. Three errors
over two halves leave at most one in one of them, so for each half there are
keys that any two values with at most one differing bit share:

- its 23 low bits decode to a codeword of the perfect Golay code. Words one bit
  apart have a codeword in common among those within distance 3, or 4 for words
  at distance 3: one or six keys, each joined to the 9 other bits as they are;
- the 23 bits as they are, for an error among the 9 others.

Fingerprints that share a key are compared bit by bit. Equal fingerprints are
searched once.

Defined results: null text counts as empty; texts without words have fingerprint
zero and link like any other; rows without an id are compared too, and rows that
repeat an id each by its own text; ``one_of_each`` returns one row of each group, a
null id only if there is no other; an empty table gives an empty result; other
columns pass through ``one_of_each`` whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.batches import text_slices
from shelfcheck.llm.blocks import block_pairs, compare_blocks, join_sets, pairs_within
from shelfcheck.llm.components import components
from shelfcheck.llm.folders import numbered, written

#: Words a shingle has, and differing bits that still link two fingerprints.
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Generator polynomial of the binary Golay code of length 23, with 11 check bits.
GOLAY = 0b101011100011


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, ASCII letters in lower case."""
    parts = text.encode().lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (64 bits as a long) of every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, most=1_000_000):
            hashes = [shingle_hashes(t, words) for t in texts.to_pylist()]
            counts = np.array([len(h) for h in hashes])
            out = np.zeros(len(hashes), dtype=np.uint64)
            some = np.flatnonzero(counts)
            if len(some):
                flat = np.array([x for h in hashes for x in h], dtype="<u8")
                bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                starts = (np.cumsum(counts) - counts)[some]
                majority = np.add.reduceat(bits, starts, axis=0, dtype=np.int64) * 2 > counts[some, None]
                out[some] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _syndrome(word: np.ndarray) -> np.ndarray:
    word = word.astype(np.int64)
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GOLAY << (bit - 11)), word)
    return word


@cache
def _near_patterns() -> np.ndarray:
    """For each syndrome the error patterns that lead to near codewords: one, or six where that one has three bits."""
    table: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)])
        for pattern, s in zip(patterns.tolist(), _syndrome(patterns).tolist()):
            table[s].append(pattern)
    return np.array([t if len(t) == 6 else t[:1] * 6 for t in table])


def keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``values`` (fingerprints) and a bucket for each of their keys."""
    near = _near_patterns()
    rows, buckets = [], []
    n = np.arange(len(values))
    for half in (0, 1):
        part = (values.astype(np.int64) >> (32 * half)) & 0xFFFFFFFF
        low, rest = part & 0x7FFFFF, part >> 23
        codewords = (low[:, None] ^ near[_syndrome(low)]) >> 11
        new = np.ones_like(codewords, dtype=bool)
        new[:, 1:] = codewords[:, 1:] != codewords[:, :1]
        decoded = (half << 40) | (rest[:, None] << 12) | codewords
        rows += [np.repeat(n, 6)[new.ravel()], n]
        buckets += [decoded[new], (half << 40) | (1 << 39) | low]
    return np.concatenate(rows), np.concatenate(buckets)


def _entries(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            rows, buckets = keys(values)
            yield pa.record_batch([pa.array(buckets), pa.array(values[rows])], ["bucket", "fingerprint"])

    return prints.mapInArrow(run, "bucket long, fingerprint long")


def _compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
    values = table["fingerprint"].to_numpy()
    bits = values.view(np.uint64)  # of signed numbers bitwise_count counts the absolute value
    label = np.arange(len(values))
    for a, b in pairs_within(starts, len(values)):
        close = np.bitwise_count(bits[a] ^ bits[b]) <= MAX_BITS
        label = join_sets(label, a[close], b[close])
    moved = np.flatnonzero(label != np.arange(len(values)))
    return pa.table({"a": values[moved], "b": values[label[moved]]})


def near_duplicates(docs: DataFrame, folder: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable by links)."""
    prints = written(fingerprints(docs, words), f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = block_pairs(_entries(distinct.select("fingerprint")), "fingerprint", folder=f"{folder}/large")
    links = compare_blocks(pairs, _compare, "a long, b long")
    groups = written(components(links).select(F.col("node").alias("fingerprint"), "component"), f"{folder}/groups")
    first = distinct.join(groups, "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(first, "component").select("fingerprint", "component_id")
    owner = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(owner, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, folder: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each group, with its columns as given."""
    rows = numbered(docs, f"{folder}/rows")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), folder, words)
    ids = rows.select("number", F.isnull("row.doc_id").alias("last"), "row.doc_id")
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
    stay = members.groupBy("component_id").agg(F.min(F.struct("last", "doc_id", "number")).alias("first")).select("first.number")
    return rows.join(stay, "number", "left_semi").select("row.*")

"""Removal of passages that repeat anywhere in the corpus: strings of 100 bytes that also start earlier.

Equal strings must meet in one task. The text is cut into pieces by content: each
100-byte window belongs to the smallest hash among its 32-byte strings, its anchor,
and neighbouring windows with one anchor form a piece. Equal windows have equal
anchors, wherever they stand.

1. Pieces travel as hashes to their anchor's owner. Of equal pieces all but the
   first repeat it whole. Copies within a task are told apart before the shuffle.
2. What is left are different pieces around one anchor, as at the ends of a shared
   passage, and pieces in which text loops. Only these travel as text. A task builds a run-length index of them:
   their Burrows-Wheeler transform in runs, with the position at each run's start.
   Streaming each piece through it gives the windows that started before.
3. The marked windows of each document are merged into spans and cut out.

Defined results: null text counts as empty; matches never cross documents; rows
without an id are returned whole and not compared; rows that repeat an id and its
text count as one document, and those that repeat an id with another text are
returned whole; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.batches import ragged_take, text_bytes, text_slices
from shelfcheck.llm.blocks import block_pairs, compare_blocks
from shelfcheck.llm.folders import written

#: Bytes of a string that counts as repeated, and of the strings whose hashes choose anchors.
MATCH = 100
ANCHOR = 32
#: Bytes of text cut at a time; each takes about a hundred bytes of memory.
SLICE = 1_000_000

_STEP = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_U = np.uint64


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(11).integers(1 << 64, size=256, dtype=_U)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ANCHOR bytes, and for each window of MATCH bytes the smallest of its own."""
    value, length = _byte_codes()[data], 1
    while length < ANCHOR:
        value = value[:-length] * _U(pow(_STEP, length, 1 << 64)) + value[length:]
        length *= 2
    hashes = value = _mixed(value) | _U(1)
    length, wanted = 1, MATCH - ANCHOR + 1
    while length < wanted:
        step = min(length, wanted - length)
        value = np.minimum(value[:-step], value[step:])
        length += step
    return hashes, value


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of texts that lie one after another: anchor, hash, start, number of windows, and ``loops``.

    A piece loops if its anchor occurs in it more than once; then it may repeat itself.
    """
    if len(data) < MATCH:
        return tuple(np.zeros(0, t) for t in (_U, _U, np.int64, np.int64, bool))
    hashes, anchor = anchors(data)
    crossing = (offsets[1:, None] - np.arange(1, MATCH)).ravel()
    anchor[crossing[(crossing >= 0) & (crossing < len(anchor))]] = 0  # windows that reach into the next text
    start = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
    windows = np.diff(np.append(start, len(anchor)))
    real = anchor[start] != 0
    start, windows = start[real], windows[real]
    sums = np.append(_U(0), np.cumsum(_byte_codes()[data] * _powers(_STEP, len(data)), dtype=_U))
    content = (sums[start + windows + MATCH - 1] - sums[start]) * _powers(pow(_STEP, -1, 1 << 64), len(data))[start]
    anchor = anchor[start]
    held = windows + MATCH - ANCHOR
    occurs = ragged_take(hashes, start, held) == np.repeat(anchor, held)
    loops = np.add.reduceat(occurs, np.cumsum(held) - held, dtype=np.int64) > 1 if len(start) else np.zeros(0, bool)
    return anchor, _mixed(content + windows.astype(_U)), start, windows, loops


def _repeats(anchor, piece, doc, start) -> np.ndarray:
    """Rows, sorted by these columns, that have the piece of the row before and stand elsewhere."""
    out = np.zeros(len(anchor), bool)
    same = (anchor[1:] == anchor[:-1]) & (piece[1:] == piece[:-1])
    first = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(anchor)), 0)) if len(anchor) else out
    out[1:] = same & ((doc[1:] != doc[first[1:]]) | (start[1:] != start[first[1:]]))
    return out


def pieces(docs: DataFrame) -> DataFrame:
    """Pieces of all texts; ``again``: an earlier one with the same content was in the same slice of rows."""

    def run(batches):
        for part, texts in text_slices(batches, most=SLICE):
            data, offsets = text_bytes(texts)
            anchor, piece, start, windows, loops = cut_pieces(data, offsets)
            row = np.searchsorted(offsets, start, side="right") - 1
            doc, start = part["doc_id"].to_numpy()[row], start - offsets[row]
            order = np.lexsort((start, doc, piece, anchor))
            anchor, piece, doc, start, windows, loops = (x[order] for x in (anchor, piece, doc, start, windows, loops))
            again = _repeats(anchor, piece, doc, start)
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(doc.astype(np.int64)), pa.array(start), pa.array(windows), pa.array(loops), pa.array(again)],
                ["anchor", "piece", "doc_id", "start", "windows", "loops", "again"],
            )

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "anchor long, piece long, doc_id long, start long, windows long, loops boolean, again boolean"
    )


def sorted_out(found: DataFrame) -> DataFrame:
    """What repeats: whole pieces (``open`` false), and first pieces that share their anchor with others or loop (``open``).

    A task keeps two rows at most between batches, however many pieces have one anchor.
    """

    def run(batches):
        # Of the anchor that the last batch ended in: its first row and the first one of its last piece.
        held, told = [], np.zeros(0, bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            anchor, piece, doc, start, loops, again = (table[c].to_numpy() for c in ("anchor", "piece", "doc_id", "start", "loops", "again"))
            repeated = again | _repeats(anchor, piece, doc, start)
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new_piece = new_anchor | np.append(True, piece[1:] != piece[:-1])
            first = new_piece & ~again
            group = np.cumsum(new_anchor) - 1
            shared = first & (loops | (np.bincount(group, weights=first)[group] > 1))
            told = np.append(told, np.zeros(batch.num_rows, bool))
            out = table.select(["doc_id", "start", "windows", "anchor"]).append_column("open", pa.array(shared))
            yield from out.filter(pa.array((repeated | shared) & ~told)).to_batches()
            told |= repeated | shared
            keep = np.unique([np.flatnonzero(new_anchor)[-1], np.flatnonzero(new_piece)[-1]])
            held, told = table.take(pa.array(keep)).to_batches(), told[keep]

    # Rows known to repeat need no owner: they spread by document, so that copies never crowd one task.
    owner = F.when(F.col("again"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    return found.repartition(owner).sortWithinPartitions("anchor", "again", "piece", "doc_id", "start").mapInArrow(
        run, "doc_id long, start long, windows long, anchor long, open boolean"
    )


@dataclass
class RunIndex:
    """Burrows-Wheeler transform of a text in runs, ordered by MATCH bytes of context.

    Windows are sorted by their MATCH bytes. Those with equal bytes and an equal byte
    before them make a run, of which the earliest position is kept as its sample.
    """

    run_context: np.ndarray
    run_byte: np.ndarray
    run_first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, windows: np.ndarray) -> tuple[RunIndex, np.ndarray]:
        """The index of the windows that start at ``windows`` (ascending), and the context of each."""
        n, length = len(data), 7
        padded = np.append(data, np.zeros(length, np.uint8)).astype(np.int64)
        rank = np.zeros(n, np.int64)
        for i in range(length):
            rank = rank << 8 | padded[i : n + i]
        rank = np.unique(rank, return_inverse=True)[1]
        while length < MATCH:  # ranks by twice as many bytes, from the ranks of both halves
            step = min(length, MATCH - length)
            later = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))
            rank = np.unique(rank * (n + 2) + later, return_inverse=True)[1]
            length += step
        before = np.append(np.uint8(0), data[:-1])[windows].astype(np.int64)
        runs, sample = np.unique(rank[windows] * 256 + before, return_index=True)
        return cls(runs >> 8, runs & 255, windows[sample]), rank[windows]

    def matched_before(self, windows: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Stream windows with their contexts through the index: which ones also start at an earlier position?"""
        heads = np.flatnonzero(np.diff(self.run_context, prepend=-1))
        earliest = np.minimum.reduceat(self.run_first, heads)
        return earliest[np.searchsorted(self.run_context[heads], contexts)] < windows


def _mark(table: pa.Table, _: np.ndarray) -> pa.Table:
    """Stretches of windows in some pieces that also start in earlier ones."""
    doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    order = np.lexsort((start, doc))
    new = (np.diff(doc[order], prepend=doc[order[0]] - 1) != 0) | (np.diff(start[order], prepend=-1) != 0)
    table = table.take(pa.array(order[new]))
    doc, start, windows = (table[c].to_numpy() for c in ("doc_id", "start", "windows"))
    bodies = table["body"].to_pylist()
    lengths = np.array([len(b) for b in bodies])
    begin = np.cumsum(lengths) - lengths
    place = ragged_take(np.arange(lengths.sum()), begin, windows)
    index, contexts = RunIndex.of(np.frombuffer(b"".join(bodies), np.uint8), place)
    hit = index.matched_before(place, contexts)
    row = np.repeat(np.arange(len(doc)), windows)
    apart = np.diff(row, prepend=-1) != 0
    first = np.flatnonzero(hit & (apart | ~np.append(False, hit[:-1])))
    last = np.flatnonzero(hit & (np.append(apart[1:], True) | ~np.append(hit[1:], False)))
    r = row[first]
    return pa.table({"doc_id": doc[r], "start": start[r] + place[first] - begin[r], "windows": last - first + 1})


def repeated_windows(docs: DataFrame, folder: str) -> DataFrame:
    """Stretches of MATCH-byte windows that also start earlier: doc_id, start (byte) and number of windows."""
    found = written(sorted_out(pieces(docs)), f"{folder}/pieces")
    shared = found.where("open").select(F.col("anchor").alias("bucket"), "doc_id", "start", "windows")
    body = F.expr(f"substring(cast(text as binary), cast(start + 1 as int), cast(windows + {MATCH - 1} as int))")
    texts = block_pairs(shared, "doc_id", "start", folder=f"{folder}/large").join(docs.select("doc_id", "text"), "doc_id").withColumn("body", body).drop("text")
    texts = texts.where(F.length("body") == F.col("windows") + MATCH - 1)  # not so in another text with the same id
    marked = compare_blocks(texts, _mark, "doc_id long, start long, windows long")
    return found.where("not open").select("doc_id", "start", "windows").union(marked)


def without_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, n_removed, n_spans and the kept bytes."""
    spans = repeated_windows(docs, folder).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    versions = docs.groupBy("doc_id").agg(F.min(version).alias("one"), F.max(version).alias("other"))
    spans = spans.join(versions.where("one <> other"), "doc_id", "left_anti")

    def run(batches):
        for part, texts in text_slices(batches, most=SLICE):
            data, offsets = text_bytes(texts)
            lists = part["spans"]
            counts = np.array([0 if n is None else n for n in pc.list_value_length(lists).to_pylist()], np.int64)
            flat = lists.flatten()
            start = flat.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + flat.field("windows").to_numpy() + MATCH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            rows = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                cut = gone[a:b]
                rows.append((b - a, int(cut.sum()), int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)), data[a:b][~cut].tobytes()))
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), *(pa.array(c) for c in zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

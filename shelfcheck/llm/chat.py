"""Chat logs into training text: replay each conversation's events, then render its turns.

Logs are event-sourced: a message arrives as streamed deltas, and edits and
regenerations start its text anew. Events are grouped by message, so that a long
conversation spreads over tasks; then conversations are partitioned, sorted by
place and rendered as a stream, in parts of bounded size.

Template: a conversation starts with ``<s>``; each turn is
``[INST]role[/INST]text</s>``. The same strings inside roles and texts get a
backslash after their first character, which reading takes out again.

Defined results: null texts and roles count as empty; messages with the same place
are ordered by role and text, repeated rows all stay; rows without a conversation's
id make one conversation; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, ROLE, ROLE_END, END = "<s>", "[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"
#: Characters after which a conversation's text goes on in a new part, at the next turn.
PART_CHARS = 4_000_000

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def as_events(conversations: DataFrame) -> DataFrame:
    """The event log of finished turns ``(conv_id, turn, role, text)``: one delta for each message."""
    return conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("place"), "role",
        F.lit(0).cast("long").alias("seq"), F.lit("delta").alias("kind"), "text",
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Replay ``events(conv_id, message, place, role, seq, kind, text)`` into final messages.

    A ``delta`` adds to its message's text; an ``edit`` or ``regenerate`` replaces it.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    return (
        events.groupBy("conv_id", "message")
        .agg(F.min("place").alias("place"), F.min("role").alias("role"), log.alias("log"))
        .withColumn("since", F.expr("array_max(transform(filter(log, e -> e.kind <> 'delta'), e -> e.seq))"))
        .withColumn("text", F.expr("array_join(transform(filter(log, e -> since is null or e.seq >= since), e -> e.text), '')"))
        .select("conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), "text")
    )


def render(messages: DataFrame) -> DataFrame:
    """Training text of each conversation in parts, in order: conv_id, part, formatted, and loss: spans to train on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, out, loss, size = None, 0, [], [], 0

        def finished():
            spans = pa.array([loss], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            return pa.record_batch([pa.array([at], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(out)]), spans], ["conv_id", "part", "formatted", "loss"])

        for batch in batches:
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if out and (conv != at or size >= PART_CHARS):
                    yield finished()
                    part, out, loss, size = part + 1 if conv == at else 0, [], [], 0
                at = conv
                head = (OPEN if not part and not out else "") + ROLE + escape(role) + ROLE_END
                body = escape(text)
                if role == TRAINED_ROLE:
                    loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
                out += [head, body, END]
                size += len(head) + len(body) + len(END)
        if out:
            yield finished()

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, part int, formatted string, loss array<struct<start:int,end:int>>"
    )


def turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a rendered part."""
    found = [t.removeprefix(OPEN).removeprefix(ROLE).split(ROLE_END, 1) for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in found]


def digests(parts: DataFrame) -> DataFrame:
    """Read rendered conversations back: turns, trained text and sizes, with digests. ``parts`` is what ``render`` gives."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, n = None, [0, 0, 0]
        said = trained = None

        def finished():
            row = [at, n[0], said.hexdigest(), n[1], trained.hexdigest(), n[2]]
            return pa.record_batch([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row], names)

        for batch in batches:
            for row in batch.to_pylist():
                if not row["part"]:
                    if said:
                        yield finished()
                    at, n, said, trained = row["conv_id"], [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, text in turns(row["formatted"]):
                    said.update(f"{role}\n{text}\n".encode())
                    n[0] += 1
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"] : span["end"]])
                    trained.update(text.encode())
                    n[1] += len(text)
                n[2] += len(row["formatted"])
        if said:
            yield finished()

    return parts.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what reads back from the result, one row each."""
    return digests(render(final_messages(as_events(conversations))))

"""Build training text from chat logs.

A log contains events rather than messages: responses are streamed as deltas, and users edit and regenerate them. The
log is partitioned by conversation and sorted by sequence number, its events are folded into the final state of each
message, and the messages are rendered with a loss mask over the assistant's text.

Each event has integer `conv_id`, `turn` (position in the conversation) and `seq`, plus `kind`, `role` and `text`:

| kind         | effect                                                                |
|--------------|-----------------------------------------------------------------------|
| `message`    | adds a message with the given role and initial text to the turn       |
| `delta`      | appends the text to the turn's last message                           |
| `edit`       | replaces the text of that message                                     |
| `regenerate` | discards that message's content and restarts it with the text         |
| `delete`     | removes that message                                                  |
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import map_rows
from airtally.llm.chat_template import parse_turns, render_turn, unescape

TURNS_PER_PART = 256

_RENDERED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Fold and render an event log into `conv_id`, `part`, `n_turns`, `text` and `loss_spans` (code point offsets).

    Each conversation is split into parts of `turns_per_part` turn numbers, which can be rendered by separate tasks;
    concatenating the parts in order gives its full text. Most conversations fit in a single part.

    Events are deduplicated, and ties in `seq` are broken by kind, role and text. Null turns and sequence numbers sort
    last, a null role or text is treated as empty, and a null `conv_id` is a regular grouping key. A null or unknown
    kind is treated as a `message`, as is an update to a turn with no messages. A part whose messages were all deleted
    has empty text.
    """
    key_columns = [F.col(name).cast("long") for name in ("conv_id", "turn", "seq")]
    event_log = events.select(*key_columns, "kind", "role", "text").withColumn(
        "part", F.floor(F.col("turn") / turns_per_part)
    )
    sort_columns = ["conv_id", "part", "turn", "seq", "kind", "role", "text"]
    event_log = (
        event_log.select(sort_columns)
        .repartition("conv_id", "part")
        .sortWithinPartitions(*map(F.asc_nulls_last, sort_columns))
    )

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(
            (row for row, _ in groupby(rows)), itemgetter(0, 1)
        ):
            turns = groupby(part_rows, itemgetter(2))
            yield *key, *render_messages(
                message
                for _, turn_rows in turns
                for message in fold_turn_events(row[4:] for row in turn_rows)
            )

    return map_rows(event_log, render_parts, _RENDERED_SCHEMA)


def fold_turn_events(
    events: Iterable[tuple[str | None, str | None, str | None]],
) -> list[tuple[str, str]]:
    """Fold one turn's ordered `(kind, role, text)` events into its final `(role, text)` messages."""
    messages: list[tuple[str, list[str]]] = []
    for kind, role, text in events:
        if kind == "delete":
            del messages[-1:]
        elif kind == "delta" and messages:
            messages[-1][1].append(text or "")
        elif kind in ("edit", "regenerate") and messages:
            messages[-1][1][:] = [text or ""]
        else:
            messages.append((role or "", [text or ""]))
    return [(role, "".join(deltas)) for role, deltas in messages]


def render_messages(
    messages: Iterable[tuple[str, str]],
) -> tuple[int, str, list[tuple[int, int]]]:
    """Return the message count, the rendered text, and the `(start, end)` span of each assistant message body."""
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        prefix, body, suffix = render_turn(role, text)
        if role == "assistant":
            loss_spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
        turns.append(prefix + body + suffix)
        offset += len(turns[-1])
    return len(turns), "".join(turns), loss_spans


def compute_chat_digests(rendered: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the rendered parts, for reconciliation against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline; `loss_chars` and `loss_sha256` cover
    the unescaped text under the loss mask. Hashing is sequential, so parts are streamed in order, one at a time.
    """
    parts = rendered.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )

    def hash_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation_rows in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conversation_rows:
                for role, content in parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return map_rows(
        parts.select("conv_id", "text", "loss_spans"),
        hash_conversations,
        _DIGEST_SCHEMA,
    )

"""Chat transcripts rebuilt from an event log and rendered for training.

The log holds one row per event: ``conv_id``, ``turn``, ``seq``, ``kind``,
``role``, ``text``. A ``message`` starts a message, a ``delta`` adds streamed
text to it, an ``edit`` replaces its text and a ``regenerate`` empties it for new
deltas. Events are partitioned by conversation and sorted by turn and sequence,
so each task folds them as they pass and holds one message at a time, however
long a conversation is. An event without a message before it starts one. Null
texts and roles count as empty.

Each message is rendered as ``<s>[INST]role[/INST]text</s>``. Where a text holds
one of these control strings, a backslash goes after its first character; texts
that have backslashes there already get one more, so reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\])")
_MESSAGE = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

RENDERED = "conv_id long, position long, role string, rendered string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A rendered message and the span of its text that the loss covers."""
    head = f"<s>[INST]{escape(role)}[/INST]"
    body = escape(text)
    end = len(head) + len(body) if role == "assistant" else len(head)
    return f"{head}{body}</s>", len(head), end


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, position, role, parts = None, -1, "", None

    def done():
        rendered, start, end = render(role, "".join(parts))
        return {"conv_id": now[0], "position": position, "role": role, "rendered": rendered, "loss_start": start, "loss_end": end}

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("rendered", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])
    for batch in batches:
        out = []
        for conv, turn, kind, who, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")), strict=True):
            if parts is None or (conv, turn) != now or kind == "message":
                if parts is not None:
                    out.append(done())
                position = position + 1 if now is not None and now[0] == conv else 0
                now, role, parts = (conv, turn), who or "", [text or ""]
            elif kind == "delta":
                parts.append(text or "")
            else:
                parts = [text or ""]
        yield pa.RecordBatch.from_pylist(out, schema)
    if parts is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def render_log(events: DataFrame) -> DataFrame:
    """Rendered messages of every conversation, in order within each partition.

    A conversation's training text is its ``rendered`` strings in order of
    ``position``; the loss covers ``loss_start`` to ``loss_end`` of each.
    """
    columns = events.select("conv_id", "turn", "seq", "kind", "role", "text")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text").mapInArrow(_fold, RENDERED)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = total = None

    def done():
        turns, loss = total.pop("turns"), total.pop("loss")
        return total | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(c, pa.string() if "sha" in c else pa.int64()) for c in names])
    for batch in batches:
        out = []
        for conv, position, rendered, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "rendered", "loss_start", "loss_end")), strict=True):
            if total is None or conv != now or position == 0:
                if total is not None:
                    out.append(done())
                now, total = conv, {"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256()}
            for role, text in _MESSAGE.findall(rendered):
                total["n_turns"] += 1
                total["turns"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            learned = unescape(rendered[start:end])
            total["loss_chars"] += len(learned)
            total["loss"].update(learned.encode())
            total["formatted_chars"] += len(rendered)
        yield pa.RecordBatch.from_pylist(out, schema)
    if total is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def summarise(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back: turns, learned text and digests of each.

    Takes the result of ``render_log`` as it is, whose partitions hold whole
    conversations in order.
    """
    return rendered.mapInArrow(
        _summarise,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of finished messages (``conv_id, turn, role, text``) and report each conversation."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return summarise(render_log(events))

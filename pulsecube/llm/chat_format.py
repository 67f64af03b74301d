"""Chat formatting with loss masks, for any template that turns a list of turns into a string.

The template is treated as a black box. Successive prefixes of a conversation
are rendered and compared: what one more turn adds is that turn's span. The
turn's text inside its span is found by rendering the turn with two one-letter
texts, which differ exactly where the text goes. To keep long conversations
linear, prefixes start a few turns back; the spans count only if they join up
to the rendering of the whole conversation. Otherwise all full prefixes are
rendered. A template that changes what it wrote for earlier turns is reported
with the turn at which it does so, and gets no spans.

Turns are ordered by turn number (null first), then role and text. Null roles
and texts are empty. Repeated rows are separate turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[list[Turn]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LOOK_BACK = 2


def escape(text: str) -> str:
    """``text`` without any control string: a backslash breaks each, and backslashes are doubled."""
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render_marked(turns: list[Turn]) -> str:
    """The default template: every turn between its own marks, with control strings in texts escaped."""
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n" for role, text in turns)


def parse_marked(formatted: str) -> list[Turn]:
    """The turns that ``render_marked`` wrote."""
    found = re.findall(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", formatted, re.S)
    return [(unescape(role), unescape(text)) for role, text in found]


class Located(NamedTuple):
    """A formatted conversation, where each turn's text lies in it, and the turn that changed earlier output."""

    formatted: str
    spans: list[tuple[str, int, int]]
    rewritten_at: int | None


def _spans(render: Render, turns: list[Turn], look_back: int) -> tuple[str, list[tuple[str, int, int]], int | None]:
    written, spans, size = [], [], 0
    for at, (role, text) in enumerate(turns):
        before = turns[max(0, at - look_back):at]
        start = render(before) if before else ""
        with_text, with_0, with_1 = (render([*before, (role, t)]) for t in (text, "0", "1"))
        if not with_text.startswith(start):
            return "".join(written), [], at
        added, with_0, with_1 = with_text[len(start):], with_0[len(start):], with_1[len(start):]
        head = len(os.path.commonprefix([with_0, with_1]))
        tail = len(os.path.commonprefix([with_0[::-1], with_1[::-1]]))
        spans.append((role, size + head, size + len(added) - tail))
        written.append(added)
        size += len(added)
    return "".join(written), spans, None


def locate(render: Render, turns: list[Turn]) -> Located:
    """Format a conversation and find the text of every turn in the result."""
    formatted = render(turns)
    joined, spans, _ = _spans(render, turns, LOOK_BACK)
    if joined == formatted:
        return Located(formatted, spans, None)
    joined, spans, rewritten_at = _spans(render, turns, len(turns))
    return Located(formatted, spans if joined == formatted else [], rewritten_at)


def formatted_conversations(turns: DataFrame, render: Render = render_marked) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans (role, start, end) and rewritten_at.

    Positions count code points. The text of a conversation is one value, so
    its turns meet in one task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [locate(render, [(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "formatted": [e.formatted for e in each],
                "spans": [[{"role": r, "start": s, "end": n} for r, s, n in e.spans] for e in each],
                "rewritten_at": pd.array([e.rewritten_at for e in each], dtype="Int32"),
            })

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return conversations.mapInPandas(
        run, f"conv_id {id_type}, formatted string, spans array<struct<role:string,start:int,end:int>>, rewritten_at int")


def read_back(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Turns and learned text of each formatted conversation, as sizes and digests.

    The turns are parsed from the formatted text. The loss mask covers the
    spans of ``learned_role``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["spans"]):
                turns = parse_marked(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans if s["role"] == learned_role)
                rows.append((
                    conv_id, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text),
                ))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "spans").mapInPandas(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

"""Rebuild conversations from an event log and format them for training.

An event log has one row per event: a message is opened, grows by streamed deltas,
may be edited (new text) or regenerated (its text starts again).  Messages are
folded to their final text first, then put together per conversation.

The template writes each turn as ``<|turn|>role<|text|>text<|end|>``.  Control
strings inside roles and texts, this template's and those of other common ones, get
a backslash after their first character; one that has backslashes there already gets
one more, so that the escape can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What control strings look like after their first character and any backslashes.
CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"
LEARNED_ROLE = "assistant"
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"

_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: str) -> str:
    """Undo ``escaped``."""
    return _ESCAPED.sub(r"\1\2", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log (``conv_id``, ``message``, ``seq``, ``kind``, ``role``, ``text``).

    Returns ``conv_id``, ``message``, ``role`` and ``text``.  Events count in order
    of ``seq``: the text is what came since the last edit or regeneration, the
    role that of the first event.  Null texts are empty, repeated events (equal in
    ``seq``) count once, and unknown kinds are ignored.
    """
    known = events.filter(F.col("kind").isin(OPEN, DELTA, EDIT, REGENERATE))
    log = F.sort_array(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = known.groupBy("conv_id", "message").agg(
        log.alias("log"), F.min_by("role", "seq").alias("role"),
        F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq"))).alias("since"))
    text = F.array_join(F.transform(F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since"))),
                                    lambda e: F.when(e["kind"] == REGENERATE, "").otherwise(e["text"])), "")
    return folded.select("conv_id", "message", "role", text.alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and ``learned``, the spans under the loss mask.

    A span has ``start`` and ``length`` in code points and covers one assistant text
    as it stands in ``formatted``.  Messages stand in order of ``message``.
    """
    role = escaped(F.coalesce("role", F.lit("")))
    turns = (fold_events(events).withColumn("head", F.concat(F.lit(TURN), role, F.lit(TEXT)))
             .withColumn("body", escaped(F.col("text"))))
    long = F.length("head") + F.length("body") + len(END)
    before = F.sum(long.cast("long")).over(W.partitionBy("conv_id").orderBy("message").rowsBetween(W.unboundedPreceding, -1))
    turns = turns.withColumn("start", F.coalesce(before, F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", F.length("body").cast("long").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))))
    return turns.groupBy("conv_id").agg(parts.alias("parts"), F.sort_array(F.collect_list(span)).alias("learned")).select(
        "conv_id", F.array_join("parts.turn", "").alias("formatted"), "learned")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts of formatted conversations, read from the formatted text alone, as counts and digests."""

    @F.arrow_udf("struct<n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, learned in zip(texts.to_pylist(), spans.to_pylist()):
            turns = [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]
            loss = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in learned)
            out.append({"n_turns": len(turns), "turns_sha256": _sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                        "loss_chars": len(loss), "loss_sha256": _sha(loss), "formatted_chars": len(text)})
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", digest("formatted", "learned").alias("d")).select("conv_id", "d.*")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

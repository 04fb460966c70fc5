"""Chats written as one training text, with a loss flag for each piece of it.

A declarative template names the markers around a turn, the roles whose texts are learned, the turn
orders that are allowed, and the control strings that a text must never contain.  Everything is a
column expression: Spark runs no Python code on the rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

START, WRONG = "start", "wrong"


@dataclass(frozen=True)
class ChatTemplate:
    """``{opening}{role}{middle}{text}{closing}`` for each turn.

    ``order`` is a finite-state machine over roles: each state (``start``, or the last role) has the
    roles that may follow.  ``reserved`` lists further strings that mean something to a model."""

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: tuple[tuple[str, tuple[str, ...]], ...] = (
        (START, ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def escape(self, text: Column) -> Column:
        """Put a backslash behind each backslash and behind the first character of each control
        string, so that none is left whole."""
        control = (self.opening, self.middle, self.closing, *self.reserved)
        heads = (f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in control)
        return F.regexp_replace(text, "|".join([r"\\", *heads]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s/])", r"\\\1", text)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Write each conversation as one text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns.  Returns
    ``conv_id``, ``in_order`` (the roles follow the template's order), ``segments`` (array of
    ``text`` and ``loss``) and ``formatted``, the segments joined.  Rows are ordered by turn, those
    without one first, ties by role and text; repeated rows stay.  A null role or text is empty.
    Conversations out of order are written all the same, for the caller to keep or drop."""
    t = template
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    chats = (turns.select("conv_id", F.struct(F.col("turn").alias("turn"), role.alias("role"),
                                              text.alias("text")).alias("said"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns")))
    moves = F.create_map(*(F.lit(x) for state, roles in t.order for r in roles for x in (f"{state}\n{r}", r)))
    state = F.aggregate("turns", F.lit(START), lambda s, turn: F.coalesce(
        F.try_element_at(moves, F.concat(s, F.lit("\n"), turn["role"])), F.lit(WRONG)))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(t.opening), t.escape(turn["role"]), F.lit(t.middle)), no),
        segment(t.escape(turn["text"]), turn["role"].isin(*t.learned)),
        segment(F.lit(t.closing), no))))
    return (chats.select("conv_id", (state != WRONG).alias("in_order"), segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Take formatted texts apart again: ``conv_id``, ``in_order`` as given, ``turns`` (array of
    ``role`` and ``text``), ``learned``, all text under the loss mask, and ``formatted_chars``."""
    t = template
    parts = F.split("formatted", _quoted(t.opening))
    turns = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.split(
        part, f"{_quoted(t.middle)}|{_quoted(t.closing)}"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    return formatted.select(
        "conv_id", "in_order", F.transform(turns, lambda p: F.struct(t.unescape(p[0]).alias("role"),
                                                         t.unescape(p[1]).alias("text"))).alias("turns"),
        t.unescape(learned).alias("learned"), F.char_length("formatted").cast("long").alias("formatted_chars"))

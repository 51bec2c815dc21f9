"""Chat transcripts as training text with a loss flag per segment.

A template names the marks around a turn, the roles that are trained on and
the allowed order of roles.  A finite-state machine whose state is the last
role walks over the turns and checks the order; every turn then becomes a
head, a body and a tail segment, of which only the body of a trained role
counts for the loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and role order of a chat format.

    All marks begin with ``<|``; inside roles and texts that pair of
    characters is pulled apart by a backslash, so a text can hold any mark.
    ``follows`` maps a role to the roles that may come next; the empty role is
    the start of the conversation.
    """

    head: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    tail: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )


CHAT = ChatTemplate()
_BROKEN = "\x00"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever only backslashes stand there."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``text`` and ``well_ordered``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are put in order of ``turn`` (null first), ties by
    role and text; repeated rows are turns of their own, and a null role or
    text is empty.  ``segments`` is an array of ``(text, loss)`` whose texts
    joined give ``text``.  ``well_ordered`` tells whether the roles follow
    the template; a conversation that breaks it is formatted all the same.
    """
    role, said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), said.alias("text")))).alias("turns")
    )
    steps = F.array(*[F.lit(f"{last}\n{role}") for last, roles in template.follows for role in roles])
    final = F.aggregate(
        "turns",
        F.lit(""),
        lambda state, turn: F.when(
            F.array_contains(steps, F.concat(state, F.lit("\n"), turn["role"])), turn["role"]
        ).otherwise(F.lit(_BROKEN)),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    off = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(template.head), escape(turn["role"]), F.lit(template.body)), off),
        segment(escape(turn["text"]), turn["role"].isin(*template.trained)),
        segment(F.lit(template.tail), off),
    )))
    shaped = turns.select("conv_id", segments.alias("segments"), (final != _BROKEN).alias("well_ordered"))
    return shaped.withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """Parse formatted text back into an array of ``(role, text)``."""
    mark = r"\Q{}\E".format
    turns = F.split(text, f"{mark(template.tail)}(?:{mark(template.head)})?")
    return F.transform(F.filter(turns, lambda t: t != ""), lambda t: F.struct(
        unescape(F.substring_index(F.regexp_replace(t, f"^{re.escape(template.head)}", ""), template.body, 1)).alias("role"),
        unescape(F.substring_index(t, template.body, -1)).alias("text"),
    ))


def trained_text(segments: Column) -> Column:
    """The texts under the loss mask, joined, as they were before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """What a reader of the formatted conversations gets back, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the text under the loss mask; lengths are in characters.
    """
    shaped = format_conversations(conversations, template)
    back = shaped.select("*", read_turns(F.col("text"), template).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "well_ordered",
    )

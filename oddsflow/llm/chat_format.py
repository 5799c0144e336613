"""Formatting conversations as training text with a loss mask.

A declarative template names, per role, the marks around a turn and whether the
turn's text counts towards the loss.  A finite-state machine over the roles says
whether the turns come in an allowed order.  Texts are escaped so that no text can
imitate a mark, and the escape can be undone, so a formatted conversation reads
back into exactly its turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """What each turn looks like, which roles are learned, and which role may follow which.

    A turn is ``<|role|>`` + text + ``<|>`` + newline.  ``follows`` maps each state (the
    previous role, or ``start``) to the roles allowed next; ``final`` lists the roles a
    conversation may stop at.
    """

    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    r"""Double every backslash and break every ``<|`` with one, so no text contains a mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPEN), F.lit("<\\|"))


def escape_role(role: Column) -> Column:
    r"""As ``escape``, and break every ``>``, so a role can neither end its mark nor imitate the end mark."""
    return F.replace(escape(role), F.lit(">"), F.lit("\\>"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _next_state(template: ChatTemplate, state: Column, role: Column) -> Column:
    """The machine's step: the role if it may follow ``state``, else the dead state ``invalid``."""
    allowed = F.lit(False)
    for before, after in template.follows.items():
        allowed = allowed | ((state == before) & role.isin(*after))
    return F.when(allowed, role).otherwise(F.lit("invalid"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, valid_order, segments, formatted``.

    ``segments`` is the training text in pieces, ``array<struct<text, loss>>``; joined, they are
    ``formatted``.  Only the text of learned roles has ``loss`` true, marks never.

    Turns are sorted by ``turn`` (nulls first), ties by role and text, so the result does not depend
    on row order; repeated rows are repeated turns.  A null role or text counts as empty.  Rows with
    a null ``conv_id`` form one conversation.  Conversations whose order the machine rejects are
    formatted as well, with ``valid_order`` false.  An empty table gives an empty result.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")).alias("item"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))

    def pieces(item: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(OPEN), escape_role(item["role"]), F.lit(CLOSE)), F.lit(False)),
            part(escape(item["text"]), item["role"].isin(*template.learned)),
            part(F.lit(END), F.lit(False)))

    last = F.aggregate("items", F.lit("start"), lambda state, item: _next_state(template, state, item["role"]))
    segments = talks.select("conv_id", F.size("items").cast("bigint").alias("n_turns"),
                            last.isin(*template.final).alias("valid_order"),
                            F.flatten(F.transform("items", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns in a formatted conversation, ``array<struct<role, text>>``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|>\n"), lambda turn: turn != "")

    def parts(turn: Column) -> Column:
        close = F.locate(CLOSE, turn)
        return F.struct(unescape(F.substring(turn, F.lit(len(OPEN) + 1), close - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(turn, close + len(CLOSE), F.length(turn))).alias("text"))

    return F.transform(turns, parts)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text holds, read back from it, for comparing runs.

    ``turns_sha256`` covers role, newline, text, newline per turn; ``loss_sha256`` the learned texts
    in order, taken from the loss flags of the segments.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_back(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"), "valid_order"))

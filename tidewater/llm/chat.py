"""Chat formatting: turns become one training text, with a loss mask, by a declarative template.

Everything here is a DataFrame expression. The template's marks all start with ``<``; that character
and the escape character itself are replaced inside texts and roles, so no text can imitate a mark
and every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, the roles whose texts are learned, and which role may follow which.

    ``{role}`` in ``opening`` is the turn's role. ``follows`` maps a state (the last role, or ``""``
    at the start) to the roles allowed next.
    """

    opening: str = "<turn {role}>"
    closing: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def turn_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over an array of roles: the position of the first turn
    (from 0) that may not stand there, or NULL if the order is valid."""
    steps = [F.lit(f"{state}\n{role}") for state, roles_ in template.follows.items() for role in roles_]
    state = F.struct(F.lit("").alias("last"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(s: Column, role: Column) -> Column:
        allowed = F.array_contains(F.array(*steps), F.concat(s["last"], F.lit("\n"), role))
        bad = F.when(s["bad"].isNull() & ~allowed, s["at"]).otherwise(s["bad"])
        return F.struct(role.alias("last"), (s["at"] + 1).alias("at"), bad.alias("bad"))

    return F.aggregate(roles, state, step, lambda s: s["bad"])


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its ``segments`` (text and
    loss flag, in order) and ``bad_turn``, the first turn out of order (NULL if none is).

    Conversations out of order are formatted all the same. NULL roles and texts count as empty.
    Rows of one conversation with the same turn number, repeated rows included, all stay, ordered
    by role and text; a NULL turn number comes first. Other columns are ignored.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    before, after = template.opening.split("{role}")

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(before), escape(t["role"]), F.lit(after)), F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.learned)),
            part(F.lit(template.closing), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        turn_order(F.col("turns.role"), template).alias("bad_turn"))


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What the model learns to write: all text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Array of (role, text) read back from a formatted text."""
    before, after = template.opening.split("{role}")
    turns = F.filter(F.split(text, rf"\Q{template.closing}\E"), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, after, 1)
        return F.struct(unescape(F.substr(role, F.lit(len(before) + 1))).alias("role"),
                        unescape(F.substr(t, F.char_length(role) + F.lit(len(after) + 1))).alias("text"))

    return F.transform(turns, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and sum up what can be read back from the result: its turns, the
    text under the loss mask and the length."""
    chats = format_chats(turns).withColumn("formatted", formatted_text(F.col("segments")))
    chats = chats.select("conv_id", "bad_turn", F.char_length("formatted").cast("bigint").alias("formatted_chars"),
                         read_turns(F.col("formatted")).alias("turns"),
                         learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "bad_turn")

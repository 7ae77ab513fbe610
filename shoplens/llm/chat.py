"""Conversations as training text, with a loss flag on each segment.

A declarative template says how a turn is marked, which role may follow which,
and whose texts a model learns to write. A finite-state machine over the roles
checks the order of turns. Texts can hold anything: control strings inside them
are escaped, and ``read_back`` recovers every turn from the formatted text.
Everything is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the machine's arcs and the trained roles.

    All marks start with ``<|``, which texts can't hold once they are escaped.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    #: Roles that may follow each state; a state is the last role, "" at the start.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """``<|`` with any backslashes between gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, an array of (text,
    loss) whose texts make up the formatted conversation, and ``valid``: whether
    the roles come in an order that the template allows.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by
    ``turn`` (null first), then role and text; repeated rows are turns of their
    own. Null roles and texts count as empty; turns without conv_id make up one
    conversation. Invalid conversations are formatted like the others. A
    conversation is one row, so it has to fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    arcs = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]

    def step(state: Column, t: Column) -> Column:
        return F.when(F.concat(state, F.lit(">"), t["role"]).isin(arcs), t["role"]).otherwise("invalid")

    valid = F.aggregate("turns", F.lit(""), step).isin(*template.final)

    def segments(t: Column) -> Column:
        # A line break in a role would end it, so it gets a mark of its own.
        role = F.replace(escaped(t["role"]), F.lit("\n"), F.lit("<|br|>"))
        texts = F.concat(F.lit(template.start), role, F.lit(template.after_role)), escaped(t["text"]), F.lit(template.end)
        losses = F.lit(False), t["role"].isin(*template.trained), F.lit(False)
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in zip(texts, losses, strict=True)])

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), valid.alias("valid"))


def read_back(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns, an array of (role, text), of a formatted conversation."""
    marked = F.split(formatted, rf"\Q{template.end}\E", -1)

    def turn(marks: Column) -> Column:
        line = F.instr(marks, template.after_role)
        role = F.substring(marks, F.lit(len(template.start) + 1), line - len(template.start) - 1)
        text = F.substring(marks, line + len(template.after_role), F.length(marks))
        return F.struct(unescaped(F.replace(role, F.lit("<|br|>"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)

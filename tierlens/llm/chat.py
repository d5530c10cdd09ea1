"""Rebuilding conversations from an event log and rendering them as training text, with built-in functions only.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its message, a ``seq`` that orders the events, a ``kind``,
a ``role`` and a ``text``:

=============================  ==========================================================================
``start, edit, regenerate``    The message begins anew with this text, and whatever it held is discarded.
``delta``                      The text is appended.
``delete``                     The message is withdrawn, until an event begins it anew.
=============================  ==========================================================================

The log is shuffled once, by conversation and *part*, a fixed range of turns. Where tied or null turns overfill a part,
it is cut into *sections* by the position of its messages. So a conversation that holds a third of the log is spread
over many tasks. Its parts and sections in order, end to end, are the whole conversation.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.operators.ranking import number_rows
from tierlens.scratch import materialize

EVENT_TYPES = ("start", "edit", "regenerate", "delta", "delete")
SECTION_KEYS = ["conv_id", "part", "section"]


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``opening``, the role, ``separator``, the text, ``closing`` and a line break.

    Inside a role or a text, a backslash follows every backslash and the first character of every control string. So
    no text can pose as a marker, and the original can be restored.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Break up the control strings in a text."""
        controls = "|".join(
            map(
                re.escape,
                ("\\", self.opening, self.separator, self.closing, *self.reserved),
            )
        )
        return F.regexp_replace(text, f"(?s)(?={controls})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore an escaped text. A run of backslashes is halved, and an odd one broke up a control string."""
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of ``role`` and ``text``."""
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        turn = F.lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
        roles, texts = (
            F.transform(F.regexp_extract_all(formatted, turn, group), self.unescape)
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A ``start`` event for each finished turn with ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row is a message of its own, repeated rows included. Rows that tie on the turn are ordered by role and text.
    A null role or text is empty, and null is an ordinary value of ``conv_id`` and ``turn``.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    place = F.struct("conv_id", "turn").alias("place")
    events = turns.select(
        "conv_id",
        "turn",
        F.lit(0).alias("seq"),
        F.lit("start").alias("kind"),
        role,
        text,
        place,
    )
    ties = materialize(
        events.groupBy("place").count().filter("count > 1").drop("count")
    )
    alone, tied = (
        lookup(events, ties, ["place"], how) for how in ("left_anti", "left_semi")
    )
    numbered = number_rows(tied, ["conv_id", "turn"], ["role", "text"], "message_id")
    return alone.withColumn("message_id", F.lit(1)).unionByName(numbered).drop("place")


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The final ``role`` and ``text`` of each message that is not withdrawn, with its ``part`` and ``section``.

    An event delivered twice counts once, and one of unknown or null kind is ignored. A null ``seq`` comes first, and
    events that tie on it apply in the order of ``KINDS``, then by role and text. A null text is empty. The role is the
    last one given, or empty. Null is an ordinary value of ``conv_id``, ``turn`` and ``message_id``.
    """
    rank = F.array_position(F.lit(list(EVENT_TYPES)), F.col("kind"))
    event = F.struct("seq", rank.alias("rank"), "role", "text", "kind")
    part = F.floor(F.col("turn") / turns_per_part)
    log = events.filter(rank > 0).select(
        "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
    )
    histories = (
        _partition_by_section(log, turns_per_part)
        .groupBy(*SECTION_KEYS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("history"))
        .withColumn(
            "latest",
            F.expr(
                "array_max(transform(history, (event, at) -> if(event.kind = 'delta', 0, at)))"
            ),
        )
    )
    return histories.filter("history[latest].kind != 'delete'").selectExpr(
        *SECTION_KEYS,
        "turn",
        "message_id",
        "aggregate(history, '', (role, event) -> coalesce(event.role, role)) AS role",
        "array_join(slice(history.text, latest + 1, size(history)), '') AS text",
    )


def render_sections(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """For each section: ``n_turns``, the ``formatted`` text, and the ``loss_spans`` of the trained role's texts.

    A span has a ``start``, from zero, and a ``length``, both in code points. Messages without a turn make up the part
    null, which comes last. A section must fit in a task a few times over.
    """
    head = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    tail = f"{template.closing}\n"
    so_far = (
        Window.partitionBy(*SECTION_KEYS)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum(F.length("written")).over(so_far) - len(tail) - F.length("body")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    turns = (
        messages.withColumn("body", template.escape(F.col("text")))
        .withColumn("written", F.concat(head, "body", F.lit(tail)))
        .withColumn("span", F.when(F.col("role") == template.trained_role, span))
    )
    return turns.groupBy(SECTION_KEYS).agg(
        F.count("*").alias("n_turns"),
        F.expr(
            "array_join(sort_array(collect_list(struct(turn, message_id, written))).written, '') AS formatted"
        ),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def audit_rendered_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read rendered parts back, and digest each conversation's turns and the text under its loss mask.

    SHA-256 cannot be computed in pieces, so this check, unlike the rendering, needs a whole conversation in one row.
    The parts with a null ``conv_id`` are one conversation. One without a trained turn has the digest of the empty text.
    """
    formatted = F.col("formatted")
    masked = F.transform(
        "loss_spans", lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    read = parts.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("chars"),
        F.struct(
            F.isnull("part"),
            "part",
            "section",
            F.expr(
                r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS turns"
            ),
            F.array_join(F.transform(masked, template.unescape), "").alias("loss"),
        ).alias("piece"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("piece")).alias("pieces"),
    )
    return whole.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(pieces.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(pieces.loss, ''))) AS loss_chars",
        "sha2(array_join(pieces.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _partition_by_section(log: DataFrame, size: int) -> DataFrame:
    """Partition the log by section. Only the ids of the messages of overfull parts are numbered for that."""
    log = log.withColumn("message", F.struct("conv_id", "turn", "message_id"))
    messages = log.select(
        F.struct("conv_id", "part").alias("place"), "message"
    ).distinct()
    overfull = materialize(
        messages.groupBy("place").count().filter(F.col("count") > size).drop("count")
    )
    if overfull.isEmpty():
        return log.repartition("conv_id", "part").withColumn(
            "section", F.lit(0).cast("long")
        )
    numbered = materialize(
        number_rows(
            lookup(messages, overfull, ["place"], "left_semi"), ["place"], ["message"]
        )
    )
    section = F.expr(f"coalesce((position - 1) div {size}, 0)")
    return (
        lookup(log, numbered, ["message"])
        .withColumn("section", section)
        .repartition(*SECTION_KEYS)
    )

"""Convert chat event logs to training text with a loss mask, using only native Spark expressions.

Each event has a message key (``conv_id``, ``turn`` and ``message_id``), a sequence number ``seq``, a ``kind``, and an
optional ``role`` and ``text``:

==============  ==========================================================
``start``       creates the message with its role and initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the response and restarts it with the given text
``delete``      removes the message, unless a later event overwrites it
==============  ==========================================================

Logs are partitioned by conversation and turn range (``stretch``), so a very long conversation is spread over many
tasks. Message reconstruction and rendering share this single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_OVERWRITE_EVENTS = ("start", "edit", "regenerate", "delete")
_MESSAGE_KEY_COLUMNS = ("conv_id", "stretch", "turn", "message_id")


def escape(text: Column) -> Column:
    r"""Escape control tokens by inserting one extra backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed ``turns(conv_id, turn, role, text)`` to one event per row. Duplicates stay separate messages."""
    event_columns = {
        "message_id": F.monotonically_increasing_id(),
        "seq": F.lit(0),
        "kind": F.lit("start"),
    }
    return turns.select("conv_id", "turn", "role", "text").withColumns(event_columns)


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay events into messages with ``conv_id``, ``stretch``, ``turn``, ``message_id``, ``role`` and ``text``.

    The text comes from the last overwrite event plus subsequent deltas, and the role is the last non-null one. Both
    default to an empty string. Events are deduplicated, and those with a null or unknown kind are dropped. A null
    ``seq`` sorts last. On ties, deltas sort after other events, then by kind, text and role. Null ids are grouped like
    any other value, extra columns are ignored, and empty input produces empty output.
    """
    valid_events = events.filter(F.col("kind").isin("delta", *_OVERWRITE_EVENTS))
    valid_events = valid_events.withColumn(
        "stretch", F.floor(F.col("turn") / TURNS_PER_PART)
    )
    log = (
        valid_events.select(*_MESSAGE_KEY_COLUMNS, "seq", "kind", "role", "text")
        .repartition("conv_id", "stretch")
        .distinct()
    )

    is_delta = F.col("kind") == "delta"
    message_window = Window.partitionBy(*_MESSAGE_KEY_COLUMNS)
    ordered_window = message_window.orderBy(
        F.col("seq").asc_nulls_last(), is_delta, "kind", "text", "role"
    )
    log = log.withColumn("step", F.row_number().over(ordered_window))
    log = log.withColumn(
        "stands",
        F.col("step")
        >= F.max(F.when(is_delta, 0).otherwise(F.col("step"))).over(message_window),
    )
    fragments = F.sort_array(
        F.collect_list(F.when(F.col("stands"), F.struct("step", "text")))
    )
    messages = log.groupBy(*_MESSAGE_KEY_COLUMNS).agg(
        F.coalesce(
            F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step"))),
            F.lit(""),
        ).alias("role"),
        F.array_join(fragments["text"], "").alias("text"),
        F.bool_or(F.col("stands") & (F.col("kind") == "delete")).alias("deleted"),
    )
    return messages.filter(~F.col("deleted")).drop("deleted")


def render_chatml(
    messages: DataFrame, trained_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """Render the output of :func:`reconstruct_messages` as ChatML, with up to ``TURNS_PER_PART`` turns per row.

    Returns ``conv_id``; ``part``, the sort key for the rows of a conversation; ``text``; and ``loss_spans``, the
    half-open code point ranges covering the escaped text of ``trained_roles``. Messages with a null turn sort last,
    and messages in the same turn are ordered by role and text. Roles are percent-encoded and text is escaped, so
    neither can inject a turn delimiter.
    """
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    )
    # Turn numbers alone don't limit the size of a part, since any number of messages may share a turn.
    chunk_index = F.floor((F.col("number") - 1) / TURNS_PER_PART)
    turns = messages.withColumn("number", row_number).withColumns(
        {"piece": chunk_index, "text": escape(F.col("text"))}
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = turns.withColumn("rendered", F.concat(header, "text", F.lit(TURN_END)))
    cumulative_window = Window.partitionBy("conv_id", "stretch", "piece").orderBy(
        "number"
    )
    turns = turns.withColumn(
        "end", F.sum(F.length("rendered")).over(cumulative_window) - len(TURN_END)
    )

    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    parts = turns.groupBy("conv_id", "stretch", "piece").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("number", "rendered")))["rendered"], ""
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )
    part = F.struct(F.col("stretch").isNull().alias("unnumbered"), "stretch", "piece")
    return parts.select("conv_id", part.alias("part"), "text", "loss_spans")


def parse_turns(text: Column) -> Column:
    """Parse rendered ChatML into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text a model would be trained on: each loss span, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(
                text,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")

"""Training text from the event logs of chats.

A log holds what was streamed, edited and generated anew. Folding a message's
events in order gives its final text; the messages of a conversation are then
rendered with a template that marks turns and says which bytes carry loss. All of
it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# No mark can occur inside a text: escaping leaves it no "<".
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"

# Events that discard what the message said before.
FRESH_STARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log: conv_id, message, role, text.

    ``events`` has conv_id, seq, message, role, kind and text. A ``delta`` appends
    to its message; an ``edit`` or ``regenerate`` replaces everything before it
    with its own text, which later deltas extend. Events delivered twice count
    once. Null text adds nothing, and a message whose events have no text is
    empty. The role is the first one given. Other kinds of events are ignored.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = (events.where(F.col("kind").isin("delta", *FRESH_STARTS))
              .groupBy("conv_id", "message")
              .agg(F.array_sort(F.array_distinct(F.collect_list(event))).alias("events")))
    start = F.coalesce(F.array_max(F.transform(
        F.filter("events", lambda e: e["kind"].isin(*FRESH_STARTS)), lambda e: e["seq"])),
        F.element_at("events", 1)["seq"])
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return (folded.withColumn("start", start)
            .select("conv_id", "message", F.get(roles, F.lit(0)).alias("role"),
                    F.array_join(F.transform(
                        F.filter("events", lambda e: e["seq"].eqNullSafe(F.col("start"))
                                 | (e["seq"] > F.col("start"))),
                        lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss_spans.

    Messages are rendered in the order of ``message``; null roles and texts are
    empty. loss_spans are the byte ranges (start, size) of ``formatted`` in UTF-8
    that hold what the assistant said, as escaped there.
    """
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    before = (Window.partitionBy("conv_id").orderBy("message", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    turns = (messages.select("conv_id", "message", "role", head.alias("head"), text.alias("text"))
             .withColumn("size", F.octet_length("text"))
             .withColumn("start", F.octet_length("head") + F.coalesce(
                 F.sum(F.octet_length("head") + F.col("size") + len(END)).over(before), F.lit(0))))
    turn = F.struct("start", "size", (F.col("role") == LEARNED_ROLE).alias("learned"),
                    F.concat("head", "text", F.lit(END)).alias("piece"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id",
                    F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["learned"]),
                                lambda t: F.struct(t["start"].alias("start"), t["size"].alias("size")))
                    .alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """What rendered texts say: adds turns (role, text) and learned_text.

    learned_text is everything inside the loss spans, unescaped and joined.
    """
    pieces = F.split("formatted", r"<\|end\|>")
    turns = F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, SAYS, 1), F.lit(TURN), F.lit(""))).alias("role"),
            unescape(F.substring_index(p, SAYS, -1)).alias("text")))
    data = F.col("formatted").cast("binary")
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(data, s["start"] + 1, s["size"]).cast("string")))
    return (formatted.withColumn("turns", turns)
            .withColumn("learned_text", F.array_join(learned, "")))

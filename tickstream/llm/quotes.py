"""Rebuild conversations from messages that quote one another.

A line that starts with ``>`` is quoted, once for each ``>``. What a message quotes at the
first level is text that the message it answers wrote itself; deeper levels are from older
messages of the conversation. Whole quoted passages are looked up among the passages that
earlier messages wrote, and single lines only where no passage is known. Replies then form
conversations, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.components import components
from tickstream.session import materialize

MARKS = r"^((?:\s*>)*)\s?"
SLICES = 1024


def quote_level(line: Column) -> Column:
    """How many ``>`` a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def _normal(line: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def own_text(text: Column) -> Column:
    """A message without its quoted lines and the blank lines around them."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def quoted_keys(messages: DataFrame, single_lines: bool) -> DataFrame:
    """``(message_id, sent, level, exact, hash)`` of what each message writes (level 0) and quotes.

    A passage is a run of lines of one level, without blank ones. It has a key of its own and,
    if the message quotes anything one level deeper, an ``exact`` one together with that text:
    short answers such as thanks are told apart by what they answer.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(quote_level(x).alias("level"), _normal(x).alias("line")))
    rows = messages.where("message_id is not null and sent is not null").select(
        "message_id", "sent", F.posexplode(F.filter(lines, lambda x: x["line"] != "")).alias("at", "l")
    )
    rows = rows.select("message_id", "sent", "at", "l.level", "l.line")
    if single_lines:
        return rows.select("message_id", "sent", "level", F.lit(False).alias("exact"), F.xxhash64("line").alias("hash")).distinct()
    # Within a run of one level, the place in the message and the place in the level grow alike.
    place = F.row_number().over(Window.partitionBy("message_id", "level").orderBy("at"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), "\n")
    runs = rows.withColumn("run", F.col("at") - place).groupBy("message_id", "sent", "level", "run").agg(text.alias("text"))
    whole = runs.groupBy("message_id", "sent", "level").agg(
        F.array_sort(F.collect_list(F.struct("run", "text"))).alias("runs")
    )
    whole = whole.withColumn("text", F.array_join("runs.text", "\n"))
    deeper = Window.partitionBy("message_id").orderBy("level").rangeBetween(1, 1)
    whole = whole.withColumn("deeper", F.max("text").over(deeper))
    keys = F.concat(
        F.transform("runs.text", lambda t: F.struct(F.lit(False).alias("exact"), F.xxhash64(t).alias("hash"))),
        F.array(F.struct(F.lit(False).alias("exact"), F.xxhash64("text").alias("hash"))),
        F.when(
            F.col("deeper").isNotNull(),
            F.array(F.struct(F.lit(True).alias("exact"), F.xxhash64("text", "deeper").alias("hash"))),
        ).otherwise(F.array()),
    )
    return whole.select("message_id", "sent", "level", F.inline(keys)).distinct()


def _sources(keys: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: the latest earlier writer of the rarest text a message quotes.

    For a text that very many messages share, time is cut into slices: the last writer in
    each slice is known before the slices are searched, so no task sees all its messages.
    """
    keys = materialize(keys)
    width = F.greatest(F.ceil((F.max("sent") - F.min("sent") + 1) / SLICES), F.lit(1)).alias("width")
    keys = keys.join(F.broadcast(keys.agg(width))).withColumn("slice", F.floor(F.col("sent") / F.col("width")))
    writer = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    every = Window.partitionBy("hash")
    before = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        keys.groupBy("hash", "slice")
        .agg(F.max(writer).alias("last"), F.max("level").alias("quoted"), F.count(writer).alias("n"))
        .withColumns({"carried": F.max("last").over(before), "writers": F.sum("n").over(every)})
        .where("quoted > 0 and writers > 0")
        .select("hash", "slice", "carried", "writers")
    )
    earlier = Window.partitionBy("hash", "slice").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    found = keys.withColumn("near", F.max(writer).over(earlier)).where("level > 0").join(carried, ["hash", "slice"])
    found = found.withColumn("source", F.coalesce("near", "carried")).where("source is not null")
    direct = F.col("exact") & (F.col("level") == 1)
    best = F.struct(direct, -F.col("writers"), -F.col("level"), "source")
    return found.groupBy("message_id").agg(F.max_by("source.message_id", best).alias("parent_id"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``(message_id, parent_id)`` of each message whose quotes have a source.

    The parent wrote the quoted passage, and itself quoted what stands one level deeper. If
    there is no such message, it is the latest earlier one that wrote the rarest quoted
    passage of any level, so a reply to a missing message stays in its conversation. Only
    messages without a known passage are linked by their rarest quoted line.
    """
    whole = materialize(_sources(quoted_keys(messages, single_lines=False)))
    lines = quoted_keys(messages, single_lines=True).join(whole.select("message_id", F.lit(True).alias("linked")), "message_id", "left")
    return whole.union(_sources(lines.where("level = 0 or linked is null").drop("linked")))


def conversations_without_quotes(messages: DataFrame) -> DataFrame:
    """``(conversation_id, message_id, parent_id, sent, body)``, one row per message.

    ``messages`` has ``message_id`` (unique), ``sent`` (an integer time) and ``text``.
    ``conversation_id`` is the smallest message id of the conversation; its messages are
    in reply order by ``sent``, as an answer is later than what it answers. A message that
    quotes nothing known starts a conversation. A null text has a null body.
    """
    links = materialize(reply_links(messages))
    groups = components(links.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    groups = groups.select(F.col("node").alias("message_id"), "component")
    rows = messages.select("message_id", "sent", own_text(F.col("text")).alias("body"))
    return (
        rows.join(links, "message_id", "left")
        .join(groups, "message_id", "left")
        .select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "parent_id", "sent", "body")
    )

"""Conversations rebuilt from messages that quote each other.

In a message, lines that start with ``>`` quote another message, ``>>`` or
``> >`` one that the other quoted, and so on. Lines of one level in a row are a
passage. Passages, their paragraphs and their lines are hashed after white
space and case are evened out, so a reply may quote any part of a message. Each
is linked to an earlier message that has it among its own words: the last one
that has it next to the same quotation, or else the last of all. The longest one
found at the lowest level tells which message is answered, the most recent if
several are as long; following the answers back leads to the message that began
the conversation.

Everything is DataFrame functions. A passage that very many messages share,
such as a greeting, is looked up in blocks of messages, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

MARKS = r"^(?:[ \t>]*>)?"
BLOCK_BITS = 12


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with; blanks between them don't count."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", ""))


def _passages(messages: DataFrame) -> DataFrame:
    """``(message_id, number, run, level, passage)``: the lines of each run of one level, joined, without marks."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\r?\n"),
        lambda line: F.struct(quote_level(line).alias("level"), F.regexp_replace(line, MARKS + " ?", "").alias("words")),
    )
    positions = F.posexplode(lines).alias("at", "line")
    row = Window.partitionBy("message_id").orderBy("at")  # bounded by one message's lines
    parts = (
        messages.select("message_id", "number", positions)
        .select("message_id", "number", "at", "line.*")
        .withColumn("run", F.sum(F.coalesce((F.col("level") != F.lag("level").over(row)).cast("int"), F.lit(0))).over(row))
    )
    return (
        parts.groupBy("message_id", "number", "run", "level")
        .agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("lines"))
        .select("message_id", "number", "run", "level", F.concat_ws("\n", "lines.words").alias("passage"))
    )


def quotable(passage: Column) -> Column:
    """A passage, its paragraphs and its lines, without differences in case and white space; no empty ones."""
    parts = F.concat(F.array(passage), F.split(passage, r"\n\s*\n"), F.split(passage, "\n"))
    evened = F.transform(parts, lambda part: F.lower(F.trim(F.regexp_replace(part, r"\s+", " "))))
    return F.array_distinct(F.filter(evened, lambda part: part != ""))


def _short_hash(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _pieces(parts: DataFrame) -> DataFrame:
    """``(message_id, number, hash, rank)`` for every quotable piece of the passages, on its own and with what it answers.

    A passage answers the deeper quotation before it or, where replies stand on
    top, after it. ``rank`` orders a message's pieces: lowest level, longest,
    then those with what they answer.
    """
    beside = Window.partitionBy("message_id").orderBy("run")  # bounded by one message's lines
    passages = (
        parts.select("message_id", "number", "run", "level", quotable(F.col("passage")).alias("pieces"))
        .where(F.size("pieces") > 0)
        .withColumn("at", F.struct("level", F.sha2(F.col("pieces")[0], 256).alias("whole")))
        .select("message_id", "number", "level", "pieces", F.lag("at").over(beside).alias("above"), F.lead("at").over(beside).alias("below"))
    )
    answered = F.when(F.col("above.level") > F.col("level"), F.col("above.whole")).when(F.col("below.level") > F.col("level"), F.col("below.whole"))
    pieces = passages.select("message_id", "number", "level", F.coalesce(answered, F.lit("")).alias("answered"), F.explode("pieces").alias("piece"))
    alone = F.explode(F.array(F.lit(False), F.lit(True))).alias("alone")
    # Pieces have no line feeds, so the two kinds of hashes never meet.
    text = F.when(F.col("alone"), F.col("piece")).otherwise(F.concat("answered", F.lit("\n"), "piece"))
    return pieces.select("*", alone).select(
        "message_id", "number", _short_hash(text).alias("hash"), F.struct("level", (-F.length("piece")).alias("size"), "alone").alias("rank")
    )


def _last_earlier(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted (hash, message_id, number, rank)`` with ``answers``: the last message before it in ``own``.

    Messages are looked up within blocks of neighbouring numbers; what a block
    needs from those before it is one row for each hash and block.
    """
    events = own.select("hash", "message_id", "number", F.col("message_id").alias("source")).unionByName(quoted, allowMissingColumns=True)
    events = events.withColumn("block", F.shiftright("number", BLOCK_BITS))
    blocks = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("hash", "block")
        .agg(F.max("source").alias("last"))
        .select("hash", "block", F.max("last").over(blocks).alias("carried"))
    )
    within = Window.partitionBy("hash", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("near", F.max("source").over(within))
        .where(F.col("source").isNull())
        .join(carried, ["hash", "block"])
        .select("message_id", "rank", F.coalesce("near", "carried").alias("answers"))
        .where(F.col("answers").isNotNull())
    )


def _roots(answers: DataFrame) -> DataFrame:
    """``(message_id, root, depth)`` from ``(message_id, parent)``, null for a first message.

    Each pass doubles the distance that every message sees towards the start,
    so a thread of n answers takes about log2(n) passes. Messages that see the
    start are done; only the others are looked up again.
    """
    answered = F.col("parent").isNotNull()
    seen = answers.select(
        "message_id", F.coalesce("parent", "message_id").alias("root"), answered.cast("long").alias("depth"), answered.alias("open")
    )
    while True:
        seen = stored(seen, "threads")
        if seen.where("open").isEmpty():
            return seen.drop("open")
        ahead = seen.where("depth > 0").select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("onward")
        )
        further = seen.where("open").join(ahead, "root", "left").select(
            "message_id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("onward", F.lit(False)).alias("open"),
        )
        seen = seen.where("not open").union(further)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``(message_id, text)``, message_ids in the order of sending.

    Returns ``(conversation_id, depth, message_id, answers, text)``: the first
    message's id, the number of answers up to this one, the message answered
    (null for a first message) and the text without quotations. Sorted by
    (conversation_id, depth, message_id), every message follows the one that it
    answers; the result comes in that order, so a long conversation may span
    partitions.

    A quotation that no earlier message matches is ignored. Messages without an
    id are left out; of rows with the same id the one with the greatest text
    counts. A null or empty text is an empty message that begins a conversation.
    """
    messages = (
        messages.where(F.col("message_id").isNotNull())
        .groupBy(F.col("message_id").cast("long").alias("message_id"))
        .agg(F.max("text").alias("text"))
    )
    # Ids may lie far apart. Numbered along them, each block is full but for the last of a partition.
    ordered = messages.repartitionByRange("message_id").sortWithinPartitions("message_id")
    messages = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered")
    parts = stored(_passages(messages), "quotations")
    pieces = stored(_pieces(parts), "pieces")
    own = pieces.where("rank.level = 0").select("hash", "message_id", "number").distinct()
    quoted = pieces.where("rank.level > 0").groupBy("hash", "message_id", "number").agg(F.min("rank").alias("rank"))
    answers = (
        _last_earlier(own, quoted)
        .groupBy("message_id")
        .agg(F.min(F.struct("rank", (-F.col("answers")).alias("newest"))).alias("best"))
        .select("message_id", (-F.col("best.newest")).alias("parent"))
    )
    texts = (
        parts.groupBy("message_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("run", "passage")))).alias("own"))
        .select("message_id", F.trim(F.concat_ws("\n", "own.passage")).alias("text"))
    )
    threads = stored(texts.join(answers, "message_id", "left"), "messages")
    return (
        threads.join(_roots(threads.select("message_id", "parent")), "message_id")
        .select(F.col("root").alias("conversation_id"), "depth", "message_id", F.col("parent").alias("answers"), "text")
        .repartitionByRange("conversation_id", "depth", "message_id")
        .sortWithinPartitions("conversation_id", "depth", "message_id")
    )

"""Chat formatting: one training example per assistant turn, with all turns before it as context.

A conversation is written as ``<turn>role<text>...</turn>`` for every turn. Where a role or text holds
one of these marks, a backslash goes behind its bracket (and one more where some stand already), so
that the marks stay unambiguous and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*(?:/?turn|text)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*(?:/?turn|text)>)", r"<$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` text, and ``replies``, the place (number of
    the turn), start (characters before it) and escaped text of each assistant turn.

    Turns are ordered by turn (null first), then role and text; repeated rows stay. Null texts and roles
    are empty. Rows without a conv_id form one conversation. An empty table gives no rows; columns other
    than conv_id, turn, role and text are ignored. A conversation is one text and so one row.
    """
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = turns.select("conv_id", "turn", plain("role"), plain("text")).select(
        "conv_id", "role", (F.row_number().over(order) - 1).alias("place"),
        F.concat(F.lit("<turn>"), escape(F.col("role")), F.lit("<text>")).alias("head"), escape(F.col("text")).alias("reply"), "turn", "text",
    )
    length = F.length("head") + F.length("reply") + len("</turn>")
    end = F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    said = said.withColumn("start", end - F.length("reply") - len("</turn>"))
    talks = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "start", "role", "head", "reply"))).alias("said"))
    return talks.select(
        "conv_id",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["reply"], F.lit("</turn>"))), "").alias("formatted"),
        F.transform(F.filter("said", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["place"].alias("place"), t["start"].alias("start"), t["reply"].alias("reply"))).alias("replies"),
    )


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, place, context and reply.

    An example's text is context + reply, and only the reply is trained. The context is the beginning
    of the formatted conversation.
    """
    replies = formatted.select("conv_id", "formatted", F.explode("replies").alias("r"))
    context = F.substring("formatted", F.lit(1), F.col("r.start").cast("int"))
    return replies.select("conv_id", "r.place", context.alias("context"), "r.reply")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.filter(F.split(formatted, "</turn>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(t, F.lit(7), F.instr(t, "<text>") - 7)).alias("role"),
        unescape(F.substring(t, F.instr(t, "<text>") + 6, F.length(t))).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its examples.

    conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line feed), loss_chars
    and loss_sha256 (all trained replies in order) and formatted_chars. The turns are read from the text of
    the last example, its context and reply, and from what follows it in the conversation.
    """
    talks = format_conversations(turns)
    examples = reply_examples(talks).select(F.col("conv_id").alias("of"), "place", "reply", F.concat("context", "reply").alias("example"))
    trained = examples.groupBy("of").agg(
        F.array_sort(F.collect_list(F.struct("place", "reply"))).alias("trained"), F.max_by("example", "place").alias("last"))
    both = talks.join(trained, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    last = F.coalesce("last", F.lit(""))
    read = read_turns(F.concat(last, F.substring("formatted", F.length(last) + 1, F.length("formatted"))))
    loss = F.coalesce(F.array_join(F.transform("trained", lambda t: unescape(t["reply"])), ""), F.lit(""))
    both = both.select("conv_id", read.alias("read"), loss.alias("loss"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    plain = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return both.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )

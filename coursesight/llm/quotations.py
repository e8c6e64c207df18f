"""Conversations from messages that quote each other.

Replies in mail and forums quote what they answer in lines marked with ``>``,
and what that answered with ``> >``.  Each quoted line is looked up among the
lines that earlier messages wrote themselves; a message answers the one that
most lines of its outermost quotation level come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root

_MARKS = r"^[ \t]*>[ \t>]*"
# "On Monday, N. N. wrote:" before a quotation, in four languages
_INTRODUCTION = r"(?m)^.*(?:wrote|schrieb.*|a écrit|escribió) ?:[ \t]*\R(?=[ \t]*>)"


def without_quotes(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, _INTRODUCTION, ""), r"(?m)^[ \t]*>.*(?:\R|\z)", ""))


def _lines(text: Column) -> Column:
    return F.explode(F.split(text, r"\R"))


def _key(conversation: str, line: str) -> Column:
    """Hash of a line within its conversation, whatever its case, marks and white space."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(F.col(line), _MARKS, ""), r"\s+", ""))
    return F.when(plain != "", F.xxhash64(F.hash(conversation), conversation, plain))


def thread_messages(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text") -> DataFrame:
    """Messages without quotations, in reply order: ``conv_id``, ``thread`` (the turn of the
    message that everything in it goes back to), ``turn``, ``answers`` (the turn it
    answers, null if none), ``depth`` (answers before it), ``role`` and ``text``.

    Rows are sorted by conversation, thread and turn, so each message follows the one
    it answers.  A message that quotes nothing, or nothing that its conversation has
    said before, starts a thread, as do those with a null text or turn; a quoted line
    that several messages wrote counts for the first; repeated rows all come back;
    messages with a null ``conv_id`` are one conversation; an empty table gives no rows.
    """
    checkpoint_root(messages.sparkSession)
    said = messages.select(*[F.col(f"`{c}`").alias(name) for c, name in ((conv_id, "conv_id"), (turn, "turn"), (role, "role"), (text, "text"))])
    own = (said.select("conv_id", "turn", _lines(without_quotes(F.col("text"))).alias("line"))
           .select("turn", _key("conv_id", "line").alias("key")).where("key is not null and turn is not null")
           .groupBy("key").agg(F.min("turn").alias("said")))
    quoted = (said.where(F.col("text").contains(">")).select("conv_id", "turn", _lines(F.col("text")).alias("line"))
              .withColumn("level", F.length(F.regexp_replace(F.regexp_extract("line", _MARKS, 0), "[^>]", ""))).where("level > 0")
              .select("conv_id", "turn", "level", _key("conv_id", "line").alias("key")).where("key is not null"))
    node = lambda turn: F.xxhash64(F.hash("conv_id"), "conv_id", turn)
    up = (quoted.join(own, "key").where("said < turn").groupBy("conv_id", "turn", "level", "said").count()
          .groupBy("conv_id", "turn").agg(F.max_by("said", F.struct(-F.col("level"), "count", "said")).alias("answers"))
          .select(node("turn").alias("node"), "answers", node("answers").alias("top"), F.col("answers").alias("thread"), F.lit(1).alias("depth"))
          .checkpoint())
    while True:  # each round doubles how far up a message sees
        above = up.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("thread").alias("first"), F.col("depth").alias("more"))
        higher = up.join(above, "top", "left").select(
            "node", "answers", F.coalesce("next", "top").alias("top"), F.coalesce("first", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")).checkpoint()
        up = higher.drop("moved")
        if higher.where("moved").isEmpty():
            break
    return (said.withColumn("node", node("turn")).join(up, "node", "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "answers", F.coalesce("depth", F.lit(0)).alias("depth"),
                    "role", without_quotes(F.col("text")).alias("text"))
            .orderBy("conv_id", "thread", "turn", "role", "text"))

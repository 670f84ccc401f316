"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its reply is trainable.  A turn is written as

    <|im_start|>role
    text<|im_end|>

and a line break.  In texts and roles, each run of bars after a ``<`` gets one
more bar, so ``<|im_end|>`` in a text becomes ``<||im_end|>``, which is no
marker.  A line break in a role becomes ``<|br|>``.  Removing one bar from each
run restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a marker; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|++)", "<|$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\|(\|++)", "<$1")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training examples of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (1 for the first reply), ``text`` and the
    trainable part of it as code points ``loss_start`` to ``loss_end`` (end
    exclusive).  Turns after the last reply, or a conversation without any,
    make a last example with an empty trainable part, so no turn is lost.
    Turns are ordered by number; turns with equal numbers, repeated rows
    included, all count and are ordered by role and text.  A null text or role
    is empty; a null turn number comes first; rows with a null ``conv_id`` are
    one conversation.  An empty table gives no examples.
    """
    turns = conversations.select(
        "conv_id",
        F.struct(
            "turn",
            F.regexp_replace(escape(F.col("role")), "\n", BREAK).alias("role"),
            escape(F.col("text")).alias("text"),
            (F.col("role").eqNullSafe(REPLY_ROLE)).alias("reply"),
        ).alias("t"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    ends = F.expr(
        "filter(transform(t, (x, i) -> if(x.reply or i = size(t) - 1, i + 1, null)), i -> i is not null)"
    )
    header = F.concat(F.lit(START), F.col("last.role"), F.lit("\n"))
    context = F.expr(
        f"array_join(transform(slice(t, 1, end - 1), x -> concat('{START}', x.role, '\\n', x.text, '{END}\\n')), '')"
    )
    return (
        whole.select("conv_id", "t", F.posexplode(ends).alias("pos", "end"))
        .select("conv_id", (F.col("pos") + 1).alias("example"), F.expr("t[end - 1]").alias("last"),
                context.alias("context"))
        .select(
            "conv_id",
            "example",
            F.concat("context", header, "last.text", F.lit(END + "\n")).alias("text"),
            (F.length("context") + F.length(header)).cast("long").alias("loss_start"),
            F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("size"),
        )
        .select("conv_id", "example", "text", "loss_start", (F.col("loss_start") + F.col("size")).alias("loss_end"))
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break per
    turn) come from the longest example; ``loss_chars`` and ``loss_sha256``
    from the trainable parts of all, in order; ``formatted_chars`` counts the
    characters of all examples.
    """
    trained = F.expr("substring(text, cast(loss_start as int) + 1, cast(loss_end - loss_start as int))")
    rows = examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"),
        F.array_sort(F.collect_list(F.struct("example", unescape(trained).alias("text"))))["text"].alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    plain = F.replace(F.replace("text", F.lit(START), F.lit("")), F.lit(END + "\n"), F.lit("\n"))
    plain = unescape(F.replace(plain, F.lit(BREAK), F.lit("\n")))
    loss = F.array_join("trained", "")
    return rows.select(
        "conv_id",
        F.expr(f"(length(text) - length(replace(text, '{START}', ''))) div {len(START)}").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_and_digest(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and return the digest of each from the output."""
    return conversation_digests(format_conversations(conversations))

"""Chat logs folded into final messages and rendered as training text.

A log holds events: streamed pieces of a message, edits that replace it, and
regenerations that start it anew.  Folding keeps, for each message, what follows
its last edit or regeneration.  Rendering marks the turns; control strings inside
texts are escaped, so no text can end its own turn, and reading back undoes it.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Openings of control strings of common chat templates; a backslash breaks them.
CONTROL = r"(<)(?=\||/?s>)|(\[)(?=/?(?:INST|SYS)\])"


def escape(text: Column) -> Column:
    """Double every backslash and put one into each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log.

    ``events`` has ``conversation``, ``seq`` (order within it), ``message``, ``kind``
    (``delta`` adds to the message, ``edit`` replaces it, ``regenerate`` starts it anew
    with the text given), ``role`` and ``text``.  Returns ``conversation``, ``place`` (the
    message's first ``seq``), ``message``, ``role`` and ``text``.  Null kinds are deltas,
    null texts and roles are empty; the message's first event gives its role.  Exact
    repeats of an event count once.  Extra columns are ignored.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    event = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_set(event)).alias("log"), restart.alias("restart")
    )
    live = F.filter("log", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    return folded.select(
        "conversation",
        F.col("log")[0]["seq"].alias("place"),
        "message",
        F.col("log")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """One training text for each conversation.

    Returns ``conversation``, ``formatted`` and ``loss``, the spans of ``formatted``
    (``start`` from 0 and ``length``, in code points) that hold assistant texts; each
    also names its ``turn`` and where it begins in it (``offset``), both from 0.
    A conversation becomes one row, so its whole text must fit a task.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    parts = messages.select("conversation", "place", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.withColumn("turn", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conversation").orderBy("place", "message")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")
    turn = (F.row_number().over(order) - 1).alias("turn")
    span = F.struct(start.alias("start"), F.length("body").alias("length"), turn, F.length("head").alias("offset"))
    span = F.when(F.col("role") == "assistant", span)
    placed = parts.select("conversation", F.struct("place", "message", "turn", span.alias("span")).alias("part"))
    chats = placed.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return chats.select(
        "conversation",
        F.array_join("parts.turn", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Turns and trained text read back from rendered chats.

    Returns ``conversation``, ``turns`` (``role`` and ``text``), ``trained`` (all text under
    the loss spans, nothing between) and ``formatted``.
    """
    marked = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda t: t != "")
    head = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    part = lambda t, i: unescape(F.regexp_extract(t, head, i))
    turns = F.transform(marked, lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text")))
    # Spans are cut from their turns: counting from the start of a long conversation for each would take ever longer.
    cut = lambda chat: F.transform(
        chat["loss"], lambda s: unescape(F.substring(chat["marked"][s["turn"]], s["offset"] + 1, s["length"]))
    )
    trained = F.transform(F.array(F.struct("loss", marked.alias("marked"))), cut)[0]
    return chats.select("conversation", turns.alias("turns"), F.array_join(trained, "").alias("trained"), "formatted")


def chat_digests(events: DataFrame) -> DataFrame:
    """Fold, render and read back every conversation of a log, and describe what came back."""
    read = read_chats(render_chats(fold_events(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

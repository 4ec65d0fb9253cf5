"""Chat formatting: rebuild conversations from their event log and render them.

A conversation's log may hold finished messages, streamed deltas, edits and
regenerations.  The events are sorted by sequence number and folded into the
final messages, which are rendered in the ChatML template with the spans of
the assistants' texts, the ones a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.words import bound

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
BLOCK_CHARS = 1024  # of a formatted text, when parts of it are read


def escape_controls(text: Column) -> Column:
    """Put a backslash into every ``<|`` of a text, so that it can't be taken
    for a control string; where backslashes stand there already, one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: backslash as ``\\s``, newline as ``\\n``."""
    return escape_controls(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_controls(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def rebuild_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, messages) from events (conv_id, seq, turn, kind, role, text).

    ``kind`` is "message" (also null or unknown: a new message), "delta" (text
    added to the latest message, or a new one if there is none), "edit" (new
    text for the message of that turn) or "regenerate" (a turn starts anew;
    it and all later ones are withdrawn).  Events are taken by ``seq``; equal
    numbers by turn, role and text, nulls first, so any order of the rows
    gives the same result.  Null roles and texts count as empty.  Repeated
    rows are events of their own, null ids one conversation, and an empty
    table gives an empty result.  A conversation becomes one row in the end, so
    its messages have to fit into a task; the events before that need not.
    """
    log = events.select(
        "conv_id",
        F.col("seq").cast("long").alias("seq"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", "turn", "role", "text", "kind")
    backwards = Window.partitionBy("conv_id").orderBy(F.col("n").desc())
    edit, opens = F.col("kind") == "edit", ~F.col("kind").isin("edit", "delta")
    # A regeneration withdraws the earlier messages of its turn and later ones; without a turn, all of them.
    regenerated = F.when(F.col("kind") == "regenerate", F.coalesce("turn", F.lit(-(1 << 63))))
    numbered = (
        log.withColumn("n", F.row_number().over(in_order))
        .withColumn("message", F.count_if(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("withdrawn_from", F.min(regenerated).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    )
    # An event that opens a message and the deltas after it are one message; each edit stays by itself.
    folded = numbered.groupBy("conv_id", "message", F.when(edit, F.col("n")).alias("edit")).agg(
        F.min(F.struct("n", "turn", "role", "withdrawn_from")).alias("first"),
        F.sort_array(F.collect_list(F.struct("n", "text"))).alias("texts"),
    )
    events_of_turn = Window.partitionBy("conv_id", "first.turn")
    last_edit = F.max(F.when(F.col("edit").isNotNull(), F.struct("edit", F.get("texts", F.lit(0))["text"].alias("text"))))
    edited = folded.select("*", "first.*").withColumn("last", last_edit.over(events_of_turn))
    applies = F.col("turn").isNotNull() & (F.coalesce(F.col("last.edit"), F.lit(0)) > F.col("n"))
    later = F.filter("texts", lambda t: ~applies | (t["n"] > F.col("last.edit")))
    text = F.concat(F.when(applies, F.col("last.text")).otherwise(""), F.array_join(F.transform(later, lambda t: t["text"]), ""))
    stays = F.col("withdrawn_from").isNull() | F.coalesce(F.col("turn") < F.col("withdrawn_from"), F.lit(False))
    final = F.when(F.col("edit").isNull() & stays, F.struct("n", "turn", "role", text.alias("text")))
    messages = edited.groupBy("conv_id").agg(F.sort_array(F.collect_list(final)).alias("messages"))
    return messages.select("conv_id", F.transform("messages", lambda m: m.dropFields("n")).alias("messages"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from (conv_id, messages).

    ``loss_spans`` are the (start, length) of the assistants' escaped texts in
    ``formatted``, in code points from 0, without the marks around them.  Rows
    with the same id are one conversation; one without messages is empty.
    """
    turns = conversations.select("conv_id", F.posexplode_outer("messages").alias("place", "message")).select(
        "conv_id",
        "place",
        F.concat(F.lit(TURN_START), _escape_role(F.col("message.role")), F.lit("\n")).alias("head"),
        escape_controls(F.col("message.text")).alias("text"),
        (F.col("message.role") == "assistant").alias("learned"),
    )
    rendered = F.concat("head", "text", F.lit(TURN_END + "\n"))
    until_now = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("rendered")).over(until_now) - F.length("text") - len(TURN_END) - 1
    placed = turns.withColumn("rendered", rendered).withColumn("start", start.cast("int"))
    span = F.when(F.col("learned"), F.struct("start", F.length("text").alias("length")))
    parts = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "rendered")))).alias("parts"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    return parts.select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["rendered"]), "").alias("formatted"), "loss_spans"
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    turns = F.array_remove(F.split(formatted, r"<\|im_start\|>"), "")
    return F.transform(
        turns,
        lambda turn: F.struct(
            _unescape_role(F.substring_index(turn, "\n", 1)).alias("role"),
            unescape_controls(
                F.substring(
                    turn,
                    F.instr(turn, "\n") + 1,
                    F.length(turn) - F.instr(turn, "\n") - len(TURN_END) - 1,
                )
            ).alias("text"),
        ),
    )


def read_learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask.  Each is read from the blocks
    that it touches, so the length of the conversation before it costs nothing."""

    def read(blocks: Column) -> Column:
        def text(span: Column) -> Column:
            first = F.floor(span["start"] / BLOCK_CHARS).cast("int")
            last = F.floor((span["start"] + span["length"]) / BLOCK_CHARS).cast("int")
            touched = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return unescape_controls(F.substring(touched, span["start"] - first * BLOCK_CHARS + 1, span["length"]))

        return F.transform(loss_spans, text)

    return bound(F.regexp_extract_all(formatted, F.lit(rf"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)), read)


def format_and_read_back(messages: DataFrame) -> DataFrame:
    """Format a table of finished messages (conv_id, turn, role, text) and
    report what a reader of the formatted text gets back.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    for each turn), loss_chars and loss_sha256 (of the learned texts joined)
    and formatted_chars, plus the formatted text itself.
    """
    events = messages.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text")
    formatted = format_conversations(rebuild_conversations(events))
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    all_turns = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )

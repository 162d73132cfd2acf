"""Rebuild conversations from their event logs and format them for training.

A log holds, for each conversation, events in order of ``seq``. ``message``
starts a message or replaces it, ``edit`` replaces its text, ``delta``
appends a streamed piece, and ``regenerate`` starts a message over and drops
every message after it that had begun before. Windows over a conversation's
events find which of them count; all that follows is string functions.

A formatted turn is ``<turn ROLE>``, the text, ``</turn>`` and a line break.
Texts and roles hold no ``<`` after escaping (``\\`` becomes ``\\b`` and ``<``
becomes ``\\l``), so markers can't be forged and reading back is exact.

Defined results: null text or role counts as empty, a null kind as
``message``, exact copies of an event with the same ``seq`` apply as many
times as they are there, an empty log gives no conversation. A conversation
is one row, so it has to fit in a task; nothing else is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id, message, role, text``) of a log.

    ``events`` has ``conv_id, message`` (the message's place in its
    conversation), ``seq, kind, role, text``.
    """
    e = events.select("conv_id", "message", "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                      F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = Window.partitionBy("conv_id", "message")
    e = (e.repartition("conv_id")
         .withColumn("restart", F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(own))
         .where("restart is null or seq >= restart"))
    piece = F.struct("seq", (F.col("kind") == "delta").alias("later"), "text")
    messages = e.groupBy("conv_id", "message").agg(
        F.min("seq").alias("began"), F.min_by("role", F.struct("seq", "role")).alias("role"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
        F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda p: p["text"]), "").alias("text"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (messages.withColumn("dropped", F.max("regenerated").over(earlier))
            .where("dropped is null or began >= dropped").select("conv_id", "message", "role", "text"))


def format_conversations(messages: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation: ``conv_id, formatted, segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    whether training learns to produce it (the texts of ``trained`` roles).
    """
    turn = F.struct("message", "role", "text")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        segment(F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">")), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*trained)), segment(F.lit(TURN_END), F.lit(False)))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote, taken from its output alone.

    ``n_turns``, ``turns_sha256`` (role, line break, text, line break of each
    turn), ``loss_chars`` and ``loss_sha256`` (all text under loss, unescaped)
    and ``formatted_chars``.
    """
    turns = F.filter(F.split("formatted", TURN_END), lambda t: t != "")
    cut = lambda t: F.instr(t, ">")
    role = lambda t: unescape(F.substring(t, F.lit(7), cut(t) - 7))
    text = lambda t: unescape(F.substring(t, cut(t) + 1, F.length(t)))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(role(t), F.lit("\n"), text(t), F.lit("\n"))), "")
    learned = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return (formatted.withColumn("turns", turns).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(plain.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def message_events(conversations: DataFrame) -> DataFrame:
    """Events of finished turns (``conv_id, turn, role, text``): one message for each row, by turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("message", F.row_number().over(order))
            .select("conv_id", "message", F.col("message").alias("seq"), F.lit("message").alias("kind"), "role", "text"))

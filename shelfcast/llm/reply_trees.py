"""Format the branches of reply trees as conversations for training, in DataFrame functions only.

A message answers its parent, and several may answer the same one, so each leaf ends a branch
of its own. Self-joins double the distance that every message sees up its tree: after ``k``
rounds it knows the message ``2**k`` steps above, and at last how deep it lies and what the
scores above it add up to. The best leaves of each tree are picked by these, and the same
links, taken from the longest to the shortest, enumerate each chosen path exactly once. So a
chain of a million replies takes 20 joins, and every join is on single messages. Trees leave the
rounds as soon as these span all their messages, so that a few deep ones don't slow the rest.

Each turn is written as ``<turn role>``, its text and ``</turn>`` on lines of their own. Where a
text holds one of these marks itself, a backslash goes before it and before any backslashes there,
which :func:`plain_text` takes away again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import stored

END = "\n</turn>\n"


def escaped_text(text: Column) -> Column:
    """``text`` with its turn marks disarmed."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn)", r"\\$1")


def plain_text(text: Column) -> Column:
    """What :func:`escaped_text` was given."""
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn)", "$1")


def conversation_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(conversation, END), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, r"^<turn ([^>]*)>", 1)).alias("role"),
        plain_text(F.regexp_replace(piece, r"^<turn [^>]*>\n", "")).alias("text")))


def as_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """Messages of :func:`branch_conversations` from numbered turns, each answering the one before it.

    Rows with equal or missing turn numbers all stay, in the order of their role and text.
    """
    order = Window.partitionBy("tree").orderBy(turns[turn].asc_nulls_first(), "role", "text")
    rows = turns.select(turns[conversation].alias("tree"), turns[turn], turns[role].alias("role"),
                        turns[text].alias("text"))
    return rows.select("tree", F.row_number().over(order).cast("long").alias("id"), "role", "text",
                       F.lit(0.0).alias("score")).withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))


def _doubled(links: DataFrame) -> DataFrame:
    """Let every message see twice as far up its tree."""
    above = links.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"),
                         F.col("total").alias("above"))
    return links.join(above, ["tree", "up"], "left").select(
        "tree", "size", "id", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
        (F.col("total") + F.coalesce("above", F.lit(0.0))).alias("total"))


def branch_conversations(messages: DataFrame, branches: int = 1, learn_from: Sequence[str] = ("assistant",)) -> DataFrame:
    """The ``branches`` best branches of every reply tree, each formatted as one conversation.

    ``messages`` has the columns ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``; others
    are left out. Branches are ranked by the mean score of their messages, ties by the smaller leaf
    id. Columns: ``tree``, ``rank`` from 1, ``leaf``, ``n_turns`` and ``segments``, pieces of ``text``
    that joined are the conversation, with ``loss`` true for texts whose role is in ``learn_from``.

    A null text or role counts as empty and a null or NaN score as 0. A message whose parent is
    missing from its tree begins a path; one without a tree or an id is left out, as are messages
    that answer each other in a circle. Of messages with equal ids the smallest row counts. A
    conversation is one value, so its text must stay below 2 GB.
    """
    row = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                   F.coalesce(F.nanvl("score", F.lit(0.0)), F.lit(0.0)).alias("score"))
    nodes = stored(messages.where("tree is not null and id is not null").groupBy("tree", "id")
                   .agg(F.min(row).alias("m")).select("tree", "id", "m.*"), "messages")
    present = nodes.select("tree", F.col("id").alias("up"), F.lit(True).alias("known"))
    sizes = stored(nodes.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    links = stored(nodes.select("tree", "id", F.col("parent").alias("up"), "score")
                   .join(present, ["tree", "up"], "left").join(sizes, "tree")
                   .select("tree", "size", "id", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).alias("steps"),
                           F.col("score").alias("total")), "reply-links")
    levels, settled = [], []
    while links.where("up is not null").limit(1).count():
        levels.append(links.select("tree", F.col("id").alias("at"), "up").where("up is not null"))
        links = stored(_doubled(links), "reply-links")
        spanned = F.col("size") <= 2 ** len(levels)
        settled.append(links.where(spanned))
        links = links.where(~spanned)

    answered = nodes.select("tree", F.col("parent").alias("id")).distinct()
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "id"))
    best = stored(reduce(DataFrame.union, settled, links).where("up is null").join(answered, ["tree", "id"], "left_anti")
                  .withColumn("rank", rank).where(F.col("rank") <= branches)
                  .select("tree", "rank", F.col("id").alias("leaf"), F.col("id").alias("at"), F.col("steps").alias("place")),
                  "best-branches")
    paths = best.where(F.lit(False))
    for k, level in reversed(list(enumerate(levels))):
        paths = paths.union(best.where((F.col("place") > 2**k) & (F.col("place") <= 2 ** (k + 1))))
        here = F.struct("at", "place")
        above = F.struct(F.col("up").alias("at"), (F.col("place") - 2**k).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        paths = paths.join(level, ["tree", "at"], "left").select("tree", "rank", "leaf", F.inline(both))
    paths = paths.union(best.where("place = 1"))

    turn = F.struct("place", "role", "text")
    turns = F.sort_array(F.collect_list(turn))
    whole = (paths.join(nodes.select("tree", F.col("id").alias("at"), "role", "text"), ["tree", "at"])
             .groupBy("tree", "rank", "leaf").agg(turns.alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped_text(t["text"]).alias("text"), t["role"].isin(*learn_from).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return whole.select("tree", "rank", "leaf", F.size("turns").alias("n_turns"), segments.alias("segments"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and check what its turns and its loss mask read back as.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Columns: ``conv_id``, ``n_turns``,
    ``turns_sha256`` of role, newline, text and newline of every turn, ``loss_chars`` and
    ``loss_sha256`` of the texts to learn from, and ``formatted_chars``.
    """
    whole = branch_conversations(as_replies(turns)).select(
        F.col("tree").alias("conv_id"), conversation_text(F.col("segments")).alias("text"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: plain_text(s["text"])), "")
        .alias("loss"))
    read = whole.withColumn("turns", turns_of(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("text").cast("long").alias("formatted_chars"))

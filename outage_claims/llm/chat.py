"""Conversations as training texts that fit a token budget.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Inside roles and texts ``<|`` is written ``<||``, so that no
text can pose as a mark; ``unescape`` reverses this exactly.

A conversation is cut between turns into windows.  The running sum of its
turns' tokens says in which window a turn is new: a stretch of the sum as long
as the budget makes one window, and its last turn, which may reach into the next
stretch, gets a window of its own where it doesn't fit.  Every window starts with the
conversation's system turn, if it opens with one, and repeats the last turns of
the window before it, as far as the history limit allows.  Only the assistant
texts that are new in a window are targets, so each is learned once.  A single
turn is never split; only such a turn can exceed the budget.

Turns are ordered by turn number, then role and text; null roles and texts
count as empty, a null turn number comes first, and repeated rows are turns of
their own.  An empty table gives no windows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a window's new turns, and of the turns repeated from the window before.
NEW_TOKENS = 1536
HISTORY_TOKENS = 384


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def tokens(text: Column) -> Column:
    """Usual size of a text in tokens: one for four bytes."""
    return F.ceil(F.octet_length(text) / 4)


def chat_windows(turns: DataFrame, new_tokens: int = NEW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, window (from 0), text, and ``turns``: for each turn the
    positions of its role and text (start, end; in characters from 0), whether
    the turn is new in this window, and whether its text is a target.
    """
    parts = turns.select("conv_id", "turn", *(escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")))
    head = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"))
    written = parts.withColumn("head", head).withColumn("written", F.concat("head", "text", F.lit("<|im_end|>\n")))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    numbered = written.withColumn("tokens", tokens(F.col("written"))).select(
        "*", F.row_number().over(by_turn).alias("place"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    filled = numbered.withColumn("system", system).withColumn("slot", F.floor(F.col("start") / new_tokens)).withColumn(
        "over", F.col("start") + F.col("tokens") - F.min("start").over(Window.partitionBy("conv_id", "slot")) > new_tokens)
    in_order = Window.partitionBy("conv_id").orderBy("slot", "over")
    whole = in_order.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = filled.withColumn("window", F.dense_rank().over(in_order) - 1).select(
        "*", F.max("window").over(whole).alias("last"),
        F.max(F.col("start") + F.col("tokens")).over(Window.partitionBy("conv_id", "window")).alias("end"))
    repeats = (F.col("end") - F.col("start") <= history_tokens) & (F.col("window") < F.col("last"))
    shown = F.when(F.col("system"), F.sequence("window", "last")).when(
        repeats, F.array("window", F.col("window") + 1)).otherwise(F.array("window"))
    each = placed.withColumn("shown", F.explode(shown)).withColumn("new", F.col("shown") == F.col("window"))
    in_window = Window.partitionBy("conv_id", "shown").orderBy("place")
    at = F.sum(F.length("written")).over(in_window) - F.length("written")
    text_at = F.col("at") + F.length("head")
    spans = each.withColumn("at", at).select(
        "conv_id", "shown", F.struct(
            "place", "written",
            (F.col("at") + F.length(F.lit("<|im_start|>"))).alias("role_start"), (text_at - 1).alias("role_end"),
            text_at.alias("start"), (text_at + F.length("text")).alias("end"), "new",
            (F.col("new") & (F.col("role") == "assistant")).alias("target")).alias("piece"))
    pieces = spans.groupBy("conv_id", F.col("shown").alias("window")).agg(F.array_sort(F.collect_list("piece")).alias("p"))
    return pieces.select(
        "conv_id", "window", F.array_join("p.written", "").alias("text"),
        F.transform("p", lambda t: t.dropFields("place", "written")).alias("turns"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows say, per conversation.

    Number of turns, a digest of roles and texts in order, size and digest of
    all targets, and the number of characters written.
    """
    def cut(start: Column, end: Column) -> Column:
        return unescape(F.substring(F.col("text"), start + 1, end - start))

    def joined(turns: Column, line: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(turns, line), "")

    new = F.filter("turns", lambda t: t.new)
    told = joined(new, lambda t: F.concat(cut(t.role_start, t.role_end), F.lit("\n"), cut(t.start, t.end), F.lit("\n")))
    learned = joined(F.filter("turns", lambda t: t.target), lambda t: cut(t.start, t.end))
    each = windows.select("conv_id", F.length("text").alias("chars"), F.size(new).alias("turns"),
                          F.struct("window", told.alias("told"), learned.alias("learned")).alias("w"))
    whole = each.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w"))
    digest = lambda c: F.sha2(F.array_join(c, "").cast("binary"), 256)
    return whole.select(
        "conv_id", "n_turns", digest("w.told").alias("turns_sha256"),
        F.length(F.array_join("w.learned", "")).cast("long").alias("loss_chars"), digest("w.learned").alias("loss_sha256"),
        "formatted_chars")

"""Chat formatting: conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns,
each as long as the budget allows.
Each window starts with the conversation's system turn and the last turns of
the span before, as far as ``history`` allows, and only the assistant texts
that no earlier window trained on are under the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.common import joined, materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What a control string of this or another common template looks like after its first character.
_REST = r"(?=\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
# Turns whose tokens are summed, and dealt to windows, together.
BLOCK = 128
# Chinese, Japanese, Korean, Thai, Lao, Burmese and Khmer letters, most of which are a token.
_DENSE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, and of those that have some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2")


def turn_tokens(text: Column) -> Column:
    """An estimate that needs no vocabulary: one for each mark, each letter of a script without spaces, and each 8 letters of other words."""
    return F.regexp_count(text, F.lit(rf"[A-Za-z0-9]{{1,8}}+|[\p{{L}}\p{{M}}\p{{N}}&&[^{_DENSE}]]{{1,8}}+|\S"))


def _same(a: DataFrame, b: DataFrame, *keys: str) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & a[k].eqNullSafe(b[k])
    return out


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their position and the tokens before them in the conversation.

    Sums of blocks come first, so one huge conversation is spread over tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("size", turn_tokens(F.col("text")) + 3).withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("size").alias("sum"), F.count("*").alias("n")).select(
        F.col("conv_id").alias("conv"), F.col("block").alias("part"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    return (rows.join(blocks, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("part")))
            .select("conv_id", "role", "text", "size", (F.col("n") + F.row_number().over(order) - 1).alias("position"),
                    (F.col("sum") + F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("begin")))


def _window_starts(sizes: Column, room: Column) -> Column:
    """Positions at which a new window starts, for an ordered array of (position, size)."""
    none = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<long>").alias("starts"))

    def add(state: Column, turn: Column) -> Column:
        full = (F.size(state["starts"]) == 0) | (state["used"] + turn["size"] > room)
        return F.struct(F.when(full, turn["size"]).otherwise(state["used"] + turn["size"]).alias("used"),
                        F.when(full, F.array_append(state["starts"], turn["position"])).otherwise(state["starts"]).alias("starts"))

    return F.aggregate(sizes, none, add, lambda state: state["starts"])


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Columns (conv_id, window, text, loss, repeated), a row for each training window.

    ``turns`` has conv_id, turn, role and text. ``loss`` lists the spans (start,
    length in code points) to train on; ``repeated`` counts the turns at the
    start that an earlier window has too. A window has at most ``budget``
    tokens, unless a single turn is longer: no text is ever cut. Turns go by
    turn, role and text, with a NULL turn first; a NULL role or text is empty.
    Repeated rows are turns of their own. Rows without a conv_id are one
    conversation. No rows give no rows.
    """
    placed = materialize(_placed(turns))
    head = placed.where((F.col("position") == 0) & (F.col("role") == "system")).select(
        F.col("conv_id").alias("head_conv"), F.col("text").alias("head_text"), F.col("size").alias("head_size"))
    room = F.greatest(F.lit(budget - history) - F.coalesce("head_size", F.lit(0)), F.lit(1))
    # Each block of turns is dealt on its own, so a huge conversation is no single group; only a block's last window may be short.
    part = F.floor(F.col("position") / BLOCK)
    sizes = F.array_sort(F.collect_list(F.struct(F.col("position").cast("long").alias("position"), F.col("size").cast("long").alias("size"))))
    starts = (placed.groupBy("conv_id", part.alias("part")).agg(sizes.alias("sizes"))
              .join(head, F.col("conv_id").eqNullSafe(F.col("head_conv")), "left")
              .select(F.col("conv_id").alias("conv"), "part", _window_starts(F.col("sizes"), room).alias("starts")))
    cut = (placed.join(starts, F.col("conv_id").eqNullSafe(F.col("conv")) & (part == F.col("part")))
           .select("conv_id", "role", "text", "size", "position", "begin",
                   F.array_max(F.filter("starts", lambda s: s <= F.col("position"))).alias("span")))
    spans = materialize(cut.groupBy("conv_id", "span").agg(F.max(F.col("begin") + F.col("size")).alias("end"))
                        .withColumn("window", F.row_number().over(Window.partitionBy("conv_id").orderBy("span")))
                        .withColumn("last", F.lead("window").over(Window.partitionBy("conv_id").orderBy("span")).isNull()))
    own = F.struct("window", F.lit(False).alias("again"))
    recent = ~F.col("last") & (F.col("end") - F.col("begin") <= history) & ~((F.col("position") == 0) & (F.col("role") == "system"))
    use = F.when(recent, F.array(own, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("again")))).otherwise(F.array(own))
    shown = (cut.join(spans, _same(cut, spans, "conv_id", "span"))
             .select(cut["conv_id"], "role", "text", "position", F.explode(use).alias("use")).select("conv_id", "role", "text", "position", "use.*"))
    heads = (spans.where("window > 1").join(head, F.col("conv_id").eqNullSafe(F.col("head_conv")))
             .select("conv_id", F.lit("system").alias("role"), F.col("head_text").alias("text"), F.lit(0).alias("position"), "window", F.lit(True).alias("again")))

    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    order = Window.partitionBy("conv_id", "window").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (shown.union(heads).select("conv_id", "window", "position", "again", "role", opening.alias("opening"), escape(F.col("text")).alias("body"))
              .withColumn("piece", F.concat("opening", "body", F.lit(END)))
              .withColumn("start", F.coalesce(F.sum(F.char_length("piece")).over(order), F.lit(0)) + F.char_length("opening")))
    target = F.when((F.col("role") == "assistant") & ~F.col("again"), F.struct("start", F.char_length("body").alias("length")))
    listed = F.array_sort(F.collect_list(F.struct("position", "piece", target.alias("loss"))))
    return (pieces.groupBy("conv_id", "window").agg(listed.alias("turns"), F.count_if("again").alias("repeated"))
            .select("conv_id", "window", F.array_join("turns.piece", "").alias("text"),
                    F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"), "repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Columns (conv_id, window, turns, targets): the new turns (role, text) of each window and the texts under its loss mask."""
    parts = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")
    turns = F.transform(F.slice(parts, F.col("repeated").cast("int") + 1, F.size(parts)), lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|text\|>(.*)$", 1)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each with a line
    end), loss_chars, loss_sha256 (all text to train on) and formatted_chars.
    """
    windows = materialize(format_conversations(turns, budget, history))
    read = read_windows(windows)
    whole = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = F.array_sort(F.collect_list(F.struct("window", F.size("turns").alias("n"), whole.alias("turns"), joined(F.col("targets"), "").alias("loss"))))
    sizes = windows.groupBy("conv_id").agg(F.sum(F.char_length("text")).alias("formatted_chars")).withColumnRenamed("conv_id", "conv")
    total = F.aggregate("rows.n", F.lit(0).cast("long"), lambda a, n: a + n)
    return (read.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", total.alias("n_turns"), F.sha2(F.array_join("rows.turns", ""), 256).alias("turns_sha256"), F.array_join("rows.loss", "").alias("loss"))
            .join(sizes, F.col("conv_id").eqNullSafe(F.col("conv")))
            .select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))

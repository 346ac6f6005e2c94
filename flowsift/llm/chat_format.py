"""Chat transcripts as training windows of bounded length, in built-in functions only.

Prefix sums over the estimated tokens of a conversation's turns place each turn in a cell of the
budget; turns of one cell form a window, and a turn that crosses a cell border has a window of its own.
So windows end between turns and keep to the budget, unless a single turn exceeds it. Every window
starts with the conversation's system turn and repeats the last turns of the window before, up to
``HISTORY`` tokens. The loss mask covers each assistant text once: repeated turns are not targets.

The template is ``<|im_start|>role``, a newline, the text and ``<|im_end|>`` with a newline. Inside roles
and texts a backslash goes before every backslash and splits every ``<|``, so no text can open or close a turn;
dropping the first backslash of each pair restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
CHARS_PER_TOKEN = 4
TURN_TOKENS = 6  # what the template adds to a turn
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    budget: int = BUDGET, history: int = HISTORY,
) -> DataFrame:
    """Windows of all conversations: conv_id, window_no, formatted, n_repeated, n_turns, loss_spans.

    ``n_repeated`` turns at the start of a window were in an earlier one; ``loss_spans`` holds start
    (from 1) and length of every target text in ``formatted``. Turns go by number, then role and text;
    null roles and texts count as empty, and repeated rows are turns like any other.
    """
    name = F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit("\\\n"))
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.concat(F.lit(OPEN), name, F.lit("\n")).alias("head"), escape(F.coalesce(F.col(text), F.lit(""))).alias("body"),
    )
    cost = F.ceil((F.length("head") + F.length("body")) / CHARS_PER_TOKEN) + TURN_TOKENS
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    up_to_here = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"cost": cost, "at": F.row_number().over(by_turn)})
    rows = rows.withColumn("is_system", (F.col("at") == 1) & (F.col("role") == "system"))
    own = F.when(F.col("is_system"), 0).otherwise(F.col("cost"))
    rows = rows.withColumns({
        "through": F.sum(own).over(up_to_here), "own": own,
        "standing": F.first(F.when(F.col("is_system"), F.col("cost")).otherwise(0)).over(up_to_here),
    })
    cell = F.greatest(F.lit(budget // 4), F.lit(budget - history) - F.col("standing"))
    border = F.struct(F.floor((F.col("through") - F.col("own")) / cell), F.floor((F.col("through") - 1) / cell))
    rows = rows.withColumn("cell", F.when(~F.col("is_system"), border))
    before = F.lag("cell").over(by_turn)
    opens = (before.isNotNull() & (before != F.col("cell"))).cast("int")
    rows = rows.withColumn("opens", opens).withColumn("window_no", F.sum("opens").over(up_to_here))
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumns({
        "last": F.max("window_no").over(whole),
        "window_through": F.max("through").over(Window.partitionBy("conv_id", "window_no")),
    })
    near_end = F.col("window_through") - F.col("through") + F.col("own") <= history
    windows = (
        F.when(F.col("is_system"), F.sequence(F.lit(0).cast("bigint"), F.col("last")))
        .when(near_end & (F.col("window_no") < F.col("last")), F.array("window_no", F.col("window_no") + 1))
        .otherwise(F.array("window_no"))
    )
    placed = rows.select("conv_id", "at", "role", "head", "body", F.col("window_no").alias("home"), F.explode(windows).alias("window_no"))
    length = F.length("head") + F.length("body") + len(CLOSE)
    in_window = Window.partitionBy("conv_id", "window_no").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.sum(length).over(in_window) - F.length("body") - len(CLOSE) + 1)
    new = F.col("home") == F.col("window_no")
    target = F.when(new & (F.col("role") == "assistant"), F.struct("start", F.length("body").cast("bigint").alias("length")))
    parts = placed.groupBy("conv_id", "window_no").agg(
        F.array_sort(F.collect_list(F.struct("at", F.concat("head", "body", F.lit(CLOSE)).alias("whole")))).alias("parts"),
        F.count_if(~new).alias("n_repeated"), F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(target)).alias("loss_spans"),
    )
    return parts.select("conv_id", "window_no", F.array_join("parts.whole", "").alias("formatted"), "n_repeated", "n_turns", "loss_spans")


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns and targets that windows hold, read back from their text alone with the counts and
    spans beside it: conv_id, window_no, formatted_chars, turns (role, text; repeated ones left out)
    and targets."""
    pieces = F.slice(F.split("formatted", r"<\|im_end\|>\n"), F.col("n_repeated").cast("int") + 1, (F.col("n_turns") - F.col("n_repeated")).cast("int"))
    form = r"(?s)^<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*)$"
    read = lambda p: F.struct(unescape(F.regexp_extract(p, form, 1)).alias("role"), unescape(F.regexp_extract(p, form, 2)).alias("text"))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int"))))
    return windows.select(
        "conv_id", "window_no", F.length("formatted").alias("formatted_chars"), F.transform(pieces, read).alias("turns"), masked.alias("targets")
    )


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted windows hold.

    Read back from the windows: the turns (each as role, newline, text, newline) and all text under
    the loss mask, in order.
    """
    read = read_windows(format_conversations(turns, **options))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = read.select(
        "conv_id", "formatted_chars", F.size("turns").alias("n"),
        F.struct("window_no", F.array_join(lines, "").alias("turns"), F.array_join("targets", "").alias("loss")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    said, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )

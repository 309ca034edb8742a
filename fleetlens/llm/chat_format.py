"""Conversations as training windows of a token budget.

Prefix sums of the turns' tokens choose which turns a window adds, always whole
ones.  Each window opens with the conversation's system turn and repeats the
latest earlier turns up to ``HISTORY`` tokens as context.  Loss is taken on the
assistant turns that the window adds; repeated ones are masked, so that each is
learned once.

A turn is written as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>``.  Inside roles and texts ``<|`` becomes ``<||``, so no text can
end a turn or start one, and ``read_turns`` gets back what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import plain_columns

BUDGET = 2048
HISTORY = 256
TURN_OVERHEAD = 4
TURNS_PER_BUCKET = 256

START, END = "<|im_start|>", "<|im_end|>\n"


def estimated_tokens(text: Column) -> Column:
    """Words, numbers' digits by three and single marks, as a tokenizer would cut them at least."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Add each turn's place and the tokens before it, summed by stretches of a conversation first."""
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BUCKET), F.lit(-(1 << 62))))
    before = (turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
              .selectExpr("conv_id", "stretch", "sum(n) over (partition by conv_id order by stretch) - n as turns_before",
                          "sum(sum) over (partition by conv_id order by stretch) - sum as tokens_before"))
    order = "over (partition by conv_id, stretch order by turn, role, text rows unbounded preceding)"
    return (turns.selectExpr("*", f"row_number() {order} - 1 as own_place", f"sum(tokens) {order} - tokens as own_start")
            .join(before, ["conv_id", "stretch"])
            .selectExpr("conv_id", "role", "text", "tokens", "own_place + turns_before as place", "own_start + tokens_before as start"))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens,
                   conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Write conversations, one turn a row, as windows of at most ``budget`` tokens.

    Returns conv_id, window (rising), text, n_context (turns at the start that
    earlier windows have too), loss (start and end of each learned text, in code
    points of ``text``) and n_tokens.  Only a single turn longer than half of
    the budget can make a window longer.  Turns with equal numbers are ordered
    by role and text, those without a number come first; null roles and texts
    count as empty.  Other columns of ``turns`` are ignored.
    """
    turns = plain_columns(turns, conv_id=conv_col, turn=turn_col, role=F.coalesce(F.col(role_col), F.lit("")), text=F.coalesce(F.col(text_col), F.lit("")))
    turns = _in_order(turns.withColumn("tokens", tokens(F.col("text")).cast("long") + TURN_OVERHEAD))
    system = turns.where("place = 0 and role = 'system'").selectExpr("conv_id", "role", "text", "tokens")
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(budget // 4))
    half = F.floor(room / 2)
    added = (turns.join(system.selectExpr("conv_id", "tokens as system_tokens"), "conv_id", "left")
             .withColumn("window", 2 * F.floor(F.col("start") / half) + (F.col("tokens") > half).cast("long")))

    windows = added.groupBy("conv_id", "window").agg(F.min("start").alias("from"), F.min("place").alias("first"))
    later = windows.where("first > 0")
    cell = lambda at: F.floor(at / history)
    reach = later.select("conv_id", "window", "from", F.explode(F.array_distinct(F.array(cell(F.col("from") - 1), cell(F.col("from") - history)))).alias("cell"))
    repeated = (added.where("not (place = 0 and role = 'system')").withColumn("cell", cell(F.col("start"))).drop("window")
                .join(reach, ["conv_id", "cell"]).where((F.col("start") < F.col("from")) & (F.col("start") >= F.col("from") - history)))
    parts = (added.selectExpr("conv_id", "window", "2 as part", "place", "role", "text", "tokens")
             .union(repeated.selectExpr("conv_id", "window", "1", "place", "role", "text", "tokens"))
             .union(later.join(system, "conv_id").selectExpr("conv_id", "window", "0", "0L", "role", "text", "tokens")))

    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    written = parts.select("conv_id", "window", "tokens", F.struct(
        "part", "place", F.concat(head, escape(F.col("text")), F.lit(END)).alias("turn"), F.length(head).alias("head"),
        ((F.col("part") == 2) & (F.col("role") == "assistant")).alias("learned")).alias("piece"))
    whole = written.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces"), F.sum("tokens").alias("n_tokens"))

    def mark(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["turn"])
        span = F.struct((state["at"] + piece["head"]).alias("start"), (end - len(END)).alias("end"))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.array_append(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return whole.select("conv_id", "window", F.array_join(F.transform("pieces", lambda p: p["turn"]), "").alias("text"),
                        F.size(F.filter("pieces", lambda p: p["part"] < 2)).alias("n_context"),
                        F.aggregate("pieces", nothing, mark, lambda state: state["loss"]).alias("loss"), "n_tokens")


def read_turns(windows: DataFrame) -> DataFrame:
    """Add turns (role and text of those that a window adds) and learned (texts under the loss mask), unescaped."""
    pieces = F.slice(F.split("text", r"<\|im_end\|>\n", -1), F.col("n_context") + 1, F.size(F.split("text", r"<\|im_end\|>\n", -1)) - 1 - F.col("n_context"))
    role = lambda p: unescape(F.replace(F.substring_index(F.substring(p, len(START) + 1, F.length(p)), "\n", 1), F.lit("<|n|>"), F.lit("\n")))
    text = lambda p: unescape(F.substring(p, F.instr(p, F.lit("\n")) + 1, F.length(p)))
    return (windows.withColumn("turns", F.transform(pieces, lambda p: F.struct(role(p).alias("role"), text(p).alias("text"))))
            .withColumn("learned", F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))))


def digest_conversations(windows: DataFrame) -> DataFrame:
    """What a conversation's windows hold, read back from them: counts and digests per conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = read_turns(windows).select("conv_id", F.length("text").alias("chars"), F.size("turns").alias("n"),
                                       F.struct("window", lines.alias("turns"), F.array_join("learned", "").alias("loss")).alias("part"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return (found.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
            .select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"), F.length(joined("loss")).cast("long").alias("loss_chars"),
                    F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars"))

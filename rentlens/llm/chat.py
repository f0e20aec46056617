r"""Format conversations as training windows of a token budget.

Running totals of turn tokens cut a conversation into spans of whole turns. Each
window holds one span, and before it the conversation's system turn and as many
of the turns just before the span as fit a history budget. Only assistant texts
of the span itself are trained on, so a repeated turn is context and every
assistant text is a target exactly once.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings
inside roles and texts, of this template and of other common ones, get a
backslash after their first character (``<\|im_end|>``). Backslashes already
there are doubled up by one, so reading back removes exactly what was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage
from rentlens.operators.ordering import group_prefix_sums

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def turn_tokens(text: Column) -> Column:
    """Words of a text plus four for the marks of its turn."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long") + 4


def _spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Add to each turn its ``window`` and where it begins and ends in tokens (``before``, ``through``).

    The grid step is half of what a window has left beside the system turn and
    the history. A turn belongs to the step in which it ends, so turns of one
    step fill at most two steps. A turn longer than a step gets its own window.
    """
    sums = group_prefix_sums(turns, ["conv_id"], "turn", "tokens").select(
        F.col("conv_id").alias("conv"), F.col("turn").alias("at"), "weight", "before", "through"
    )
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("turn") == F.col("at"))
    first = turns.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("first"))
    system = first.where("first.role = 'system'").select(F.col("conv_id").alias("of"), F.col("first").alias("system"))
    # stored, so that the join can split a conversation with very many turns
    placed = turns.join(sums, same).join(cut_lineage(system), F.col("conv_id").eqNullSafe(F.col("of")), "left")
    step = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("system.tokens", F.lit(0))) / 2))
    window = F.floor((F.col("through") - 1) / step) * 2 + (F.col("weight") <= step).cast("long")
    return placed.withColumn("window", window).drop("conv", "at", "of", "weight")


def format_conversations(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``repeated`` and ``loss_spans``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The first
    ``repeated`` turns of a window are context from before its span. Each of
    ``loss_spans`` gives ``start`` (from 0) and ``length``, in characters of
    ``text``, of an assistant text to train on. Windows hold at most ``budget``
    tokens unless a single turn is longer than what is left for it.

    NULL texts and roles are empty, turns without a number come last, rows with
    equal turn numbers stay together ordered by role and text, and rows without a
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"), role.alias("role"), text.alias("text"), turn_tokens(text).alias("tokens")
    )
    placed = cut_lineage(_spans(turns, budget, history))
    written = F.struct("turn", "role", "text")
    fresh = placed.select("conv_id", "window", F.lit(2).alias("part"), written.alias("said"))

    windows = placed.groupBy("conv_id", "window").agg(F.min("before").alias("begins"), F.first("system").alias("system"))
    later = windows.where("begins > 0")
    system = later.where("system is not null").select("conv_id", "window", F.lit(0).alias("part"), F.struct("system.turn", "system.role", "system.text").alias("said"))
    # a turn can serve as history for windows that begin between its end and `history` tokens after its start
    cell = lambda tokens: F.floor(tokens / history)
    earlier = placed.where((F.col("through") - F.col("before") <= history) & ~written.eqNullSafe(F.struct("system.turn", "system.role", "system.text")))
    offered = earlier.select(
        F.col("conv_id").alias("conv"), "before", "through", written.alias("said"),
        F.explode(F.sequence(cell(F.col("through")), cell(F.col("before") + history))).alias("cell"),
    )
    reach = (F.col("through") <= F.col("begins")) & (F.col("begins") - F.col("before") <= history)
    needed = later.withColumn("at", cell(F.col("begins")))
    recent = needed.join(offered, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("at") == F.col("cell")) & reach).select(
        "conv_id", "window", F.lit(1).alias("part"), "said"
    )

    marked = F.concat(F.lit(START), escape(F.col("said.role")), F.lit(SEPARATOR))
    parts = fresh.union(system).union(recent).select(
        "conv_id", "window",
        F.struct("part", "said.turn", "said.role", "said.text", marked.alias("head"), escape(F.col("said.text")).alias("body")).alias("turn"),
    )
    gathered = parts.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    size = lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len(END)
    sizes = F.transform("turns", size)
    begins = F.transform("turns", lambda t, i: F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda a, b: a + b) + F.char_length(t["head"]))
    spans = F.transform(
        F.filter(F.arrays_zip("turns", "begins"), lambda z: (z["turns"]["part"] == 2) & (z["turns"]["role"] == "assistant")),
        lambda z: F.struct(z["begins"].alias("start"), F.char_length(z["turns"]["body"]).alias("length")),
    )
    return gathered.withColumn("sizes", sizes).withColumn("begins", begins).select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["part"] < 2)).alias("repeated"),
        spans.alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, as they were before formatting."""
    pattern = rf"(?s)^\Q{START}\E(.*?)\Q{SEPARATOR}\E(.*)$"
    pieces = F.filter(F.split(text, rf"\Q{END}\E"), lambda p: p != "")
    part = lambda p, group: unescape(F.regexp_extract(p, pattern, group))
    return F.transform(pieces, lambda p: F.struct(part(p, 1).alias("role"), part(p, 2).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its windows: counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn once, and
    ``loss_sha256`` all text under the loss mask. A digest needs the whole
    conversation in one row.
    """
    turns = read_turns(F.col("text"))
    fresh = F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns), F.lit(1)))
    said = F.array_join(F.transform("fresh", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"]))), "")
    read = windows.withColumn("fresh", fresh).select(
        "conv_id", F.size("fresh").alias("turns"), F.char_length("text").alias("chars"), F.struct("window", said.alias("said"), trained.alias("trained")).alias("part")
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda field: F.array_join(F.col(f"parts.{field}"), "")
    digest = lambda field: F.sha2(joined(field).cast("binary"), 256)
    return whole.select(
        "conv_id", "n_turns", digest("said").alias("turns_sha256"), F.char_length(joined("trained")).cast("long").alias("loss_chars"),
        digest("trained").alias("loss_sha256"), "formatted_chars",
    )

"""Find structural faults in conversations and repair them at the least cost.

A sound conversation may begin with a system turn, and then user and assistant
turns alternate, the user first and the assistant last. Turns can be kept, given
another role or deleted, and empty turns can be inserted. The repair is the
cheapest series of edits (see :data:`DELETE` and below).

Each conversation is written as a string with one symbol per turn for its role and
fault. The same patterns return in millions of conversations, so frequent pairs of
neighbouring symbols are replaced by new symbols, over and over (Re-Pair). What a
symbol does to a conversation is a small matrix: the least cost of getting from one
state to another, with the edits as a rope. Matrices combine by adding costs and
taking minima, so each rule of the grammar is worked out once from its two parts.

Long conversations are handled in blocks of turns, and only their symbols meet in
one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.columns import stored
from rentlens.operators.lineage import cut_lineage
from rentlens.operators.ordering import group_prefix_sums
from rentlens.operators.skew import split_join

BLOCK_TURNS = 1024
#: Symbols of turns by fault, for a role that begins with s, u, a or another letter.
SYMBOLS = {"none": "suao", "truncated": "SUAO", "duplicate": "1234", "blank": "5678"}
#: First of the characters that stand for rules (a range that Unicode leaves to private use).
FIRST_RULE = 0xE000

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
# Edits as letters, in the order in which equally cheap series are preferred: delete, insert
# a user or an assistant turn, keep, make it a user or an assistant turn.
EDITS = "DIJKRS"
#: Where a role's initial leads from each state: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Turns inserted to get from one state to another.
INSERTS = ({0: "", 2: "I", 3: "IJ"}, {1: "", 2: "I", 3: "IJ"}, {2: "", 3: "J"}, {3: "", 2: "I"})
#: Turns inserted at the end, where a conversation must be empty or end with the assistant.
CLOSING = ("", "IJ", "J", "")

# A rope is a string or a pair of ropes; a matrix maps (from, to) to a cost and a rope.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def spell(rope: Rope) -> str:
    """The letters of a rope."""
    letters, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            left += reversed(part)
    return "".join(letters)


def _add(matrix: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheaper of two series of edits, and of equally cheap ones the first by letters."""
    known = matrix.get(way)
    if known is None or cost < known[0] or (cost == known[0] and spell(rope) < spell(known[1])):
        matrix[way] = cost, rope


def turn_matrix(symbol: str) -> Matrix:
    """What can be done with one turn, with turns inserted before it."""
    if symbol == "|":
        return {(state, state): (0, "|") for state in range(4)}
    fault, initial = next((f, "suao"[s.index(symbol)]) for f, s in SYMBOLS.items() if symbol in s)
    matrix: Matrix = {}
    for start, reached in enumerate(INSERTS):
        for state, inserted in reached.items():
            spent = INSERT * len(inserted)
            _add(matrix, (start, state), spent + DELETE, f"{inserted}D")
            if fault in ("blank", "duplicate"):
                continue
            spent += TRUNCATED * (fault == "truncated")
            for role, edit, cost in ((initial, "K", 0), ("u", "R", REROLE), ("a", "S", REROLE)):
                if role in NEXT[state]:
                    _add(matrix, (start, NEXT[state][role]), spent + cost, f"{inserted}{edit}")
    return matrix


def combine(first: Matrix, second: Matrix) -> Matrix:
    """One matrix for two stretches of turns in a row."""
    matrix: Matrix = {}
    for (start, between), (cost, rope) in first.items():
        for (again, end), (more, rest) in second.items():
            if again == between:
                _add(matrix, (start, end), cost + more, (rope, rest))
    return matrix


class Grammar:
    """Matrices of all symbols, each rule's made from those of its two parts."""

    def __init__(self, rules: Sequence[str]):
        self.matrices = {symbol: turn_matrix(symbol) for symbol in "".join(SYMBOLS.values()) + "|"}
        for at, (left, right) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + at)] = combine(self.matrices[left], self.matrices[right])

    def _matrix(self, symbols: str) -> Matrix:
        if len(symbols) == 1:
            return self.matrices[symbols]
        half = len(symbols) // 2
        return combine(self._matrix(symbols[:half]), self._matrix(symbols[half:]))

    def repair(self, symbols: str) -> tuple[int, str]:
        """The least cost of a sound conversation, and the edits."""
        ends = self._matrix(symbols) if symbols else {(0, 0): (0, "")}
        series = [(cost + INSERT * len(CLOSING[end]), spell(rope) + CLOSING[end]) for (start, end), (cost, rope) in ends.items() if start == 0]
        return min(series)


def apply_rules(symbols: Column, rules: Sequence[str], first: int = 0) -> Column:
    """Replace the pair of each rule by the rule's symbol, rule after rule."""
    if not rules:
        return symbols
    steps = F.array(*[F.struct(F.lit(pair).alias("pair"), F.lit(chr(FIRST_RULE + first + at)).alias("symbol")) for at, pair in enumerate(rules)])
    return F.aggregate(steps, symbols, lambda text, step: F.replace(text, step["pair"], step["symbol"]))


def learn_rules(sequences: DataFrame, column: str, max_rules: int = 256, at_once: int = 32) -> list[str]:
    """The pairs of symbols that Re-Pair replaces in the strings of ``column``, in order.

    All strings are counted. Up to ``at_once`` of the most frequent pairs are
    replaced per pass over the distinct strings, until no pair occurs twice or
    there are ``max_rules``. The limit bounds the grammar, not the result: symbols
    that no rule joins are combined for each conversation.
    """
    rules: list[str] = []
    counted = sequences.select(F.col(column).alias("symbols"), F.lit(1).alias("times"))
    while len(rules) < max_rules:
        counted = cut_lineage(counted.groupBy("symbols").agg(F.sum("times").alias("times")).where(F.length("symbols") > 1))
        starts = F.sequence(F.lit(1), F.length("symbols") - 1)
        pairs = counted.select("times", F.explode(F.transform(starts, lambda at: F.substring("symbols", at, F.lit(2)))).alias("pair"))
        frequent = pairs.groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
        found = [row.pair for row in frequent.orderBy(F.desc("times"), "pair").limit(min(at_once, max_rules - len(rules))).collect()]
        if not found:
            break
        counted = counted.withColumn("symbols", apply_rules(F.col("symbols"), found, len(rules)))
        rules += found
    return rules


def find_faults(conversations: DataFrame) -> DataFrame:
    """All turns in order, with their first fault.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. One row of
    the result stands for ``copies`` equal rows, of which the first has ``place``
    turns before it. ``fault`` is ``blank`` (no text), ``duplicate`` (role and text
    were there before), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or
    ``none``; further copies of a row that isn't blank are duplicates.

    Turns without a number come first, equal numbers are ordered by role and text.
    A NULL role or text counts as one space, and rows without a ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    space = F.lit(" ")
    said = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # as a field of a struct, a missing id equals another missing id
    rows = conversations.select(F.struct("conv_id").alias("conv"), said.alias("said"), F.lit(1).alias("one"))
    placed = stored(group_prefix_sums(rows, ["conv"], "said", "one").select("conv", "said.*", F.col("weight").alias("copies"), F.col("before").alias("place")))

    keyed = placed.withColumn("content", F.struct("conv", "role", F.sha2("text", 256)))
    repeated = keyed.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("none")
    )
    return split_join(keyed, repeated.drop("rows"), "content", "place", "left").select(*placed.columns, fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`find_faults`: its ``cost`` of repair and its ``blocks`` of turns.

    A block has its number, the ``place`` of its first turn, its turns as
    ``symbols`` and their ``edits``.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = lambda fault: F.translate(initial, "suao", SYMBOLS[fault])
    own = F.coalesce(*[F.when(F.col("fault") == fault, symbol(fault)) for fault in SYMBOLS])
    again = F.when(F.col("fault") == "blank", symbol("blank")).otherwise(symbol("duplicate"))
    spelled = F.concat(own, F.repeat(again, (F.col("copies") - 1).cast("int")))
    block = F.floor(F.col("place") / BLOCK_TURNS).alias("block")
    gathered = turns.groupBy("conv", block).agg(F.array_sort(F.collect_list(F.struct("place", spelled.alias("symbols")))).alias("turns"))
    blocks = cut_lineage(gathered.select("conv", "block", F.col("turns")[0]["place"].alias("place"), F.array_join("turns.symbols", "").alias("symbols")))

    rules = learn_rules(blocks, "symbols")

    @F.arrow_udf("struct<cost: long, edits: string>")
    def repaired(conversations: pa.Array) -> pa.Array:
        found = [_repair(tuple(rules), symbols.as_py()) for symbols in conversations]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["cost", "edits"])

    packed = blocks.withColumn("packed", apply_rules(F.col("symbols"), rules))
    whole = packed.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "place", "symbols", "packed"))).alias("blocks"))
    planned = whole.withColumn("repair", repaired(F.array_join("blocks.packed", "|")))
    edits = F.split("repair.edits", r"\|")
    with_edits = F.zip_with("blocks", edits, lambda b, e: F.struct(b["block"].alias("block"), b["place"].alias("place"), b["symbols"].alias("symbols"), e.alias("edits")))
    return stored(planned.select("conv", "repair.cost", with_edits.alias("blocks")))


@lru_cache(maxsize=2)
def _grammar(rules: tuple[str, ...]) -> Grammar:
    return Grammar(rules)


@lru_cache(maxsize=100_000)
def _repair(rules: tuple[str, ...], symbols: str) -> tuple[int, str]:
    return _grammar(rules).repair(symbols)


def structure_report(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Per conversation its number of faults, the cost of repair and the ``audit`` of edits.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbours whose
    roles may not follow each other. ``audit`` has a letter for each edit in order:
    Keep, Rerole, Delete or Insert.
    """
    numbers = turns.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    symbols, edits = F.array_join("blocks.symbols", ""), F.array_join("blocks.edits", "")
    initials = F.translate("symbols", "".join(SYMBOLS.values()), "suao" * len(SYMBOLS))
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    count = lambda fault: F.regexp_count("symbols", F.lit(f"[{SYMBOLS[fault]}]")).cast("long").alias(fault)
    report = plan.select("conv", "cost", symbols.alias("symbols"), F.translate(edits, "JS", "IR").alias("audit"))
    return report.join(numbers, "conv").select(
        "conv.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        (F.length("symbols") - 1 - legal).cast("long").alias("illegal"), "cost", "audit",
    )


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` and ``part`` to order them, ``role`` and ``text``.

    A conversation of which nothing is left has no rows.
    """
    blocks = plan.select("conv", F.explode("blocks").alias("in")).select("conv", "in.block", F.col("in.place").alias("first"), "in.edits")
    placed = turns.withColumn("block", F.floor(F.col("place") / BLOCK_TURNS)).join(blocks, ["conv", "block"])
    # inserted turns belong to the turn after them, at the end to the one before
    steps = F.regexp_extract_all("edits", F.lit(r"[IJ]*[DKRS](?:[IJ]*\z)?"), F.lit(0))
    own = F.array_join(F.slice(steps, (F.col("place") - F.col("first") + 1).cast("int"), F.col("copies").cast("int")), "")
    letters = F.regexp_extract_all(own, F.lit("."), F.lit(0))
    edited = placed.select("conv.conv_id", "place", "role", "text", F.posexplode(letters).alias("part", "edit")).where("edit != 'D'")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text"))
    return edited.select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conversations`` with every conversation made sound at the least cost (see :func:`apply_repairs`)."""
    turns = find_faults(conversations)
    return apply_repairs(turns, plan_repairs(turns))

"""Mix the sources of a corpus to target weights.

Small sources are raised by temperature: a source's weight is its share of all
tokens to the power of an exponent between 0 (all sources equal) and 1 (as they
are), normalised. The exponent is found by bisection, so that either the weights
reach a target entropy, or no source is repeated more often than a limit.

The weights are realised without leaving anything out. The least favoured source
is read once and every other source as often as its weight asks for, each time in
the same random order. The passes over a source are spread evenly over blocks of
a token budget, so that every block holds the sources in the target weights. Within
a block all rows stand in a random order of the block's own.

All work is done by DataFrame functions. Positions in the random order come from
token counts of hash slices, so no source, however large, is sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.columns import spare_names
from rentlens.operators.lineage import cut_lineage
from rentlens.sources.tables import read_table

SLICES = 4096
#: Exponents tried per pass over the source totals: four halvings at once.
PROBES = 16


def token_count(text: Column) -> Column:
    """Words of ``text`` plus one for the end of the document; NULL and empty texts count one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def entropy(share: Column, exponent: float) -> Column:
    """Entropy in nats of the weights that ``exponent`` gives the sources."""
    weight = F.pow(share, F.lit(exponent))
    return F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)


def repetition(share: Column, exponent: float) -> Column:
    """How often the most favoured source is read for each reading of the least favoured one."""
    readings = F.pow(share, F.lit(exponent - 1))
    return F.max(readings) / F.min(readings)


def find_exponent(sources: DataFrame, measure: Callable[[Column, float], Column], target: float, precision: float = 1e-9) -> float:
    """The exponent in [0, 1] at which ``measure`` over ``sources.share`` falls to ``target``.

    Both measures fall as the exponent grows. A target out of reach gives the
    nearer end: 0 when it is too high, 1 when it is too low.
    """
    low, high = 0.0, 1.0
    while high - low > precision:
        tried = [low + (high - low) * i / PROBES for i in range(PROBES + 1)]
        values = sources.agg(*[measure(F.col("share"), x) for x in tried]).first()
        if values[0] is None or values[-1] >= target:
            return high
        if values[0] < target:
            return low
        last = max(i for i, value in enumerate(values) if value >= target)
        low, high = tried[last], tried[last + 1]
    return high


def mix(
    docs: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    block_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` repeated to the target weights, with ``mix_pass``, ``mix_block`` and ``mix_place`` after them.

    ``mix_pass`` counts the readings of the row from 0, ``mix_block`` says which
    block of about ``block_tokens`` tokens it belongs to, and ``mix_place`` is its
    place there, counted from 0. Every row occurs
    at least once. With ``target_entropy`` (nats) the weights meet that entropy;
    otherwise no source is read more than ``max_repeats`` times. Rows without a
    source form a source of their own. Existing columns of those names are
    replaced.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_place")
    at, tokens, spot = spare_names(docs, "slice", "tokens", "spot")
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    # the low bits choose the slice, the others the place inside it
    placed = docs.withColumns({at: F.pmod(order, F.lit(SLICES)), spot: F.shiftrightunsigned(order, 12) / float(1 << 52)})
    counted = cut_lineage(
        placed.withColumn(tokens, token_count(F.col(text_col)))
        .groupBy(F.col(source_col).alias("source"), F.col(at).alias("slice"))
        .agg(F.sum(tokens).alias("tokens"))
    )
    totals = counted.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 1
    shares = cut_lineage(totals.withColumn("share", F.col("total") / F.lit(everything)))
    if target_entropy is None:
        exponent = find_exponent(shares, repetition, max_repeats)
    else:
        exponent = find_exponent(shares, entropy, target_entropy)
    readings = F.pow("share", F.lit(exponent - 1))
    fewest = shares.agg(F.min(readings)).first()[0] or 1.0
    shares = shares.withColumn("repeats", F.greatest(F.lit(1.0), readings / fewest))
    blocks = -(-int(shares.agg(F.sum(F.col("repeats") * F.col("total"))).first()[0] or 1) // block_tokens)

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    plan = starts.alias("c").join(shares.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select(
        F.struct("c.source", "c.slice", "before", "tokens", "total", "repeats").alias("plan")
    )
    (step,) = spare_names(docs, "plan")
    plan = plan.withColumnRenamed("plan", step)
    here = F.col(source_col).eqNullSafe(F.col(f"{step}.source")) & (F.col(at) == F.col(f"{step}.slice"))
    through = (F.col(f"{step}.before") + F.col(spot) * F.col(f"{step}.tokens")) / F.col(f"{step}.total")
    copies = F.greatest(F.lit(1), F.ceil(F.col(f"{step}.repeats") - through)).cast("int")
    read = placed.join(plan, here).withColumn("mix_pass", F.explode(F.sequence(F.lit(0), copies - 1)))
    block = F.floor((F.col("mix_pass") + through) / F.col(f"{step}.repeats") * blocks)
    dealt = read.withColumn("mix_block", F.least(block, F.lit(blocks - 1)).cast("int"))
    # a block's rows are bounded by its tokens
    shuffled = Window.partitionBy("mix_block").orderBy(F.xxhash64(F.col(id_col), F.col(at), F.col(spot), "mix_pass", "mix_block"))
    return dealt.withColumn("mix_place", F.row_number().over(shuffled) - 1).select(*docs.columns, "mix_pass", "mix_block", "mix_place")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The reading plan of all ``documents``: small sources are read up to twice for each reading of the largest."""
    return mix(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_block", "mix_place")

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentlens.llm import sharding

SCHEMA = "doc_id long, lang string, source string, size long"


def dimensions():
    return {name: F.col(name) for name in ("lang", "source", "size")}


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_one_step_at_a_time(axes, bits):
    order = sharding.hilbert_order(axes, bits)
    assert sorted(order) == list(range(len(order)))
    cells = sorted(range(len(order)), key=order.__getitem__)
    split = [[cell >> d * bits & (1 << bits) - 1 for d in range(axes)] for cell in cells]
    assert all(sum(abs(a - b) for a, b in zip(*pair, strict=True)) == 1 for pair in itertools.pairwise(split))


def check_shards(rows, shards):
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) - min(counts[s] for s in range(shards)) <= 1
    for s in counts:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(counts[s]))


def test_shards_are_even_and_narrow(frame):
    rng = random.Random(2)
    # half of the rows share one source, language and size
    rows = [(i, "en", "hot", 5) if i % 2 else (i, rng.choice("abcd"), f"s{rng.randrange(9)}", rng.randrange(10_000)) for i in range(3001)]
    docs = frame(rows, SCHEMA)
    placed = sharding.shard(docs, dimensions()).collect()
    assert sorted(tuple(r)[:4] for r in placed) == sorted(rows)
    check_shards(placed, 8)
    spread = [{r["source"] for r in placed if r["shard"] == s} for s in range(8)]
    assert sum(len(s) < 10 for s in spread) >= 6


def test_odd_rows_and_clashing_columns(frame):
    rows = [(None, None, None, None)] * 3 + [(1, "en", "a", 2)] * 20 + [(2, "en", None, 0)]
    docs = frame(rows, SCHEMA).withColumns({"shard": F.lit("x"), "Slice": F.lit(1), "curve": F.lit(2), "rank": F.lit(3)})
    placed = sharding.shard(docs, dimensions(), 5)
    assert placed.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "Slice", "curve", "rank", "shard", "slot"]
    placed = placed.collect()
    assert len(placed) == len(rows)
    check_shards(placed, 5)
    assert sharding.shard(docs.limit(0), dimensions()).collect() == []

import math
import random
from collections import Counter, defaultdict

import pytest

from rentlens.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def made_up_corpus(sizes, seed=1):
    rng = random.Random(seed)
    sources = [s for s, n in sizes.items() for _ in range(n)]
    return [(i, "word " * rng.randint(0, 40), s) for i, s in enumerate(sources)]


def read_tokens(rows):
    tokens = defaultdict(int)
    for r in rows:
        tokens[r["source"]] += len((r["text"] or "").split()) + 1
    return tokens


def test_repetition_limit_is_met_and_nothing_is_left_out(frame):
    corpus = made_up_corpus({"big": 3000, "middle": 800, "small": 200, None: 150})
    mixed = mixing.mix(frame(corpus, SCHEMA), max_repeats=3.0, block_tokens=8000).collect()
    passes = defaultdict(list)
    for r in mixed:
        passes[r["doc_id"]].append(r["mix_pass"])
    assert all(sorted(p) == list(range(len(p))) for p in passes.values())
    assert len(passes) == len(corpus)
    assert max(len(p) for p in passes.values()) == 3
    before, after = read_tokens([dict(zip(("doc_id", "text", "source"), r, strict=True)) for r in corpus]), read_tokens(mixed)
    repeats = {s: after[s] / before[s] for s in before}
    assert repeats["big"] == 1
    assert repeats[None] == pytest.approx(3, rel=0.02)
    # weights are powers of the shares, so the repeats lie on one line in log scale
    slopes = [math.log(repeats[s]) / math.log(before["big"] / before[s]) for s in ("middle", "small", None)]
    assert max(slopes) - min(slopes) < 0.03


def test_every_block_holds_the_target_weights(frame):
    corpus = made_up_corpus({"big": 6000, "small": 1500})
    mixed = mixing.mix(frame(corpus, SCHEMA), max_repeats=2.0, block_tokens=20_000).collect()
    blocks = defaultdict(list)
    for r in mixed:
        blocks[r["mix_block"]].append(r)
    assert sorted(blocks) == list(range(len(blocks)))
    share = read_tokens(mixed)["small"] / sum(read_tokens(mixed).values())
    orders = []
    for rows in blocks.values():
        assert sorted(r["mix_place"] for r in rows) == list(range(len(rows)))
        ids = [r["doc_id"] for r in sorted(rows, key=lambda r: r["mix_place"])]
        # in a random order about half of all neighbours go up
        assert sum(a < b for a, b in zip(ids, ids[1:])) == pytest.approx(len(ids) / 2, rel=0.25)
        orders.append(sum(r["mix_place"] for r in rows if r["source"] == "small") / sum(r["source"] == "small" for r in rows) / len(rows))
    assert sum(orders) / len(orders) == pytest.approx(0.5, abs=0.05)
    for rows in blocks.values():
        tokens = read_tokens(rows)
        assert sum(tokens.values()) <= 20_000 * 1.05
        assert tokens["small"] / sum(tokens.values()) == pytest.approx(share, rel=0.1)


def test_entropy_target(frame):
    corpus = made_up_corpus({"a": 3000, "b": 500, "c": 100})
    for target in (0.9, 5.0, 0.1):
        tokens = read_tokens(mixing.mix(frame(corpus, SCHEMA), target_entropy=target).collect())
        shares = [n / sum(tokens.values()) for n in tokens.values()]
        natural = 0.534
        expected = min(max(target, natural), math.log(3))
        assert -sum(p * math.log(p) for p in shares) == pytest.approx(expected, abs=0.02)


def test_odd_rows_and_clashing_columns(frame):
    rows = [(None, None, None, 1)] * 2 + [(4, "", "a", 2), (4, "", "a", 2), (5, "x y", "b", None), (6, "word " * 50_000, "b", 3)]
    docs = frame(rows, f"{SCHEMA}, Plan int").selectExpr("*", "1 as tokens", "2 as spot", "3 as mix_pass")
    mixed = mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "Plan", "tokens", "spot", "mix_pass", "mix_block", "mix_place"]
    first = Counter(tuple(r)[:4] for r in mixed.where("mix_pass = 0").collect())
    assert first == Counter(rows)
    assert mixing.mix(docs.limit(0)).collect() == []

"""The texts are made up for these tests."""

import random

from pyspark.sql import functions as F

from rentlens.llm import toxicity

INSULTS = ["blockhead", "nitwit", "dunce"]


def made_up(n, seed):
    rng = random.Random(seed)
    syllables = ["lo", "ra", "mi", "ten", "sol", "ve", "du", "é"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.choice([5, 60, 200]))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ery"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_told_apart(frame):
    learned = frame([(t, bool(x)) for _, t, x in made_up(400, 1)], "text string, toxic boolean")
    model = toxicity.fit_toxicity(learned)
    unseen = frame(made_up(200, 2), "doc_id long, text string, toxic int")
    wrong = unseen.where((model.score(F.col("text")) >= 0.5) != (F.col("toxic") == 1)).count()
    assert wrong <= 4


def test_odd_rows_keep_their_columns_and_get_the_base_rate(frame):
    rows = made_up(200, 3)
    docs = frame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (900, "", "x"), (901, "sol " * 100_000 + "nitwit", "x"), (5, "mi", "x"), (5, "mi", "x")], "doc_id long, text string, score string")
    labels = frame([(i, x) for i, _, x in rows] + [(0, 0), (1, None), (None, 1), (12345, 1)], "doc_id long, toxic int")
    kept = toxicity.remove_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {None, 900} <= set(ids)
    assert ids.count(5) == 3
    assert 901 not in ids
    assert not {i for i, _, x in rows if x} & set(ids)


def test_without_both_classes_every_text_gets_the_known_share(frame):
    docs = frame([("a",), (None,)], "text string")
    for known, score in (([], 0.0), ([("a", False)], 0.0), ([("a", True)], 1.0)):
        model = toxicity.fit_toxicity(frame(known, "text string, toxic boolean"))
        assert [round(r.s, 6) for r in docs.select(model.score(F.col("text")).alias("s")).collect()] == [score, score]


def test_ngrams_across_pieces_are_not_lost(monkeypatch):
    text = "some words that cross a border"
    whole = {int(b) for part in toxicity.ngram_buckets(text) for b in part}
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert {int(b) for part in toxicity.ngram_buckets(text) for b in part} == whole

"""Compared with a plain count of all windows."""

import random
from collections import Counter

from rentlens.llm import passages

LENGTH = 12


def expected(texts):
    words = [(text or "").encode().split() for text in texts]
    windows = lambda w: [tuple(w[i : i + LENGTH]) for i in range(len(w) - LENGTH + 1)]
    counts = Counter(window for w in words for window in windows(w))
    for w in words:
        gone = {i + j for i, window in enumerate(windows(w)) if counts[window] > 1 for j in range(LENGTH)}
        yield len(w), len(gone), b" ".join(word for i, word in enumerate(w) if i not in gone).decode()


def made_up():
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices(["a", "b", "cé", "d\xa0d", "中"], k=n))
    shared = [prose(n) for n in (11, 12, 13, 40, 200)]
    texts = [None, "", " \n\t ", "a " * 11, "a " * 12, "a " * 500, "b " * 500, "b c " * 50, prose(5000)]
    for _ in range(200):
        pieces = [prose(rng.randint(0, 30))]
        for passage in rng.sample(shared, rng.randint(0, 3)):
            words = passage.split(" ")
            start = rng.randrange(max(1, len(words) - 10))
            pieces += [" ".join(words[start : start + rng.randint(5, 200)]), prose(rng.randint(0, 20))]
        texts.append(rng.choice([" ", "\n", "  "]).join(pieces))
    return texts + texts[20:40]


def test_removes_exactly_the_words_of_repeated_windows(frame):
    texts = made_up()
    docs = frame([(i % 150, i, text) for i, text in enumerate(texts)], "doc_id long, place long, text string").selectExpr("*", "'x' as document", "1 as n_words")
    cleaned = passages.remove_passages(docs, LENGTH)
    assert sorted(cleaned.columns) == ["doc_id", "document", "n_removed", "n_words", "place", "text"]
    got = {r.place: (r.n_words, r.n_removed, r.text) for r in cleaned.collect()}
    assert got == dict(enumerate(expected(texts)))


def test_factors_stand_in_their_source_too(frame):
    texts = made_up()
    factors = passages.repeated_passages(frame(list(enumerate(texts)), "doc_id long, text string"), LENGTH).collect()
    words = [(text or "").encode().split() for text in texts]
    windows = [{tuple(w[i : i + LENGTH]) for i in range(len(w) - LENGTH + 1)} for w in words]
    covered = [set() for _ in texts]
    for f in factors:
        assert f.end - f.begin >= LENGTH
        assert tuple(words[f.doc_id][f.begin : f.begin + LENGTH]) in windows[f.source_id]
        assert tuple(words[f.doc_id][f.end - LENGTH : f.end]) in windows[f.source_id]
        covered[f.doc_id].update(range(f.begin, f.end))
    assert [len(c) for c in covered] == [removed for _, removed, _ in expected(texts)]
    # a passage that two documents share whole is one factor in each
    pair = frame([(1, "x y " + texts[8]), (2, texts[8] + " z")], "doc_id long, text string")
    assert [tuple(f)[:3] for f in passages.repeated_passages(pair, LENGTH).orderBy("doc_id").collect()] == [(1, 2, 5002), (2, 0, 5000)]


def test_repeated_rows_null_ids_and_an_empty_table(frame):
    text = " ".join(map(str, range(20)))
    rows = [(1, text), (1, text), (None, text), (None, None), (2, "0 1 2")]
    got = passages.remove_passages(frame(rows, "doc_id long, text string"), LENGTH).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 20, 20), (1, 20, 20), (1, 20, 20), (2, 3, 0)]
    assert passages.remove_passages(frame([], "doc_id long, text string"), LENGTH).collect() == []

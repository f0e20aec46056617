import random

from rentlens.llm import decontamination as dec

VOCABULARY = ["the", "of", "and", *[f"term{i}" for i in range(300)]]


def sentence(rng, n):
    return " ".join(rng.choices(VOCABULARY, weights=[80, 60, 40, *[1] * 300], k=n)).capitalize() + "."


def made_up_items(rng, n):
    return [(i, f"{sentence(rng, rng.randint(8, 40))} {sentence(rng, rng.randint(1, 6))}") for i in range(n)]


def test_skipping_search_finds_every_item_above_the_threshold(monkeypatch):
    monkeypatch.setattr(dec, "MOST_SUMS", 100)
    rng = random.Random(3)
    items = [dec.Item.parse(i, t) for i, t in made_up_items(rng, 150)]
    found_items = 0
    for threshold in (0.3, 0.5, 0.9):
        index = dec.BenchmarkIndex(items, threshold)
        weights = {(word, item): w for word, at in index.words.items() for item, w in zip(index.postings[at].items, index.postings[at].weights, strict=True)}
        for _ in range(12):
            words = dec.words_of(" ".join(sentence(rng, rng.randint(1, 90)) + " " + " ".join(rng.choice(items).words[:25]) for _ in range(6)))
            expected = set()
            # the last, half-filled passage lies whole in the one before it
            for p in range(max(1, -(-len(words) // index.stride) - 1)):
                held = set(words[p * index.stride : (p + 2) * index.stride])
                expected |= {(p, i) for i in range(len(items)) if sum(weights.get((w, i), 0) for w in held) >= threshold}
            assert set(index.candidates(words)) == expected
            found_items += len(expected)
    assert found_items > 300


def test_thousands_of_items_need_one_pass(frame):
    rng = random.Random(8)
    items = made_up_items(rng, 3000)
    docs = [(i, f"{sentence(rng, 60)} {items[i * 40][1]} {sentence(rng, 60)}") for i in range(30)] + [(99, sentence(rng, 500))]
    benchmark = frame(items, "item_id long, text string")
    assert len(list(dec.index_parts(benchmark, 0.6))) == 1
    got = dec.contaminated_documents(frame(docs, "doc_id long, text string"), benchmark).collect()
    parsed = [dec.Item.parse(i, text) for i, text in items]
    contained = {(i, item.item_id) for i, text in docs for item in parsed if f" {' '.join(item.words)} " in f" {' '.join(dec.words_of(text))} "}
    assert contained <= set(map(tuple, got)) and len(contained) >= 30


def test_documents_with_items_are_found_and_others_left(frame):
    rng = random.Random(4)
    items = made_up_items(rng, 40)
    rows = []
    for i in range(80):
        text = sentence(rng, rng.choice([3, 50, 700]))
        if i % 4 == 0:
            text += " " + items[i // 2][1].upper().replace(" ", "\n ") + " " + sentence(rng, 200)
        rows.append((i, text))
    question_only = (100, items[0][1].rpartition(". ")[0] + " " + "other words " * 50)
    odd = [(None, items[3][1]), (101, None), (102, ""), (103, "the of and " * 60_000 + items[5][1]), (103, "the of and " * 60_000 + items[5][1]), question_only]
    docs = frame(rows + odd, "doc_id long, text string")
    benchmark = frame([*items, (90, None), (91, ""), (92, "the of"), (None, items[6][1])], "item_id long, text string")
    got = sorted(map(tuple, dec.contaminated_documents(docs, benchmark).collect()), key=repr)
    expected = [(i, i // 2) for i in range(0, 80, 4)] + [(None, 3), (103, 5), (103, 5), (12, None)]
    expected += [(i, 92) for i, text in [*rows, *odd] if " the of " in f" {' '.join(dec.words_of(text or ''))} "]
    assert got == sorted(expected, key=repr)


def test_short_items_and_scripts_without_spaces_are_found(frame):
    """Items and texts are made up for this test."""
    items = [(1, "Blue whale?"), (2, "Quokka"), (3, "世界上最高的山峰是哪一座？珠穆朗玛峰。"), (4, "東京タワー"), (5, "ภูเขาที่สูงที่สุดในโลกคืออะไร"), (6, "!")]
    texts = ["It was a BLUE, whale of a time", "a whale, blue", "quokkas", "one quokka!", "他问：世界上最高的山峰是哪一座？珠穆朗玛峰。大家都知道。", "昨日は東京タワーに行った", "東京のタワー", "เขาถามว่าภูเขาที่สูงที่สุดในโลกคืออะไรครับ"]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    for part in (items, items[:2]):
        found = dec.contaminated_documents(docs, frame(part, "item_id long, text string")).collect()
        ids = {i for i, _ in part}
        assert sorted(map(tuple, found)) == [(d, i) for d, i in [(0, 1), (3, 2), (4, 3), (5, 4), (7, 5)] if i in ids]


def test_removal_keeps_clean_rows_whole_whatever_the_number_of_index_parts(frame, monkeypatch):
    rng = random.Random(6)
    items = made_up_items(rng, 12)
    docs = frame([(1, items[1][1], "x"), (2, sentence(rng, 60), None), (2, sentence(rng, 60), None), (None, None, "y")], "doc_id long, text string, item_id string")
    benchmark = frame(items, "item_id long, text string")
    parts = dec.index_parts
    for size in (512, 5):
        monkeypatch.setattr(dec, "index_parts", lambda b, threshold, size=size: parts(b, threshold, size))
        kept = dec.remove_contaminated(docs, benchmark)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=repr) == sorted([tuple(r) for r in docs.collect() if r.doc_id != 1], key=repr)


def test_a_short_item_alone_removes_nothing(frame):
    docs = frame([(1, "one quokka among many other animals"), (2, "what do quokkas eat all day long")], "doc_id long, text string")
    benchmark = frame([(1, "Quokka"), (2, "What do quokkas eat all day?")], "item_id long, text string")
    assert sorted(map(tuple, dec.contaminated_documents(docs, benchmark).collect())) == [(1, 1), (2, 2)]
    assert [r.doc_id for r in dec.remove_contaminated(docs, benchmark).collect()] == [1]


def test_empty_tables(frame):
    docs, none = frame([(1, "some text")], "doc_id long, text string"), frame([], "item_id long, text string")
    assert dec.contaminated_documents(docs, none).collect() == []
    assert dec.remove_contaminated(docs, none).count() == 1
    assert dec.contaminated_documents(docs.limit(0), frame([(1, "one two three four five")], "item_id long, text string")).collect() == []

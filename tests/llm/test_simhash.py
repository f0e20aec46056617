import random

import pytest
import xxhash

from rentlens.llm import simhash

SCHEMA = "doc_id long, text string"


def slow_fingerprint(text, k=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(texts, max_bits=4):
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = {}
    for i in range(0, 120, 4):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 30, 400]))
        texts[i] = " ".join(words)
        texts[i + 1] = " \t".join(words).upper().replace("É", "é")
        texts[i + 2] = " ".join([*words, "tail"])
        texts[i + 3] = " ".join([*words[: len(words) // 2], "middle", *words[len(words) // 2 :]])
    return texts | {500: None, 501: "", 502: " \n", 503: "  no-break", 504: "word " * 70_000}


def test_groups_match_brute_force(frame):
    texts = made_up_texts()
    got = simhash.near_duplicates(frame(list(texts.items()), SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == slow_groups(texts)


def test_close_fingerprints_are_all_found(spark, frame):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1, 1 << 63]
    prints = set(base)
    for value in base:
        for flips in range(1, 7):
            for _ in range(6):
                prints.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    got = simhash.linked_fingerprints(frame([(p,) for p in signed], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == expected


def test_near_copies_are_connected_without_a_row_per_pair(spark, frame):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(62), rng.choice([1, 2, 3, 5]))) for _ in range(400)})
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {p: new if g == old else g for p, g in group.items()}
    links = []

    def noted(found, left, right, connect=simhash.connected_components):
        links.append(found.count())
        return connect(found, left, right)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "connected_components", noted)
        got = dict(map(tuple, simhash._groups(frame([(p,) for p in prints], "fingerprint long"), 4).collect()))
    assert {p: got.get(p, p) for p in prints} == group
    all_pairs = simhash.linked_fingerprints(frame([(p,) for p in prints], "fingerprint long")).count()
    assert links and max(links) < all_pairs / 4


def test_one_document_of_each_group_stays_with_all_columns(frame):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(3, long, "a"), (2, long + " end", "b"), (2, long + " end", "b"), (None, long, "c"), (7, "other text", None), (None, None, None)]
    docs = frame(rows, "doc_id long, text string, Text_Hash string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[4], rows[5]], key=repr)


def test_empty_table(frame):
    docs = frame([], SCHEMA)
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.keep_one_per_group(docs).collect() == []

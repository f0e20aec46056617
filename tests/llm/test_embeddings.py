import numpy as np

from rentlens.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, least=0.9):
    ids = [i for i, _ in rows]
    unit = np.zeros((len(rows), 24))
    for at, (_, v) in enumerate(rows):
        if v is not None and None not in v and np.isfinite(v).all() and np.any(v):
            wide = np.pad(np.array(v, np.float32).astype(float), (0, 24 - len(v)))
            unit[at] = wide / np.linalg.norm(wide)
    links = unit @ unit.T >= least
    np.fill_diagonal(links, False)
    lengths = np.array([len(v or ()) for _, v in rows])
    links &= lengths[:, None] == lengths[None, :]
    reach = np.array(ids)
    while True:
        lower = np.minimum(reach, np.where(links, reach[None, :], reach.max() + 1).min(axis=1))
        if (lower == reach).all():
            return sorted((i, int(n), int(c), i == c) for i, n, c in zip(ids, links.sum(axis=1), reach, strict=True))
        reach = lower


def made_up():
    rng = np.random.default_rng(4)
    rows = []
    for size in [1] * 200 + [2] * 40 + [7] * 10 + [90]:
        centre = rng.normal(size=24)
        for _ in range(size):
            rows.append((len(rows), (centre + rng.normal(size=24) * 0.15).tolist()))
    return rows


def test_links_and_groups_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK_ROWS", 20)
    rows = made_up()
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], [1.0] * 5, [2.0] * 5, [-1.0] * 5]
    rows += [(5000 + i, v) for i, v in enumerate(odd)] + [(6000, [1.0, *[0.0] * 23])] * 2
    got = embeddings.near_duplicates(frame(rows, SCHEMA))
    expected = brute_force(rows)
    found = sorted(map(tuple, got.collect()))
    assert len(found) == len(expected)
    missed = sum(e[1] for e in expected) - sum(g[1] for g in found)
    assert 0 <= missed <= 0.01 * sum(e[1] for e in expected)
    assert sum(a != b for a, b in zip(found, expected, strict=True)) <= 0.02 * len(rows)
    assert [f for f in found if f[0] >= 5000] == [e for e in expected if e[0] >= 5000]


def test_thousands_of_copies_cost_no_comparisons(frame, monkeypatch):
    """A copy links to all others and to whatever is close to it."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=24)
    close = (centre + rng.normal(size=24) * 0.05).tolist()
    rows = [(i, centre.tolist()) for i in range(3000)] + [(3000 + i, close) for i in range(1500)] + [(9000, rng.normal(size=24).tolist())]
    # chunks this small would make 3000 x 300 rows of the copies
    monkeypatch.setattr(embeddings, "CHUNK_ROWS", 10)
    got = sorted(map(tuple, embeddings.near_duplicates(frame(rows, SCHEMA)).collect()))
    assert got == brute_force(rows)


def test_missing_ids_and_an_empty_table(frame):
    rows = [(None, [1.0, 2.0]), (3, [1.0, 2.0]), (None, None)]
    docs = frame(rows, SCHEMA).selectExpr("*", "1 as row", "2 as bucket")
    got = embeddings.near_duplicates(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, 1, 3, False), (3, 1, 3, True), (None, 0, None, False)], key=repr)
    assert embeddings.near_duplicates(docs.limit(0)).collect() == []

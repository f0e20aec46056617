"""The stages one by one and in a row, on documents made up for these tests."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which river runs through the old capital of the northern province? The river Ambra."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    docs, labels = [], []
    for i in range(400):
        toxic = i % 10 == 0
        text = prose(80) + (" you horrible filthy idiot" * 5 if toxic else "")
        docs.append((i, text, "en", "web" if i % 4 else "books", len(text)))
        labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, docs[i + 1][1], "en", "web", 1) for i in range(0, 40, 10)]
    docs += [(2000 + i, f"{prose(60)} {ITEM} {prose(60)}", "en", "web", 1) for i in range(5)]
    docs += [(None, None, None, None, None), (3000, "", None, None, None), (3001, "short", "en", None, 5)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        ids.append({r.doc_id for r in docs.collect()})
    toxic, copies, leaks = ids[0] - ids[1], ids[1] - ids[2], ids[2] - ids[3]
    assert toxic == set(range(0, 400, 10))
    # the text without words is one document, whether NULL or empty
    assert copies == {1000, 1010, 1020, 1030, None}
    assert leaks == {2000, 2001, 2002, 2003, 2004}
    assert ids[4] == ids[3]


def test_the_whole_run_gives_equal_shards_without_neighbouring_copies(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    sizes = [sum(r.shard == shard for r in rows) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert len(order) > len(set(order)), "small sources are repeated"
    assert sum(a == b for a, b in zip(order, order[1:])) <= len(order) // 50


def test_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "shard" in result.columns

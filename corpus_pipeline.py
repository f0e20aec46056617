"""Prepare a text corpus for training, stage by stage.

Reads the tables ``documents``, ``labels`` and ``benchmark`` of a folder. Each
stage works on all documents that the one before it kept. Between stages the
documents are written as Parquet under the session's checkpoint folder, so a
lost executor never repeats more than one stage.

Documents without text pass as clean and count as copies of each other. Repeated
rows are copies too, NULLs in other columns change nothing, and empty tables give an
empty corpus. Columns beside the usual ones are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.decontamination import remove_contaminated
from rentlens.llm.mixing import mix
from rentlens.llm.sharding import metadata_dimensions, shard
from rentlens.llm.simhash import keep_one_per_group
from rentlens.llm.toxicity import remove_toxic
from rentlens.operators.lineage import checkpoint_dir
from rentlens.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources, up to twice, to even out the sources."""
    return mix(docs).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the corpus into eight equal shards along language, source and length."""
    return shard(docs, metadata_dimensions())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

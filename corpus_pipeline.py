"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables. All
stages except the last preserve the input columns, regardless of their names. Every stage processes texts of
any length without truncation and returns an empty result for empty input.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from convlift.llm.decontamination import Decontaminator
from convlift.llm.jobs import SHARDS, build_round_robin_mixture, read_corpus_table
from convlift.llm.mixing import mix_corpus
from convlift.llm.quality_classifier import QualityClassifier
from convlift.llm.sharding import HashRing, assign_shards, write_shards
from convlift.llm.simhash import SimHash
from convlift.llm.text_model import fit_text_model
from convlift.runtime import create_session, ensure_min_partitions
from convlift.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without words, and those a classifier trained on ``labels`` marks as junk or toxic.

    A null source or language is treated as a separate site. Duplicate rows get the same classification.
    """
    model = fit_text_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return QualityClassifier(model).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each cluster of exact and near duplicates.

    Null ids sort last, ties are broken by text hash, and only one copy of identical rows is kept.
    Null and empty texts are treated as duplicates of each other.
    """
    return SimHash(shingle_words=4, max_distance=4).drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with ``benchmark``.

    Null and empty texts are kept. Duplicate rows get the same result; texts that only share an id are
    evaluated independently.
    """
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).drop_documents(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document to between zero and three copies so that the sources match their target weights.

    The null source sorts last. Null and empty texts are dropped, and duplicate rows get the same number of copies.
    """
    return mix_corpus(docs, build_round_robin_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row, replacing any existing columns with those names.

    Every row gets its own slot, including duplicates and rows containing nulls.
    """
    return assign_shards(docs, HashRing(SHARDS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output in the shared directory."""
    store = Store(spark)
    docs = ensure_min_partitions(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    given = parser.parse_args()
    write_shards(run(create_session(), given.data), given.output)

"""Jobs that run the corpus operators with production settings on full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    format_string,
    isnull,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from convlift.llm import warc
from convlift.llm.decontamination import Decontaminator
from convlift.llm.frames import array_literal
from convlift.llm.line_dedup import remove_repeated_lines
from convlift.llm.mixing import Mixture, plan_mix
from convlift.llm.quality_classifier import QualityClassifier
from convlift.llm.quality_rules import COUNT_COLUMNS, RESULT_COLUMNS, QualityRules
from convlift.llm.sharding import HashRing, assign_shards
from convlift.llm.simhash import SimHash
from convlift.llm.text import text_or_empty
from convlift.llm.text_model import fit_text_model
from convlift.operators.ordering import with_position
from convlift.runtime import ensure_min_partitions
from convlift.sources.store import Store, stored
from convlift.sources.tables import table_path

SHARDS = 8
WEIGHT_CYCLE = (5, 2, 1)


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def build_round_robin_mixture(
    documents: DataFrame, weights: Sequence[float] = WEIGHT_CYCLE
) -> Mixture:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    ranked_df = with_position(
        documents.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight = array_literal(list(weights), "array<double>")[
        (col("rank") % len(weights)).cast("int")
    ]
    return Mixture(ranked_df.select("source", weight.alias("weight")))


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to balanced shards, co-locating identical texts where capacity allows.

    Shard row counts differ by at most one. ``size`` is the text's byte length plus one separator, and ``text_crc32``
    is its checksum; both treat null as empty. ``law`` names the balancing metric. ``grown_shard`` is null because
    assignment also depends on shard load and cannot be derived from the key alone.
    """
    text_bytes = text_or_empty("text").cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), HashRing(shards)
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, weights: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Reweight sources with the corpus size as the budget, and report words sampled per document as ``taken``."""
    documents = _documents(spark, data_dir)
    plan_df = plan_mix(documents, build_round_robin_mixture(documents, weights))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, max_examples: int = 20_000
) -> DataFrame:
    """Score each document's quality and toxicity, using its source as the host and its language as the path."""
    documents = _documents(spark, data_dir)
    model = fit_text_model(
        documents,
        read_corpus_table(spark, data_dir, "labels"),
        max_examples=max_examples,
    )
    scored_df = QualityClassifier(model).classify(documents)
    return scored_df.select(
        "doc_id", "kept", "quality", "toxicity", "text_quality", "site_quality"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = SimHash(shingle_words, max_distance).classes(
        _documents(spark, data_dir)
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, window_lines: int = 3
) -> DataFrame:
    """Deduplicate sequences of lines across the corpus, keeping the first occurrence."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), window_lines=window_lines
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        "n_removed_lines",
        size("removed_spans").alias("n_removed_spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``archives/pages``, read them back, and return one row per record.

    Corrupt records fail the job. Revisit records report the original page's payload size, with its id in ``refers_to``.
    """
    archive_dir = Store(spark, store_dir).path("archives/pages")
    warc.write_archives(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    corruption_error = raise_error(
        format_string("%s, byte %d: %s", "file", "offset", "error")
    )
    payload_size = (
        when(isnull("error"), length("payload").cast("bigint"))
        .otherwise(corruption_error)
        .alias("payload_bytes")
    )
    columns = ("page_id", "payload_digest", "record_type", "record_id", "refers_to_id")
    records_df = stored(
        warc.read_archives(spark, archive_dir).select(*columns, payload_size)
    )
    return warc.resolve_revisits(records_df, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matched items."""
    decontaminator = Decontaminator(
        read_corpus_table(spark, data_dir, "benchmark"), window_words
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminator.annotate(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using per-language reference statistics fitted on the corpus."""
    documents = _documents(spark, data_dir)
    rules = QualityRules()
    metrics_df = stored(
        rules.measure(documents, rules.common_words(documents)).drop("text")
    )
    return rules.judge(metrics_df, rules.fit_references(metrics_df)).select(
        "doc_id", *COUNT_COLUMNS, *RESULT_COLUMNS
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))

"""Jobs that ingest raw text files into typed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from convlift.functions.encoders import feature_array
from convlift.functions.labels import LABEL_CUTOFF
from convlift.operators.joins import anti_join, lookup
from convlift.operators.profile import profile_columns
from convlift.operators.vectors import attach_feature_names
from convlift.plans.build import FeatureBuild
from convlift.runtime import run_concurrently, session_settings, ensure_min_partitions
from convlift.sources.csv_files import (
    LEGACY_CHARSET_SETTINGS,
    SOURCE_ENCODINGS,
    read_csv_table,
)
from convlift.sources.delimited import (
    LENIENT_DECODING,
    decode_or_null,
    get_first_lines,
    parse_lines_with_header,
    parse_labelled_lines,
)
from convlift.sources.store import Store
from convlift.sources.tables import (
    FEATURE_SOURCES,
    read_table,
    get_schema,
    table_path,
    without_row_id,
)
from convlift.sources.text_files import in_file_order, scan_lines

TSV_FEATURE_COUNT = 12
DELIVERIES_PATH = "tables/click_deliveries"


def load_source_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    number_rows: bool = False,
) -> DataFrame:
    """Load the eight ``<table>.csv`` sources into typed tables and return a profile of every column.

    The tables are written to ``tables/`` in the store, which then serves as ``data_dir`` for other jobs.
    All headers are validated before any table is overwritten. Set ``number_rows`` for files that have
    no ``row_id`` column.
    """
    store = Store(spark, store_dir)

    def read_source(table: str) -> DataFrame:
        encoding = SOURCE_ENCODINGS.get(table, "UTF-8")
        return read_csv_table(
            spark,
            f"{data_dir}/{table}.csv",
            get_schema(table),
            encoding,
            number_rows=number_rows,
        )

    def write_and_profile(table: str, df: DataFrame) -> DataFrame:
        stored_df = store.write_table(table_path("tables", table), df)
        return profile_columns(stored_df).select(lit(table).alias("table_name"), "*")

    with session_settings(spark, LEGACY_CHARSET_SETTINGS):
        source_dfs = run_concurrently(
            spark, [partial(read_source, table) for table in FEATURE_SOURCES]
        )
        profile_dfs = run_concurrently(
            spark,
            [
                partial(write_and_profile, *source)
                for source in zip(FEATURE_SOURCES, source_dfs)
            ],
        )
    return reduce(DataFrame.unionByName, profile_dfs)


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str = "delimited_lines",
) -> DataFrame:
    """Load a directory of text files, one row per line, into an input table for the ingest or sample jobs.

    ``table`` is 'delimited_lines', 'user_csv_lines' or 'libsvm_samples'. Sample files have no keys, so a
    sample's ``instanceID`` is its 1-based line number within its file, and its other keys are null.
    """
    lines_df = in_file_order(scan_lines(spark, data_dir), "row_id").withColumn(
        "line_bytes", col("line").cast("binary")
    )
    if table == "libsvm_samples":
        file_offsets_df = lines_df.groupBy("file_name").agg(
            F.min("row_id").alias("first_row")
        )
        lines_df = lookup(lines_df, file_offsets_df, ["file_name"]).withColumn(
            "instanceID", expr("row_id - first_row + 1")
        )
    return Store(spark, store_dir).write_table(
        table_path("tables", table), lines_df.to(get_schema(table))
    )


def click_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the delivered click CSV files using their headers and quarantine malformed lines."""
    store = Store(spark, store_dir)
    schema = without_row_id(get_schema("train_clicks"))
    lines_df = read_table(spark, data_dir, "delimited_lines").filter(
        col("file_name").endswith(".csv")
    )
    headers_df = store.write_table("ingest/click_headers", get_first_lines(lines_df))
    return _write_accepted_and_quarantined(
        store,
        "ingest/clicks",
        parse_lines_with_header(ensure_min_partitions(lines_df), headers_df, schema),
        schema,
    )


def training_set_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Append delivered click files to the stored log and rebuild the stages that depend on clicks.

    ``delivery_dir`` holds the files as ``delimited_lines`` and defaults to ``data_dir``. Lines are keyed by
    file name and ``row_id``, so files may arrive out of order or more than once. ``origin`` marks each row
    as 'log' or 'delivery'.
    """
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    parsed_df = click_csv_ingest(spark, delivery_dir or data_dir, build.store.root)
    is_ok = col("status") == "ok"
    status = when(
        is_ok & (isnull("label") | isnull("clickTime")), "incomplete"
    ).otherwise(col("status"))
    new_lines_df, all_lines_df = _append_new_lines(
        build.store, parsed_df.withColumn("status", status)
    )

    log_df = build.source("train_clicks")
    base_stage_name = build.training_set().name
    delivered_df = all_lines_df.filter(is_ok).select(*log_df.columns)
    row_count, checksum = delivered_df.agg(
        count("*"), bit_xor(xxhash64(*log_df.columns))
    ).first()
    combined_df = log_df.withColumn("origin", lit("log")).union(
        delivered_df.withColumn("origin", lit("delivery"))
    )
    build.substitute(
        "train_clicks", combined_df, f"with deliveries {row_count}:{checksum}"
    )
    if build.store.is_finished(base_stage_name):
        base_training_df = build.store.read_table(base_stage_name).select(
            lit("log").alias("origin"), "*"
        )
        build.load(
            build.extended_training_set(
                base_training_df, combined_df.filter(col("origin") == "delivery")
            )
        )

    training_df = build.training_rows()
    feature_names = build.layout.names
    counts = new_lines_df.agg(
        count_if(is_ok).alias("added_rows"), count_if(~is_ok).alias("rejected_rows")
    ).first()
    build.store.report(
        "training_set_update", {**counts.asDict(), "training_rows": training_df.count()}
    )
    return training_df.select(
        "origin",
        "row_id",
        "label",
        "clickTime",
        attach_feature_names(feature_array(feature_names), feature_names),
    )


def user_csv_gbk_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode and parse the delivered GBK user files, and quarantine malformed lines with their raw bytes."""
    store = Store(spark, store_dir)
    schema = without_row_id(get_schema("user_profiles"))
    raw_df = read_table(spark, data_dir, "user_csv_lines")
    decoded_line = decode_or_null(col("line_bytes"), SOURCE_ENCODINGS["user_profiles"])
    with session_settings(spark, LENIENT_DECODING):
        headers_df = store.write_table(
            "ingest/user_headers",
            get_first_lines(raw_df, "line_bytes").withColumn("line", decoded_line),
        )
        parsed_df = parse_lines_with_header(
            ensure_min_partitions(raw_df).withColumn("line", decoded_line),
            headers_df,
            schema,
        )
        return _write_accepted_and_quarantined(
            store, "ingest/users", parsed_df, schema, "line_bytes"
        )


def tsv_scan_labeled(
    spark: SparkSession, data_dir: str, *, feature_count: int = TSV_FEATURE_COUNT
) -> DataFrame:
    """Read headerless TSV samples, each consisting of a label followed by its features."""
    lines_df = read_table(spark, data_dir, "delimited_lines").filter(
        col("file_name").endswith(".tsv")
    )
    return parse_labelled_lines(ensure_min_partitions(lines_df), feature_count).drop(
        "file_name", "line"
    )


def _append_new_lines(store: Store, lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append lines not yet ingested, including rejected ones, and return the new lines and all stored lines.

    Each run commits one new batch directory. If a run is interrupted, the next run overwrites its incomplete batch.
    """
    batch_dirs = [
        f"{DELIVERIES_PATH}/{child}" for child in store.children(DELIVERIES_PATH)
    ]
    committed_paths = [
        store.path(batch_dir)
        for batch_dir in batch_dirs
        if store.is_finished(batch_dir)
    ]
    existing_df = (
        store.spark.read.parquet(*committed_paths)
        if committed_paths
        else lines_df.limit(0)
    )
    new_lines_df = anti_join(lines_df, existing_df.select("file_name", "row_id"))
    appended_df = store.write_table(
        f"{DELIVERIES_PATH}/{len(committed_paths):06d}", new_lines_df
    )
    return appended_df, existing_df.unionByName(appended_df)


def _write_accepted_and_quarantined(
    store: Store,
    name: str,
    parsed: DataFrame,
    schema: StructType,
    *diagnostic_columns: str,
) -> DataFrame:
    """Write the typed table ``outcome=accepted`` and the rejected lines ``outcome=quarantined``.

    One pass fills both, and one commit replaces both. Rejected lines keep their ``evidence`` columns.
    """
    is_rejected = col("status") != "ok"
    columns = ["row_id", "file_name", "status", *schema.names]
    outcomes_df = parsed.select(
        *columns,
        when(col("status").isin("field_count", "bad_value"), col("line")).alias(
            "bad_line"
        ),
        *(
            when(is_rejected, col(column)).alias(column)
            for column in diagnostic_columns
        ),
        when(is_rejected, "quarantined").otherwise("accepted").alias("outcome"),
    )
    return store.write_table(name, outcomes_df, ["outcome"]).select(
        *columns, "bad_line"
    )

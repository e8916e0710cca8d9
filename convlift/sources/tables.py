"""The source tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

# ``row_id`` records source order: it is unique and increasing, but not necessarily consecutive.
# ``camgaignID`` matches the spelling in the advertising platform's data.
SCHEMAS = {
    "train_clicks": (
        "row_id bigint, label int, clickTime int, conversionTime int, creativeID bigint, userID bigint, "
        "positionID bigint, connectionType int, telecomsOperator int"
    ),
    "test_clicks": (
        "row_id bigint, instanceID bigint, label int, clickTime int, creativeID bigint, userID bigint, "
        "positionID bigint, connectionType int, telecomsOperator int"
    ),
    "user_profiles": (
        "row_id bigint, userID bigint, age int, gender int, education int, marriageStatus int, "
        "haveBaby int, hometown int, residence int"
    ),
    "ad_creatives": (
        "row_id bigint, creativeID bigint, adID bigint, camgaignID bigint, advertiserID bigint, "
        "appID bigint, appPlatform int"
    ),
    "ad_positions": "row_id bigint, positionID bigint, sitesetID int, positionType int",
    "app_categories": "row_id bigint, appID bigint, appCategory int",
    "user_installedapps": "userID bigint, appID bigint",
    "user_app_actions": "userID bigint, appID bigint, installTime int",
    "scored_clicks": (
        "row_id bigint, model_name string, instanceID bigint, label int, clickTime int, "
        "positionID bigint, prob double, class_scores array<double>"
    ),
    "libsvm_samples": (
        "row_id bigint, file_name string, instanceID bigint, clickTime int, positionID bigint, line string"
    ),
    "delimited_lines": "row_id bigint, file_name string, line string",
    "user_csv_lines": "row_id bigint, file_name string, line_bytes binary",
}

# Input tables for the feature build.
FEATURE_SOURCES = (
    "train_clicks",
    "test_clicks",
    "user_profiles",
    "ad_creatives",
    "ad_positions",
    "app_categories",
    "user_installedapps",
    "user_app_actions",
)


def get_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[table])


def without_row_id(schema: StructType) -> StructType:
    """Return the raw input schema, without the generated ``row_id`` column."""
    return StructType([field for field in schema if field.name != "row_id"])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint that changes whenever one of the table's files is added, removed or rewritten.

    It is computed from paths, sizes and modification times, without opening any files.
    """
    files = spark.read.load(
        table_path(data_dir, table), format="binaryFile", recursiveFileLookup=True
    )
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"

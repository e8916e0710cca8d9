"""Synthetic corpora for the tests. They contain no real text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from convlift.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und zu den von mit für".split(),
}
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to wü".split()
RARE_WORDS = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "_own0 _own1 _salt arc col document draw file hashes host id language measures point repeat source_no spans words"
).split()


def generate_text(seed: int, num_words: int = 240, language: str = "en") -> str:
    """Generate random sentences, drawing about a third of the words from the language's common words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 12):
        pools = [
            COMMON_WORDS[language] if rng.random() < 1 / 3 else RARE_WORDS
            for _ in range(start, num_words)[:12]
        ]
        sentences.append(
            " ".join(map(rng.choice, pools)).capitalize() + "." + rng.choice(" \n")
        )
    return "".join(sentences).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, blank and very long texts, and duplicate IDs and rows."""
    return [
        (9001, None, "en", "a"),
        (9002, "", "en", "a"),
        (9003, " \t\r\n\x0b\x0c", None, None),
        (None, generate_text(9004), "en", "b"),
        (None, None, None, None),
        (9005, generate_text(9005), None, "b"),
        (9005, generate_text(9006), "en", None),
        *[(9007, generate_text(9007), "en", "a")] * 3,
        (9008, generate_text(9008, 60_000), "en", "b"),
        (9009, "ÉCOLE İx K nbsp \U0001f600 a\x00b c\x1fd", "fr", "é"),
        (-(2**63), "one", "en", ""),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame. Rows may omit language and source."""
    return create_small_dataframe(
        spark, [(*row, *("en", "a")[len(row) - 2 :]) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add map columns, which Spark cannot hash or compare, named after internal columns and ``output_columns``."""
    names = [*INTERNAL_COLUMN_NAMES, "dotted.name", *output_columns]
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in names)
    )


def assert_conflicting_columns_preserved(row) -> None:
    assert all(
        row[name] == {name: 1} for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")
    )


def run_statement(statement: str, data_dir: str, *tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))

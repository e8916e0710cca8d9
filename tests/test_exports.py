"""Tests for the output files of the sample and export jobs, read back without Spark."""

import csv
import gzip
from pathlib import Path

import pytest
from convlift.plans import evaluation, features
from tests.support import (
    read_text_lines,
    read_csv_records,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def read_sample_lines(store, name):
    """Return ``(row_id, line)`` pairs for a sample file, taking the row IDs from its key table."""
    keys = collect_sorted_rows(store.read_table(f"{name}/keys"), "line_no", "row_id")
    assert [line_no for line_no, _ in keys] == list(range(len(keys)))
    return [
        (row_id, line)
        for (_, row_id), line in zip(
            keys, read_text_lines(Path(store.path(name)) / "lines"), strict=True
        )
    ]


def test_prediction_export_is_sorted_and_overwrites_previous_export(
    spark, awkward_data, tmp_path, store
):
    evaluation.prediction_export(spark, awkward_data, store.root)
    scores = [(10, float("nan")), (2, 0.3), (1, 0.7), (2, 0.9), (10, 0.1), (3, None)]
    scored_clicks = [
        {"model_name": "only", "instanceID": instance_id, "prob": prob}
        for instance_id, prob in scores
    ]
    evaluation.prediction_export(
        spark, write_tables(tmp_path / "data", scored_clicks=scored_clicks), store.root
    )
    (partition_dir,) = Path(store.path("exports/predictions")).glob("model_name=*")
    expected = [("1", "0.7"), ("2", "0.3"), ("3", ""), ("10", "0.1")]
    assert read_csv_records(partition_dir) == [
        {"instanceID": instance_id, "prob": prob} for instance_id, prob in expected
    ]


def read_gzip_parts(store, name):
    parts = sorted(Path(store.path(name)).glob("part-*"))
    return [gzip.decompress(part.read_bytes()).decode().splitlines() for part in parts]

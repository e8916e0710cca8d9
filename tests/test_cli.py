import pytest

from convlift import cli
from tests.support import collect_sorted_rows


def test_job_accepts_options_and_writes_output(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "summary")
    cli.main(
        [
            "dataset_summary",
            "--data",
            awkward_data,
            "--set",
            f"cutoff={-(2**31)}",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path).filter("stage = 'cleaned'"), "negatives"
    ) == [(0,)]


@pytest.mark.parametrize("option", ["colour=red", "cutoff"])
def test_invalid_option_is_rejected_before_job_runs(capsys, option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["dataset_summary", "--data", "nowhere", "--set", option])
    assert option.partition("=")[0] in capsys.readouterr().err

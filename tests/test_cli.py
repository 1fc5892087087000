"""Test the command-line interface."""

import re

import pyarrow.parquet as pq
import pytest

from blocklens import cli
from tests.census_data import golden_census


def test_options_are_passed_to_job_and_model(spark, golden, tmp_path):
    options = "--years 2019 --weights 0 0 1 --thresholds 10 60".split()
    cli.main(
        ["risk_threshold_sweep", golden, *options, "--output", str(tmp_path / "out")]
    )
    result_pdf = pq.read_table(tmp_path / "out").to_pandas()
    assert result_pdf.groupby("threshold").high_risk_cbg_count.sum().to_dict() == {
        10: 4,
        60: 1,
    }


def test_prints_result_when_output_is_omitted(spark, golden, capsys):
    cli.main(["baseline_table", golden])
    assert "$24,999" in capsys.readouterr().out


def test_missing_column_exits_with_error_message(spark, tmp_path):
    census = golden_census()
    del census.schemas["cbg_b19_2019"]["b19013e1"]
    with pytest.raises(SystemExit, match="lacks the needed cells: b19013e1"):
        cli.main(["income_brackets", census.write(tmp_path)])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([job] for job in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_docs_list_every_job(pytestconfig):
    jobs_doc = (pytestconfig.rootpath / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(cli.JOBS)

import pytest

from blotter import cli
from blotter.plans.closure import closure_top_areas
from tests.compare import assert_rows_equal
from tests.stated_results import REFERENCE_QUERIES


def test_every_job_has_subcommand_with_help(capsys):
    assert set(REFERENCE_QUERIES) <= set(cli.JOBS.values())
    parser = cli.build_parser()
    for job_name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_saves_and_prints_result(spark, small_city, tmp_path, capsys):
    output_path = str(tmp_path / "answer")
    cli.main(["closure_top_areas", small_city, "--top", "1", "--save", output_path])
    assert "closed_rate" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(output_path),
        closure_top_areas(spark, small_city, top=1).collect(),
    )


def test_accepts_list_and_mapping_options(spark, small_city, capsys):
    cli.main(["weapon_codes", small_city, "--keywords", "knife", "door"])
    assert "mentions_door" in capsys.readouterr().out
    cli.main(["keyword_class_closure", small_city, "--classes", '{"sharp": ["knife"]}'])
    assert "sharp" in capsys.readouterr().out


def test_streaming_job_writes_to_output_dir(spark, small_city, tmp_path):
    cli.main(
        [
            "stream_incident_landing",
            small_city,
            "--output-dir",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "landed_feed" / "messages")).count() > 0

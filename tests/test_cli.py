import pytest

from riskframe import cli
from riskframe.sources.tables import TableFolder
from tests.support import rows


def test_help_lists_only_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ("load_csv_files", "raw_to_risk_tiers", "stream_daily_quality")
    )
    assert (
        "open_stream" not in help_text
        and "clean_applications" not in cli.discover_jobs()
    )


def test_report_is_printed_and_written_to_destination(spark, tables, tmp_path, capsys):
    cli.main(["target_distribution", tables, "--destination", str(tmp_path)], spark)
    assert "non-default" in capsys.readouterr().out
    assert rows(TableFolder(spark, tmp_path).read("target_distribution"), "target") == [
        (0,),
        (1,),
    ]


def test_streaming_job_respects_files_per_batch_option(spark, awkward, tmp_path):
    options = ["--destination", str(tmp_path), "--files-per-batch", "2"]
    cli.main(["stream_daily_quality", awkward, *options], spark)
    assert len(list(tmp_path.glob("daily_quality/0*"))) == 2

import pytest

from tallymill import cli


def test_runs_job_with_options(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top_revenue_days",
            "--data-dir",
            awkward_dir,
            "--count",
            "2",
            "--result",
            f"{tmp_path}/days",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/days").selectExpr("max(place)").first()[0] == 2
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["anomaly_report", "--data-dir", "unused", "--window", "99"],
            "window must be from 2 to 30",
        ),
        (["file_manifest"], "no source is set"),
    ],
)
def test_invalid_options_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(arguments)


def test_strict_mode_fails_on_unparseable_order(spark, awkward_dir):
    with pytest.raises(SystemExit, match="unreadable input"):
        cli.main(["clean_orders", "--data-dir", awkward_dir, "--strict"])


def test_every_job_has_help_text():
    assert all(
        name in cli.build_parser().format_help()
        for name in ("sales_report", "stream_bestsellers")
    )
    assert all(job.__doc__ for job in cli.discover_jobs().values())

import gzip

import pytest
from pyspark.errors import AnalysisException

from forgelake import cli
from forgelake.gold import sql
from forgelake.sources.inputs import read_input
from forgelake.sources.tables import Table
from tests.samples import to_json_line, at, event
from tests.support import assert_matches_sql, assert_rows, get_file_mtimes


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_job_writes_to_lake_and_prints_result(lake, sample_dir, capsys):
    cli.main(
        [
            "top_actors",
            "--data",
            sample_dir,
            "--lake",
            lake.root.path,
            "--storage-option",
            "compression=gzip",
        ]
    )
    assert "total_eventos" in capsys.readouterr().out
    gold_df = Table(lake.gold / "top_actors").read()
    assert_matches_sql(gold_df, sql.TOP_ACTORS, sample_dir)
    assert all(path.endswith(".gz.parquet") for path in gold_df.inputFiles())


def test_parses_job_options_and_writes_output(spark, sample_dir, tmp_path):
    options = "--first-day 2025-03-01 --last-day 2025-03-01 --hours 0 10".split()
    cli.main(
        [
            "landing_manifest_coverage",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
    )
    names = spark.read.parquet(str(tmp_path / "out")).select("file_name")
    assert_rows(names, [("2025-03-01-0.json.gz",), ("2025-03-01-10.json.gz",)])


def test_output_does_not_overwrite_existing_directory(sample_dir, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["layer_summary", "--data", sample_dir, "--output", str(tmp_path)])
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Provide a function that runs a CLI job against an initially empty data directory and returns its output."""

    def run_job(job, *options):
        output = str(tmp_path_factory.mktemp(job) / "result")
        cli.main([job, "--data", str(tmp_path / "data"), "--output", output, *options])
        return spark.read.parquet(output)

    return run_job


@pytest.fixture
def publish_and_download(run, tmp_path):
    """Provide a function that publishes an archive to a local mock site, then downloads hours 0 and 3 of that day."""
    site_dir = tmp_path / "site"
    site_dir.mkdir()

    def publish(day, hour, *lines):
        (site_dir / f"{day}-{hour}.json.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        options = f"--first-day {day} --last-day {day} --hours 0 3 --schemes file --connections 2".split()
        return run("download_archives", "--base-url", site_dir.as_uri(), *options)

    return publish


def test_pipeline_runs_end_to_end_without_existing_input_tables(
    spark, lake, tmp_path, run, publish_and_download
):
    pending_df = publish_and_download(
        "2025-01-01",
        0,
        to_json_line(event(id="1")),
        "not an event",
        to_json_line(event(id="2")),
    )
    assert_rows(pending_df.select("archive"), [("2025-01-01-3.json.gz",)])
    assert_rows(publish_and_download("2025-01-01", 3, to_json_line(event(id="2"))), [])
    assert read_input(spark, tmp_path / "data", "download_manifest").count() == 2
    assert read_input(spark, tmp_path / "data", "landing_archives").count() == 3

    lake_args = ("--lake", lake.root.path)
    assert_rows(
        run("medallion_run", *lake_args).filter("report = 'top_actors'"),
        [("top_actors", "ada", 2.0)],
    )
    assert_rows(
        run("bronze_verify", *lake_args).select("line_count", "is_valid"),
        [(3, False), (1, True)],
    )
    assert_rows(
        run("bronze_quarantine", *lake_args),
        [("2025-01-01-0.json", 2, "not_json", "not an event")],
    )
    assert_rows(
        run("load_bronze", *lake_args).select("id", "line_no"),
        [("1", 1), ("2", 3), ("2", 1)],
    )
    assert_rows(run("duplicate_audit"), [("2", 2, 2, "")])
    assert_rows(run("feed_gaps").select("missing_hours"), [(2,)])
    run("list_storage", *lake_args)
    assert_rows(run("bronze_summary").select("file_count"), [(2,)])


def test_overwriting_input_table_requires_replace_flag(lake, run):
    lake.create_layers()
    run("list_storage", "--lake", lake.root.path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("list_storage", "--lake", lake.root.path)
    assert_rows(run("list_storage", "--lake", lake.root.path, "--replace"), [])


def test_incremental_load_adds_new_day_without_rewriting_earlier_days(
    lake, run, publish_and_download
):
    lake_args = ("--lake", lake.root.path)
    publish_and_download("2025-01-01", 0, to_json_line(event(at())))
    run("medallion_run", *lake_args)
    mtimes_before = [
        get_file_mtimes(layer).items() for layer in (lake.bronze, lake.silver)
    ]

    publish_and_download(
        "2025-01-02",
        0,
        to_json_line(event(at(days=1))),
        to_json_line(event(at(days=1))),
    )
    run("bronze_ingest", *lake_args, "--first-day", "2025-01-02")
    run("load_bronze", *lake_args, "--pattern", "2025-01-02-*", "--incoming")
    assert_rows(
        run("silver_merge", *lake_args).select("outcome"),
        [("kept",), ("inserted",), ("inserted",)],
    )
    counts = run("gold_daily_refresh", *lake_args).selectExpr(
        "day(fecha)", "total_before", "total_eventos"
    )
    assert_rows(counts, [(1, 1, 1), (2, 0, 2)])
    assert all(
        mtimes <= get_file_mtimes(layer).items()
        for mtimes, layer in zip(mtimes_before, (lake.bronze, lake.silver))
    )
    totals = run("medallion_run", *lake_args).filter(
        "report IN ('clean_events', 'fact_events', 'top_actors')"
    )
    assert_rows(totals.select("value"), [(3.0,)] * 3)

import gzip
import hashlib
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import length

from forgelake.bronze import (
    archives,
    compaction,
    ingestion,
    inventory,
    jobs,
    quarantine,
    verification,
)
from forgelake.bronze.downloads import download
from forgelake.bronze.evolving_table import EvolvingTable
from forgelake.bronze.schema_discovery import discover_fields
from forgelake.sources.event_files import read_lines, read_matching, write_lines
from forgelake.sources.lake import ValidationError
from forgelake.sources.listing import list_files
from forgelake.sources.tables import Table
from tests.brute_force import try_decompress
from tests.samples import (
    to_json_line,
    at,
    commit,
    make_downloads,
    event,
    make_input_df,
    make_bronze_lines,
    make_requests,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    run_duckdb_query,
    collect_rows,
)

VALID_ARCHIVE = gzip.compress(b"one\ntwo\n")

# Synthetic corrupt downloads, one per failure mode.
CORRUPT_ARCHIVES = {
    "null.gz": None,
    "zero.gz": b"",
    "page.gz": b"<html>Not found</html>",
    "cut.gz": VALID_ARCHIVE[:-3],
    "checksum.gz": VALID_ARCHIVE[:-8] + b"\0\0\0\0" + VALID_ARCHIVE[-4:],
    "deflate.gz": VALID_ARCHIVE[:10] + b"\xff" * 12,
    "second_member.gz": VALID_ARCHIVE + VALID_ARCHIVE[:-3],
    "trailer.gz": VALID_ARCHIVE + b"junk",
}


def run_ingest(spark, lake, urls, downloads):
    manifest = make_input_df(spark, "download_manifest", make_requests(*urls))
    return ingestion.ingest(
        manifest,
        make_input_df(spark, "landing_archives", make_downloads(*downloads)),
        lake,
    )


def read_bronze_files(lake):
    return {path.name: path.read_bytes() for path in Path(lake.bronze.path).iterdir()}


def get_downloads_by_name(data_dir):
    downloads = {}
    for name, content in run_duckdb_query(
        "SELECT file_name, content FROM landing_archives ORDER BY fetch_id", data_dir
    ):
        downloads.setdefault(name, []).append(try_decompress(content))
    return downloads


def get_requested_archives(data_dir):
    return [
        url.rpartition("/")[2]
        for (url,) in run_duckdb_query("SELECT url FROM download_manifest", data_dir)
    ]


def test_ingest_stores_latest_valid_download_per_archive(spark, lake, large_dir):
    downloads = get_downloads_by_name(large_dir)
    expected_files = {}
    expected_rows = []
    for archive in set(get_requested_archives(large_dir)):
        attempts = downloads.get(archive, [])
        valid_attempts = [data for data in attempts if data is not None]
        if valid_attempts:
            name, data = archive.replace(".gz", ""), valid_attempts[-1]
            expected_files[name] = data
            metadata = (
                name,
                len(data),
                len(data.splitlines()),
                hashlib.sha256(data).hexdigest(),
            )
            expected_rows.append((archive, "stored", len(attempts), *metadata))
        else:
            expected_rows.append(
                (
                    archive,
                    "broken" if attempts else "missing",
                    len(attempts),
                    None,
                    None,
                    None,
                    None,
                )
            )

    assert_rows(jobs.bronze_ingest(spark, large_dir, lake), expected_rows)
    assert read_bronze_files(lake) == expected_files
    expected_report = {
        "succeeded": len(expected_files),
        "failed": len(expected_rows) - len(expected_files),
        "total": len(expected_rows),
    }
    assert lake.last_report("ingest") == expected_report
    assert lake.silver.exists() and lake.gold.exists()


def test_ingest_skips_corrupt_archives_and_logs_errors(spark, lake):
    downloads = [
        *CORRUPT_ARCHIVES.items(),
        ("ok.gz", VALID_ARCHIVE),
        ("stray.gz", VALID_ARCHIVE),
    ]
    log = run_ingest(spark, lake, [*CORRUPT_ARCHIVES, "absent.gz", "ok.gz"], downloads)
    expected = [
        *((name, "broken", True) for name in CORRUPT_ARCHIVES),
        ("absent.gz", "missing", True),
        ("ok.gz", "stored", None),
    ]
    assert_rows(log.select("archive", "status", length("error") > 0), expected)
    assert read_bronze_files(lake) == {"ok": b"one\ntwo\n"}


def test_ingest_keeps_bytes_unchanged(spark, lake):
    large_payload = b"\xff\r\n" * 1_000_000 + b"end"
    downloads = [
        ("a.gz.json.gz", VALID_ARCHIVE + gzip.compress(large_payload)),
        ("empty.gz", gzip.compress(b"")),
    ]
    log = run_ingest(
        spark, lake, ["https://files.example/x/a.gz.json.gz", "empty.gz"], downloads
    )
    assert_rows(
        log.select("bronze_name", "line_count"), [("a.json", 1_000_003), ("empty", 0)]
    )
    assert read_bronze_files(lake) == {
        "a.json": b"one\ntwo\n" + large_payload,
        "empty": b"",
    }


def test_ingest_makes_files_with_unsafe_names_readable_by_spark(spark, lake):
    names = [".gz", "...gz", "_x.gz", "a:b.gz"]
    run_ingest(spark, lake, names, [(name, VALID_ARCHIVE) for name in names])
    assert_rows(
        verification.verify_files(lake.bronze).select("line_count"), [(2,)] * len(names)
    )


def test_interrupted_ingest_leaves_no_partial_files_and_completes_on_rerun(
    spark, lake, monkeypatch
):
    run_ingest(spark, lake, ["a.gz"], [("a.gz", gzip.compress(b"old"))])
    # The last download is truncated, so it fails only after several blocks have been decompressed.
    downloads = [
        ("a.gz", VALID_ARCHIVE),
        ("b.gz", VALID_ARCHIVE),
        ("a.gz", gzip.compress(b"x" * 3_000_000)[:-3]),
    ]

    def publish_partially_then_fail(selected_df, staging_dir, target):
        archives.publish(selected_df.filter("stored_as = 'b'"), staging_dir, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "publish", publish_partially_then_fail)
        run_ingest(spark, lake, dict(downloads), downloads)
    assert read_bronze_files(lake) == {"a": b"old", "b": b"one\ntwo\n"}

    for _ in range(2):
        run_ingest(spark, lake, dict(downloads), downloads)
        assert read_bronze_files(lake) == {"a": b"one\ntwo\n", "b": b"one\ntwo\n"}
    assert lake.ops.glob("drafts/*") == []


def test_publish_is_idempotent_and_fails_on_missing_staged_file(spark, lake):
    lake.create_layers()
    Path(lake.silver.path, "draft").write_text("whole")
    selected_df = spark.createDataFrame(
        [("draft", "a.json")], "draft string, stored_as string"
    )
    for _ in range(2):
        archives.publish(selected_df, lake.silver, lake.bronze)
    assert read_bronze_files(lake) == {"a.json": b"whole"}
    with pytest.raises(PythonException, match="FileNotFoundError"):
        archives.publish(
            selected_df.replace("a.json", "b.json"), lake.silver, lake.bronze
        )


def test_failed_downloads_are_recorded_and_superseded_by_retry(spark, lake, tmp_path):
    (tmp_path / "a.gz").write_bytes(VALID_ARCHIVE)
    urls = [(tmp_path / name).as_uri() for name in ("a.gz", "a.gz", "b.gz")]
    manifest = make_input_df(
        spark, "download_manifest", make_requests(*urls, "http://[malformed/c.gz")
    )
    landing_df = download(
        manifest, lake.ops / "landing", connections=2, schemes=["file"]
    )
    assert_rows(
        landing_df.select("file_name", "content"),
        [("a.gz", VALID_ARCHIVE), ("b.gz", None), ("c.gz", None)],
    )

    (tmp_path / "b.gz").write_bytes(VALID_ARCHIVE)
    retries = ingestion.retry_list(
        ingestion.compute_archive_status(
            manifest, archives.inspect_downloads(landing_df)
        )
    )
    landing_df = download(
        retries, lake.ops / "landing", connections=2, schemes=["file"]
    )
    assert landing_df.select("fetch_id").distinct().count() == 5
    log = ingestion.ingest(manifest, landing_df, lake).select(
        "archive", "status", "attempts"
    )
    assert_rows(
        log, [("a.gz", "stored", 1), ("b.gz", "stored", 2), ("c.gz", "broken", 2)]
    )


def test_download_rejects_file_urls_by_default(spark, lake, tmp_path):
    (tmp_path / "a.gz").write_bytes(VALID_ARCHIVE)
    manifest = make_input_df(
        spark, "download_manifest", make_requests((tmp_path / "a.gz").as_uri())
    )
    assert_rows(
        download(manifest, lake.ops / "landing", connections=1).select("content"),
        [(None,)],
    )


def test_reconciliation_counts_requests_and_writes_retry_list(spark, lake, large_dir):
    downloads = get_downloads_by_name(large_dir)
    requests = get_requested_archives(large_dir)

    def get_status(archive):
        if archive not in downloads:
            return "missing"
        return (
            "succeeded"
            if any(data is not None for data in downloads[archive])
            else "broken"
        )

    counts = Counter(
        (name[:10], status)
        for name in requests
        for status in ("requested", get_status(name))
    )
    counts.update(
        (name[:10], "unrequested") for name in downloads.keys() - set(requests)
    )
    result = jobs.ingest_reconciliation(spark, large_dir, lake)
    days = {day for day, _ in counts}
    assert_rows(
        result,
        [
            (
                date.fromisoformat(day),
                *(counts[day, status] for status in result.columns[1:]),
            )
            for day in days
        ],
    )
    retries = {
        (name, get_status(name)) for name in requests if get_status(name) != "succeeded"
    }
    assert_rows(
        Table(lake.ops / "retry_list").read().select("archive", "status"), retries
    )


def test_ingested_files_can_be_verified_and_summarised_in_place(spark, lake):
    downloads = [
        ("a.json.gz", gzip.compress(b"{}\n\n{}")),
        ("empty.json.gz", gzip.compress(b"")),
    ]
    run_ingest(spark, lake, dict(downloads), downloads)
    Path(lake.bronze.path, ".placeholder").write_text("keeps the folder")
    files = verification.verify_files(lake.bronze).drop("size_mb")
    assert_rows(
        files, [("a.json", 6, 3, 1, 2, 0, True), ("empty.json", 0, 0, 0, 0, 0, False)]
    )
    assert_rows(
        inventory.totals(inventory.list_bronze_files(list_files(lake.root))),
        [(2, 6 / 2**20)],
    )


def test_preview_truncates_by_characters_and_counts_blank_lines_toward_limit(spark):
    lines = make_bronze_lines(
        {".placeholder": ["x"], "a": ["😀" * 101, " \t", " c", "d"], "b": ["e"]}
    )
    preview = verification.preview_first_file(
        make_input_df(spark, "bronze_lines", lines)
    )
    assert_rows(preview, [("a", 1, "😀" * 100), ("a", 3, " c")])


def test_glob_scan_round_trips_nested_events(spark, tmp_path):
    commits = [commit("a", "ada@mail.example", "Ada", 'two\n"lines"')]
    events = [event(commits=commits), event(None, None, forkee={"id": 2**40})]
    files = {
        "a.json": [to_json_line(events[0]), "[]"],
        "b.json": [to_json_line(events[1])],
        "notes.txt": ["{}"],
    }
    data_dir = write_tables(
        tmp_path, raw_events=events, bronze_lines=make_bronze_lines(files)
    )
    scanned = jobs.scan_raw_events(spark, data_dir).drop("file_name")
    assert_matches_sql(
        scanned, "SELECT * EXCLUDE (source_file, line_no) FROM raw_events", data_dir
    )


def test_parquet_roundtrip_preserves_rows(spark, awkward_dir):
    assert_matches_sql(
        jobs.parquet_roundtrip(spark, awkward_dir),
        "SELECT * FROM incoming_events",
        awkward_dir,
    )


def test_write_and_verify_detects_modified_row(spark, lake, monkeypatch):
    monkeypatch.setattr(Table, "write", lambda self, rows: rows.replace(1, 7))
    with pytest.raises(ValidationError):
        verification.write_and_verify(spark.range(3), lake.ops / "check")


def test_quarantine_reports_first_failed_check_and_accounts_for_every_line(spark, lake):
    expected_reasons = {
        '{"id":"1"': "not_json",
        "[]": "not_object",
        '{"id":1}': "wrong_type",
        '{"type":{}}': "wrong_type",
        '{"actor":{"id":9223372036854775808}}': "wrong_type",
        '{"payload":""}': "wrong_type",
        '{"id":null,"actor":null}': "no_id",
        '{"id":"","created_at":null}': "no_time",
        '{"id":"1","created_at":""}': "bad_time",
    }
    valid_line = f'{{"id":"1","created_at":"{at()}","actor":{{"login":5}},"payload":{{"commits":[1],"number":"x"}}}}'
    lines = make_bronze_lines(
        {"a.json": [*expected_reasons, valid_line, " "], ".placeholder": ["x"]}
    )
    result = quarantine.validate_and_route_lines(
        make_input_df(spark, "bronze_lines", lines), lake.silver / "lines"
    )
    assert (
        dict(collect_rows(result.quarantined.select("line_text", "reason")))
        == expected_reasons
    )
    assert_rows(result.accepted.select("line_text"), [(valid_line,)])
    assert result.counts == {
        "accepted": 1,
        "quarantined": len(expected_reasons),
        "skipped": 2,
    }


def test_schema_discovery_ignores_json_syntax_inside_strings(spark):
    long_text = '\\"k\\": 1, \\\\' * 20_000
    line = f'{{"say \\"1\\"" : "{long_text}", "n": [[-1.5e3, "7"], null], "n": {{"N2": true}}}}'
    fields_df = discover_fields(
        make_input_df(spark, "bronze_lines", make_bronze_lines({"a": [line]}))
    ).select("path", "json_type", "mixed")
    expected = [
        ('say "1"', "string", False),
        ("n", "array", True),
        ("n", "object", True),
        ("n.N2", "boolean", False),
        ("n[]", "array", False),
        ("n[]", "null", False),
        ("n[][]", "number", True),
        ("n[][]", "string", True),
    ]
    assert_rows(fields_df, expected)


def test_compaction_splits_large_partition_preserves_lines_and_overwrites_output(
    spark, lake, spread_out
):
    files = {
        f"2025-01-01-{hour}.json": ["same"] * 200 + ["", "é"] for hour in range(3)
    } | {"undated": ["x"]}
    write_lines(
        make_input_df(spark, "bronze_lines", make_bronze_lines(files)), lake.bronze
    )
    target = lake.root / "daily"
    compaction.compact(lake.bronze, target)
    result = compaction.compact(lake.bronze, target, file_bytes=100)
    assert_rows(
        result.drop("compacted_files"),
        [(date(2025, 1, 1), 3, 606, 3012), (None, 1, 1, 2)],
    )

    parts = list(Path(target.path).glob("*/*.gz"))
    assert 2 < len(parts) == sum(row.compacted_files for row in result.collect()) <= 4
    line_counts = Counter(
        line
        for part in parts
        for line in gzip.decompress(part.read_bytes()).decode().splitlines()
    )
    assert line_counts == Counter(line for lines in files.values() for line in lines)


def test_compaction_refuses_to_overwrite_source(lake):
    with pytest.raises(ValueError):
        compaction.compact(lake.bronze, lake.root)


def test_glob_matches_file_names_in_flat_and_partitioned_layouts(spark, lake):
    write_lines(
        make_input_df(
            spark,
            "bronze_lines",
            make_bronze_lines({"01-a.json": ["a"], "02-b.json": ["b"]}),
        ),
        lake.bronze,
    )
    Path(lake.bronze.path, "01-file.json").write_text("c")
    for pattern, expected in {
        "01-*.json": "ac",
        "*.json": "abc",
        "*file*": "c",
        "0[!1]-{a,b}.*": "b",
        "03-?": "",
    }.items():
        assert_rows(
            read_matching(read_lines, lake.bronze, pattern).select("line_text"),
            zip(expected),
        )


def test_byte_order_mark_fails_validation_and_is_preserved_by_compaction(
    spark, lake, spread_out
):
    lines = make_input_df(
        spark,
        "bronze_lines",
        make_bronze_lines({"a.json": ["\ufeff{}", "{}"], "b.json": ["{}"]}),
    )
    write_lines(lines, lake.bronze)
    verified = verification.verify_files(lake.bronze).select(
        "file_name", "size_bytes", "object_lines", "bad_lines"
    )
    assert_rows(verified, [("a.json", 9, 1, 1), ("b.json", 3, 1, 0)])
    assert (
        quarantine.with_rejection_reason(lines).filter("reason = 'not_json'").count()
        == 1
    )
    assert_rows(
        compaction.compact(lake.bronze, lake.root / "daily").select("size_bytes"),
        [(12,)],
    )
    (part,) = Path(lake.root.path, "daily").glob("*/*.gz")
    assert sorted(gzip.decompress(part.read_bytes()).decode().split()) == [
        "{}",
        "{}",
        "\ufeff{}",
    ]


def test_schema_evolution_adds_columns_and_preserves_values_on_type_change(spark, lake):
    first_batch = [
        '{"n":1,"N":true,"x":1,"o":{"k":"a","k":"b"},"big":1}',
        '{"n":1,"o":{"k":"\\u0062"},"l":null}',
        "[]",
    ]
    second_batch = ['{"x":"1","l":[1.50,{"a":null}],"big":9223372036854775808,"n":-5}']
    table = EvolvingTable(lake.silver / "fields")
    table.load(
        make_input_df(
            spark,
            "bronze_lines",
            make_bronze_lines(
                {"2025-01-01-0.json": first_batch, ".placeholder": ['{"p":1}']}
            ),
        )
    )
    mtimes_before = get_file_mtimes(table.location).items()
    for _ in range(2):
        table.load(
            make_input_df(
                spark,
                "bronze_lines",
                make_bronze_lines(
                    {"2025-01-02-0.json": second_batch, "undated": ["{}"]}
                ),
            )
        )
    assert mtimes_before <= get_file_mtimes(table.location).items()

    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    assert table.read().columns == ["file_date", "N", "big", "l", "n", "o.k", "x"]
    assert sorted(map(tuple, table.read().collect()), key=repr) == [
        (None, None, None, None, None, None, None),
        (first_day, None, None, None, 1, "b", None),
        (first_day, True, 1.0, None, 1, "b", "1"),
        (second_day, None, 2.0**63, '[1.50,{"a":null}]', -5, None, '"1"'),
    ]
    profile = collect_rows(table.profile())
    assert len(profile) == 18 and sorted(
        row[1:] for row in profile if row[0] == first_day
    ) == [
        ("N", "boolean", 2, 1, 1),
        ("big", "double", 2, 1, None),
        ("l", "array", 2, 0, None),
        ("n", "bigint", 2, 2, 1),
        ("o.k", "string", 2, 2, 1),
        ("x", "mixed", 2, 1, None),
    ]

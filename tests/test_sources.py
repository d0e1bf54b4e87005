import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forgelake.sources import event_files
from forgelake.sources.listing import list_files
from forgelake.sources.locations import Location
from forgelake.sources.schemas import EVENT_SCHEMA, prune_schema
from forgelake.sources.scratch import shared_folder, snapshot
from forgelake.sources.tables import Table
from tests.samples import to_json_line, event, make_input_df, make_bronze_lines
from tests.support import assert_rows, get_file_mtimes, collect_rows

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, lake):
    partitioned_table = Table(
        lake.silver / "numbers", "n int, day date", day_column="day"
    )
    partitioned_table.write(
        spark.createDataFrame(
            [(1, FIRST), (2, SECOND), (3, THIRD), (4, None)], partitioned_table.schema
        )
    )
    return partitioned_table


def test_snapshot_is_written_to_shared_folder_and_can_be_discarded(spark):
    scratch_snapshot = snapshot(spark.range(5), total=F.sum("id"))
    assert scratch_snapshot.figures == {"total": 10}
    assert scratch_snapshot.folder.location.path.startswith(shared_folder(spark).path)
    scratch_snapshot.discard()
    assert not scratch_snapshot.folder.location.exists()


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_storage_options_are_passed_to_arrow_but_omitted_from_repr(spark, tmp_path):
    # The key is a dummy credential.
    location = Location(
        spark,
        str(tmp_path / "a b"),
        {"fs.example.key": "hunter2", "arrow.region": "north"},
    )
    assert location.arrow_uri().endswith("/a%20b?region=north")
    assert "hunter2" not in repr(location / "child")


def test_write_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.write(spark.createDataFrame([(9, FIRST)], table.schema))
    assert_rows(table.read(), [(9, FIRST)])


def test_update_can_clear_partitions_without_rewriting_others(table):
    mtimes_before = get_file_mtimes(table.location / f"day={THIRD}")
    table.update(
        table.read().filter("n = 1").withColumn("n", col("n") * 10),
        [FIRST, SECOND, None],
    )
    assert_rows(table.read(), [(10, FIRST), (3, THIRD)])
    assert get_file_mtimes(table.location / f"day={THIRD}") == mtimes_before


def test_write_days_with_empty_input_clears_target_partitions(spark, table):
    table.write_days(spark.createDataFrame([], table.schema), [FIRST, None])
    assert_rows(table.read(), [(2, SECOND), (3, THIRD)])


def test_update_interrupted_after_truncating_a_partition_recovers_from_staging(
    table, monkeypatch
):
    def truncate_partition_and_interrupt(self, df, replace_all):
        df.limit(0).drop("day").write.mode("overwrite").parquet(
            (self.location / f"day={FIRST}").path
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_save", truncate_partition_and_interrupt)
        table.update(
            table.read().filter("n = 1").withColumn("n", col("n") * 10), [FIRST]
        )
    table.finish_update()
    assert_rows(table.read(), [(10, FIRST), (2, SECOND), (3, THIRD), (4, None)])


def test_write_lines_splits_large_file_into_ordered_part_files(spark, lake, spread_out):
    lines = [f"line {i}" for i in range(500)]
    event_files.write_lines(
        make_input_df(
            spark, "bronze_lines", reversed(make_bronze_lines({"big.json": lines}))
        ),
        lake.bronze,
    )
    part_files = sorted(Path(lake.bronze.path).glob("*/part-*"))
    assert len(part_files) > 1
    assert (
        "".join(part_file.read_text() for part_file in part_files).splitlines() == lines
    )


def test_write_lines_overwrites_only_files_with_matching_names(spark, lake):
    event_files.write_lines(
        make_input_df(
            spark, "bronze_lines", make_bronze_lines({"a": ["1", "2"], "": ["3"]})
        ),
        lake.bronze,
    )
    Path(lake.bronze.path, "plain 100%+.json").write_text("4")
    event_files.write_lines(
        make_input_df(spark, "bronze_lines", make_bronze_lines({"a": ["5"]})),
        lake.bronze,
    )
    assert_rows(
        event_files.read_lines(lake.bronze),
        [("a", "5"), ("", "3"), ("plain 100%+.json", "4")],
    )


def test_read_events_parses_one_event_per_line_from_listed_files_only(lake):
    lake.create_layers()
    for name in (
        "2025-01-01-1.json",
        "2025-01-01-1_7.json",
        "2025-01-01-10.json",
        "2025-01-01-1_x.json",
    ):
        Path(lake.bronze.path, name).write_text(
            "\r\n".join(to_json_line(event()) for _ in range(3))
        )
    events_df = event_files.read_events(
        lake.bronze, event_files.list_hourly_entries(lake.bronze, [FIRST], [0, 1])
    )
    assert len(events_df.inputFiles()) == 2
    assert_rows(
        events_df.groupBy("file_name").count(),
        [("2025-01-01-1.json", 3), ("2025-01-01-1_7.json", 3)],
    )


def test_plain_and_gzip_files_yield_the_same_events(lake):
    # Synthetic input with a byte order mark, an invalid UTF-8 byte and a malformed JSON line.
    content = b'\xef\xbb\xbf{"id":"1"}\r\n\n{"id":"a\xff"}\n{"id":\n{"id":\r"3"}'
    lake.create_layers()
    for name, file_bytes in {
        "a b.json": content,
        "c.json.gz": gzip.compress(content),
        "empty.json": b"",
    }.items():
        Path(lake.bronze.path, name).write_bytes(file_bytes)
    expected = [
        (name, event_id)
        for name in ("a b.json", "c.json.gz")
        for event_id in ("1", "a\ufffd", "3")
    ]
    assert_rows(
        event_files.read_events(lake.bronze).select("file_name", "id"), expected
    )


def test_line_numbers_are_continuous_across_input_splits_and_part_files(
    spark, lake, spread_out, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    event_files.write_lines(
        make_input_df(spark, "bronze_lines", make_bronze_lines({"parts.json": lines})),
        lake.bronze,
    )
    Path(lake.bronze.path, "plain.json").write_text("\n".join(lines))
    expected = [
        tuple(row.values())
        for row in make_bronze_lines({"parts.json": lines, "plain.json": lines})
    ]
    assert_rows(event_files.read_numbered_lines(lake.bronze), expected)


def test_prune_schema_supports_nested_fields(spark):
    pruned_schema = prune_schema(
        StructType.fromDDL(EVENT_SCHEMA), ["payload.forkee.id", "repo", "id"]
    )
    expected_ddl = "id string, repo struct<id bigint, name string>, payload struct<forkee struct<id bigint>>"
    assert pruned_schema == StructType.fromDDL(expected_ddl)


def test_list_files_includes_nested_empty_and_hidden_files(lake):
    contents = {"top": "x", "bronze/.placeholder": "", "bronze/a/b/año 1.json": "abc"}
    for name, content in contents.items():
        Path(lake.root.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.root.path, name).write_text(content)
    for depth in (0, 1, 3):
        files_df = list_files(lake.root, depth).select("blob_name", "size_bytes")
        assert dict(collect_rows(files_df)) == {
            name: len(content) for name, content in contents.items()
        }


def test_glob_fetches_all_matches_in_few_py4j_calls(spark, tmp_path, monkeypatch):
    names = sorted([*(f"{i}.json" for i in range(1000)), "a é\n😀.json"])
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_and_count(command, *args, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_and_count)
    folder = Location(spark, str(tmp_path))
    assert (
        folder.glob("*.json") == names
        and folder.glob("*.gz") == []
        and folder.glob("absent") == []
    )
    assert sum(calls) < 100

"""Test file readers, topics, tables, scratch storage and the database with synthetic files."""

import csv
import gzip
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests import building as build
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.failing import stopping_after, stopping_at
from tests.writing import require_incremental_write
from tillflow.operators.decode import parse_sales_lines
from tillflow.schemas import SALES_PAYLOAD
from tillflow.session import default_setting
from tillflow.sources.files import read_csv_lines, read_jsonl_lines
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Workspace, materialize, scratch_folder
from tillflow.sources.tables import BatchId, Table, VersionedTable, open_table
from tillflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    read_new_messages,
)


def test_read_csv_lines_drops_only_headers(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    records = [f'{n},"a, ""b""",\\, é ,' for n in range(50)] + ['"quoted",#', "#1,2"]
    (tmp_path / "one.csv").write_text(
        "\r\n".join([build.CSV_HEADER, *records]), "utf-8"
    )
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"other,header\nlast,line\n"))
    result = read_csv_lines(spark, str(tmp_path))
    assert_rows_equal(
        result.select("line_text"), [(text,) for text in [*records, "last,line"]]
    )
    assert result.select("file_name").distinct().count() == 2


def test_read_csv_lines_supports_multiline_records(spark, tmp_path):
    records = [
        ["1", " a ", 'two\nlines, "quoted"', "", "", "\\", "7", ""],
        ["2", "short\none"],
    ]
    with open(tmp_path / "sales.csv", "w", newline="") as file:
        csv.writer(file).writerows([SALES_PAYLOAD.names, *records])
    parsed = parse_sales_lines(read_csv_lines(spark, str(tmp_path), multi_line=True))
    assert_rows_equal(parsed.select("record.*"), [records[0], records[1] + [None] * 6])


def test_read_csv_lines_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("header\nCRÈME,£2\n".encode("latin-1"))
    assert (
        read_csv_lines(spark, str(tmp_path), "ISO-8859-1").first().line_text
        == "CRÈME,£2"
    )


def test_read_jsonl_lines_preserves_raw_text(spark, tmp_path):
    (tmp_path / "reviews.jsonl").write_text(' {"a": 1}\n\n[\n')
    result = read_jsonl_lines(spark, str(tmp_path)).select("line_text")
    assert_rows_equal(result, [(' {"a": 1}',), ("",), ("[",)])


def test_folder_topic_assigns_increasing_offsets(spark, lake):
    topic = FolderTopic(lake.path("topic"))
    for payload in "ab":
        topic.send(spark.range(0, 6, 1, 3).select(F.lit(payload).alias("payload")))
    messages = topic.read(spark).orderBy("msg_offset").collect()
    assert b"".join(row.payload for row in messages) == b"aaaaaabbbbbb"
    assert len({row.msg_offset for row in messages}) == 12


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/sales") == KafkaTopic(
        "one:9092,two:9092", "sales"
    )
    assert open_topic("s3a://shop/topic") == FolderTopic("s3a://shop/topic")
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic("kafka://one:9092")


def test_kafka_stream_reads_from_earliest_with_unique_offsets(spark):
    records = spark.createDataFrame(
        [(partition, 5, build.NOON, b"x") for partition in (0, 1)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    with patch.object(DataStreamReader, "options") as options:
        options.return_value.load.return_value = records
        messages = KafkaTopic("broker:9092", "sales").stream(spark, batch_size=100)
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": 1_000_000,
        "maxOffsetsPerTrigger": 100,
    }
    assert_rows_equal(messages, [(5, build.NOON, b"x"), (2**48 + 5, build.NOON, b"x")])


def test_kafka_send_writes_only_payload(spark):
    messages = build.lines(spark, "{}").withColumnRenamed("line_text", "payload")
    with patch.object(DataFrameWriter, "options", autospec=True) as options:
        KafkaTopic("broker:9092", "sales", {"kafka.acks": "all"}).send(messages)
    assert options.call_args.args[0]._df.columns == ["value"]
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "sales",
        "kafka.acks": "all",
    }


def test_delta_append_sets_idempotent_write_options(spark, lake):
    with patch.object(DataFrameWriter, "save") as save:
        Table(lake.root, "delta").append_once(spark.range(1), BatchId("stream", 3))
    save.assert_called_once_with(
        lake.root, "delta", "append", txnAppId="stream", txnVersion=3
    )


@pytest.mark.parametrize(
    "create", [Table.replace, Table.rebuild], ids=["flat", "in folders"]
)
def test_append_once_recovers_from_interrupted_commit_without_duplicates(
    spark, lake, create
):
    table = lake.table("numbers")
    df = spark.range(0, 9, 1, 3)
    create(table, df.limit(0))
    with stopping_after(Folder, "move"):
        table.append_once(df, BatchId("stream", 0))
    for _ in range(2):
        table.append_once(df, BatchId("stream", 0))
    assert_rows_equal(table.read(spark), collect_sorted_rows(df))

    table.append_once(df, BatchId("another-stream", 0))
    table.append(df)
    assert table.read(spark).count() == 27


def test_multi_file_append_uses_single_rename(spark, lake):
    table = lake.table("numbers")
    table.rebuild(spark.range(3))
    with patch.object(Folder, "move", autospec=True, side_effect=Folder.move) as move:
        table.append(spark.range(0, 40, 1, 8))
    assert [call.args[1] for call in move.call_args_list] == ["rows"]
    assert spark.read.parquet(table.path).count() == 43


def test_rebuild_writes_rows_incrementally(spark, lake):
    table = lake.table("numbers")
    table.append(spark.range(-5, 0))
    rebuilt = table.rebuild(
        require_incremental_write(spark.range(0, 50_000, 1, 1), table.path)
    )
    assert_rows_equal(rebuilt, [(number,) for number in range(50_000)])
    assert Folder(spark, table.path).names("[!.]*") == ["_SUCCESS", "lake_segment=base"]


def test_next_write_completes_interrupted_compaction(spark, lake):
    table = lake.table("numbers")
    original_move = Folder.move
    for batch_number in range(3):
        table.append_once(spark.range(0, 4, 1, 2), BatchId("stream", batch_number))

    def fail_on_second_batch(folder, name, *args):
        if name.endswith("stream_1"):
            raise OSError("power cut")
        original_move(folder, name, *args)

    with patch.object(Folder, "move", fail_on_second_batch), pytest.raises(OSError):
        table.compact(spark)
    table.append_once(spark.range(4), BatchId("stream", 2))
    assert (table.read(spark).count(), len(table.read(spark).inputFiles())) == (12, 1)


def test_kafka_read_resumes_from_stored_offsets(spark):
    records = spark.createDataFrame(
        [(partition, 5, build.NOON, b"x") for partition in range(3)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    with patch.object(DataFrameReader, "options") as options:
        options.return_value.load.return_value = records
        messages, last_offsets = read_new_messages(
            spark, KafkaTopic("broker:9092", "sales"), [4, 2**49 + 5]
        )
    assert (
        options.call_args.kwargs["startingOffsets"]
        == '{"sales": {"0": 5, "1": -2, "2": 6}}'
    )
    assert (messages.count(), last_offsets) == (2, [5, 2**48 + 5, 2**49 + 5])


def test_append_rejects_streaming_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="streaming file sink"):
        Table(str(tmp_path)).append(spark.range(1))


def test_read_ignores_uncommitted_version(spark, lake):
    table = lake.versioned_table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    table.commit(spark.range(1), "first")
    with stopping_at(Folder, "mark"):
        table.commit(spark.range(2), "second")
    assert table.read(spark).count() == 1

    table.commit(spark.range(3), "third")
    assert table.labels(spark) == ["first", "third"]
    assert open_table(spark, table.path, "parquet").read(spark).count() == 3


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="a label takes only"):
        VersionedTable(str(tmp_path)).commit(spark.range(1), "x/../../elsewhere")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(spark):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    with (
        patch.object(spark.conf, "get", {"spark.sql.warehouse.dir": warehouse_dir}.get),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
    ):
        assert scratch_folder(spark).startswith(warehouse_dir)


def test_workspace_cleans_up_only_its_own_tables(spark):
    def table_exists(files):
        return Folder(spark, files[0].rpartition("/")[0]).has("_SUCCESS")

    external_df = materialize(spark.range(3))
    with Workspace() as workspace:
        first_df = workspace.store(external_df, replacing=external_df)
        second_df = workspace.store(first_df, replacing=first_df)
        files = [df.inputFiles() for df in (external_df, first_df, second_df)]
        assert list(map(table_exists, files)) == [True, False, True]
    assert list(map(table_exists, files)) == [True, False, False]


def test_default_setting_respects_session_config_and_reverts_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, "5"), default_setting(
        spark, configured_key, "5"
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("5", "8")
    assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("0", "8")

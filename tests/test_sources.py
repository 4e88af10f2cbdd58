import uuid

import pytest
from pyspark.sql.functions import lit, timestamp_millis
from dewpoint.functions.clock import DAY_MS
from dewpoint.sources import channels, keyed, scratch, stored
from dewpoint.sources.dimension import DatabaseDimension, ParquetDimension
from dewpoint.sources.files import Folder
from tests.comparing import assert_rows_equal, instant
from tests.samples import create_df


@pytest.fixture(params=["parquet", "database"])
def dimension(request, folder):
    if request.param == "parquet":
        return ParquetDimension((folder / "types").path)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    jdbc_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # Dummy credentials for testing.
    return DatabaseDimension(url, "kinds", "tester", "not-a-password", jdbc_options)


def test_database_dimension_validates_table_name_and_hides_password():
    # Dummy credentials for testing.
    assert "not-a-password" not in repr(
        DatabaseDimension("jdbc:x", "t", "me", "not-a-password")
    )
    with pytest.raises(ValueError, match="table name"):
        DatabaseDimension("jdbc:x", "types; DROP TABLE types")


def test_resolves_source_uris_and_rejects_invalid_sinks():
    assert channels.resolve_source("parquet:/a") == channels.MessageArchive("/a")
    assert channels.resolve_source("hdfs://host/a") == channels.MessageFolder(
        "hdfs://host/a"
    )
    for uri in ("kafka://servers-only", "parquet:/a"):
        with pytest.raises(ValueError):
            channels.resolve_sink(uri)


def test_kafka_topic_builds_reader_and_writer_options():
    topic = channels.resolve_sink(
        "kafka://a:9092,b:9092/events", "team", {"minPartitions": "64"}
    )
    common_options = {"kafka.bootstrap.servers": "a:9092,b:9092", "minPartitions": "64"}
    reader_options = {
        "subscribe": "events",
        "startingOffsets": "latest",
        "groupIdPrefix": "team",
    }
    assert topic.reader_options("latest") == common_options | reader_options
    assert topic.writer_options() == common_options | {
        "topic": "events",
        "kafka.acks": "all",
    }


def test_messages_round_trip_through_keyless_kafka_records(spark):
    records_df = channels.to_kafka_records(
        create_df(spark, "payload string, other bigint", [("größe", 1)])
    )
    assert_rows_equal(records_df, [("größe".encode(),)])
    kafka_metadata = {
        "partition": lit(1),
        "offset": lit(7),
        "timestamp": timestamp_millis(lit(5)),
    }
    decoded_df = channels.from_kafka_records(records_df.withColumns(kafka_metadata))
    assert_rows_equal(decoded_df, [(2**48 + 7, instant(5), "größe")])


def test_batch_writes_are_atomic_and_idempotent(spark, folder):
    table = stored.BatchTable(folder, "id bigint")

    def write_and_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("interrupted")

    with pytest.raises(OSError, match="interrupted"):
        (folder / stored.batch_folder_name(0)).write_once(write_and_fail)
    assert_rows_equal(table.read(), [])
    for row_count in (2, 5):
        table.append(spark.range(row_count), 0)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, folder):
    schema = "id bigint, value double"
    snapshot_batch_id = keyed.BATCHES_PER_SNAPSHOT + 3
    table = keyed.KeyedTable(folder, schema, ["id"])
    rows_by_batch = {
        0: [(1, 1.0), (2, 2.0)],
        1: [(2, None)],
        snapshot_batch_id: [(3, 3.0)],
        snapshot_batch_id + 1: [(1, 4.0)],
    }
    for batch_id, rows in rows_by_batch.items():
        table.upsert(create_df(spark, schema, rows), batch_id)
    assert_rows_equal(table.read(before=snapshot_batch_id), [(1, 1.0), (2, None)])
    assert_rows_equal(
        stored.BatchTable(folder, schema).read([snapshot_batch_id]),
        [(1, 1.0), (2, None), (3, 3.0)],
    )
    assert_rows_equal(table.read(), [(1, 4.0), (2, None), (3, 3.0)])
    with pytest.raises(ValueError, match="past batch 2"):
        table.upsert(create_df(spark, schema, rows_by_batch[0]), 2)


def test_upsert_directory_listings_stay_bounded_after_ten_thousand_batches(
    spark, folder, tmp_path, monkeypatch
):
    for batch_id in range(9_984):
        (tmp_path / stored.batch_folder_name(batch_id)).mkdir()
        index_segments = (str(batch_id >> shift) for shift in (20, 15, 10, 5, 0))
        tmp_path.joinpath("_index", *index_segments).mkdir(parents=True)
    listings, original_children = [], Folder.children
    monkeypatch.setattr(
        Folder,
        "children",
        lambda self: listings.append(original_children(self)) or listings[-1],
    )
    table = keyed.KeyedTable(folder, "id bigint, value bigint", ["id"])
    for batch_id in (10_000, 10_001):
        table.upsert(create_df(spark, table.schema, [(1, batch_id)]), batch_id)
    assert_rows_equal(table.read(), [(1, 10_001)])
    assert max(map(len, listings)) <= 32


def test_date_partitioned_table_reads_and_rewrites_only_requested_partitions(
    spark, folder
):
    schema = "window_start timestamp, value bigint"
    snapshot_batch_id = keyed.BATCHES_PER_SNAPSHOT
    table = keyed.DatePartitionedTable(folder, schema, ["window_start"])
    rows_by_batch = {
        0: [(0, 1), (DAY_MS, 2), (DAY_MS + 1, 3)],
        1: [(0, 4)],
        snapshot_batch_id: [(DAY_MS, 5)],
    }
    for batch_id, rows in rows_by_batch.items():
        table.upsert(create_df(spark, schema, rows), batch_id)
    assert_rows_equal(table.read().select("value"), [(3,), (4,), (5,)])
    assert stored.list_committed_batches(folder / "event_date=1970-01-01") == [0, 1]
    second_day_df = table.read(dates=["1970-01-02"])
    assert_rows_equal(second_day_df.select("value"), [(3,), (5,)])
    assert all(
        f"1970-01-02/batch={snapshot_batch_id}" in path
        for path in second_day_df.inputFiles()
    )


def test_write_table_requires_empty_folder(spark, folder):
    assert_rows_equal(stored.write_table(spark.range(1), folder), [(0,)])
    with pytest.raises(ValueError, match="not empty"):
        stored.write_table(spark.range(2), folder)


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.temporary_tables(spark) as create_temp_table:
        temp_df = create_temp_table(spark.range(3))
        materialized_df = scratch.materialize_to_parquet(temp_df)
        temp_path = temp_df.inputFiles()[0]
    assert not Folder(spark, temp_path).exists()
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_scratch_folders_are_unique_empty_and_under_shared_root(spark):
    first, second = (scratch.create_scratch_folder(spark, "trial") for _ in range(2))
    assert first != second and first.exists() and first.children() == []
    assert spark.conf.get("spark.checkpoint.dir", "dewpoint-") in first.path

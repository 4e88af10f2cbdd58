"""Message channels: a Kafka topic, a folder of JSON lines, or a Parquet archive.

All channels use rows with a string `payload` column, so jobs work with any of them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from dewpoint import schemas
from dewpoint.sources.files import Folder
from dewpoint.sources.stored import write_batch
from dewpoint.sources.tables import (
    build_file_stream_reader,
    repartition_if_small,
    stream_parquet,
)

STARTING_OFFSETS = ("latest", "earliest")

CONNECTOR = "kafka"
_TOPIC_PREFIX = "kafka://"
_ARCHIVE_PREFIX = "parquet:"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    `options` are passed through to the connector, for instance `minPartitions`,
    `maxOffsetsPerTrigger` or security settings.
    """

    bootstrap_servers: str
    name: str
    consumer_group: str = "dewpoint"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, start_position: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
            "groupIdPrefix": self.consumer_group,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(
        self, spark: SparkSession, start_position: str = "earliest"
    ) -> DataFrame:
        """Read messages as a stream. An existing checkpoint overrides `start_position`."""
        reader = spark.readStream.format(CONNECTOR).options(
            **self.reader_options(start_position)
        )
        return from_kafka_records(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        reader = spark.read.format(CONNECTOR).options(**self.reader_options("earliest"))
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame, batch: int) -> None:
        """Write messages and wait for all in-sync replicas. A retried batch produces duplicates."""
        writer = to_kafka_records(messages).write.format(CONNECTOR).mode("append")
        writer.options(**self.writer_options()).save()


@dataclass(frozen=True)
class MessageFolder:
    """A folder, including subfolders, of UTF-8 text files with one message per line.

    `max_batch_bytes` limits the micro-batch input size, as in `tables.build_file_stream_reader`.
    """

    path: str
    max_batch_bytes: int | None = None

    def stream(self, spark: SparkSession, skip_contents: bool = False) -> DataFrame:
        """Read messages as a stream. With `skip_contents`, files are only marked as processed."""
        Folder(spark, self.path).create()
        if skip_contents:
            return _from_text_lines(
                _skip_file_contents(build_file_stream_reader(spark).text(self.path))
            )
        return _from_text_lines(
            build_file_stream_reader(spark, self.max_batch_bytes).text(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, discovering partition columns from `name=value` subfolders."""
        recursive_lookup = not all(
            "=" in name for name in Folder(spark, self.path).create().children()
        )
        return _from_text_lines(
            spark.read.text(self.path, recursiveFileLookup=recursive_lookup)
        )

    def send(self, messages: DataFrame, batch: int) -> None:
        """Write a batch atomically and idempotently, partitioned by all non-`payload` columns."""
        partition_columns = [name for name in messages.columns if name != "payload"]
        writer = messages.write.partitionBy(*partition_columns)
        write_batch(Folder(messages.sparkSession, self.path), batch, writer.text)


@dataclass(frozen=True)
class MessageArchive:
    """A read-only Parquet archive of messages with their `message_id` and `received_at`.

    `max_batch_bytes` limits the micro-batch input size, as in `tables.build_file_stream_reader`.
    """

    path: str
    max_batch_bytes: int | None = None

    def stream(self, spark: SparkSession, skip_contents: bool = False) -> DataFrame:
        """Read messages as a stream. With `skip_contents`, files are only marked as processed."""
        if skip_contents:
            return _skip_file_contents(
                stream_parquet(spark, self.path, schemas.SENSOR_MESSAGES)
            )
        messages = stream_parquet(
            spark, self.path, schemas.SENSOR_MESSAGES, self.max_batch_bytes
        )
        return repartition_if_small(messages, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all archived messages."""
        reader = spark.read.schema(schemas.SENSOR_MESSAGES)
        return repartition_if_small(
            reader.parquet(self.path, recursiveFileLookup=True), self.path
        )


Source = KafkaTopic | MessageFolder | MessageArchive
Sink = KafkaTopic | MessageFolder


def resolve_source(
    location: str,
    consumer_group: str = "dewpoint",
    options: Mapping[str, str] | None = None,
    max_batch_bytes: int | None = None,
) -> Source:
    """Resolve `parquet:PATH` to an archive, and any other location as in `resolve_sink`."""
    if location.startswith(_ARCHIVE_PREFIX):
        return MessageArchive(location.removeprefix(_ARCHIVE_PREFIX), max_batch_bytes)
    if not location.startswith(_TOPIC_PREFIX):
        return MessageFolder(location, max_batch_bytes)
    if max_batch_bytes:
        raise ValueError("limit a topic's batches with its option maxOffsetsPerTrigger")
    return resolve_sink(location, consumer_group, options)


def resolve_sink(
    location: str,
    consumer_group: str = "dewpoint",
    options: Mapping[str, str] | None = None,
) -> Sink:
    """Resolve `kafka://SERVERS/TOPIC` to a Kafka topic, or a path to a message folder."""
    if location.startswith(_ARCHIVE_PREFIX):
        raise ValueError(f"an archive is only read: {location}")
    if not location.startswith(_TOPIC_PREFIX):
        return MessageFolder(location)
    servers, _, topic = location.removeprefix(_TOPIC_PREFIX).partition("/")
    if not (servers and topic):
        raise ValueError(f"expected kafka://SERVERS/TOPIC, not {location}")
    return KafkaTopic(servers, topic, consumer_group, options or {})


def get_sink_folders(spark: SparkSession, sink: Sink) -> list[Folder]:
    """Return a list containing the sink's output folder, or an empty list for a Kafka sink."""
    return [Folder(spark, sink.path)] if isinstance(sink, MessageFolder) else []


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with `(partition << 48) + offset` as `message_id`."""
    return records.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records with UTF-8 values."""
    return messages.select(col("payload").cast("binary").alias("value"))


def _from_text_lines(lines: DataFrame) -> DataFrame:
    """Convert lines to messages with a null id and the file modification time as `received_at`."""
    return lines.withColumns(
        {
            "message_id": lit(None).cast("long"),
            "received_at": col("_metadata.file_modification_time"),
        }
    ).withColumnRenamed("value", "payload")


def _skip_file_contents(stream_df: DataFrame) -> DataFrame:
    """Prune all files by metadata so the stream marks them as processed without opening them."""
    return stream_df.filter(col("_metadata.file_size") < 0)

"""Parquet and JDBC storage backends for the device type dimension."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewpoint import schemas
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import KeyedTable
from dewpoint.sources.stored import iter_latest_batches, unclaimed

# SQLSTATE codes for a missing table in PostgreSQL, the X/Open standard and Derby. Derby can also
# report a missing schema, because it only creates a user's schema with their first table.
_UNDEFINED_TABLE_SQLSTATES = {"42P01", "42S02", "42X05", "42Y07"}
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")
_WRITE_CONNECTIONS = 4
_POSTGRES_OPTIONS = {"driver": "org.postgresql.Driver"}
_JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class ParquetDimension:
    """A Parquet dimension: either a writable table created by this class or plain read-only files.

    Supports concurrent readers, but only one application may write at a time.
    """

    path: str

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create an empty, writable table if the path is missing or empty."""
        folder = Folder(spark, self.path)
        if not folder.children():
            self._table(spark).upsert(self._table(spark).read(), 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current `id, type_name` rows."""
        if self._is_editable(spark):
            return self._table(spark).read()
        return spark.read.schema(schemas.DEVICE_TYPES).parquet(self.path)

    def follow(self, spark: SparkSession) -> DataFrame:
        """Return a view for stream-static joins. Micro-batches see it as of the last `refresh`."""
        if not spark.catalog.tableExists(self._view):
            is_editable = self._is_editable(spark)
            df = (
                self._table(spark).read_refreshable()
                if is_editable
                else self.read(spark)
            )
            df.createTempView(self._view)
        self.refresh(spark)
        return spark.table(self._view)

    def refresh(self, spark: SparkSession) -> None:
        """Make writes from other applications visible to this session's streams.

        A writable table's files are only listed again if it was upserted since the last call.
        """
        if not spark.catalog.tableExists(self._view):
            return
        latest_batch = self._newest_upsert(spark)
        conf_key = f"dewpoint.{self._view}.batch"
        if latest_batch is None or spark.conf.get(conf_key, None) != str(latest_batch):
            spark.catalog.refreshTable(self._view)
            spark.conf.set(conf_key, str(latest_batch))

    def upsert(self, updates_df: DataFrame) -> None:
        """Atomically upsert type names by id. `updates_df` must have one row per id."""
        spark = updates_df.sparkSession
        if not self._is_editable(spark):
            raise ValueError(f"{self.path} was not created as an editable dimension")
        with unclaimed(spark):
            self._table(spark).upsert(
                _cast_to_schema(updates_df), self._newest_upsert(spark) + 1
            )
        self.refresh(spark)

    @property
    def _view(self) -> str:
        return f"device_types_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(Folder(spark, self.path), schemas.DEVICE_TYPES, ["id"])

    def _newest_upsert(self, spark: SparkSession) -> int | None:
        return next(iter_latest_batches(Folder(spark, self.path)), None)

    def _is_editable(self, spark: SparkSession) -> bool:
        return self._newest_upsert(spark) is not None


@dataclass(frozen=True)
class DatabaseDimension:
    """A dimension backed by a JDBC table. Upserts require `MERGE` support (e.g. PostgreSQL 15+).

    `options` are passed through to Spark's JDBC source.
    """

    url: str
    table: str = "device_types"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table with its primary key and column constraints if it does not exist."""
        # Derby measures length in UTF-16 code units, and a character can take two.
        max_length = schemas.MAX_NAME_LENGTH * (
            2 if self.url.startswith("jdbc:derby:") else 1
        )
        with self._statement(spark) as statement:
            try:
                statement.execute(f"SELECT id, type_name FROM {self.table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _UNDEFINED_TABLE_SQLSTATES:
                    raise
                columns = (
                    f"id BIGINT NOT NULL, type_name VARCHAR({max_length}) NOT NULL"
                )
                statement.execute(
                    f"CREATE TABLE {self.table} ({columns}, PRIMARY KEY (id))"
                )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the `id, type_name` rows. Every action, and so every micro-batch, reloads them."""
        return _cast_to_schema(
            spark.read.jdbc(self.url, self.table, properties=self._properties)
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        """Return the dimension for stream-static joins."""
        return self.read(spark)

    def refresh(self, spark: SparkSession) -> None:
        """No-op, since nothing is cached between micro-batches."""

    def upsert(self, updates_df: DataFrame) -> None:
        """Atomically upsert type names by id. `updates_df` must have one row per id.

        Tasks stage the rows in the database, then a single `MERGE` applies them to the dimension.
        """
        spark = updates_df.sparkSession
        raw_table, staging_table = (
            f"{self.table}_{uuid.uuid4().hex[:12]}" for _ in range(2)
        )
        with self._temporary_table(spark, raw_table), self._temporary_table(
            spark, staging_table
        ):
            writer = (
                _cast_to_schema(updates_df).toDF(*self._stored_columns(spark)).write
            )
            writer.option("numPartitions", _WRITE_CONNECTIONS).jdbc(
                self.url, raw_table, mode="append", properties=self._properties
            )
            self.execute(
                spark,
                # Deduplicate, because a task that runs twice inserts its rows twice.
                f"INSERT INTO {staging_table} SELECT DISTINCT id, type_name FROM {raw_table}",
                f"MERGE INTO {self.table} t USING {staging_table} s ON t.id = s.id "
                "WHEN MATCHED THEN UPDATE SET type_name = s.type_name "
                "WHEN NOT MATCHED THEN INSERT (id, type_name) VALUES (s.id, s.type_name)",
            )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run SQL statements in the database, each in its own transaction."""
        with self._statement(spark) as statement:
            for sql in statements:
                statement.execute(sql)

    @property
    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            **(_POSTGRES_OPTIONS if self.url.startswith("jdbc:postgresql:") else {}),
            **{key: value for key, value in credentials.items() if value is not None},
            **self.options,
        }

    def _stored_columns(self, spark: SparkSession) -> list[str]:
        """Return the `id` and `type_name` column names in the database's casing."""
        columns = spark.read.jdbc(
            self.url, self.table, properties=self._properties
        ).columns
        return [
            col
            for expected in ("id", "type_name")
            for col in columns
            if col.lower() == expected
        ]

    @contextmanager
    def _temporary_table(self, spark: SparkSession, name: str) -> Iterator[None]:
        schema_query = f"SELECT id, type_name FROM {self.table} WITH NO DATA"
        self.execute(spark, f"CREATE TABLE {name} AS {schema_query}")
        try:
            yield
        finally:
            self.execute(spark, f"DROP TABLE {name}")

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        if driver_class := self._properties.get("driver"):
            # DriverManager cannot find drivers loaded via `--jars` or `--packages` on its own.
            getattr(spark._jvm, _JDBC_REGISTRY).register(driver_class)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


Dimension = ParquetDimension | DatabaseDimension


def _cast_to_schema(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("long").alias("id"),
        F.col("type_name").cast("string").alias("type_name"),
    )

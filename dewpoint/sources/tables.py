"""Batch and streaming readers for the fleet's Parquet tables, using their declared schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dewpoint import schemas
from dewpoint.sources.files import Folder

# Spark's minimum split size for file scans, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class TableCatalog:
    """A catalog of tables stored as `<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (Folder(self.spark, self.data_dir) / f"{name}.parquet").path

    def read(self, name: str) -> DataFrame:
        """Read a table from `schemas.TABLES` as a batch DataFrame."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table from `schemas.TABLES` as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(name), schemas.TABLES[name])


def build_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader. Without a limit, the whole backlog is one micro-batch.

    A limit bounds state size but advances the watermark sooner, so more readings may be late.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path` using `build_file_stream_reader`."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so build a glob matching just this file.
        parent, slash, name = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return build_file_stream_reader(spark, max_batch_bytes).schema(schema).parquet(path)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input files are too small for Spark to split.

    The shuffle pays off before work that costs far more than the scan, such as parsing JSON.
    Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = Folder(spark, path).size() < parallelism * _MIN_SPLIT_BYTES // 2
    return df.repartition(parallelism) if is_small else df

"""Read the stored tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet``, either a single Parquet file or a
folder of part files. Reading with the declared schema skips schema inference,
lets Catalyst prune columns and push filters into the Parquet scan, and makes a
drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from accrual.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table: every file that lands is read once.

    A table kept as one file is watched through its folder with a file-name
    filter, since the file source watches folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Read a table of an external database (such as the ledger's accounts).

    With a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries; the declared schema of ``name`` is
    applied to the result so it joins like the Parquet tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TABLES[name].fields])

"""Readers for landed files and for tables known by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import fs


def source_table(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def named_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """A catalog table or view with all files it has by now, or its columns of ``schema``."""
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    return table if schema is None else table.select(*schema.names)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream of newly landed files.

    A path naming a single file is turned into a pattern that matches only that
    file, because the file source watches folders.
    """
    if fs.is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)

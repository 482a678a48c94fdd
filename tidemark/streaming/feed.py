"""The customer change feed as a named streaming view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.readers import stream_parquet
from tidemark.sources.schemas import CUSTOMERS_CDF


def register_change_feed(spark: SparkSession, path: str, name: str = "customers_cdc",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Register the change feed at ``path``, read as a stream with its declared schema,
    as the temporary view ``name``. Nothing is stored; readers consume the view."""
    return named_stream(stream_parquet(spark, path, CUSTOMERS_CDF, max_files_per_trigger), name)


def named_stream(stream: DataFrame, name: str = "customers_cdc") -> DataFrame:
    stream.createOrReplaceTempView(name)
    return stream.sparkSession.table(name)


def drain(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a stream to the end of its available input into Parquet files at ``path``
    (exactly once, through the file sink's log) and return what was written."""
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)

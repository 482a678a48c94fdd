"""A folder of committed Parquet segments per table.

Plain Parquet has no transactions: an overwrite deletes the old files before the new
ones exist, so a failed run would leave nothing readable. The store therefore never
overwrites. Each write goes to a new segment folder below the table's folder and is
committed by a small ``_COMMITTED`` marker written only after the data is complete and
the caller's checks have passed. Readers only look at committed segments.

* ``replace`` writes a snapshot; a reader sees the newest committed snapshot.
* ``replace_buckets`` writes a snapshot of a table kept in buckets: only the buckets that
  changed are written, the others are listed where an earlier snapshot has them.
* ``append`` writes one segment per stream batch; a reader sees every committed
  batch once, even if a replayed batch was written twice.

Segments of failed attempts are removed by the same run that made them. Committed
segments are kept; pruning old snapshots is left to the operator's retention policy.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import fs

MARKER = "_COMMITTED"


class TableStore:
    """Tables kept as committed segments under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- snapshots -------------------------------------------------------------

    def replace(self, name: str, df: DataFrame, *, check: Callable[[], None] | None = None,
                version: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new contents of ``name`` and return the stored table.

        ``check`` runs after the data is written and before it is committed; if it
        raises, the new segment is removed and the previous contents stay current.
        A dict it returns is kept with the segment (see ``metrics``).
        ``version`` orders snapshots (a stream uses its batch id); by default it is
        the current time.
        """
        version = time.time_ns() if version is None else int(version)
        segment = f"{self.table_path(name)}/s-{version:020d}-{uuid.uuid4().hex[:12]}"
        self._write_segment(segment, df, check, partition_by)
        return self._read_segment(segment)

    def snapshot(self, name: str, before: int | None = None) -> str | None:
        """Path of the newest committed snapshot, optionally with a version below ``before``."""
        best = None
        for child in fs.child_names(self.spark, self.table_path(name)):
            if not child.startswith("s-"):
                continue
            version = int(child.split("-")[1])
            if before is not None and version >= before:
                continue
            path = f"{self.table_path(name)}/{child}"
            if (best is None or (version, child) > best[0]) and fs.exists(
                    self.spark, f"{path}/{MARKER}"):
                best = ((version, child), path)
        return None if best is None else best[1]

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        path = self.snapshot(name, before)
        return None if path is None else self._read_segment(path)

    def register(self, name: str, database: str) -> None:
        """Make the newest snapshot of ``name`` the catalog view ``database.name``."""
        path = self.snapshot(name)
        folders = self._meta(path).get("buckets")
        if folders is None:
            rows = f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
        elif folders:
            rows = f"SELECT * FROM parquet.`{self.table_path(name)}/{{{','.join(folders.values())}}}`"
        else:
            rows = "SELECT {} WHERE false".format(", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self._schema(path)))
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {rows}")

    # -- buckets ---------------------------------------------------------------

    def replace_buckets(self, name: str, df: DataFrame, column: str, numbers: list[int], *,
                        check: Callable[[], dict | None] | None = None, version: int | None = None) -> None:
        """Write ``df`` as the new contents of the buckets ``numbers`` of ``name``.

        ``column`` holds the bucket of each row and is not kept. All other buckets stay as in
        the newest snapshot below ``version``, whose files are not touched. A large bucket is
        written by several tasks. ``check`` and ``version`` are as in ``replace``.
        """
        base = self.snapshot(name, before=version)
        folders = dict(self._meta(base).get("buckets") or {}) if base else {}
        version = time.time_ns() if version is None else int(version)
        segment = f"s-{version:020d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.table_path(name)}/{segment}"

        def now_in() -> dict:
            written = set(fs.child_names(self.spark, path))
            for number in numbers:
                folders.pop(str(number), None)
                if f"{column}={number}" in written:
                    folders[str(number)] = f"{segment}/{column}={number}"
            return {"schema": json.loads(df.drop(column).schema.json()), "partition_by": [],
                    "buckets": folders}

        self._write_segment(path, df.hint("rebalance", column), check, [column], now_in)

    def read_buckets(self, name: str, numbers: list[int], before: int | None = None) -> DataFrame | None:
        """The rows of some buckets in the newest snapshot, optionally with a version below ``before``."""
        path = self.snapshot(name, before)
        if path is None:
            return None
        folders = self._meta(path)["buckets"]
        return self._read_folders(path, [folders[str(n)] for n in numbers if str(n) in folders])

    def bucket_numbers(self, name: str) -> list[int] | None:
        """The buckets with rows in the newest snapshot; None if it is not kept in buckets."""
        path = self.snapshot(name)
        folders = self._meta(path).get("buckets") if path else None
        return None if folders is None else sorted(map(int, folders))

    # -- appended batches ------------------------------------------------------

    def append(self, name: str, batch_id: int, df: DataFrame, *,
               check: Callable[[], None] | None = None) -> None:
        """Add one batch. Writing the same batch id again is harmless: readers use one
        committed copy per batch id."""
        segment = (f"{self.table_path(name)}/b-{int(batch_id):012d}-"
                   f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
        self._write_segment(segment, df, check, None)

    def batches(self, name: str) -> dict[int, str]:
        """Committed batch segments, one per batch id."""
        chosen: dict[int, str] = {}
        for child in sorted(fs.child_names(self.spark, self.table_path(name))):
            if not child.startswith("b-"):
                continue
            batch_id = int(child.split("-")[1])
            path = f"{self.table_path(name)}/{child}"
            if batch_id not in chosen and fs.exists(self.spark, f"{path}/{MARKER}"):
                chosen[batch_id] = path
        return chosen

    def read_batches(self, name: str, schema: StructType) -> DataFrame:
        paths = list(self.batches(name).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- internals -------------------------------------------------------------

    def _write_segment(self, segment: str, df: DataFrame, check, partition_by,
                       describe: Callable[[], dict] | None = None) -> None:
        try:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(segment)
            metrics = check() if check is not None else None
            layout = describe() if describe is not None else {
                "schema": json.loads(df.schema.json()), "partition_by": partition_by or []}
        except BaseException:
            fs.remove_own(self.spark, segment)
            raise
        fs.write_text(self.spark, f"{segment}/{MARKER}", json.dumps(
            {**layout, "metrics": metrics if isinstance(metrics, dict) else None}))

    def metrics(self, name: str) -> dict | None:
        """What the check of the newest snapshot of ``name`` returned when it was committed."""
        path = self.snapshot(name)
        return None if path is None else self._meta(path).get("metrics")

    def _meta(self, segment: str) -> dict:
        return json.loads(fs.read_text(self.spark, f"{segment}/{MARKER}"))

    def _schema(self, segment: str) -> StructType:
        return StructType.fromJson(self._meta(segment)["schema"])

    def _read_folders(self, segment: str, folders: list[str]) -> DataFrame:
        """Buckets listed by a snapshot, each below the table's folder."""
        schema, table = self._schema(segment), segment.rsplit("/", 1)[0]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{table}/{folder}" for folder in folders))

    def _read_segment(self, segment: str) -> DataFrame:
        meta = self._meta(segment)
        if meta.get("buckets") is not None:
            return self._read_folders(segment, list(meta["buckets"].values()))
        schema = StructType.fromJson(meta["schema"])
        parts = meta["partition_by"]
        if parts:
            ordered = StructType([f for f in schema.fields if f.name not in parts]
                                 + [schema[p] for p in parts])
            return self.spark.read.schema(ordered).parquet(segment).select(*schema.names)
        return self.spark.read.schema(schema).parquet(segment)

"""Parquet tables with incremental writes and atomic, exactly-once commits across tables.

Each batch writes new Parquet folders (segments) and then commits a small JSON manifest that lists the
segments of every table and the batches applied so far. Writes are invisible until the manifest exists, so a
job can fail at any point and be rerun safely. This module never deletes data: ``unused_folders`` lists what a
retention job can remove. A store supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelmill.sources.files import (
    get_folder_size,
    join_path,
    list_names,
    write_text_atomically,
    read_text,
)

_COMMITS_FOLDER = "_commits"
_SEGMENTS_PER_TIER = 8
_SMALLEST_TIER_BYTES = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """A table definition: its name, DDL schema, and the function that merges rows with the same key.

    ``merge`` takes and returns rows of the schema. It must be commutative and associative, such as a sum or
    the latest row per key, since rows may be reordered or already merged. By default rows are simply appended.
    """

    name: str
    schema: str
    merge: Transform = _identity


class TableStore:
    """A snapshot of the tables under one folder as of the last commit, plus this instance's uncommitted writes.

    ``version`` is the number of commits. ``owner`` is an optional id that a job can set to identify its store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        commit_files = [
            name
            for name in list_names(spark, join_path(folder, _COMMITS_FOLDER))
            if name.endswith(".json")
        ]
        manifest = (
            json.loads(
                read_text(spark, join_path(folder, _COMMITS_FOLDER, commit_files[-1]))
            )
            if commit_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.owner: str | None = manifest.get("owner")
        self._applied: dict[str, int] = manifest.get("applied", {})
        self._segment_bytes: dict[str, dict[str, int]] = manifest.get("segments", {})

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch is already committed. Batch ids must increase monotonically per source."""
        return self._applied.get(source, -1) >= batch_id

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of a table, or an empty DataFrame if it was never written."""
        return self._read(table, list(self._segment_bytes.get(table.name, {})))

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Merge rows into a table. The cost scales with the size of the input rather than the table.

        Returns the added rows as they were stored.
        """
        segment = self._write(table, table.merge(rows))
        self._compact_tier_of(table, segment)
        return self._read(table, [segment])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table with these rows. ``replace(table, read(table))`` compacts it."""
        self._write(
            table, rows, superseded=list(self._segment_bytes.get(table.name, {}))
        )

    def commit(self, source: str, batch_id: int = 0) -> None:
        """Commit all pending writes and mark this batch as applied."""
        self.version += 1
        self._applied[source] = batch_id
        manifest = dict(
            version=self.version,
            owner=self.owner,
            applied=self._applied,
            segments=self._segment_bytes,
        )
        manifest_path = join_path(
            self._folder, _COMMITS_FOLDER, f"{self.version:012d}.json"
        )
        write_text_atomically(
            self._spark, manifest_path, json.dumps(manifest, indent=2)
        )

    def unused_folders(self) -> list[str]:
        """List segment folders that were superseded or never committed. Call only while no job is writing."""
        return [
            join_path(self._folder, table_name, segment)
            for table_name, active_segments in self._segment_bytes.items()
            for segment in list_names(self._spark, join_path(self._folder, table_name))
            if segment not in active_segments
        ]

    def _read(self, table: Table, segments: list[str]) -> DataFrame:
        if not segments:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in StructType.fromDDL(table.schema)
            ]
            return self._spark.range(0).select(columns).limit(0)
        paths = [join_path(self._folder, table.name, segment) for segment in segments]
        rows = self._spark.read.schema(table.schema).parquet(*paths)
        return rows if len(segments) == 1 else table.merge(rows).select(rows.columns)

    def _write(
        self, table: Table, rows: DataFrame, superseded: list[str] | None = None
    ) -> str:
        segment = f"{self.version + 1:012d}-{uuid.uuid4().hex[:12]}"
        path = join_path(self._folder, table.name, segment)
        columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        rows.select(columns).write.parquet(path)
        segment_sizes = self._segment_bytes.setdefault(table.name, {})
        segment_sizes[segment] = get_folder_size(self._spark, path)
        for old_segment in superseded or []:
            del segment_sizes[old_segment]
        return segment

    def _compact_tier_of(self, table: Table, segment: str) -> None:
        """Compact the segment's size tier once it is full. Size-tiered compaction limits write amplification."""
        segment_sizes = self._segment_bytes[table.name]
        tier_segments = [
            name
            for name, size in segment_sizes.items()
            if _size_tier(size) == _size_tier(segment_sizes[segment])
        ]
        if len(tier_segments) >= _SEGMENTS_PER_TIER:
            self._compact_tier_of(
                table,
                self._write(
                    table, self._read(table, tier_segments), superseded=tier_segments
                ),
            )


def _size_tier(size: int) -> int:
    return int(math.log(max(size / _SMALLEST_TIER_BYTES, 1), _SEGMENTS_PER_TIER))

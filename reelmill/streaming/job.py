"""Base class and helpers for streaming jobs: exactly-once commits and deduplication."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelmill.sources.datasets import write_noop
from reelmill.sources.files import (
    is_file,
    join_path,
    list_names,
    read_text,
    is_local_mode,
)
from reelmill.sources.store import TableStore

_SOURCE = "stream"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_KEY_GROUPS_PER_CORE = 64

# State holds every id ever seen, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint, state and tables under one shared folder.

    Restarting with the same folder resumes from the checkpoint. Each micro-batch is committed together with its
    batch id, so a batch that Spark replays after a failure is not applied twice. Batch ids are valid only for
    the checkpoint that assigned them, so the job fails to start if its tables and checkpoint do not match.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        """Write the changes from one micro-batch of prepared rows to the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last commit. Safe to call while the job is running."""

    def store(self) -> TableStore:
        """Open the job's table store as of its last commit."""
        return TableStore(self.spark, join_path(self.folder, "tables"))

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as '1 minute', or with ``availableNow`` if omitted.

        The number of ``state_partitions`` cannot change after the first start. It defaults to the session's shuffle
        partitions, or to the number of cores in local mode if those are not configured.
        """
        store = self.store()
        self._require_matching_progress(store)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.has_applied(_SOURCE, batch_id):
                # A replayed batch must still be evaluated for Spark to update its state store.
                write_noop(batch_df)
                return
            self.apply(batch_df, store)
            store.owner = store.owner or self._query_id()
            store.commit(_SOURCE, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress())
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _state_settings(stream_df.sparkSession, state_partitions):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def _progress(self, *names: str) -> str:
        return join_path(self.folder, "progress", *names)

    def _query_id(self) -> str | None:
        metadata_path = self._progress("metadata")
        return (
            json.loads(read_text(self.spark, metadata_path))["id"]
            if is_file(self.spark, metadata_path)
            else None
        )

    def _require_matching_progress(self, store: TableStore) -> None:
        """Check that the tables belong to this query and contain every batch it completed and none it never started."""
        last_started_id, last_committed_id = (
            max(
                (
                    int(name)
                    for name in list_names(self.spark, self._progress(log))
                    if name.isdigit()
                ),
                default=-1,
            )
            for log in ("offsets", "commits")
        )
        is_in_sync = store.has_applied(
            _SOURCE, last_committed_id
        ) and not store.has_applied(_SOURCE, last_started_id + 1)
        if not is_in_sync or store.owner not in (None, self._query_id()):
            raise ValueError(
                f"The folders tables and progress in {self.folder} do not belong together, so rows would be lost. "
                "Restore both from the same moment, or start in a new folder."
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Intended for narrow rows with an id.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas partial aggregation combines them before
    the shuffle. The aggregate emits the rows seen in the current batch; a row is new if no earlier batch had it.
    """
    batch_time = col("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def max_per_key_local(
    stream_df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key within each Arrow record batch.

    Stateful operators other than aggregates shuffle all rows of a key to one task. This stateless map-side step
    limits skew by reducing a hot key to one row in ten thousand, without a shuffle.
    """
    return stream_df.mapInArrow(
        lambda batches: (_max_per_key(batch, key, order_by) for batch in batches),
        stream_df.schema,
    )


def max_per_key_in_batch(
    stream_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key in each micro-batch. Stateless, but needs a shuffle.

    Python is called once per hash bucket of keys, so it holds only a small fraction of one core's input in memory.
    """
    spark = stream_df.sparkSession
    num_buckets = max(
        _KEY_GROUPS_PER_CORE * spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_PARTITIONS_SETTING)),
    )
    return (
        max_per_key_local(stream_df, key, order_by)
        .groupBy(pmod(xxhash64(key), lit(num_buckets)))
        .applyInArrow(lambda rows: _max_per_key(rows, key, order_by), stream_df.schema)
    )


def _max_per_key(
    rows: pa.RecordBatch | pa.Table, key: str, order_by: Sequence[str]
) -> pa.RecordBatch | pa.Table:
    sorted_rows = (
        rows.sort_by([(name, "descending") for name in order_by]) if order_by else rows
    )
    return sorted_rows.take(pc.index_in(sorted_rows[key].unique(), sorted_rows[key]))


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily override the session config while a query starts. The query keeps its own copy of the config."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults[_PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
    overrides = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides[_PARTITIONS_SETTING] = str(partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.session import run_concurrently
from parcelscope.sources.versions import VersionedTable

# Use RocksDB because state is kept for every delivery ever seen and would outgrow executor heaps.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state store settings so that a query can copy them at startup.

    State store settings already configured on the session take precedence.
    """
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under `out_dir`.

    Writes are idempotent: batch N derives version N of each table only from the batch and earlier
    versions, so a batch replayed after a restart rewrites the same version.
    """

    # Input columns that the job reads.
    columns: Sequence[str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream.select(*self.columns)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
        meanwhile: Sequence[Callable[[], None]] = (),
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        `every` is the trigger interval, such as "5 minutes". If omitted, the query processes the
        available data and stops. `partitions` is the number of state partitions, which defaults to
        the session setting and is fixed on the first start. The callbacks in `meanwhile` run
        concurrently with each micro-batch and finish before the source is polled again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.spark, partial(self.absorb, batch_df, batch_id), *meanwhile
            )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _state_settings(stream.sparkSession, partitions):
            return writer.start()

    def _table(self, name: str, schema: StructType | str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out_dir}/{name}", schema)


class FirstScanJob(StreamJob):
    """Base class that deduplicates deliveries, keeping each one's first scan in its first batch.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, and would shuffle all rows
    of a delivery to one task. Instead, the state tracks each delivery's first and latest batch
    timestamps, and a previously seen delivery gets a marker row that sorts ahead of its new scans.
    There is no watermark, because duplicates can arrive arbitrarily late.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        scans = super().prepare(stream)
        # In a streaming query this is the batch timestamp, which is stable across replays.
        timestamped_df = scans.withColumn("batch_time", F.current_timestamp())
        seen_before = (F.min("batch_time") < F.max("batch_time")).alias("seen_before")
        markers = (
            timestamped_df.groupBy("delivery_id").agg(seen_before).filter("seen_before")
        )
        return union_tables(scans.withColumn("seen_before", F.lit(False)), markers)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # A large batch is read more than once. Persist it to avoid repeating the state update.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            deduped_df = deduplicate(
                batch_df, ["delivery_id"], [F.desc("seen_before"), "source_seq"]
            )
            first_scans = deduped_df.filter(~F.col("seen_before")).drop("seen_before")
            self.absorb_deliveries(clean_values(first_scans), batch_id)
        finally:
            batch_df.unpersist()

    @abstractmethod
    def absorb_deliveries(self, deliveries: DataFrame, batch_id: int) -> None:
        """Process the cleaned deliveries first seen in this batch. Read `deliveries` only once."""


def merge_counts(
    totals: DataFrame, batch_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `batch_counts` to the running `totals`, summing its non-key columns by `keys`."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in batch_counts.schema
        if field.name not in keys
    ]
    return (
        totals.select(*batch_counts.columns)
        .union(batch_counts)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )

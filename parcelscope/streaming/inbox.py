"""Streaming file sources, and backfills that replay a stored table through them."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from parcelscope.functions.columns import ColumnLike, as_column
from parcelscope.schema import SCAN_SCHEMA
from parcelscope.session import get_shuffle_partitions
from parcelscope.sources.file_order import with_split_metadata
from parcelscope.sources.filesystem import read_text_file, write_text_file
from parcelscope.sources.versions import VersionedTable
from parcelscope.streaming.job import StreamJob

_ROWS_PER_PARTITION = 250_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark silently skips files over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_scans(
    spark: SparkSession,
    folder: str,
    schema: StructType = SCAN_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `folder`, oldest file first."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def watch_uploads(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new CSV files in `folder`. Files must be complete when they appear."""
    return with_split_metadata(
        _create_stream_reader(spark, files_per_batch).text(folder)
    )


def _split_into_batches(
    df: DataFrame, arrival_key: Column, num_batches: int, boundaries_path: str
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by consecutive ranges of `arrival_key`.

    The boundaries are approximate percentiles, so they are saved for reuse after a restart.
    """
    saved_boundaries = read_text_file(df.sparkSession, boundaries_path)
    if saved_boundaries:
        boundaries = json.loads(saved_boundaries)
    else:
        fractions = [i / num_batches for i in range(num_batches)]
        boundaries = (
            df.agg(F.percentile_approx(arrival_key, fractions, 100)).first()[0] or []
        )[1:]
        write_text_file(df.sparkSession, boundaries_path, json.dumps(boundaries))
    lower_filters = [F.lit(True), *[arrival_key > boundary for boundary in boundaries]]
    upper_filters = [*[arrival_key <= boundary for boundary in boundaries], F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _iter_pending_batches(
    df: DataFrame, inbox: VersionedTable, arrival_key: Column, batches: int
) -> Iterator[DataFrame]:
    """Yield batches not yet written to the inbox, then any rows added since the previous run."""
    num_committed = len(inbox.versions())
    yield from _split_into_batches(df, arrival_key, batches, f"{inbox.path}/_cuts")[
        num_committed:
    ]
    if num_committed:
        new_rows = df.exceptAll(inbox.appended())
        if not new_rows.isEmpty():
            yield new_rows


def _require_unchanged_arrivals(
    df: DataFrame, inbox: VersionedTable, arrival_key: Column
) -> None:
    """Raise `ValueError` if rows were added or changed for an already ingested arrival key."""
    if inbox.versions():
        ingested_df = inbox.appended()
        if (
            not df.exceptAll(ingested_df)
            .select(arrival_key)
            .intersect(ingested_df.select(arrival_key))
            .isEmpty()
        ):
            raise ValueError(
                f"rows that {inbox.path} has taken in have changed; use a new folder"
            )


def _choose_state_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small tables.

    Each state partition writes files in every micro-batch.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, df.count() // _ROWS_PER_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def backfill(
    job: StreamJob, df: DataFrame, arrival_key: ColumnLike, batches: int = 3
) -> DataFrame:
    """Replay `df` through `job` in batches ordered by numeric `arrival_key`; return its result.

    Each batch is written while the job is processing the previous one and not listing files, so
    it never sees a partial batch. Rerunning a backfill resumes where it stopped and ingests new
    arrivals. Raises `ValueError` if rows for previously ingested arrival keys have changed.
    """
    df = df.select(*job.columns)
    arrival_key = as_column(arrival_key)
    inbox = VersionedTable(job.spark, f"{job.out_dir}/inbox", df.schema)
    _require_unchanged_arrivals(df, inbox, arrival_key)
    pending_batches = _iter_pending_batches(df, inbox, arrival_key, batches)

    def write_next_batch() -> None:
        batch_df = next(pending_batches, None)
        if batch_df is not None:
            inbox.write(batch_df, len(inbox.versions()))

    write_next_batch()
    stream = watch_scans(job.spark, f"{inbox.path}/version=*", df.schema)
    query = job.start(
        stream,
        every="0 seconds",
        partitions=_choose_state_partitions(df),
        meanwhile=[write_next_batch],
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.result()

"""Streaming ingestion jobs for uploaded files, first scans, latest statuses and late data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelscope.functions.columns import null_to_false
from parcelscope.functions.outcomes import is_failed
from parcelscope.operators import uploads
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.history import STATUS_COLUMNS, latest_status
from parcelscope.schema import (
    DELIVERY_SCHEMA,
    EXPORT_COLUMNS,
    LINE_SCHEMA,
    SCAN_SCHEMA,
    fields_of,
    record,
)
from parcelscope.session import run_concurrently
from parcelscope.sources.file_order import to_line_table
from parcelscope.sources.versions import UpsertTable, VersionedTable
from parcelscope.streaming.job import FirstScanJob, StreamJob, merge_counts


class UploadIngest(StreamJob):
    """Ingest each uploaded CSV once into `raw` and `quarantine`, with per-file counts in `tallies`.

    The input must come from `watch_uploads`, or contain numbered lines with no file split across
    micro-batches.
    """

    columns = LINE_SCHEMA.names

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        string_fields = dict.fromkeys(
            ["verdict", *EXPORT_COLUMNS, "table"], StringType()
        )
        schema = record(**fields_of(LINE_SCHEMA), **string_fields)
        self.lines = VersionedTable(
            spark, f"{out_dir}/lines", schema, split_by=["table"]
        )
        self.tallies = self._table(
            "tallies",
            "file_name string, line_count bigint, skipped bigint, accepted bigint, "
            "malformed bigint, bad_id bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df if "line_no" in batch_df.columns else to_line_table(batch_df)
        written_df = self.lines.write(
            uploads.route_lines(uploads.classify_lines(lines)), batch_id
        )
        self.tallies.write(uploads.count_lines_by_file(written_df), batch_id)

    def raw(self) -> DataFrame:
        """Return the accepted rows from all ingested files."""
        return uploads.get_accepted_rows(
            self.lines.appended().filter(F.col("table") == "raw")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all ingested files, with their text and verdict."""
        rejected_df = self.lines.appended().filter(F.col("table") == "quarantine")
        return rejected_df.select(*LINE_SCHEMA.names, "verdict")

    def result(self) -> DataFrame:
        return self.tallies.appended()


class CleanDeliveries(FirstScanJob):
    """Clean each delivery and append it to the `deliveries` table exactly once."""

    columns = ("source_seq", *EXPORT_COLUMNS)

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.deliveries = self._table("deliveries", DELIVERY_SCHEMA)

    def absorb_deliveries(self, deliveries: DataFrame, batch_id: int) -> None:
        self.deliveries.write(deliveries.select(*EXPORT_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.deliveries.appended()


class LatestStatus(StreamJob):
    """Upsert each delivery's `latest_status` into `statuses`. Scans may arrive out of order."""

    columns = STATUS_COLUMNS
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.statuses = UpsertTable(
            spark,
            f"{out_dir}/statuses",
            "delivery_id bigint, delivery_status string, last_scanned_at timestamp_ntz, "
            "scans bigint, ever_failed boolean, recovered boolean",
            key="delivery_id",
            revision="scans",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latest_status(stream)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.statuses.read()


class LateScans(StreamJob):
    """Maintain daily scan counts in `days` and route late-arriving scans to `late_scans`.

    A scan is late if it is more than `allowed_lateness` older than the latest scan of any earlier
    export. Spark's built-in watermark would drop these rows and depend on batch boundaries, so the
    job stores the maximum scan time per export instead. Exports must arrive in order.
    """

    columns = SCAN_SCHEMA.names

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        allowed_lateness: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, out_dir)
        self.allowance = allowed_lateness
        self.pulls = self._table("pulls", "export_date date, scanned_at timestamp_ntz")
        self.late_scans = self._table("late_scans", SCAN_SCHEMA)
        self.days = self._table(
            "days",
            "scan_date date, accepted_scans bigint, accepted_failures bigint, late_scans bigint",
        )

    def _deadlines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update `pulls` and return each export's lateness cutoff (at most one row per day)."""
        max_scan_times = (
            self.pulls.latest(before=batch_id)
            .union(batch_df.select("export_date", "scanned_at"))
            .groupBy("export_date")
            .agg(F.max("scanned_at").alias("scanned_at"))
        )
        prior_exports = Window.orderBy("export_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("scanned_at").over(prior_exports) - F.lit(self.allowance)
        return self.pulls.write(max_scan_times, batch_id).select(
            "export_date", cutoff.alias("deadline")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        scans = batch_df.join(
            F.broadcast(self._deadlines(batch_df, batch_id)), "export_date"
        )
        is_late = null_to_false(F.col("scanned_at") < F.col("deadline"))
        counts = (
            clean_values(scans, ["delivery_status"])
            .groupBy(F.col("scanned_at").cast("date").alias("scan_date"))
            .agg(
                F.count_if(~is_late).alias("accepted_scans"),
                F.count_if(~is_late & is_failed()).alias("accepted_failures"),
                F.count_if(is_late).alias("late_scans"),
            )
        )
        totals = merge_counts(self.days.latest(before=batch_id), counts, ["scan_date"])
        run_concurrently(
            self.spark,
            partial(
                self.late_scans.write,
                scans.filter(is_late).select(*batch_df.columns),
                batch_id,
            ),
            partial(self.days.write, totals, batch_id),
        )

    def result(self) -> DataFrame:
        return self.days.latest()

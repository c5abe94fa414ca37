"""Incremental table loads from incoming exports. Every step is safe to retry after a failure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from parcelscope.functions.dates import month_start
from parcelscope.jobs.intake import RowCountError
from parcelscope.operators.cleaning import clean_values, get_latest_versions
from parcelscope.operators.joins import (
    join_null_safe,
    build_key_range_predicate,
    with_join_hint,
)
from parcelscope.operators.measures import sum_or_zero
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.operators.trends import monthly_kpis
from parcelscope.schema import DELIVERY_SCHEMA, EXPORT_COLUMNS, fields_of, record
from parcelscope.sources.filesystem import read_text_file, write_text_file
from parcelscope.sources.versions import VersionedTable
from parcelscope.workspace import materialize, stage


def _distinct_days(df: DataFrame, date_col: Column) -> list[str | None]:
    """Collect the distinct dates in `date_col`, oldest first.

    The result size is bounded by the date range. Dates are collected as strings because a
    mistyped year may not survive a round trip through Python.
    """
    days = df.select(date_col.alias("day")).distinct()
    rows = days.select(F.unix_date("day"), F.col("day").cast("string")).collect()
    return [text for _, text in sorted(rows, key=lambda row: row[0] or 0)]


def _as_dates(days: Sequence[str | None]) -> list[Column]:
    return [F.lit(day).cast("date") for day in days if day]


class IncrementalLoader:
    """Append-only loader that inserts new deliveries from daily exports, with an audit ledger.

    Version 0 of `deliveries` is the initial snapshot. Each load writes a version to `deliveries`
    and then to `ledger`. The ledger acts as the commit log: rows from an uncommitted load are not
    visible in the table and are overwritten by the next load.
    """

    _LEDGER_SCHEMA = (
        "export_date date, rows_read bigint, inserted bigint, already_stored bigint, "
        "repeated bigint, table_rows bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = record(**fields_of(DELIVERY_SCHEMA), export_date=DateType())
        self._rows = VersionedTable(spark, f"{folder}/deliveries", schema)
        self._ledger = VersionedTable(spark, f"{folder}/ledger", self._LEDGER_SCHEMA)

    def start_from(self, deliveries: DataFrame) -> None:
        """Write the initial snapshot if it does not exist."""
        if 0 not in self._rows.versions():
            self._rows.write(deliveries, 0)

    def table(self) -> DataFrame:
        """Return the committed deliveries. `export_date` identifies each row's source export."""
        return self._rows.appended(before=self._next_load())

    def ledger(self) -> DataFrame:
        """Return one row per loaded export, with counts by outcome and the resulting table size."""
        return self._ledger.appended()

    def pending_pulls(self, raw: DataFrame) -> list[str]:
        """Return the export dates in `raw` that are not yet in the ledger, oldest first."""
        pending = raw.join(self.ledger(), "export_date", "left_anti")
        return _distinct_days(pending, F.col("export_date"))

    def load(self, raw: DataFrame, steps: int = 1) -> None:
        """Load pending exports in `steps` batches. A failure loses at most the current batch."""
        pending = self.pending_pulls(raw)
        for step in range(steps):
            batch_dates = pending[
                len(pending) * step // steps : len(pending) * (step + 1) // steps
            ]
            if batch_dates:
                self._load(
                    raw.filter(F.col("export_date").isin(_as_dates(batch_dates)))
                )
        expected = self.ledger().agg(F.max("table_rows")).first()[0]
        actual = self.table().count()
        if expected not in (None, actual):
            raise RowCountError(
                f"the ledger records {expected} rows but the table has {actual}"
            )

    def _next_load(self) -> int:
        return max(self._ledger.versions(), default=0) + 1

    def _load(self, scans: DataFrame) -> None:
        version, target = self._next_load(), self.table()
        in_range = build_key_range_predicate(scans, "delivery_id")
        new_rows = deduplicate(
            scans, ["delivery_id"], ["export_date", "source_seq"]
        ).join(target.filter(in_range).hint("merge"), "delivery_id", "left_anti")
        inserted = self._rows.write(
            clean_values(new_rows.select(*target.columns)), version
        )

        scan_counts = scans.groupBy("delivery_id", "export_date").agg(
            F.count("*").alias("rows_read")
        )
        initial_rows = self._rows.read(self._rows.versions(before=1)).filter(in_range)
        initial_ids = initial_rows.select("delivery_id", F.lit(True).alias("was_there"))
        counts = (
            union_tables(
                scan_counts.join(initial_ids.hint("merge"), "delivery_id", "left"),
                inserted.select("export_date", F.lit(1).alias("inserted")),
            )
            .groupBy("export_date")
            .agg(
                sum_or_zero("rows_read").alias("rows_read"),
                sum_or_zero("inserted").alias("inserted"),
                sum_or_zero(F.when(F.col("was_there"), F.col("rows_read"))).alias(
                    "already_stored"
                ),
            )
        )
        # An unpartitioned window is safe here: there is one row per export date in this batch.
        cumulative_inserts = F.sum("inserted").over(Window.orderBy("export_date"))
        entries = counts.withColumns(
            {
                "repeated": F.col("rows_read")
                - F.col("inserted")
                - F.col("already_stored"),
                "table_rows": target.agg(F.count("*")).scalar() + cumulative_inserts,
            }
        )
        self._ledger.write(entries, version)


def merge_export(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert the latest version of each exported delivery into `target`, replacing entire rows.

    `action` is `inserted`, `updated`, `unchanged`, or `kept` for rows absent from the export.
    Both sides are unique on `delivery_id` before the join, so there is no key skew.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select("delivery_id", F.struct(*EXPORT_COLUMNS[1:]).alias(name))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_values(target, "old")
        .join(pack_values(get_latest_versions(raw), "new"), "delivery_id", "full")
        .select(
            "delivery_id", F.coalesce(new, old).alias("row"), action.alias("action")
        )
        .select("delivery_id", "row.*", "action")
    )


class MergedDeliveries:
    """Table holding the latest exported version of each delivery, maintained by upserts.

    Each merge writes a full snapshot as a new version, so readers never see a partial update.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = record(**fields_of(DELIVERY_SCHEMA), action=StringType())
        self._versions = VersionedTable(spark, folder, schema)

    def start_from(self, deliveries: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist."""
        if not self._versions.versions():
            self._versions.write(deliveries, 0)

    def table(self) -> DataFrame:
        """Return the current snapshot, with each row's `action` from the latest merge."""
        return self._versions.latest()

    def merge(self, raw: DataFrame) -> None:
        """Upsert an export. Idempotent except for the `action` column."""
        version = max(self._versions.versions(), default=0) + 1
        self._versions.write(merge_export(self.table(), raw), version)


class MonthlyKpis:
    """Materialized `monthly_kpis` table, partitioned by ship month."""

    _SCHEMA = (
        "region string, carrier string, total_deliveries bigint, delivered bigint, otif bigint, "
        "failures bigint, ship_month date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def table(self) -> DataFrame:
        """Return the stored KPIs, excluding placeholder rows for empty months."""
        kpis = self._spark.read.schema(self._SCHEMA).parquet(self._folder)
        non_empty = kpis.filter(F.col("total_deliveries") > 0)
        return non_empty.select("ship_month", *kpis.columns[:-1])

    def start_from(self, deliveries: DataFrame) -> None:
        """Build the table unless a previous build has completed."""
        if read_text_file(self._spark, f"{self._folder}/_built") is None:
            self.rebuild(deliveries)

    def rebuild(self, deliveries: DataFrame) -> None:
        """Recompute and overwrite all monthly partitions."""
        self._write(monthly_kpis(deliveries), "static")
        write_text_file(self._spark, f"{self._folder}/_built", "")

    def refresh(self, deliveries: DataFrame, raw: DataFrame) -> list[str | None]:
        """Overwrite the old and new partitions of exported deliveries and return those months.

        `deliveries` must be the pre-merge table, so refresh before merging the export. Months are
        fully recomputed rather than adjusted by deltas, which makes the refresh idempotent.
        """
        input_cols = [
            name
            for name in EXPORT_COLUMNS
            if name not in ("order_id", "distance_miles")
        ]
        incoming = stage(get_latest_versions(raw).select(*input_cols))
        existing = deliveries.select(*input_cols)
        incoming_ids = with_join_hint(incoming.select("delivery_id"))
        candidates = existing.filter(build_key_range_predicate(incoming, "delivery_id"))
        replaced = candidates.join(incoming_ids, "delivery_id", "left_semi")
        affected_months = _distinct_days(
            incoming.union(replaced), month_start("ship_date")
        )
        unchanged = self._within(existing, affected_months).join(
            incoming_ids, "delivery_id", "left_anti"
        )
        kpis = materialize(monthly_kpis(unchanged.union(incoming)))
        self._write(self._covering(kpis, affected_months), "dynamic")
        return affected_months

    def _covering(self, kpis: DataFrame, months: Sequence[str | None]) -> DataFrame:
        """Add a row of zeros per empty month, as dynamic overwrite skips partitions with no rows."""
        months_df = self._spark.tvf.explode(F.lit(months).cast("array<date>")).toDF(
            "ship_month"
        )
        empty_months = join_null_safe(months_df, kpis, ["ship_month"], "left_anti")
        return union_tables(kpis, empty_months).fillna(0)

    @staticmethod
    def _within(deliveries: DataFrame, months: Sequence[str | None]) -> DataFrame:
        """Filter to `months`. The lower bound on `ship_date` is pushed down to skip older files."""
        ship_date = F.col("ship_date")
        dates = _as_dates(months)
        in_months = (
            (ship_date >= dates[0]) & month_start(ship_date).isin(dates)
            if dates
            else F.lit(False)
        )
        return deliveries.filter(
            in_months | ship_date.isNull() if None in months else in_months
        )

    def _write(self, kpis: DataFrame, overwrite_mode: str) -> None:
        writer = kpis.hint("rebalance", "ship_month").write.partitionBy("ship_month")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self._folder, "overwrite"
        )

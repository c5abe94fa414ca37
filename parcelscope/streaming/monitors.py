"""Streaming jobs that maintain metrics: daily KPIs, failure cost, alerts and hotspots.

Each micro-batch is aggregated and merged into the stored totals without reprocessing earlier scans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_start
from parcelscope.functions.numbers import safe_ratio
from parcelscope.functions.outcomes import is_failed
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.diagnostics import rank_hotspots
from parcelscope.operators.finance import failure_cost
from parcelscope.operators.measures import (
    failure_counts,
    failure_rate_pct,
    first_attempt_pct,
    otif_pct,
    aggregate_counts,
)
from parcelscope.operators.relational import deduplicate
from parcelscope.schema import DATE_COLUMNS, MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN
from parcelscope.sources.results import RESULT_SCHEMAS
from parcelscope.sources.versions import UpsertTable
from parcelscope.streaming.job import FirstScanJob, StreamJob, merge_counts

_SCAN_COLUMNS = ("delivery_id", "source_seq", "delivery_status")


class DailyKpis(FirstScanJob):
    """Maintain first-attempt, OTIF and failure rates per ship date and region in `kpis`."""

    columns = (*_SCAN_COLUMNS, "region", *DATE_COLUMNS, "order_complete")

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.kpis = self._table(
            "kpis",
            "ship_date date, region string, total_deliveries bigint, delivered bigint, "
            "otif bigint, failures bigint, first_attempt_pct double, otif_pct double, "
            "failure_rate_pct double",
        )

    def absorb_deliveries(self, deliveries: DataFrame, batch_id: int) -> None:
        keys = ["ship_date", "region"]
        totals = merge_counts(
            self.kpis.latest(before=batch_id), aggregate_counts(deliveries, keys), keys
        )
        rates = totals.select("*", first_attempt_pct(), otif_pct(), failure_rate_pct())
        self.kpis.write(rates, batch_id)

    def result(self) -> DataFrame:
        return self.kpis.latest().drop("delivered", "otif", "failures")


class RunningFailureCost(FirstScanJob):
    """Maintain the running cost of failed deliveries per carrier and scan month in `costs`."""

    columns = (*_SCAN_COLUMNS, "carrier", REASON_COLUMN, "scanned_at")

    def __init__(self, spark: SparkSession, out_dir: str, rate_card: DataFrame) -> None:
        super().__init__(spark, out_dir)
        self.rate_card = rate_card
        self.costs = self._table(
            "costs",
            "carrier string, scan_month date, failures bigint, failure_cost decimal(22,2)",
        )

    def absorb_deliveries(self, deliveries: DataFrame, batch_id: int) -> None:
        keys = ["carrier", "scan_month"]
        failed_df = deliveries.filter(is_failed()).withColumn(
            "scan_month", month_start("scanned_at")
        )
        costs = failure_cost(failed_df, self.rate_card, keys).select(
            *keys, "failures", "failure_cost"
        )
        self.costs.write(
            merge_counts(self.costs.latest(before=batch_id), costs, keys), batch_id
        )

    def result(self) -> DataFrame:
        return self.costs.latest()


class FailureAlerts(FirstScanJob):
    """Maintain `alerts` for sliding windows where a carrier's failure rate reaches `alert_pct`.

    Windows start every midnight and span `days` days of scan time. They never close, so late scans
    still count and can retract an alert. Windows are aggregated from the counts in `daily`.
    """

    columns = (*_SCAN_COLUMNS, "carrier", "scanned_at")

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        days: int = 7,
        alert_pct: int = 30,
        min_rows: int = MIN_ROWS,
    ) -> None:
        super().__init__(spark, out_dir)
        self.days = days
        self.alert_pct = alert_pct
        self.min_rows = min_rows
        counts_ddl = "total_deliveries bigint, failures bigint"
        self.daily = self._table(
            "daily", f"carrier string, scan_date date, {counts_ddl}"
        )
        self.alerts = self._table(
            "alerts",
            f"carrier string, window_start date, {counts_ddl}, failure_rate double",
        )

    def absorb_deliveries(self, deliveries: DataFrame, batch_id: int) -> None:
        keys = ["carrier", "scan_date"]
        dated_df = deliveries.withColumn("scan_date", F.col("scanned_at").cast("date"))
        totals = merge_counts(
            self.daily.latest(before=batch_id), failure_counts(dated_df, keys), keys
        )
        self.alerts.write(
            self._standing_alerts(self.daily.write(totals, batch_id)), batch_id
        )

    def _standing_alerts(self, daily_counts: DataFrame) -> DataFrame:
        total = F.col("total_deliveries")
        failures = F.col("failures")
        return (
            daily_counts.withColumn("age", F.explode(F.lit(list(range(self.days)))))
            .groupBy(
                "carrier", F.date_sub("scan_date", F.col("age")).alias("window_start")
            )
            .agg(
                F.sum(total).alias("total_deliveries"),
                F.sum(failures).alias("failures"),
            )
            .filter(
                (total >= self.min_rows) & (100 * failures >= self.alert_pct * total)
            )
            .withColumn("failure_rate", safe_ratio(failures, total))
        )

    def result(self) -> DataFrame:
        return self.alerts.latest()


class LiveHotspots(StreamJob):
    """Rank the worst region and carrier pairs in `ranking`, handling out-of-order corrections.

    Each delivery is counted using its scan with the highest `source_seq`. That scan is stored in
    `outcomes` so that a correction can retract its contribution to the counts in `pairs`.
    """

    columns = (*_SCAN_COLUMNS, *PAIR_COLUMNS)

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.outcomes = UpsertTable(
            spark,
            f"{out_dir}/outcomes",
            "delivery_id bigint, source_seq bigint, region string, carrier string, failed boolean",
            key="delivery_id",
            revision="source_seq",
        )
        self.pairs = self._table(
            "pairs",
            "region string, carrier string, total_deliveries bigint, failures bigint",
        )
        self.ranking = self._table("ranking", RESULT_SCHEMAS["failure_hotspots"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_scans = clean_values(
            deduplicate(batch_df, ["delivery_id"], [F.desc("source_seq")])
        )
        updates_df = self.outcomes.upsert(
            latest_scans.select(
                "delivery_id", "source_seq", *PAIR_COLUMNS, is_failed().alias("failed")
            ),
            batch_id,
        )
        deltas = self._changes(
            self.outcomes.read(before=batch_id, keys=updates_df), updates_df
        )
        totals = merge_counts(self.pairs.latest(before=batch_id), deltas, PAIR_COLUMNS)
        pair_counts = self.pairs.write(
            totals.filter(F.col("total_deliveries") > 0), batch_id
        )
        self.ranking.write(rank_hotspots(pair_counts), batch_id)

    @staticmethod
    def _changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return count deltas: +1 for each new or updated outcome, -1 for each superseded one."""

        def nest_outcome(outcomes: DataFrame, name: str) -> DataFrame:
            return outcomes.select(
                "delivery_id", F.struct(*outcomes.columns[1:]).alias(name)
            )

        def build_delta(outcome: Column, sign: Column) -> Column:
            return F.struct(
                *[outcome[name].alias(name) for name in PAIR_COLUMNS],
                sign.cast("long").alias("total_deliveries"),
                F.when(outcome["failed"], sign)
                .otherwise(0)
                .cast("long")
                .alias("failures"),
            )

        old, new = F.col("old"), F.col("new")
        deltas = F.array(
            build_delta(new, F.lit(1)), build_delta(old, -old.isNotNull().cast("int"))
        )
        return (
            nest_outcome(updates_df, "new")
            .join(nest_outcome(existing_df, "old"), "delivery_id", "left")
            .filter(old.isNull() | (new["source_seq"] > old["source_seq"]))
            .select(F.inline(deltas))
        )

    def result(self) -> DataFrame:
        return self.ranking.latest()

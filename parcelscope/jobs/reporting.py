"""Jobs that build diagnostics and report tables from the clean table or a raw export."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import diagnostics, selections, uploads
from parcelscope.operators.cleaning import clean_export, cleaning_audit
from parcelscope.operators.dashboard import kpi_cards
from parcelscope.operators.hotspots import severity_scale
from parcelscope.operators.lead_times import lead_time_stats
from parcelscope.operators.relational import (
    union_tables,
    preview,
    require_columns,
    apply_slicers,
)
from parcelscope.schema import (
    DELIVERY_SCHEMA,
    EXPORT_COLUMNS,
    HOTSPOT_COUNT,
    MIN_ROWS,
    PAIR_COLUMNS,
    REASON_COLUMN,
)
from parcelscope.session import run_concurrently
from parcelscope.sources import csv_files, filesystem, results
from parcelscope.sources.tables import publish

_log = logging.getLogger(__name__)

REPORT_TABLES = (
    "raw_preview",
    "cleaning_audit",
    "kpi_cards",
    "headline",
    "failure_hotspots",
    "root_cause_breakdown",
    "lead_time_stats",
)


def _publish_all(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(publish, table, f"{out_dir}/{name}") for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def _build_result_tables(
    cells: DataFrame, min_rows: int = MIN_ROWS, k: int = HOTSPOT_COUNT
) -> dict[str, DataFrame]:
    return {
        "failure_hotspots": diagnostics.failure_hotspots(
            cells, PAIR_COLUMNS, min_rows, k
        ),
        "root_cause_breakdown": diagnostics.root_cause_breakdown(cells),
        "lead_time_stats": lead_time_stats(cells),
    }


def run_diagnostics(
    spark: SparkSession, source: DataFrame | str, out_dir: str
) -> DataFrame:
    """Save hotspots, root causes, lead times and the headline, and return the saved headline.

    `source` is the clean table or the path to it as CSV. It is scanned once and remains
    registered as `deliveries` for ad hoc SQL queries.
    """
    deliveries = (
        csv_files.read_deliveries(spark, source) if isinstance(source, str) else source
    )
    diagnostics.register_deliveries(deliveries)
    cells = diagnostics.diagnostic_cells(deliveries)
    run_concurrently(
        spark,
        lambda: results.save_results(spark, _build_result_tables(cells), out_dir),
        lambda: results.save_headline(
            diagnostics.headline(cells), f"{out_dir}/headline"
        ),
    )
    if _log.isEnabledFor(logging.INFO):
        saved = results.load_results(spark, out_dir)
        row_counts = run_concurrently(spark, *[table.count for table in saved.values()])
        _log.info(
            "saved diagnostics to %s, with rows %s",
            out_dir,
            dict(zip(saved, row_counts)),
        )
    return results.load_headline(spark, f"{out_dir}/headline")


def publish_sliced_diagnostics(
    deliveries: DataFrame,
    views: DataFrame,
    out_dir: str,
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Publish the four diagnostic tables for all slicer views and return the saved headlines."""
    tables = selections.sliced_diagnostics(deliveries, views, min_rows, k)
    return _publish_all(tables, out_dir)["headline"]


def publish_report(
    raw: DataFrame,
    deliveries: DataFrame,
    out_dir: str,
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Publish one table per report sheet and return the table names and written row counts.

    Existing versions of these tables are overwritten. Other contents of `out_dir` are preserved.
    """

    def publish_export_sheets() -> dict[str, DataFrame]:
        # Compute the preview's upper bound from the sort column so the scan can skip other files.
        max_seq = preview(raw.select("source_seq")).agg(F.max("source_seq")).scalar()
        head_rows = raw.filter(F.col("source_seq") <= max_seq).select(
            "source_seq", *EXPORT_COLUMNS
        )
        sheets = {
            "raw_preview": preview(head_rows),
            "cleaning_audit": cleaning_audit(raw),
        }
        return _publish_all(sheets, out_dir)

    def publish_diagnostic_sheets() -> dict[str, DataFrame]:
        cells = diagnostics.diagnostic_cells(deliveries)
        summary_tables = {
            "kpi_cards": kpi_cards(cells, min_rows),
            "headline": diagnostics.headline(cells, min_rows),
        }
        return _publish_all(
            summary_tables | _build_result_tables(cells, min_rows, k), out_dir
        )

    return union_tables(
        *[
            table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for published in run_concurrently(
                raw.sparkSession, publish_export_sheets, publish_diagnostic_sheets
            )
            for name, table in published.items()
        ]
    )


class _ExportRun:
    """Shared ingestion for export jobs, with stage completion markers that make them resumable.

    CSV records are written once to `records`, partitioned by verdict. The `verdict=malformed` and
    `verdict=bad_id` partitions are the quarantine. `record_counts` has the row count per verdict.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, out_dir: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._format = file_format
        self._out_dir = out_dir
        if file_format == "csv":
            require_columns(csv_files.read_header(spark, path), EXPORT_COLUMNS)
        else:
            require_columns(self._table().columns, ["source_seq", *EXPORT_COLUMNS])

    def _table(self) -> DataFrame:
        return self._spark.read.format(self._format).load(self._path)

    def scans(self) -> DataFrame:
        """Return the export's parseable scan records. For CSV exports, `clean` must run first."""
        if self._format != "csv":
            return self._table().select("source_seq", *EXPORT_COLUMNS)
        columns = [
            "source_seq long",
            *[f"{name} string" for name in (*EXPORT_COLUMNS, "verdict")],
        ]
        records = self._spark.read.schema(", ".join(columns)).parquet(
            f"{self._out_dir}/records"
        )
        return records.filter(F.col("verdict") == uploads.OK).drop("verdict")

    def deliveries(self) -> DataFrame:
        """Read the clean table from storage."""
        return self._spark.read.schema(DELIVERY_SCHEMA).parquet(
            f"{self._out_dir}/clean"
        )

    def clean(self) -> None:
        """Run the first stage: quarantine unparseable records and write the clean table."""
        if self._format == "csv":
            records = csv_files.read_export_records(self._spark, self._path).withColumn(
                "line_text", F.when(F.col("verdict") != uploads.OK, F.col("line_text"))
            )
            records_dir = f"{self._out_dir}/records"
            counts = (
                publish(records, records_dir, ["verdict"]).groupBy("verdict").count()
            )
            csv_files.write_csv(counts, f"{self._out_dir}/record_counts")
            for verdict, count in counts.filter(
                F.col("verdict") != uploads.OK
            ).collect():
                _log.warning(
                    "%d records are quarantined in %s/verdict=%s",
                    count,
                    records_dir,
                    verdict,
                )
        publish(clean_export(self.scans()), f"{self._out_dir}/clean")

    def finish(
        self, *downstream_stages: Callable[[], None], settings: object = None
    ) -> None:
        """Run `clean` and the downstream stages, resuming from the first incomplete stage.

        A stage is marked complete only after its last write. Markers hold the export fingerprint,
        plus `settings` for downstream stages, so changing either reruns the affected stages.
        """
        fingerprint = filesystem.fingerprint(self._spark, self._path)
        markers = {self.clean: fingerprint} | dict.fromkeys(
            downstream_stages, f"{fingerprint} settings={settings!r}"
        )
        pending = {}
        for stage, expected in markers.items():
            marker_path = f"{self._out_dir}/_finished/{stage.__name__}"
            if (
                pending
                or filesystem.read_text_file(self._spark, marker_path) != expected
            ):
                pending[stage] = marker_path
                filesystem.write_text_file(self._spark, marker_path, "")
            else:
                _log.info("stage %s is already finished", stage.__name__)
        for stage, marker_path in pending.items():
            stage()
            filesystem.write_text_file(self._spark, marker_path, markers[stage])


def export_to_findings(
    spark: SparkSession, export_path: str, out_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Clean an export, run diagnostics and format the findings, in three resumable stages.

    Each stage reads only the previous stage's saved output. A restart skips completed stages and
    reruns the rest from scratch. Unparseable CSV records are quarantined and counted.
    """
    run = _ExportRun(spark, export_path, file_format, out_dir)
    results_dir = f"{out_dir}/results"
    report_dir = f"{out_dir}/report"

    def diagnose() -> None:
        run_diagnostics(spark, run.deliveries(), results_dir)

    def report() -> None:
        headline = results.load_headline(spark, f"{results_dir}/headline")
        hotspots = results.load_results(spark, results_dir)["failure_hotspots"]
        run_concurrently(
            spark,
            partial(
                publish, diagnostics.format_findings(headline), f"{report_dir}/findings"
            ),
            partial(publish, severity_scale(hotspots), f"{report_dir}/hotspots"),
        )

    run.finish(diagnose, report)
    return spark.read.schema("item string, display string").parquet(
        f"{report_dir}/findings"
    )


def read_report_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a published report in long format: one row per metric value, with its dimensions."""
    tables = {name: spark.read.parquet(f"{out_dir}/{name}") for name in REPORT_TABLES}

    def unpivot_metrics(name: str, table: DataFrame) -> DataFrame:
        id_cols = [
            column
            for column in table.columns
            if column in (*PAIR_COLUMNS, REASON_COLUMN)
        ]
        metrics = [
            F.col(column).cast("double")
            for column in table.columns
            if column not in id_cols
        ]
        long_df = table.select(*id_cols, *metrics).unpivot(
            id_cols, None, "figure", "value"
        )
        return long_df.withColumn("table_name", F.lit(name))

    headline = tables["headline"].withColumnsRenamed(
        {
            **{f"worst_combo_{name}": name for name in PAIR_COLUMNS},
            "top_failure_cause": REASON_COLUMN,
        }
    )
    return union_tables(
        *[
            unpivot_metrics(name, df.agg(F.count("*").alias("row_count")))
            for name, df in tables.items()
        ],
        *[
            unpivot_metrics(name, tables[name])
            for name in ("kpi_cards", *results.RESULT_SCHEMAS)
        ],
        unpivot_metrics(
            "headline",
            headline.select("total_records", "first_attempt_pct", "otif_pct"),
        ),
        unpivot_metrics(
            "headline", headline.select(*PAIR_COLUMNS, "worst_combo_failure_rate")
        ),
        unpivot_metrics(
            "headline", headline.select(REASON_COLUMN, "top_failure_cause_pct")
        ),
    ).select("table_name", "figure", *PAIR_COLUMNS, REASON_COLUMN, "value")


def export_to_report(
    spark: SparkSession,
    export_path: str,
    out_dir: str,
    file_format: str = "parquet",
    regions: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Publish an export's seven report tables and `findings`, and return `read_report_figures`.

    Diagnostics are filtered to `regions`, if given; the clean table, preview and audit always cover
    the full export. Interrupted runs resume, and changing the settings does not rerun cleaning.
    """
    run = _ExportRun(spark, export_path, file_format, out_dir)

    def sheets() -> None:
        filtered_deliveries = apply_slicers(run.deliveries(), region=regions)
        publish_report(run.scans(), filtered_deliveries, out_dir, min_rows, k)
        headline = spark.read.parquet(f"{out_dir}/headline")
        publish(diagnostics.format_findings(headline), f"{out_dir}/findings")

    run.finish(sheets, settings=(list(regions), min_rows, k))
    return read_report_figures(spark, out_dir)

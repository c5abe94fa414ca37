"""Save and load diagnostics: three CSV tables and headline metrics as `key=value` lines."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.labels import empty_to_null
from parcelscope.session import run_concurrently
from parcelscope.sources.csv_files import read_csv, write_csv

RESULT_SCHEMAS = {
    "failure_hotspots": (
        "rank int, region string, carrier string, total_deliveries bigint, failures bigint, "
        "failure_rate_pct double"
    ),
    "root_cause_breakdown": (
        "rank int, failure_reason_code string, failure_count bigint, pct_of_failures double"
    ),
    "lead_time_stats": (
        "carrier string, avg_lead_time_days double, stdev_lead_time_days double, "
        "n_deliveries bigint"
    ),
}

HEADLINE_TYPES = {
    "first_attempt_pct": "double",
    "otif_pct": "double",
    "total_records": "bigint",
    "worst_combo_region": "string",
    "worst_combo_carrier": "string",
    "worst_combo_failure_rate": "double",
    "top_failure_cause": "string",
    "top_failure_cause_pct": "double",
}


def save_results(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each named table as CSV under `folder`, overwriting existing output."""
    write_actions = [
        partial(write_csv, df, f"{folder}/{name}", keep_empty_text=True)
        for name, df in tables.items()
    ]
    run_concurrently(spark, *write_actions)


def load_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the three saved diagnostic tables with their declared schemas."""
    return {
        name: read_csv(spark, f"{folder}/{name}", schema, keep_empty_text=True)
        for name, schema in RESULT_SCHEMAS.items()
    }


def _encode(value: Column) -> Column:
    """Encode a value on one line, as JSON if it is empty, multiline or starts with a quote."""
    json_string = F.regexp_replace(F.to_json(F.array(value)), r"\A\[|\]\z", "")
    return F.coalesce(
        F.when(value.rlike(r'\A\z|\A"|[\r\n]'), json_string), value, F.lit("")
    )


def _decode(text: Column) -> Column:
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")[0]
    return F.when(text.startswith('"'), decoded).otherwise(empty_to_null(text))


def save_headline(figures: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one `key=value` line per column, leaving nulls empty."""
    lines = [
        F.concat(F.lit(f"{name}="), _encode(F.col(name).cast("string")))
        for name in figures.columns
    ]
    figures.select(F.explode(F.array(*lines))).write.mode("overwrite").text(path)


def load_headline(spark: SparkSession, path: str) -> DataFrame:
    """Load headline metrics as one typed row. Blank lines are skipped; values may contain `=`."""
    parts = F.split("value", "=", 2)
    entries = spark.read.text(path).select(
        F.trim(parts[0]).alias("key"), _decode(F.get(parts, 1)).alias("value")
    )
    return entries.agg(
        *[
            F.max(F.when(F.col("key") == key, F.col("value")))
            .cast(data_type)
            .alias(key)
            for key, data_type in HEADLINE_TYPES.items()
        ]
    )

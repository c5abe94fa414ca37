"""Parsing and validation of depot CSV uploads, whose headers and data quality vary by file.

Spark's CSV reader assumes one schema for all files and tolerates invalid quoting, so lines are
validated here as rows of (`file_name`, `line_no`, `line_text`). Headers are joined to the lines
without moving a whole file into one partition, so a very large upload is still spread across tasks.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.csv_text import split_fields
from parcelscope.functions.labels import empty_to_null
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.joins import join_summary
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.schema import EXPORT_COLUMNS, ID_COLUMNS

OK = "ok"
MALFORMED = "malformed"
BAD_ID = "bad_id"
SKIPPED = "skipped"

_BOM = "\N{BYTE ORDER MARK}"
_ID_PATTERN = r"\A *[0-9]{1,18} *\z"


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, field count (`width`) and export column indices (`places`)."""
    header = F.regexp_replace(F.min_by("line_text", "line_no"), rf"\A{_BOM}", "")
    column_names = F.transform(
        split_fields(F.col("header")),
        lambda name: F.translate(name, string.ascii_uppercase, string.ascii_lowercase),
    )
    indices = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in EXPORT_COLUMNS]
    )
    # Filter on the highest header line number first to avoid sorting the text of every line.
    max_header_line = (
        lines.groupBy("file_name").agg(F.min("line_no").alias("top")).agg(F.max("top"))
    )
    return (
        lines.filter(F.col("line_no") <= max_header_line.scalar())
        .groupBy("file_name")
        .agg(header.alias("header"))
        .withColumn("names", column_names)
        .select(
            "file_name",
            "header",
            F.array_size("names").alias("width"),
            indices.alias("places"),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict` and the eleven export columns, matched by header name, to each line.

    Headers, repeated headers and empty lines are `skipped`. A line is `malformed`, with null
    values, if it or its header has invalid quoting or their field counts differ. It is `bad_id`
    if its delivery ID is not a number of up to 18 digits. Values are not cleaned.
    """
    line, header = F.col("line_text"), F.col("header")
    is_skipped = (
        (line == "") | (line == header) | (line == F.concat(F.lit(_BOM), header))
    )
    # Without `explode`, Spark would re-evaluate the split for each use in a downstream filter.
    parsed = (
        join_summary(lines, _parse_file_headers(lines), ["file_name"])
        .withColumn(
            "fields", F.explode(F.array(F.when(~is_skipped, split_fields(line))))
        )
        .withColumn(
            "fields", F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
        )
    )
    values = {
        name: empty_to_null(F.get("fields", F.col("places")[index]))
        for index, name in enumerate(EXPORT_COLUMNS)
    }
    verdict = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("fields").isNull(), MALFORMED)
        .when(values["delivery_id"].rlike(_ID_PATTERN), OK)
        .otherwise(BAD_ID)
    )
    return parsed.withColumns(values).select(
        *lines.columns, verdict.alias("verdict"), *values
    )


def get_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the valid lines as a raw table, with file name and line number for ordering."""
    return classified.filter(F.col("verdict") == OK).select(
        "file_name", "line_no", *EXPORT_COLUMNS
    )


def route_lines(classified: DataFrame) -> DataFrame:
    """Assign each line a target `table`: `raw`, `quarantine` or `skipped`.

    `line_text` is set to null for valid lines because it duplicates the parsed values.
    """
    is_valid = F.col("verdict") == OK
    is_skipped = F.col("verdict") == SKIPPED
    table = F.when(is_valid, "raw").when(is_skipped, SKIPPED).otherwise("quarantine")
    return classified.withColumns(
        {"line_text": F.when(~is_valid, F.col("line_text")), "table": table}
    )


def count_lines_by_file(classified: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by `verdict`."""
    verdicts = {
        "skipped": SKIPPED,
        "accepted": OK,
        "malformed": MALFORMED,
        "bad_id": BAD_ID,
    }
    return classified.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *[
            F.count_if(F.col("verdict") == value).alias(name)
            for name, value in verdicts.items()
        ],
    )


def deduplicate_deliveries(classified: DataFrame) -> DataFrame:
    """Keep and clean the first valid line per delivery, ordered by file name and line number.

    `file_name` and `line_no` identify the source line; `scans` counts the delivery's valid lines.
    """
    ids = {
        name: F.when(F.col(name).rlike(_ID_PATTERN), F.trim(name).cast("long"))
        for name in ID_COLUMNS
    }
    scans = get_accepted_rows(classified).withColumns(ids)
    counts = scans.groupBy("delivery_id").agg(F.count("*").alias("scans"))
    lineage_columns = ["file_name", "line_no"]
    first_scans = deduplicate(scans, ["delivery_id"], lineage_columns).join(
        counts, "delivery_id"
    )
    return clean_values(first_scans.select(*EXPORT_COLUMNS, *lineage_columns, "scans"))


def build_file_audit(classified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `count_lines_by_file` with the accepted count split into `kept` and `repeated`."""
    delivery_counts = deliveries.groupBy("file_name").agg(F.count("*").alias("kept"))
    audit = (
        count_lines_by_file(classified)
        .join(delivery_counts, "file_name", "left")
        .fillna({"kept": 0})
    )
    return audit.withColumn("repeated", F.col("accepted") - F.col("kept")).drop(
        "accepted"
    )


def combine_exports(raw: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Union the ERP scans with uploads from `get_accepted_rows`, keeping values as raw strings.

    `position` is the row order within a file, or within the ERP export, which has no file name.
    """
    string_columns = [F.col(name).cast("string") for name in EXPORT_COLUMNS]
    return union_tables(
        uploaded.withColumnRenamed("line_no", "position"),
        raw.select(F.col("source_seq").alias("position"), *string_columns),
    )

"""Lossless CSV readers and writers for exports, clean tables and extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from parcelscope.functions.columns import ColumnLike
from parcelscope.functions.labels import empty_to_null
from parcelscope.functions.numbers import parse_whole_number
from parcelscope.operators.ranking import renumber_consecutively
from parcelscope.operators.relational import conform_columns
from parcelscope.operators.uploads import BAD_ID, MALFORMED, OK
from parcelscope.schema import (
    BI_SCHEMA,
    DELIVERY_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_HEADER,
    record,
)
from parcelscope.session import get_shuffle_partitions
from parcelscope.sources.csv_records import read_records

# By default Spark trims values, escapes quotes with a backslash and drops U+0000.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain newlines, so most readers cannot split a file and each must fit in one task.
_ROWS_PER_FILE = 1_000_000

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in order.
_ORDERED_FILE_LIMIT = 100_000

# An empty field always reads as null. A different null marker lets `""` read as an empty string.
_UNUSED_NULL_MARKER = "\x00null\x00"


def write_csv(df: DataFrame, path: str, keep_empty_text: bool = False) -> None:
    """Write UTF-8 CSV files with a header and ISO dates, overwriting existing output.

    Nulls are written as empty fields. So are empty strings, unless `keep_empty_text` is set, which
    writes them as `""`.
    """
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        emptyValue='""' if keep_empty_text else "",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read `write_csv` output, one task per file. Fail if a header or value violates `schema`.

    Use `read_records` for external files, which may be arbitrarily large or malformed.
    """
    null_marker = _UNUSED_NULL_MARKER if keep_empty_text else ""
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=null_marker, enforceSchema=False
    )
    return reader.schema(schema).csv(path, multiLine=True, mode="FAILFAST")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first CSV file at `path`."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def write_export(df: DataFrame, path: str, order_by: ColumnLike | None = None) -> None:
    """Write the eleven export columns of raw or clean rows with the ERP's header.

    With `order_by`, records are globally sorted when the files are read in name order.
    """
    if order_by is not None:
        if get_shuffle_partitions(df.sparkSession) > _ORDERED_FILE_LIMIT:
            df = df.repartitionByRange(
                _ORDERED_FILE_LIMIT, order_by
            ).sortWithinPartitions(order_by)
        else:
            df = df.orderBy(order_by)
    write_csv(conform_columns(df, EXPORT_HEADER), path)


def read_written_export(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read `write_export` output using the column names and types of `schema`."""
    export_schema = record(
        **{EXPORT_HEADER[field.name]: field.dataType for field in schema}
    )
    return read_csv(spark, path, export_schema).toDF(*schema.names)


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every export record with its source metadata, `verdict` and eleven string columns.

    A record with invalid quoting or the wrong field count is marked `malformed` and has null
    values. One whose delivery ID is not an integer is marked `bad_id`. `source_seq` has gaps.
    """
    records = read_records(spark, path, list(EXPORT_HEADER.values()))
    values = {
        name: empty_to_null(F.get("fields", i)) for i, name in enumerate(EXPORT_COLUMNS)
    }
    validation_status = (
        F.when(F.col("fields").isNull(), MALFORMED)
        .when(parse_whole_number(values["delivery_id"], "bigint").isNull(), BAD_ID)
        .otherwise(OK)
    )
    return records.withColumns({"verdict": validation_status, **values}).drop("fields")


def _build_record_error(message: str) -> Column:
    return F.raise_error(
        F.format_string(f"%s, line %d: {message}", "file_name", "line_no")
    )


def _require_well_formed(records: DataFrame) -> DataFrame:
    is_well_formed = F.when(
        F.col("verdict") == MALFORMED, _build_record_error("malformed record")
    ).otherwise(True)
    return records.filter(is_well_formed)


def read_raw_export(spark: SparkSession, path: str, gapless: bool = True) -> DataFrame:
    """Read an export as raw strings. A malformed record fails the job with its file and line.

    `source_seq` numbers the records in file order from 1. Cleaning needs only their relative
    order, so it can disable `gapless` to save a pass and a shuffle.
    """
    raw_df = _require_well_formed(read_export_records(spark, path)).select(
        "source_seq", *EXPORT_COLUMNS
    )
    return renumber_consecutively(raw_df, "source_seq") if gapless else raw_df


def _cast_or_raise(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == StringType():
        return text
    if field.dataType == DateType():
        parsed = F.when(
            text.rlike(r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    else:
        parsed = parse_whole_number(text, field.dataType.simpleString())
    validated = F.coalesce(parsed, _build_record_error(f"unreadable {field.name}"))
    return F.when(text.isNotNull(), validated).alias(field.name)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read clean deliveries from CSV. A malformed record, number or date fails the job."""
    return _require_well_formed(read_export_records(spark, path)).select(
        *map(_cast_or_raise, DELIVERY_SCHEMA)
    )


def bi_extract(deliveries: DataFrame) -> DataFrame:
    """Cast deliveries to the BI schema: three dates, an integer distance and strings otherwise."""
    return deliveries.select(
        *[F.col(field.name).try_cast(field.dataType) for field in BI_SCHEMA]
    )


def publish_bi_extract(deliveries: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the `bi_extract` and read it back as a BI tool would."""
    write_export(bi_extract(deliveries), path)
    return read_written_export(deliveries.sparkSession, path, BI_SCHEMA)

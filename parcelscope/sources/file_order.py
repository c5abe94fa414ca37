"""Recover the order of records in text files, which Spark's readers do not preserve."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.operators.joins import join_summary

SPLIT_COLUMNS = ["_file", "_split_start"]


def with_split_metadata(records: DataFrame) -> DataFrame:
    """Add the file path and split offset to each record of a batch or streaming file scan."""
    return records.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
    )


def with_row_positions(records: DataFrame) -> DataFrame:
    """Add `_place`, a row index that is consecutive within each split and stable across actions.

    Each action would otherwise replan the scan and might pack splits into partitions differently.
    Going through the underlying JVM RDD pins the partitioning without materializing any rows.
    """
    indexed_jdf = records.withColumn("_place", F.monotonically_increasing_id())._jdf
    spark = records.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(indexed_jdf.rdd(), indexed_jdf.schema()),
        spark,
    )


def file_name() -> Column:
    """Extract the source file name from the path added by `with_split_metadata`."""
    # The path is a URI: decode percent escapes, but keep plus signs literal.
    encoded_name = F.replace(
        F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_name).alias("file_name")


def to_line_table(lines: DataFrame) -> DataFrame:
    """Convert lines from `with_split_metadata` to rows of `file_name`, `line_no` and `line_text`.

    Each split is read sequentially by one task, so the lines are not shuffled and only one row per
    split is sorted and materialized.
    """
    indexed_lines = with_row_positions(lines)
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    offset = F.sum(F.count("*")).over(file_window) - F.max("_place")
    return join_summary(
        indexed_lines,
        indexed_lines.groupBy(*SPLIT_COLUMNS).agg(offset.alias("_shift")),
        SPLIT_COLUMNS,
    ).select(
        file_name(),
        (F.col("_place") + F.col("_shift")).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files directly under `folder` as numbered lines."""
    return to_line_table(with_split_metadata(spark.read.text(folder)))

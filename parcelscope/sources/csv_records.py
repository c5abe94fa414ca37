"""A parallel, lossless reader for external CSV files that parses consistently at any file size.

Lines end with LF or CRLF, in any mix. Each line is a record unless a quoted value spans lines: a
line with an odd number of quotes is merged with the lines up to the next such line, if together
they form a valid record. An unmatched quote therefore invalidates only its own line. Only the
lines to be merged are shuffled, and a record may cross an input split boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.csv_text import (
    has_odd_quotes,
    split_fields,
    strip_carriage_return,
)
from parcelscope.operators.joins import with_join_hint
from parcelscope.operators.ranking import with_running_totals
from parcelscope.sources.file_order import (
    SPLIT_COLUMNS,
    file_name,
    with_split_metadata,
    with_row_positions,
)
from parcelscope.workspace import materialize, stage

# Unbalanced quotes further apart than this count as separate errors, and both lines are reported.
MAX_RECORD_LINES = 10_000


def _is_header(record: Column, header: Sequence[str]) -> Column:
    header_pattern = ",".join(f'"?\\Q{name}\\E"?' for name in header)
    return record.rlike(f"\\A(?i)\N{BYTE ORDER MARK}?{header_pattern}\r?\\z")


def _compute_split_stats(indexed_lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Compute each split's line number offsets and collect its lines with unbalanced quotes."""
    line, position = F.col("value"), F.col("_place")
    opens_quote = split_fields(F.concat(line, F.lit('"'))).isNotNull()
    closes_quote = split_fields(
        F.concat(F.lit('"'), strip_carriage_return(line))
    ).isNotNull()
    quote_info = F.struct(
        position.alias("place"),
        opens_quote.alias("opens"),
        closes_quote.alias("closes"),
    )
    splits = indexed_lines.groupBy(*SPLIT_COLUMNS).agg(
        F.count("*").alias("size"),
        F.max(position).alias("last"),
        F.min(F.when(_is_header(line, header), position))
        .eqNullSafe(F.min(position))
        .alias("headed"),
        F.sort_array(F.collect_list(F.when(has_odd_quotes(line), quote_info))).alias(
            "odd_lines"
        ),
    )
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    splits = splits.withColumns(
        {
            "to_line_no": F.sum("size").over(file_window) - F.col("last"),
            "odd_before": F.sum(F.size("odd_lines")).over(file_window)
            - F.size("odd_lines"),
        }
    )
    splits = stage(with_running_totals(splits, SPLIT_COLUMNS, {"end": F.col("size")}))
    header_mismatch = (
        splits.filter("_split_start = 0 AND NOT headed").select("_file").first()
    )
    if header_mismatch:
        raise ValueError(
            f"{header_mismatch[0]}: the header does not conform to {','.join(header)}"
        )
    return splits.withColumn("to_source_seq", F.col("end") - F.col("last"))


def _assemble_multiline_records(
    lines: DataFrame, splits: DataFrame, width: int
) -> DataFrame | None:
    """Return valid multiline records with their `last` line, or None if there are no candidates."""
    ordinal = F.col("odd_before") + F.col("index")
    unbalanced_lines = splits.select(
        "*", F.posexplode("odd_lines").alias("index", "line")
    ).select(
        "_file",
        F.struct(
            (F.col("line.place") + F.col("to_source_seq")).alias("seq"), "line"
        ).alias("odd"),
        F.explode(F.array(ordinal - 1, ordinal)).alias("gap"),
    )
    spans = unbalanced_lines.groupBy("_file", "gap").agg(
        F.min("odd").alias("top"), F.max("odd").alias("bottom")
    )
    line_count = F.col("bottom.seq") - F.col("top.seq") + 1
    candidate_lines = materialize(
        spans.filter(line_count.between(2, MAX_RECORD_LINES))
        .filter("top.line.opens AND bottom.line.closes")
        .select(
            "gap", F.explode(F.sequence("top.seq", "bottom.seq")).alias("source_seq")
        )
    )
    if candidate_lines.isEmpty():
        return None

    sorted_lines = F.sort_array(F.collect_list(F.struct("source_seq", "value")))[
        "value"
    ]
    valid_records = materialize(
        lines.join(with_join_hint(candidate_lines), "source_seq")
        .groupBy("_file", "gap")
        .agg(
            *[F.min(name).alias(name) for name in ("source_seq", "line_no")],
            F.max("source_seq").alias("last"),
            F.array_join(sorted_lines, "\n").alias("value"),
        )
        .filter(
            F.array_size(split_fields(strip_carriage_return(F.col("value")))) == width
        )
    )
    # If a line both ends one valid record and starts another, pair quotes from the file's start.
    adjacent_span = F.explode(F.array(F.col("gap") - 1, F.col("gap") + 1)).alias("gap")
    overlapping_spans = valid_records.filter(F.col("gap") % 2 == 0).select(
        "_file", adjacent_span
    )
    return materialize(
        valid_records.join(overlapping_spans, ["_file", "gap"], "left_anti")
    )


def read_records(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read all records at `path`, skipping headers (including repeated ones) and empty lines.

    Returns `source_seq` (increasing in file name order, with gaps), `file_name`, `line_no`,
    `line_text` and `fields`, which is null if the quoting is invalid or the field count does not
    match `header`. Raises `ValueError` if a file starts with a different header.
    """
    indexed_lines = with_row_positions(
        with_split_metadata(spark.read.text(path, lineSep="\n"))
    )
    splits = _compute_split_stats(indexed_lines, header)
    offsets = with_join_hint(
        splits.select(*SPLIT_COLUMNS, "to_source_seq", "to_line_no")
    )
    position_columns = [
        (F.col("_place") + F.col(f"to_{name}")).alias(name)
        for name in ("source_seq", "line_no")
    ]
    lines = indexed_lines.join(offsets, SPLIT_COLUMNS).select(
        "_file", *position_columns, "value"
    )

    multiline_records = _assemble_multiline_records(lines, splits, len(header))
    if multiline_records is not None:
        merged_lines = multiline_records.select(
            F.explode(F.sequence("source_seq", "last")).alias("source_seq")
        )
        single_line_records = lines.join(
            with_join_hint(merged_lines), "source_seq", "left_anti"
        )
        lines = single_line_records.unionByName(multiline_records.select(lines.columns))

    text, fields = F.col("line_text"), F.col("fields")
    # Without `explode`, Spark would re-parse the record for each reference in a downstream filter.
    return (
        lines.withColumn("line_text", strip_carriage_return(F.col("value")))
        .filter((text != "") & ~_is_header(text, header))
        .withColumn("fields", F.explode(F.array(split_fields(text))))
        .withColumn("fields", F.when(F.array_size(fields) == len(header), fields))
        .select("source_seq", file_name(), "line_no", "line_text", "fields")
    )

"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelscope.schema import TABLE_SCHEMAS
from parcelscope.session import get_partition_count

# Each table's primary key: its first column, or the first two for `export_lines`.
_ROW_KEYS = {name: schema.names[:1] for name, schema in TABLE_SCHEMAS.items()}
_ROW_KEYS["export_lines"] = ["file_name", "line_no"]


def load_table(
    spark: SparkSession, data_dir: str, name: str, all_cores: bool = False
) -> DataFrame:
    """Load the input table `name` from the file or directory `<data_dir>/<name>.parquet`.

    Set `all_cores` for expensive per-row work. It repartitions a table that has too few splits to
    use the available cores; large tables already have enough splits and are not shuffled.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if all_cores and 2 * get_partition_count(df) <= parallelism:
        return df.repartition(parallelism, *_ROW_KEYS[name])
    return df


def load_deliveries(
    spark: SparkSession, data_dir: str, all_cores: bool = False
) -> DataFrame:
    """Load the typed deliveries table, with one row per delivery."""
    return load_table(spark, data_dir, "deliveries", all_cores)


def load_scans(
    spark: SparkSession, data_dir: str, all_cores: bool = False
) -> DataFrame:
    """Load the raw ERP export, with one row per scan."""
    return load_table(spark, data_dir, "raw_export", all_cores)


def publish(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back.

    Output is partitioned by `split_by`. Each partition directory can be read as its own table.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import get_partition_count


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="parcelscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/parcelscope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Materialize an aggregate that will be regrouped repeatedly in a loop.

    If adaptive query execution reduces it to one partition, `coalesce(1)` exposes that to the
    planner and eliminates the loop's shuffles. A larger aggregate stays distributed.
    """
    checkpoint_df = materialize(df)
    return (
        checkpoint_df.coalesce(1)
        if get_partition_count(checkpoint_df) == 1
        else checkpoint_df
    )


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the shared directory and read it back to truncate its lineage.

    A checkpoint inherits its plan's size estimate, which grows rapidly with iterative joins.
    Parquet files have a known size, so Spark can still choose suitable join strategies.
    """
    path = create_unique_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

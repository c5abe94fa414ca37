"""Helpers for building document keys and for filtering and deduplicating documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.llm.staging import stage_to_storage
from parcelscope.operators.joins import with_join_hint

# Sentinel used in place of a null id in joins and comparisons.
NULL_ID_KEY = 2**63 - 1

# Composite key that identifies a document. Both columns are non-null.
DOC_KEY = ["doc_key", "text_key"]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def id_to_key(id_col: str) -> Column:
    """Convert an id column to a non-null key, replacing nulls with `NULL_ID_KEY`."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID_KEY))


def key_to_id(key_col: str) -> Column:
    """Convert a key column back to a nullable id. Inverse of `id_to_key`."""
    return F.when(F.col(key_col) != NULL_ID_KEY, F.col(key_col))


def doc_key() -> list[Column]:
    """Return the `DOC_KEY` column expressions, derived from `doc_id` and `text`."""
    return [
        id_to_key("doc_id").alias("doc_key"),
        F.xxhash64(null_to_empty("text")).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and a non-null `text` for every row."""
    return docs.select(*doc_key(), null_to_empty("text").alias("text"))


def _select_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key(), F.struct("*").alias("row"))


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `keys`."""
    return (
        _select_keyed_rows(docs)
        .join(keys.select(DOC_KEY), DOC_KEY, "left_anti")
        .select("row.*")
    )


def keep_one_per_key(
    docs: DataFrame, all_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of `docs` per `DOC_KEY` in `keys_to_keep`. `all_keys` holds every row's key.

    Usually few rows are dropped, so this anti-joins on their keys, which avoids shuffling the texts
    if those keys are small enough to broadcast. Among rows with the same id and text, it keeps the
    one whose other columns sort first as a string. That requires a shuffle, before which each task
    deduplicates its own partition.
    """
    keep_flags = keys_to_keep.select(*DOC_KEY, F.lit(True).alias("listed"))
    key_counts = all_keys.groupBy(*DOC_KEY).count().join(keep_flags, DOC_KEY, "left")
    should_drop = F.col("listed").isNull()
    has_duplicates = F.col("count") > 1
    affected_keys = stage_to_storage(key_counts.filter(should_drop | has_duplicates))

    keyed_rows = _select_keyed_rows(docs)
    if not affected_keys.filter(has_duplicates).isEmpty():
        tiebreaker = F.col("row").dropFields("text").cast("string")
        row_number = F.row_number().over(
            Window.partitionBy(*DOC_KEY).orderBy(tiebreaker)
        )
        keyed_rows = keyed_rows.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
    keys_to_drop = with_join_hint(affected_keys.filter(should_drop).select(DOC_KEY))
    return keyed_rows.join(keys_to_drop, DOC_KEY, "left_anti").select("row.*")

"""Predefined corpus jobs `(spark, data_dir) -> DataFrame` over a directory of tables.

When an operator returns text, its plan reports digests to make runs easy to compare. Each `.sql`
file in this package defines the expected result of the plan with the same name, in DuckDB SQL.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.decontamination import find_contamination
from parcelscope.llm.documents import load, null_to_empty
from parcelscope.llm.exact_dedup import DigestIndex
from parcelscope.llm.html_extraction import extract_main_text, train_extractor
from parcelscope.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from parcelscope.llm.line_dedup import remove_common_lines
from parcelscope.llm.packing import pack_best_fit
from parcelscope.llm.sharding import write_shards
from parcelscope.llm.simhash import near_duplicate_groups
from parcelscope.llm.substring_dedup import remove_repeated_spans
from parcelscope.llm.tokenization import tokenize_and_chunk
from parcelscope.workspace import create_unique_path


def sql_statement(plan: Callable[..., DataFrame]) -> str:
    """Read the reference SQL query for a plan."""
    return Path(__file__).with_name(f"{plan.__name__}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return whether a row's id is in the 25% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on labelled documents outside the holdout set."""
    return train_language_model(docs.filter(~is_held_out()))


def _with_text_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Select the document to keep per distinct text, using the `index_dir` index or a new one."""
    return DigestIndex(spark, index_dir).add(load(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents."""
    return _with_text_digest(remove_common_lines(load(spark, data_dir, "documents")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that already appear in an earlier document."""
    deduplicated = remove_repeated_spans(load(spark, data_dir, "documents"))
    return _with_text_digest(deduplicated.drop("spans"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sharding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Write documents to shuffled shards of equal row counts and return their shard assignments."""
    docs = load(spark, data_dir, "documents")
    sharded = write_shards(docs, out_dir or create_unique_path(spark, "shards"), shards)
    text = null_to_empty("record.text")
    return sharded.select(
        "record.doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk an offset in a sequence of at most 1,024 tokens."""
    return pack_best_fit(
        tokenize_and_chunk(load(spark, data_dir, "documents"), keep_ids=False)
    )

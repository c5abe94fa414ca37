"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last only filter rows and preserve the input columns, regardless of their names.
In every stage, null text is treated as empty, text is never truncated, null IDs sort last, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm.decontamination import drop_contaminated
from parcelscope.llm.documents import load
from parcelscope.llm.exact_dedup import DigestIndex
from parcelscope.llm.language_id import filter_by_language
from parcelscope.llm.packing import pack_best_fit
from parcelscope.llm.plans import fit_language_model
from parcelscope.llm.simhash import drop_near_duplicates
from parcelscope.llm.staging import stage_to_storage
from parcelscope.llm.tokenization import tokenize_and_chunk


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or no identifiable language.

    The model is trained on the documents' own `lang` labels. Unlabelled rows are classified like
    any other; if all labels are null, only texts without letters are dropped. Rows are not
    deduplicated.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical or differ only in whitespace.

    Keeps the longest text, breaking ties by smallest ID. Null and blank texts all compare equal.
    """
    return DigestIndex(spark).keep_new(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact or near duplicates.

    Texts without words form a single cluster. Ties on ID are broken by a hash of the text.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Duplicate rows are kept or dropped together. Null and empty texts never match on either side,
    and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 1,024-token sequences.

    Null or empty text yields a single EOS token. Equal-length chunks are packed in input order.
    """
    return pack_best_fit(tokenize_and_chunk(docs, keep_ids=False))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs

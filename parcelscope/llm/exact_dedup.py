"""Exact deduplication against a persistent index of text digests."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.documents import (
    DOC_KEY,
    doc_key,
    key_to_id,
    keep_one_per_key,
    null_to_empty,
)
from parcelscope.llm.staging import stage_to_storage
from parcelscope.operators.joins import join_salted
from parcelscope.session import get_shuffle_partitions
from parcelscope.sources.filesystem import read_text_file, write_text_file
from parcelscope.workspace import create_unique_path


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text` with ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """Persistent index mapping each text digest seen so far to its canonical document.

    The index is a Parquet table at `path`, bucketed and sorted by digest, so sort-merge joins
    shuffle only the incoming batch regardless of index size. The number of `buckets` is fixed at
    creation and defaults to the session's shuffle partition count. Later sessions can reopen the
    index by path. Add one batch at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self.path = path or create_unique_path(spark, "digest-index")
        stored_buckets = read_text_file(spark, f"{self.path}/buckets.txt")
        self.buckets = int(stored_buckets or buckets or get_shuffle_partitions(spark))
        if not stored_buckets:
            write_text_file(spark, f"{self.path}/buckets.txt", str(self.buckets))

        # Use an absolute location: the catalog resolves relative paths against the warehouse.
        metadata_uri = spark.read.text(f"{self.path}/buckets.txt").inputFiles()[0]
        location = unquote(metadata_uri).removesuffix("buckets.txt") + "digests"
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} "
            "(digest BINARY, keeper STRUCT<doc_key: BIGINT, text_key: BIGINT>) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Return the current index: each `digest` and its canonical document key, `keeper`."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows of `digests` whose `digest` is not in the index."""
        return digests.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in `docs` and return the deduplication result for every row.

        Texts that differ only in ASCII whitespace are duplicates, so null, empty and blank texts
        all match. An already indexed text keeps its canonical document. For a new text, the row
        with the most code points is kept, with ties broken by smallest id, nulls last. The
        operation is idempotent: retrying a batch changes nothing and returns the same result.

        Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with the same digest), `kept`
        and `text_sha256`. Rows with identical id and text are each counted and get the same result.
        Other columns are ignored, and empty input produces empty output.
        """
        digests, groups = self._enter(docs)
        return join_salted(digests, groups, ["digest"]).select(
            key_to_id("doc_key").alias("doc_id"),
            key_to_id("keeper.doc_key").alias("keep_id"),
            "group_size",
            (F.struct(*DOC_KEY) == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """Index the batch as in `add` and return its canonical rows, one per document key."""
        digests, groups = self._enter(docs)
        return keep_one_per_key(docs, digests, groups.select("keeper.*"))

    def _enter(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        text = null_to_empty("text")
        digests = stage_to_storage(
            docs.select(
                *doc_key(),
                F.length(text).alias("size"),
                text_digest(text).alias("digest"),
            )
        )
        canonical = F.min(F.struct((-F.col("size")).alias("shortness"), *DOC_KEY))
        groups = stage_to_storage(
            digests.groupBy("digest").agg(
                canonical.dropFields("shortness").alias("best"),
                F.count("*").alias("group_size"),
            )
        )
        new_entries = self.unseen(groups).select("digest", "best")
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)
        return digests, stage_to_storage(
            groups.drop("best").join(self.entries().hint("merge"), "digest")
        )

"""Read-only sharded lookup structures, distributed to the tasks that query them.

A shard is a small set of named NumPy arrays of bounded size. If the total size is within the
session's `spark.sql.autoBroadcastJoinThreshold`, all shards are broadcast. Otherwise, each shard is
shuffled only to the tasks that have rows for it. Both strategies produce the same results.
"""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.staging import stage_to_storage, compute_total
from parcelscope.operators.joins import with_join_hint

Arrays = dict[str, np.ndarray]

# Parquet is read in batches of thousands of rows, so each shard is stored as many small rows.
_CHUNK_BYTES = 4096


def _serialize_arrays(shard_id: int, arrays: Arrays) -> pa.Table:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    payload = buffer.getvalue()
    offsets = range(0, len(payload), _CHUNK_BYTES)
    chunks = [payload[offset : offset + _CHUNK_BYTES] for offset in offsets]
    return pa.table(
        {"shard": [shard_id] * len(chunks), "start": offsets, "chunk": chunks}
    )


def _deserialize_arrays(chunks: pa.Table) -> Arrays:
    return dict(
        np.load(io.BytesIO(b"".join(chunks.sort_by("start")["chunk"].to_pylist())))
    )


def rows_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (shard id, row indices) pair for each distinct value in `shard_ids`."""
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(order, starts[1:]))


class ShardedArrays:
    """Arrays built by applying `build_fn` to each `shard` of `rows`, staged to shared storage.

    The caller must ensure that each shard's rows fit in a single task's memory.
    """

    def __init__(self, rows: DataFrame, build_fn: Callable[[pa.Table], Arrays]) -> None:
        def build_shard(key, group):
            return _serialize_arrays(key[0].as_py(), build_fn(group))

        schema = "shard long, start long, chunk binary"
        self._stored = stage_to_storage(
            rows.groupBy("shard").applyInArrow(build_shard, schema)
        )
        self.size = compute_total(self._stored, F.length("chunk"))

    def broadcast(self) -> Broadcast | None:
        """Broadcast all shards keyed by id, or return None if they exceed the size threshold."""
        spark = self._stored.sparkSession
        if (
            self.size
            > spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        ):
            return None
        chunks = self._stored.toArrow()
        shards = rows_by_shard(chunks["shard"].to_numpy())
        return spark.sparkContext.broadcast(
            {
                shard_id: _deserialize_arrays(chunks.take(idx))
                for shard_id, idx in shards
            }
        )

    def probe(
        self,
        probes: DataFrame,
        lookup_fn: Callable[[Arrays | None, pa.Table], pa.Table],
        schema: str,
        cost: Column,
        task_cost: int,
    ) -> DataFrame:
        """Apply `lookup_fn` to the rows of `probes` and their `shard`'s arrays (None if missing).

        If the shards are too large to broadcast, probes are deduplicated and skewed shards are
        salted so that the total `cost` per salt is close to `task_cost`. Each shard is replicated
        once per salt value.
        """
        broadcast_shards = self.broadcast()

        def probe_broadcast(batches):
            for batch in batches:
                for shard_id, idx in rows_by_shard(batch["shard"].to_numpy()):
                    rows = pa.table(batch.take(idx))
                    yield from lookup_fn(
                        broadcast_shards.value.get(shard_id), rows
                    ).to_batches()

        def probe_cogroup(rows, chunks):
            return lookup_fn(_deserialize_arrays(chunks) if len(chunks) else None, rows)

        if broadcast_shards:
            return probes.mapInArrow(probe_broadcast, schema)

        salt_counts = probes.groupBy("shard").agg(
            F.ceil(F.sum(cost) / task_cost).alias("lanes")
        )
        skewed = with_join_hint(
            stage_to_storage(salt_counts.filter(F.col("lanes") > 1))
        )
        n_salts = F.coalesce("lanes", F.lit(1))
        salt = F.pmod(F.xxhash64(*probes.columns), n_salts).alias("lane")
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("for_lane")
        salted = (
            probes.distinct()
            .join(skewed, "shard", "left")
            .select(*probes.columns, salt)
        )
        replicas = self._stored.join(skewed, "shard", "left").select(
            F.col("shard").alias("for_shard"), all_salts, "start", "chunk"
        )
        cogrouped = salted.groupBy("shard", "lane").cogroup(
            replicas.groupBy("for_shard", "for_lane")
        )
        return cogrouped.applyInArrow(probe_cogroup, schema)

"""Tokenize documents and split them into chunks that fit the maximum sequence length."""

import os
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from parcelscope.llm.batches import (
    is_space,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_lists,
    pack_texts,
    concat_ranges,
    slice_batches,
    unpack_texts,
)
from parcelscope.llm.documents import null_to_empty
from parcelscope.llm.memory import releasing_memory

# A task's word cache is cleared once it exceeds this many words or token ids.
_REMEMBERED_WORDS = 1 << 19
_REMEMBERED_IDS = 1 << 22

_TEXT_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets that no token can span.

    A boundary occurs where ASCII whitespace follows a character known not to be whitespace, or
    where a comma or period follows a lowercase ASCII letter.
    """
    is_ascii_space = is_space(data)
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    maybe_space = is_ascii_space.copy()
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_ascii_space[1:] & ~maybe_space[:-1]) | (
        is_punctuation[1:] & is_lowercase[:-1]
    )
    return is_boundary


class Encoder:
    """Tokenizer wrapper that produces the same ids, several times faster for plain byte-level BPE.

    Such a tokenizer never merges across word boundaries, so a text's ids are the concatenation of
    its words' ids, and each distinct word can be encoded once and cached.
    """

    def __init__(self, definition: str) -> None:
        # Spark gives each task one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int64
        )
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(map(self._is_plain, added_tokens.values()))
            and self._token_bytes.all()
        )
        # Use the system allocator so Arrow can reuse memory freed by NumPy and the tokenizer.
        self._pool = pa.system_memory_pool()
        self._forget()

    @staticmethod
    def _is_plain(token: AddedToken) -> bool:
        is_context_sensitive = token.lstrip or token.rstrip or token.single_word
        return not is_context_sensitive and not re.search(r"[^!-~]|[,.]", token.content)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text])[0].ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in batches, using byte lengths to split the ids by word."""
        data, offsets = unpack_texts(words)
        is_batch_boundary = ~_find_word_boundaries(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(pack_texts(data, offsets[is_batch_boundary]))
        word_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + word_ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words], self._pool)

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any missing words to the cache."""
        positions = pc.index_in(self._words, distinct_words, memory_pool=self._pool)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        is_new = cache_idx < 0
        cache_idx[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(distinct_words.filter(is_new))
        return cache_idx

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return self._encode_each(texts)
        if len(self._words) > _REMEMBERED_WORDS or len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        data, offsets = unpack_texts(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(
            pack_texts(data, word_offsets), memory_pool=self._pool
        )

        cache_idx = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_idx]
        counts = self._bounds[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )


@releasing_memory
def _tokenize_batches(
    batches, definition: Broadcast, capacity: int, end_id: int, keep_ids: bool
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(definition.value)
        ids, doc_offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = lengths_to_parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        stop = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        start = (stop - capacity).clip(min=0)
        chunk_offsets = lengths_to_offsets(stop - start)
        columns = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids_crc32": [
                zlib.crc32(ids[lo:hi]) for lo, hi in pairwise(chunk_offsets.tolist())
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": pack_lists(ids, chunk_offsets)} if keep_ids else {})
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into chunks of up to `capacity` tokens.

    Only a document's first chunk can be partial. Returns `doc_id`, `piece` (zero-based chunk
    index), `start` (token offset), `length`, `ids_crc32` (of the ids as little-endian int32) and,
    if `keep_ids` is set, `ids`. The tokenizer file is read on the driver and broadcast.

    Null or empty text yields only `end_id`. Each row is chunked independently, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")
    tokenize_partition = partial(
        _tokenize_batches,
        definition=docs.sparkSession.sparkContext.broadcast(definition),
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(
        docs["doc_id"].cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if keep_ids else schema
    )

"""Document language identification with a byte-level recurrent network."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED, random_bits, random_fraction
from parcelscope.llm import gru
from parcelscope.llm.batches import (
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches,
    unpack_texts,
)
from parcelscope.llm.documents import null_to_empty
from parcelscope.llm.memory import release_memory
from parcelscope.llm.staging import stage_to_storage
from parcelscope.operators.joins import with_join_hint

UNDETERMINED = "und"

# Window length and batch size for inference, which splits texts into consecutive windows.
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 256, 1024

# Maximum crop length and batch size for training.
_CROP_BYTES, _CROPS_AT_ONCE = 48, 96

_TEXT_BYTES_PER_BATCH = 2 << 20


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return (position, window) tokens for the windows at `starts`, padded beyond `ends`."""
    indices = starts + np.arange(min(width, (ends - starts).max()))[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.int16(gru.PADDING)
    )


def _generate_crop_batches(
    texts: pa.ChunkedArray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random crops and labels indefinitely. A quarter of crops are shortened."""
    data, offsets = unpack_texts(pc.utf8_lower(texts))
    while True:
        indices = rng.integers(len(labels), size=_CROPS_AT_ONCE)
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        lengths = rng.integers(2, 4 * _CROP_BYTES, _CROPS_AT_ONCE).clip(max=_CROP_BYTES)
        lengths = np.minimum(lengths, text_ends - text_starts)
        starts = rng.integers(text_starts, text_ends - lengths + 1)
        yield _build_windows(data, starts, starts + lengths, _CROP_BYTES), labels[
            indices
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Trained GRU weights and the language for each label index."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Classify each byte and pool the results into probabilities of shape (text, language).

        Probabilities are averaged over each text's bytes, excluding ASCII digits, punctuation and
        whitespace, which are language-neutral. Texts are lowercased first.
        """
        data, offsets = unpack_texts(pc.utf8_lower(texts))
        counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_ids = lengths_to_parent_indices(counts)
        starts = offsets[text_ids] + _WINDOW_BYTES * concat_ranges(0, counts)
        ends = offsets[text_ids + 1]
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            tokens = _build_windows(data, starts[batch], ends[batch], _WINDOW_BYTES)
            byte_probs = gru.predict_position_probabilities(self.weights, tokens)
            is_non_ascii = (tokens >= 0x80) & (tokens != gru.PADDING)
            is_informative = is_non_ascii | (
                (tokens >= ord("a")) & (tokens <= ord("z"))
            )
            byte_probs *= is_informative[:, None].astype(byte_probs.dtype)
            np.add.at(pooled, text_ids[batch], byte_probs.sum(axis=0).T)
        return pooled / pooled.sum(axis=1, keepdims=True).clip(min=1e-9)

    def predict(self, text_col: str = "text") -> Column:
        """Return the most likely language of `text_col` as a struct of `lang_pred` and `score`.

        The score is the pooled probability, so for mixed-language text it approximates the dominant
        language's proportion. Ties go to the language that sorts first. Texts that are null or have
        no letters get `und` and 0, as do all texts if the model has no languages.
        """
        label_names = pa.array([UNDETERMINED, *self.languages])

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(label_names)))
            if self.languages:
                has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
                scores[:, 1:] = self.probabilities(texts) * has_letter[:, None]
            fields = [label_names.take(scores.argmax(axis=1)), scores.max(axis=1)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                pa.table({"text": texts}).to_batches(), "text", _TEXT_BYTES_PER_BATCH
            )
            predictions = pa.concat_arrays(
                [predict_batch(batch["text"]) for batch in batches]
            )
            release_memory()
            return predictions

        # Mark the UDF nondeterministic so the optimiser does not rerun it for each referenced field.
        return predict_udf.asNondeterministic()(null_to_empty(text_col))


def train_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = 1_000,
    max_rows: int = 20_000,
    excerpt_chars: int = 512,
    hidden_size: int = 12,
    steps: int = 300,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on a bounded sample of rows with a non-null `lang` and at least one letter in `text`.

    Hash-based sampling selects up to `rows_per_language` rows per language and `max_rows` in total,
    taking `excerpt_chars` code points from a random offset in each text. `hidden_size` is the state
    size per direction; increase it and `steps` when training on dozens of languages.
    """
    text, key_cols = F.col("text"), ["doc_id", "text"]
    valid_docs = labelled_docs.select(
        "doc_id", F.col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    valid_docs = valid_docs.filter(F.col("lang").isNotNull())
    # Downsample each language to about twice its quota first to avoid partition skew.
    fractions = valid_docs.groupBy("lang").agg(
        (2 * rows_per_language / F.count("*")).alias("share")
    )
    num_offsets = F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    start = F.pmod(random_bits(key_cols, seed, "excerpt"), num_offsets).cast("int") + 1
    excerpts = (
        valid_docs.join(with_join_hint(stage_to_storage(fractions)), "lang")
        .withColumn("draw", random_fraction(key_cols, seed, "language sample"))
        .filter((F.col("draw") < F.col("share")) & text.rlike(r"\p{L}"))
        .select(
            "lang", "draw", F.substring(text, start, excerpt_chars).alias("excerpt")
        )
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        excerpts.withColumn("turn", row_number)
        .filter(F.col("turn") <= rows_per_language)
        .orderBy("turn", "lang")
        .limit(max_rows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(languages), hidden_size, rng)
    if len(languages) > 1:
        weights = gru.train(
            weights, _generate_crop_batches(sample["excerpt"], labels, rng), steps
        )
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full `text`.

    See `LanguageModel.predict` for empty texts and ties. Ids are passed through, including nulls
    and duplicates. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if set.

    Texts that are null or have no letters are dropped. Duplicate rows get the same result. If the
    model has no languages and `languages` is None, all other rows are kept.
    """
    if not model.languages and languages is None:
        return docs.filter(null_to_empty("text").rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)
    score = F.col("found.score")
    return (
        docs.select(F.struct("*").alias("row"), model.predict().alias("found"))
        .filter(
            F.col("found.lang_pred").isin(allowed_languages)
            & (score > 0)
            & (score >= min_score)
        )
        .select("row.*")
    )

"""Tests for language identification: GRU gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import gru, plans
from parcelscope.llm.documents import load
from parcelscope.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import get_physical_plan, collect_records, collect_sorted_rows


def make_greek_text(seed, num_words):
    return prose(seed, num_words).translate(str.maketrans("bakelimonu", "βακελιμονυ"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 30), "xx") for n in range(20)] + [
        (n, make_greek_text(n, 30), "el") for n in (1, 2)
    ]
    rows += [(None, None, "zz"), (50, "12", "zz"), (51, make_greek_text(0, 9), None)]
    return train_language_model(documents(spark, rows), steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(*[w.astype(float) for w in gru.init_weights(3, 4, rng)])
    symbols = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    symbols[4:, :2] = gru.PADDING
    _, gradient = gru.loss_and_gradient(weights, symbols, labels)
    for name, weight in weights._asdict().items():
        delta = 1e-6 * rng.normal(size=weight.shape)
        loss_plus, loss_minus = [
            gru.loss_and_gradient(
                weights._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (weight + delta, weight - delta)
        ]
        assert (getattr(gradient, name) * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, 1e-4
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    weights = gru.init_weights(3, 4, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    baseline, changed_start, changed_end = gru.predict_position_probabilities(
        weights, windows
    )[1].T
    assert not np.allclose(baseline, changed_start) and not np.allclose(
        baseline, changed_end
    )
    padded = np.vstack([windows, np.full((5, 3), gru.PADDING)])
    assert np.allclose(
        gru.predict_position_probabilities(weights, padded)[1, :, 0], baseline
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(
        collect_sorted_rows(
            load(spark, medium_dir, "documents").select("doc_id", "lang")
        )
    )
    predictions = collect_records(plans.language_id(spark, medium_dir))
    assert len(predictions) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    lang = F.when(plans.is_held_out(), "leaked").otherwise("en")
    docs = load(spark, small_dir, "documents").withColumn("lang", lang)
    assert plans.fit_language_model(docs).languages == ("en",)


def test_probabilities_are_pooled_over_full_text(model):
    assert model.languages == ("el", "xx")
    mixed_text = f"{make_greek_text(0, 2_000)} {prose(0, 12_000)}"
    (probabilities,) = model.probabilities(pa.array([mixed_text.upper()]))
    assert probabilities == pytest.approx([0.25, 0.75], abs=0.03)


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (6, "12 + 3 = 15 \U0001f600"), (7, "βακε")]
    )
    predictions_df = identify_languages(docs, model)
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    labels = [row[:2] for row in collect_sorted_rows(predictions_df) if row[0] != -5]
    assert labels == [
        *[(1, "und"), (2, "und"), (3, "und"), (4, "xx"), (4, "xx"), (4, "xx")],
        *[(6, "und"), (7, "el"), (2**40, "xx"), (None, "und"), (None, "xx")],
    ]
    filtered_df = filter_by_language(
        docs.filter("doc_id BETWEEN 1 AND 7"), model, languages=["xx"]
    )
    assert (
        filtered_df.dtypes == docs.dtypes
        and collect_sorted_rows(filtered_df.select("doc_id")) == [(4,)] * 3
    )


def test_handles_empty_input_and_untrained_model(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "word"), (2, "?")])
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = train_language_model(empty_df)
    assert collect_sorted_rows(identify_languages(docs, untrained_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, untrained_model).select("doc_id")
    ) == [(1,)]

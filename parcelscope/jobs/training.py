"""Jobs that train a model and save it with its predictions and evaluation metrics."""

import json
from datetime import date

from pyspark.sql import DataFrame

from parcelscope.models.dispatch import DEFAULT_CUTOFF, DispatchModel
from parcelscope.models.forecast import failure_forecast, forecast_errors
from parcelscope.session import run_concurrently
from parcelscope.sources.csv_files import write_csv
from parcelscope.sources.filesystem import write_text_file
from parcelscope.sources.tables import publish


def train_and_score(
    task: DispatchModel, deliveries: DataFrame, out_dir: str
) -> DataFrame:
    """Fit `task` and return its scores for the held-out deliveries.

    Writes to `out_dir` the `model` for later scoring, its `convergence` summary, the `scores`, and
    an `evaluation` comparing the holdout error with the baseline's.
    """
    cells = task.training_cells(deliveries)
    model = task.fit(cells)
    write_text_file(
        cells.sparkSession,
        f"{out_dir}/convergence",
        json.dumps(task.convergence(model)),
    )

    def score_and_evaluate() -> DataFrame:
        scores = publish(
            task.score(model, deliveries.filter(task.held_out())), f"{out_dir}/scores"
        )
        write_csv(task.evaluate(scores, cells), f"{out_dir}/evaluation")
        return scores

    scores, _ = run_concurrently(
        deliveries.sparkSession,
        score_and_evaluate,
        lambda: model.write().overwrite().save(f"{out_dir}/model"),
    )
    return scores.select("delivery_id", *task.outputs)


def publish_forecast(
    deliveries: DataFrame, out_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish the `forecast` starting at `cutoff` and its `evaluation`, and return the forecast."""
    forecast = publish(failure_forecast(deliveries, cutoff), f"{out_dir}/forecast")
    write_csv(forecast_errors(forecast), f"{out_dir}/evaluation")
    return forecast.drop("baseline_deliveries", "baseline_failures")

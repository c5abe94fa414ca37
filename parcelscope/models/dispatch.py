"""Predictions from what is known at dispatch: region, carrier, distance and the promised lead.

All features are categories, so the training rows collapse into weighted cells, and every pass of
the solver reads those instead of the deliveries. Features are hashed: there is no vocabulary to
collect, and a null or unseen label is scored like any other.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import null_to_false
from parcelscope.functions.numbers import band_start
from parcelscope.functions.outcomes import is_failed, lead_time_days, promised_days
from parcelscope.operators.relational import union_tables
from parcelscope.schema import REASON_COLUMN, REASON_CODES
from parcelscope.workspace import materialize

# Train/test split date: models are trained on earlier shipments and evaluated on the rest.
DEFAULT_CUTOFF = date(2023, 10, 1)

# L2 (ridge) penalty on the summed loss. It noticeably shrinks only rare categories' coefficients.
_PENALTY = 10.0


def _build_features() -> dict[str, Column]:
    def to_category(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit("missing"))

    region = to_category(F.col("region"))
    carrier = to_category(F.col("carrier"))
    return {
        "region_feature": region,
        "carrier_feature": carrier,
        "pair_feature": F.concat_ws("|", region, carrier),
        "distance_feature": to_category(band_start("distance_miles", 100)),
        "promise_feature": to_category(promised_days()),
    }


class DispatchModel(ABC):
    """Base class that defines the training data, fitting and evaluation for one prediction target.

    The solver runs until the relative change in loss is below `tolerance`, with no practical
    iteration limit. `hash_buckets` should be much larger than the number of region-carrier pairs.
    """

    metric: str
    outputs: tuple[str, ...]

    # One featureless pseudo-observation per label is added to the training data. This keeps the
    # coefficients finite when a class is missing or there is no history.
    prior_labels: tuple[float, ...]

    def __init__(
        self,
        cutoff: date = DEFAULT_CUTOFF,
        tolerance: float = 1e-4,
        hash_buckets: int = 2**15,
    ) -> None:
        self.cutoff = cutoff
        self.tolerance = tolerance
        self.hash_buckets = hash_buckets

    @abstractmethod
    def label(self) -> Column:
        """Return the label expression. Rows with a null label are excluded from training."""

    @abstractmethod
    def learner(self, **params) -> Estimator:
        """Return the estimator to fit."""

    @abstractmethod
    def scores(self) -> list[Column]:
        """Return the output columns to select from scored deliveries."""

    @abstractmethod
    def errors(self, cells: DataFrame) -> tuple[Column, Column]:
        """Return the model and baseline errors for a row of `scores`, or null where undefined."""

    def influence(self) -> Column:
        """Return the sample weight multiplier for a training row, given its `label`."""
        return F.lit(1)

    def held_out(self) -> Column:
        """Return the predicate that selects the holdout deliveries to score."""
        return F.col("ship_date") >= self.cutoff

    def training_cells(self, deliveries: DataFrame) -> DataFrame:
        """Aggregate pre-cutoff deliveries by features and `label`, with row counts as `weight`."""
        features = _build_features()
        cells = (
            deliveries.filter(F.col("ship_date") < self.cutoff)
            .withColumns({**features, "label": self.label().cast("double")})
            .filter(F.col("label").isNotNull())
            .groupBy(*features, "label")
            .agg(F.count("*").alias("weight"))
        )
        priors = deliveries.sparkSession.tvf.explode(
            F.lit(list(self.prior_labels))
        ).toDF("label")
        return materialize(union_tables(cells, priors.withColumn("weight", F.lit(1))))

    def fit(self, cells: DataFrame) -> PipelineModel:
        """Fit the model on the output of `training_cells`."""
        total_weight = cells.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(_build_features()),
            outputCol="features",
            numFeatures=self.hash_buckets,
        )
        estimator = self.learner(
            weightCol="weight",
            regParam=_PENALTY / total_weight,
            standardization=False,
            tol=self.tolerance,
            maxIter=2**31 - 1,
        )
        weighted_cells = cells.withColumn("weight", F.col("weight") * self.influence())
        return Pipeline(stages=[hasher, estimator]).fit(weighted_cells)

    def convergence(self, model: PipelineModel) -> dict[str, float]:
        """Return convergence statistics for a newly fitted model."""
        summary = model.stages[-1].summary
        return {
            "tolerance": self.tolerance,
            "passes": summary.totalIterations,
            "final_loss": summary.objectiveHistory[-1],
        }

    def score(self, model: PipelineModel, deliveries: DataFrame) -> DataFrame:
        """Score deliveries with a newly fitted model or one loaded by `PipelineModel.load`."""
        scored = model.transform(deliveries.withColumns(_build_features()))
        return scored.select("delivery_id", *self.scores())

    def evaluate(self, scores: DataFrame, cells: DataFrame) -> DataFrame:
        """Return a single row with the mean model error and mean baseline error."""
        model_error, baseline_error = self.errors(cells)
        return scores.filter(baseline_error.isNotNull()).agg(
            F.lit(self.metric).alias("metric"),
            F.count("*").alias("rows_judged"),
            F.avg(model_error).alias("model_error"),
            F.avg(baseline_error).alias("baseline_error"),
        )

    def _label_shares(self, cells: DataFrame) -> Column:
        """Return an array of each label's relative frequency in the training data."""
        frequencies = [
            F.sum(F.when(F.col("label") == label, F.col("weight"))) / F.sum("weight")
            for label in self.prior_labels
        ]
        return F.lit(list(cells.agg(*frequencies).first()))


class FailureRisk(DispatchModel):
    """Predict the probability that a shipment fails. The baseline is the overall failure rate."""

    metric = "log_loss"
    outputs = ("failed", "failure_probability")
    prior_labels = (0.0, 1.0)

    def label(self) -> Column:
        return is_failed()

    def learner(self, **params) -> Estimator:
        return LogisticRegression(family="binomial", **params)

    def scores(self) -> list[Column]:
        probability = vector_to_array(F.col("probability"))[1]
        return [is_failed().alias("failed"), probability.alias("failure_probability")]

    def errors(self, cells: DataFrame) -> tuple[Column, Column]:
        def log_loss(probability: Column) -> Column:
            return -F.log(
                F.when(F.col("failed"), probability).otherwise(1 - probability)
            )

        return log_loss(F.col("failure_probability")), log_loss(
            self._label_shares(cells)[1]
        )


class FailureReason(DispatchModel):
    """Predict the probability of each standard reason code, given a failure.

    The baseline is the overall distribution of reasons. In addition to failures from the cutoff
    onward, those with a missing or nonstandard code are scored to impute their reason.
    """

    metric = "log_loss"
    outputs = ("known_code", "p_address", "p_delay", "p_unavailable")
    prior_labels = (0.0, 1.0, 2.0)

    @staticmethod
    def _code_number(column: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(column) == code, idx)
                for idx, code in enumerate(REASON_CODES)
            ]
        )

    def label(self) -> Column:
        return F.when(is_failed(), self._code_number(REASON_COLUMN))

    def held_out(self) -> Column:
        is_training_row = (
            null_to_false(F.col("ship_date") < self.cutoff) & self.label().isNotNull()
        )
        return is_failed() & ~is_training_row

    def learner(self, **params) -> Estimator:
        return LogisticRegression(family="multinomial", **params)

    def scores(self) -> list[Column]:
        probabilities = vector_to_array(F.col("probability"))
        return [
            F.when(
                F.col(REASON_COLUMN).isin(*REASON_CODES), F.col(REASON_COLUMN)
            ).alias("known_code"),
            *[
                probabilities[idx].alias(name)
                for idx, name in enumerate(self.outputs[1:])
            ],
        ]

    def errors(self, cells: DataFrame) -> tuple[Column, Column]:
        def log_loss(probabilities: Column) -> Column:
            return -F.log(F.get(probabilities, self._code_number("known_code")))

        return log_loss(F.array(*self.outputs[1:])), log_loss(self._label_shares(cells))


class LeadTime(DispatchModel):
    """Predict days from shipping to arrival by fitting the residual from the promised days.

    The promised days are the baseline and are never capped. Training rows get Cauchy weights by
    residual, so typical delays get nearly full weight and outliers like mistyped years almost none.
    """

    metric = "squared_error"
    outputs = ("lead_time_days", "predicted_days")
    prior_labels = (0.0,)

    # Cauchy scale: a row with a residual of this many days gets half weight.
    half_weight_days = 30

    def label(self) -> Column:
        return lead_time_days() - F.coalesce(promised_days(), F.lit(0))

    def influence(self) -> Column:
        return 1 / (1 + (F.col("label") / self.half_weight_days) ** 2)

    def learner(self, **params) -> Estimator:
        return LinearRegression(solver="l-bfgs", **params)

    def scores(self) -> list[Column]:
        predicted_days = F.coalesce(promised_days(), F.lit(0)) + F.col("prediction")
        return [
            lead_time_days().alias("lead_time_days"),
            F.greatest(predicted_days, F.lit(0.0)).alias("predicted_days"),
            promised_days().alias("promised_days"),
        ]

    def errors(self, cells: DataFrame) -> tuple[Column, Column]:
        actual = F.col("lead_time_days")
        return (F.col("predicted_days") - actual) ** 2, (
            F.col("promised_days") - actual
        ) ** 2

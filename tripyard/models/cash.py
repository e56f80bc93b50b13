"""Estimate the probability of cash payment for trips with a missing payment type."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.models.features import TRAIN_CUTOFF_DATE, log_bucket, is_before_cutoff
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import PICKUP
from tripyard.schemas import CARD, CASH, MAX_MILES, YELLOW
from tripyard.sources.dataset import read_trips

_FEATURES = [PICKUP, "hour", "length"]

# L2 regularization strength, expressed as an equivalent number of trips.
_PRIOR = 2.0

# Training must converge to its tolerance. Reaching this limit raises an error.
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class CashModel:
    """Logistic regression on pickup location, pickup hour and trip distance.

    Tip and total amounts are excluded to avoid target leakage: whether a tip is recorded depends on
    the payment type.
    """

    fitted: PipelineModel | None
    cash_share: float

    @classmethod
    def fit(cls, trips: DataFrame) -> CashModel:
        """Train on the ``paid_cash`` label, counting trips per feature combination in one pass."""
        label = F.col("paid_cash").cast("double").alias("label")
        counts = materialize(_with_features(trips).groupBy(*_FEATURES, label).count())
        total, cash = (
            n or 0
            for n in counts.selectExpr("sum(count)", "sum(count * label)").first()
        )
        cash_share = (cash + 1) / (total + 2)
        if cash in (0, total):
            return cls(None, cash_share)

        hasher = FeatureHasher(
            inputCols=_FEATURES, categoricalCols=[PICKUP, "hour"], outputCol="features"
        ).setNumFeatures(2**14)
        regression = LogisticRegression(
            weightCol="count", regParam=_PRIOR / total, standardization=False, tol=1e-4
        ).setMaxIter(_MAX_ITERATIONS)
        pipeline_model = Pipeline(stages=[hasher, regression]).fit(counts)
        if pipeline_model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the cash model did not converge in {_MAX_ITERATIONS} steps"
            )
        return cls(pipeline_model, cash_share)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``cash_probability``, using ``cash_share`` if the training data lacked a class."""
        if self.fitted is None:
            return trips.withColumn("cash_probability", F.lit(self.cash_share))
        probability = vector_to_array(F.col("probability"))[1].alias("cash_probability")
        return self.fitted.transform(_with_features(trips)).select(
            *trips.columns, probability
        )


def estimate_cash_payments(
    trips: DataFrame, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train on card and cash trips before the cutoff, then score the later ones.

    Trips with a null payment type are scored regardless of date.
    """
    payment = F.col("payment_type")
    has_label = payment.isin(CARD, CASH)
    trips = trips.withColumn("paid_cash", F.when(has_label, payment == CASH))
    model = CashModel.fit(trips.filter(has_label & is_before_cutoff(cutoff)))
    scored = model.predict(
        trips.filter(payment.isNull() | (has_label & ~is_before_cutoff(cutoff)))
    )
    return scored.select("row_id", "paid_cash", "cash_probability")


def _with_features(trips: DataFrame) -> DataFrame:
    """Add ``hour`` and ``length``, imputing a typical 2 miles for null or implausible distances."""
    miles = F.expr(
        f"if(trip_distance > 0 AND trip_distance < {MAX_MILES}, trip_distance, 2)"
    )
    return trips.withColumns(
        {"hour": F.hour("pickup_time"), "length": log_bucket(miles, 4) / 4}
    )


def cash_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cash probability for yellow trips from December 2025 on or with no payment type."""
    return estimate_cash_payments(read_trips(spark, data_dir, YELLOW))

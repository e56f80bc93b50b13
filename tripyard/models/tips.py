"""Tip prediction for trips paid by card. Cash tips are not recorded."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.models.features import (
    TRAIN_CUTOFF_DATE,
    GroupEffects,
    is_before_cutoff,
    binned_quantiles,
)
from tripyard.operators.zones import PICKUP
from tripyard.schemas import CARD, YELLOW
from tripyard.sources.dataset import read_trips

# Larger fares and tips are treated as meter errors and excluded from training and scoring.
MAX_AMOUNT = 200


@dataclass(frozen=True)
class TipModel:
    """Model of the tip as a fraction of the fare, adjusted by pickup location.

    Tip rates are medians, so zero-tip trips do not bias every prediction downward.
    """

    usual_share: float
    locations: GroupEffects

    @classmethod
    def fit(cls, trips: DataFrame) -> TipModel:
        """Fit on the output of ``card_trips`` in two passes. Empty input gives a zero tip rate."""
        tip_rates = trips.withColumn(
            "share", F.col("tip_amount") / F.col("fare_amount")
        )
        median_rate = (
            binned_quantiles(tip_rates, [], "share", 0.001, {"median": 0.5})
            .first()
            .median
            or 0.0
        )
        effects = GroupEffects.fit(
            tip_rates, F.col("share") - median_rate, [PICKUP], step=0.001, prior=10
        )
        return cls(median_rate, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_tip`` to trips with a fare."""
        tip_rates = self.locations.add_to(
            trips.withColumn("share", F.lit(self.usual_share)), "share"
        )
        tip = F.expr(f"least(greatest(share * fare_amount, 0), {MAX_AMOUNT})")
        return tip_rates.select(*trips.columns, tip.alias("predicted_tip"))


def card_trips(trips: DataFrame) -> DataFrame:
    """Return trips paid by card whose fare and tip are within bounds."""
    fare = F.col("fare_amount")
    return trips.filter(
        (F.col("payment_type") == CARD)
        & (fare > 0)
        & (fare <= MAX_AMOUNT)
        & F.col("tip_amount").between(0, MAX_AMOUNT)
    )


def predict_later_tips(
    trips: DataFrame, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train on card trips before ``cutoff`` and predict tips for those on or after it."""
    trips = card_trips(trips)
    model = TipModel.fit(trips.filter(is_before_cutoff(cutoff)))
    predictions = model.predict(trips.filter(~is_before_cutoff(cutoff)))
    return predictions.select("row_id", "tip_amount", "predicted_tip")


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted tips for yellow card trips from December 2025 onward."""
    return predict_later_tips(read_trips(spark, data_dir, YELLOW))

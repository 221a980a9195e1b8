"""Predict outage duration from the features available when an outage starts."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.operators.skew import lookup_join
from gridmart.operators.versions import last_per_key
from gridmart.sources.layouts import ARRIVAL_ORDER
from gridmart.sources.storage import materialize

# Shrink each effect towards zero by adding this many pseudo-observations with a zero residual.
_PRIOR_OUTAGES = 5


def _duration_features() -> dict[str, Column]:
    """Return the categorical features that affect repair time, from coarsest to most granular."""
    return {
        "cause": F.lower(F.trim("cause_category")),
        "distributor": F.col("disco"),
        "hour": F.hour("start_datetime"),
        "feeder": F.col("feeder_id"),
    }


@dataclass(frozen=True)
class DurationModel:
    """An additive model of log duration: a global mean plus one effect per feature.

    Null or unseen values have no effect. Effects are stored as DataFrames rather than collected to
    the driver, so the model scales to any number of feeders.
    """

    mean: float | None
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, outages: DataFrame) -> "DurationModel":
        """Fit each feature's effects in turn on the residuals from the preceding features."""
        log_hours = F.ln("duration_hours")
        model = cls(outages.agg(F.avg(log_hours)).first()[0])
        for name, feature in _duration_features().items():
            effect = F.sum(log_hours - F.col("_expected")) / (
                F.count("*") + _PRIOR_OUTAGES
            )
            effects_df = (
                model._expect(outages)
                .groupBy(feature.alias("_level"))
                .agg(effect.alias("_effect"))
            )
            model = cls(
                model.mean,
                {**model.effects, name: materialize(effects_df, f"{name}-effects")},
            )
        return model

    def predict(self, outages: DataFrame) -> DataFrame:
        """Add `predicted_hours`, which is null only if the model had no training data."""
        return (
            self._expect(outages)
            .withColumn("predicted_hours", F.exp("_expected"))
            .drop("_expected")
        )

    def _expect(self, outages: DataFrame) -> DataFrame:
        features = _duration_features()
        outages = outages.withColumn("_expected", F.lit(self.mean).cast("double"))
        for name, effects_df in self.effects.items():
            outages = (
                lookup_join(
                    outages.withColumn("_level", features[name]),
                    effects_df,
                    "_level",
                    "left",
                )
                .withColumn(
                    "_expected", F.col("_expected") + F.coalesce("_effect", F.lit(0.0))
                )
                .drop("_level", "_effect")
            )
        return outages


def get_resolved_incidents(reports: DataFrame) -> DataFrame:
    """Return the latest report for each incident, if it is resolved and has a valid duration."""
    hours = F.col("duration_hours")
    is_valid = (
        (hours > 0) & (hours <= domain.MAX_OUTAGE_HOURS) & F.isnotnull("start_datetime")
    )
    latest_df = last_per_key(
        reports.filter(F.isnotnull("outage_id")), ["outage_id"], ARRIVAL_ORDER
    )
    return latest_df.filter(F.col("resolved") & is_valid)


def backtest(
    reports: DataFrame, from_year: int = domain.CALENDAR_END.year
) -> DataFrame:
    """Train on incidents before `from_year`, and return predicted and actual hours for the rest."""
    input_cols = (
        "outage_id",
        "duration_hours",
        "cause_category",
        "disco",
        "start_datetime",
        "feeder_id",
    )
    incidents = materialize(
        get_resolved_incidents(reports).select(*input_cols), "incidents"
    )
    is_train = F.year("start_datetime") < from_year
    predictions = DurationModel.fit(incidents.filter(is_train)).predict(
        incidents.filter(~is_train)
    )
    return predictions.select(
        "outage_id", F.col("duration_hours").alias("actual_hours"), "predicted_hours"
    )

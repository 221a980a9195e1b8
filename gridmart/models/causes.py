"""Predict an outage's cause group from its timing and impact."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.operators.frames import alias_columns
from gridmart.sources.storage import materialize
from gridmart.warehouse.model import FACT_OUTAGES
from gridmart.warehouse.star import StarSchema

# Use far more hash buckets than distinct feature values to keep collisions rare.
_NUM_HASH_FEATURES = 2**14


def _categorical_features() -> dict[str, Column]:
    """Return categorical outage features that don't leak the cause label."""

    def log_bucket(name: str, unit: float) -> Column:
        return F.floor(2.5 * F.log1p(F.col(name).cast("double") / unit))

    features = dict(
        start_hour=F.hour("start_datetime"),
        start_month=F.month("start_datetime"),
        # Load shedding is scheduled on the quarter-hour, whereas faults can start at any time.
        on_schedule=(F.minute("start_datetime") % 15 == 0)
        & (F.second("start_datetime") == 0),
        length=log_bucket("duration_hours", 0.5),
        crew_wait=log_bucket("response_time_hrs", 0.1),
        reach=log_bucket("customers_affected", 10),
    )
    return {
        name: F.coalesce(expr.cast("string"), F.lit("unknown"))
        for name, expr in features.items()
    }


@dataclass(frozen=True)
class CauseModel:
    """A Naive Bayes classifier over individual causes, with probabilities summed by cause group.

    A group mixes causes as different as a tripped substation and a burnt transformer, so features
    are far from independent within a group, but nearly independent within a cause. Fitting only
    uses counts, so the model doesn't depend on row order or partitioning.
    """

    fitted: PipelineModel | None

    @classmethod
    def fit(cls, outages: DataFrame) -> "CauseModel":
        """Fit the model on outages with a known cause group."""
        labelled_df = outages.filter(
            F.col("cause_grouped") != domain.DEFAULT_CAUSE_GROUP
        )
        if labelled_df.isEmpty():
            return cls(None)
        features = _categorical_features()
        stages = [
            StringIndexer(
                inputCol="cause_category",
                outputCol="label",
                stringOrderType="alphabetAsc",
            ),
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            NaiveBayes(smoothing=0.01),
        ]
        return cls(Pipeline(stages=stages).fit(labelled_df.withColumns(features)))

    def predict(self, outages: DataFrame) -> DataFrame:
        """Add `predicted_group`, which is null only if the model had no training data."""
        if self.fitted is None:
            return outages.withColumn("predicted_group", F.lit(None).cast("string"))
        indexer, hasher, classifier = self.fitted.stages
        scored_df = classifier.transform(
            hasher.transform(outages.withColumns(_categorical_features()))
        )
        cause_probs = vector_to_array(F.col("probability"))
        candidates = []
        for group, causes in domain.CAUSE_GROUPS.items():
            label_indices = [
                idx for idx, cause in enumerate(indexer.labels) if cause in causes
            ]
            group_prob = sum(
                (F.col("_chances")[idx] for idx in label_indices), F.lit(0.0)
            )
            candidates.append(
                F.struct(alias_columns(chance=group_prob, name=F.lit(group)))
            )
        predicted_group = F.greatest(*candidates)["name"].alias("predicted_group")
        return scored_df.withColumn("_chances", cause_probs).select(
            *outages.columns, predicted_group
        )


def predict_cause_groups(
    star: StarSchema, from_year: int = domain.CALENDAR_END.year
) -> DataFrame:
    """Train on outages before `from_year`, then predict the rest and any with an unknown cause."""
    facts = star.table(FACT_OUTAGES).select(
        "outage_id",
        "cause_category",
        "cause_grouped",
        "start_datetime",
        "duration_hours",
        "response_time_hrs",
        "customers_affected",
    )
    facts = materialize(facts, "outages")
    is_train = F.year("start_datetime") < from_year
    scoring_df = facts.filter(
        ~is_train | (F.col("cause_grouped") == domain.DEFAULT_CAUSE_GROUP)
    )
    predictions = CauseModel.fit(facts.filter(is_train)).predict(scoring_df)
    return predictions.select("outage_id", "cause_grouped", "predicted_group")

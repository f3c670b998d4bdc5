"""Training, scoring and evaluation for binary logistic regression."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.sources.scratch import materialize
from swaptally.sources.tables import Table, publish

logger = logging.getLogger(__name__)

REGULARIZATION = 0.01
# Floating-point sums depend on task completion order, so further digits are nondeterministic.
SCORE_PLACES = 6


@dataclass(frozen=True)
class Classifier:
    """A fitted model that scores batch or streaming data with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Classifier:
        """Fit a model to the boolean `label_col`. If either class is absent, every score is 0.5."""
        if examples.select(label_col).distinct().count() < 2:
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        vectors = examples.select(
            alias_columns(
                features=array_to_vector(F.array(*feature_cols)),
                label=F.col(label_col).cast("double"),
            )
        )
        model = LogisticRegression(regParam=REGULARIZATION).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a model written by `save`."""
        row = Table(spark, path, "json").read().first()
        return cls(row.intercept, row.weights.asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON record, overwriting any existing model."""
        weights = F.struct(
            *(F.lit(weight).alias(name) for name, weight in self.weights.items())
        )
        model_df = spark.range(1, numPartitions=1).select(
            alias_columns(intercept=F.lit(self.intercept), weights=weights)
        )
        publish(model_df, path, "json")

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return F.round(
            1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), SCORE_PLACES
        )


def fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    score_col: str,
    model_dir: str,
) -> DataFrame:
    """Train on rows whose `split` is `train` and add predictions to all rows as `score_col`.

    Writes the model to `<model_dir>/model` and its metrics on the `test` split to
    `<model_dir>/quality`. Null features are imputed with 0.
    """
    imputed = examples.withColumns(
        {name: F.expr(f"coalesce(double({name}), 0D)") for name in feature_cols}
    )
    examples = materialize(imputed, "examples")
    classifier = Classifier.fit(
        examples.where("split = 'train'"), feature_cols, label_col
    )
    classifier.save(examples.sparkSession, f"{model_dir}/model")
    scored = examples.withColumn(score_col, classifier.probability())
    metrics = _evaluate_model(scored.where("split = 'test'"), label_col, score_col)
    report = publish(metrics, f"{model_dir}/quality", "json")
    logger.info("%s on held-out rows: %s", score_col, report.first().asDict())
    return scored


def _evaluate_model(test_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute class counts and ROC AUC. AUC is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
    raw_auc = evaluator.evaluate(
        test_df.select(score_col, F.col(label_col).cast("double").alias("label"))
    )
    positives = F.count_if(label_col)
    negatives = F.count_if(~F.col(label_col))
    auc = F.when(F.least(positives, negatives) > 0, raw_auc)
    return test_df.select(
        alias_columns(positives=positives, negatives=negatives, auc=auc)
    )

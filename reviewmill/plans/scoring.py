"""Scoring jobs: publish a classifier and predict labels for reviews the rules left unlabeled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.errors import DataError
from reviewmill.labels import ABSTAIN, CONFLICT
from reviewmill.model.classifier import Classifier
from reviewmill.model.training import BASELINE, Settings, train
from reviewmill.operators.metrics import filter_supported_annotations
from reviewmill.operators.training_set import select_training_ids
from reviewmill.sources.parquet import Source, read_dataset
from reviewmill.sources.publishing import publish

_PREDICTION_COLUMNS = ("predicted_label", "probability")
_FLOAT_TOLERANCE = 1e-9


def publish_model(
    spark: SparkSession,
    training: Source,
    output: str,
    settings: Settings = BASELINE,
    check_df: DataFrame | None = None,
) -> Classifier:
    """Fit on the full training set, save the model and return it reloaded from storage.

    If ``check_df`` is given, verify that the reloaded and fitted models produce the same probabilities for its texts.
    """
    fitted = train(read_dataset(spark, training), settings)
    fitted.save(output)
    loaded = Classifier.load(spark, output)
    if check_df is not None:
        scored = loaded.predict(
            fitted.predict(check_df).withColumnRenamed("probabilities", "expected")
        )
        max_error = F.array_max(
            F.zip_with(
                "probabilities",
                "expected",
                lambda actual, expected: F.abs(actual - expected),
            )
        )
        if mismatch_count := scored.filter(max_error > _FLOAT_TOLERANCE).count():
            raise DataError(
                f"The model saved at {output} scores {mismatch_count} texts differently from the fitted one"
            )
    return loaded


def publish_predictions(
    spark: SparkSession, labeled: Source, model_path: str, output: str
) -> DataFrame:
    """Publish the saved model's prediction for every review on which the rules abstain or conflict."""
    unlabeled = read_dataset(spark, labeled).filter(
        F.col("weak_label_status").isin(ABSTAIN, CONFLICT)
    )
    scored = Classifier.load(spark, model_path).predict(unlabeled)
    return publish(
        scored.select(
            "review_id", "product_id", "weak_label_status", *_PREDICTION_COLUMNS
        ),
        output,
    )


def predict_annotations(
    classifier: Classifier, annotations: DataFrame, training: DataFrame
) -> DataFrame:
    """Score each supported annotation and flag whether its review is in the training set."""
    training_ids = select_training_ids(training).withColumn(
        "seen_in_training", F.lit(True)
    )
    return (
        classifier.predict(filter_supported_annotations(annotations))
        .join(training_ids, "review_id", "left")
        .fillna({"seen_in_training": False})
        .select(
            "sheet_id",
            "annotation_id",
            "review_id",
            "human_label",
            "seen_in_training",
            *_PREDICTION_COLUMNS,
        )
    )


def compute_expected_label_shares(
    classifier: Classifier, reviews: DataFrame
) -> DataFrame:
    """Return the mean probability per product and label, which preserves the uncertainty that prediction counts lose."""
    shares = [
        F.struct(
            F.lit(label).alias("label"),
            F.avg(F.get("probabilities", index)).alias("expected_share"),
        )
        for index, label in enumerate(classifier.labels)
    ]
    return (
        classifier.predict(reviews)
        .groupBy("product_id")
        .agg(F.count("*").alias("reviews"), F.array(*shares).alias("shares"))
        .select("product_id", "reviews", F.inline("shares"))
        .select("product_id", "label", "reviews", "expected_share")
    )

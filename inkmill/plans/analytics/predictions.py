"""Models that impute missing values: a work's demographic from its tags, and a review's score from its text.

A quarter of the labelled rows is held out by key as a test set, on which the run report compares the model with a
constant baseline. Models are saved in the store, so new rows can be scored without retraining.
"""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    lower,
    mode,
    regexp_extract_all,
    sha1,
    sqrt,
    when,
)

from inkmill.functions.text import null_if_empty, trimmed
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.materialize import checkpoint_with_metrics
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import get_current_works
from inkmill.plans.sites.records import get_latest_reviews
from inkmill.sources.collections import read
from inkmill.sources.store import Store

DEMOGRAPHIC_MODEL = "models/demographic"
REVIEW_SCORE_MODEL = "models/review_score"
LOWEST_SCORE, HIGHEST_SCORE = 1, 10

# Feature vector sizes. Feature hashing uses every term and avoids building a vocabulary.
TAG_FEATURES = 2**14
WORD_FEATURES = 2**16


def assign_split(label_col: str, hex_key: Column, unlabelled_split: str) -> Column:
    """Return `unlabelled_split` if the label is null, 'test' if the key starts with 0 to 3, otherwise 'train'."""
    return (
        when(isnull(label_col), unlabelled_split)
        .when(hex_key.rlike("^[0-3]"), "test")
        .otherwise("train")
    )


def _pad_terms(terms: Column) -> Column:
    # Append a constant term so that rows with no terms still have a non-zero feature.
    return array_append(ifnull(terms, array().cast("array<string>")), "")


def build_tag_features(manga_docs: DataFrame) -> DataFrame:
    """Return each work with its tag ids as `terms` and its demographic, if any, as `actual`."""
    tags = array_distinct(F.filter("attributes.tags.id", lambda tag: tag != ""))
    return get_current_works(
        manga_docs,
        terms=_pad_terms(tags),
        actual=null_if_empty("attributes.publicationDemographic"),
    )


def predict_demographics(model: PipelineModel, works: DataFrame) -> DataFrame:
    """Add the `predicted` demographic to the output of `build_tag_features`."""
    labels = lit(model.stages[0].labels)
    return project(
        model.transform(works),
        *works.columns,
        predicted=get(labels, col("prediction").cast("int"))
    )


def accuracies(tested: DataFrame, commonest: str) -> dict:
    """Compute the test set size, the model's accuracy and the majority-class baseline accuracy."""

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("actual")).cast("int"))

    metrics = named(
        accuracy=accuracy(col("predicted")), baseline_accuracy=accuracy(lit(commonest))
    )
    return tested.agg(count("*").alias("held_out"), *metrics).first().asDict()


@job
def demographic_prediction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a demographic classifier on tags and return predictions for the held-out and unlabelled works."""
    store = Store(spark, store_dir)
    works = build_tag_features(read(spark, data_dir, "manga_docs"))
    works, majority_label = checkpoint_with_metrics(
        works.withColumn(
            "split", assign_split("actual", col("manga_id"), "unlabelled")
        ),
        mode(expr("IF(split = 'train', actual, NULL)"), deterministic=True),
    )
    to_predict = works.filter("split != 'train'")
    columns = ("manga_id", "split", "actual")
    if majority_label is None:
        return project(to_predict, *columns, predicted=lit(None).cast("string"))

    stages = [
        StringIndexer(inputCol="actual", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=TAG_FEATURES),
        # Most features never occur, so the default smoothing of 1 per feature would dominate the observed counts.
        NaiveBayes(smoothing=0.02),
    ]
    model = Pipeline(stages=stages).fit(works.filter("split = 'train'"))
    predictions = predict_demographics(model, to_predict).select(*columns, "predicted")
    _, metrics = run_concurrently(
        spark,
        partial(store.publish, DEMOGRAPHIC_MODEL, model.save),
        partial(accuracies, predictions.filter("split = 'test'"), majority_label),
    )
    store.report("demographic_prediction", metrics)
    return predictions


@job
def fill_demographics(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Predict the demographic of unlabelled works using the model saved in the store."""
    model = PipelineModel.load(Store(spark, store_dir).published(DEMOGRAPHIC_MODEL))
    works = build_tag_features(read(spark, data_dir, "manga_docs")).filter(
        "actual IS NULL"
    )
    return predict_demographics(model, works).select("manga_id", "predicted")


def parse_ten_point_score(text: Column | str) -> Column:
    """Parse an integer score from 1 to 10, returning null for any other value."""
    score = trimmed(text)
    return when(
        score.isin([str(value) for value in range(LOWEST_SCORE, HIGHEST_SCORE + 1)]),
        score.try_cast("int"),
    )


def clamp_score(score: Column) -> Column:
    """Clamp a predicted score to the range 1 to 10, and round it to remove run-to-run floating-point noise."""
    return F.round(least(greatest(score, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)), 4)


def build_review_features(source_records: DataFrame) -> DataFrame:
    """Return each non-empty review with its tokenized text as `terms` and its score, if any, as `actual`."""
    words = regexp_extract_all(lower("review.text"), lit(r"[\p{L}\p{N}']+"), 0)
    reviews = get_latest_reviews(source_records).filter("review.text != ''")
    return project(
        reviews,
        "record_key",
        "position",
        terms=_pad_terms(words),
        actual=parse_ten_point_score("review.score"),
    )


def predict_scores(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the `predicted` score to the output of `build_review_features`."""
    return project(
        model.transform(reviews),
        *reviews.columns,
        predicted=clamp_score(col("prediction"))
    )


def score_errors(tested: DataFrame, mean: float) -> dict:
    """Compute the test set size, the model's RMSE and the baseline RMSE of always predicting `mean`."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actual")) ** 2))

    metrics = named(rmse=rmse(col("predicted")), baseline_rmse=rmse(lit(mean)))
    return tested.agg(count("*").alias("held_out"), *metrics).first().asDict()


@job
def review_score_prediction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a regression model on review text and return predicted scores for the held-out and unscored reviews."""
    store = Store(spark, store_dir)
    reviews = build_review_features(read(spark, data_dir, "source_records"))
    reviews, training_mean = checkpoint_with_metrics(
        reviews.withColumn(
            "split", assign_split("actual", sha1("record_key"), "unscored")
        ),
        expr("avg(IF(split = 'train', actual, NULL))"),
    )
    to_predict = reviews.filter("split != 'train'")
    columns = ("record_key", "position", "split", "actual")
    if training_mean is None:
        return project(to_predict, *columns, predicted=lit(None).cast("double"))

    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=WORD_FEATURES),
        LinearRegression(labelCol="actual", regParam=0.1, solver="l-bfgs", tol=1e-3),
    ]
    model = Pipeline(stages=stages).fit(reviews.filter("split = 'train'"))
    predictions = predict_scores(model, to_predict).select(*columns, "predicted")
    _, metrics = run_concurrently(
        spark,
        partial(store.publish, REVIEW_SCORE_MODEL, model.save),
        partial(score_errors, predictions.filter("split = 'test'"), training_mean),
    )
    store.report("review_score_prediction", metrics)
    return predictions


@job
def fill_review_scores(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Predict scores for unscored reviews using the model saved in the store."""
    model = PipelineModel.load(Store(spark, store_dir).published(REVIEW_SCORE_MODEL))
    reviews = build_review_features(read(spark, data_dir, "source_records")).filter(
        "actual IS NULL"
    )
    return predict_scores(model, reviews).select("record_key", "position", "predicted")
